from __future__ import annotations

import re
from collections import Counter

import numpy as np

from sparselane.llm.variants import spelling_variants, words

from .rows import ODD_TEXTS, documents


def slips(word):
    """Every word that one inserted, deleted or replaced letter makes."""
    letters = [chr(c) for c in [*range(97, 123), *range(0xC0, 0x100)]]
    cuts = [(word[:n], word[n:]) for n in range(len(word) + 1)]
    edited = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return (edited | {a + c + b for a, b in cuts for c in letters}) - {word}


def one_letter_apart(a, b):
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((n for n in range(len(a)) if a[n] != b[n]), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def slow_variants(occurrences, shortest=7):
    counts = {w: n for w, n in Counter(w for w in occurrences if w and len(w) >= shortest).items() if n >= 2}
    near = {w: [x for x in counts if one_letter_apart(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    out = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(out)


def check(spark, occurrences, **options):
    table = spark.createDataFrame([(w, "x", 1) for w in occurrences], "word string, form string, n int")
    assert sorted(map(tuple, spelling_variants(table, **options).collect())) == slow_variants(occurrences)


def test_every_near_word_is_found(spark):
    rng = np.random.default_rng(1)
    stems = ["".join(rng.choice(list("abcdeéÿ"), rng.integers(6, 10))) for _ in range(30)]
    occurrences = []
    for stem in stems:
        for word in [stem, *rng.choice(sorted(slips(stem)), 20)]:
            occurrences += [str(word)] * int(rng.choice([1, 2, 3, 30, 400], p=[0.2, 0.4, 0.2, 0.15, 0.05]))
    check(spark, occurrences)
    check(spark, occurrences, section_blocks=50)  # many passes over the filters


def test_chains_ties_and_long_words(spark):
    chain = ["aaaaaaaa"] * 2 + ["aaaaaaab"] * 20 + ["aaaaaabb"] * 200 + ["aaaaabbb"] * 2000
    ties = ["mnmnmnm"] * 2 + ["mnmnmnz"] * 20 + ["mnmnmna"] * 20
    long = ["x" * 30_000] * 2 + ["x" * 29_999] * 20 + ["x" * 15_000 + "y" + "x" * 14_999] * 3
    check(spark, chain + ties + long + [None, "", "short", "short"])
    check(spark, [])


def test_words_are_runs_of_letters(spark):
    expected = []
    for doc_id, text in ODD_TEXTS:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            if len(run) >= 2:
                expected.append((doc_id, re.sub("[A-Z]", lambda m: m[0].lower(), run)))
    found = map(tuple, words(documents(spark, ODD_TEXTS), shortest=2).collect())
    assert sorted(found, key=repr) == sorted(expected, key=repr)
