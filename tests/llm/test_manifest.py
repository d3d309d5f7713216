from __future__ import annotations

from hashlib import sha256

import pytest

from sparselane.llm.manifest import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, came bigint, node string, tree int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    texts = [None if f is None else str(f) for f in fields]
    return digest(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def climb(nodes):
    """The root of `nodes`, and the siblings on the way up from each of them with their sides."""
    ways = [[] for _ in nodes]
    under = [[n] for n in range(len(nodes))]
    while len(nodes) > 1:
        for at, members in enumerate(under):
            other = at ^ 1
            for n in members:
                ways[n].append((nodes[other], other < at) if other < len(nodes) else ("", False))
        nodes = [digest(*nodes[n : n + 2]) for n in range(0, len(nodes), 2)]
        under = [sum(under[n : n + 2], []) for n in range(0, len(under), 2)]
    return nodes[0], ways


def slow_manifest(rows):
    out = []
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in langs:
        mine = [(r[0], leaf(*r[:5]), leaf(*r[:3], r[5], r[4])) for r in rows if r[2] == lang]
        mine.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        trees.append((mine, *climb([x[1] for x in mine])))
    root, upper = climb([t[1] for t in trees]) if trees else ("", [])
    for (mine, subroot, ways), above in zip(trees, upper):
        for (doc_id, own, copy), way in zip(mine, ways):
            end = copy
            for sibling, before in way + above:
                end = digest(sibling, end) if before else digest(end, sibling)
            out.append((doc_id, own, subroot, root, digest(*[s for s, _ in way + above]), end, end == root))
    return sorted(out, key=repr)


def check(spark, rows, **options):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = manifest(table, {"n_chars": "came"}, **options).collect()
    assert sorted(map(tuple, found), key=repr) == slow_manifest(rows)


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_every_proof_matches_a_plain_tree(spark, levels):
    langs = [None, "", "en", "é", "de"]
    rows = [(n, "s", langs[n * n % 5] if n % 3 else "en", n, f"text {n}", n + (n % 7 == 0)) for n in range(61)]
    check(spark, rows, levels_per_block=levels)


def test_nulls_repeats_and_single_leaves(spark):
    check(spark, [(1, "a", "en", 3, "abc", 3)])
    rows = [(1, None, None, None, None, None), (None, "s", "en", 2, "\U0001f600é", 2), (2**60 + 1, "s", "en", 0, "", 1)]
    check(spark, rows + [rows[1], rows[1], (None, None, None, None, None, None)])
    assert manifest(spark.createDataFrame([], SCHEMA)).count() == 0
