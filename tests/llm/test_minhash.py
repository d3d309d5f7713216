from __future__ import annotations

import re

import numpy as np

from sparselane.llm.minhash import documents_by_similarity, near_duplicates

from .rows import ODD_TEXTS, PROSE, documents


def slow_set(text, words=2):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(found[n : n + words]) for n in range(max(1, len(found) - words + 1))} if found else set()


def slow_groups(texts):
    """(doc_id, set size, smallest id reachable), comparing every pair with a word in common."""
    sets = [slow_set(text) for _, text in texts]
    sizes = np.array([len(s) for s in sets])
    holders = {}
    for n, own in enumerate(sets):
        for shingle in own:
            holders.setdefault(shingle, []).append(n)
    near = []
    for n, own in enumerate(sets):
        shared = np.zeros(len(sets), np.int64)
        for shingle in own:
            shared[holders[shingle]] += 1
        near.append(np.flatnonzero((100 * shared >= 80 * (sizes + sizes[n] - shared)) & (shared > 0)))
    label = np.array([i for i, _ in texts])
    while True:
        new = np.array([min(label[n], *label[near[n]]) if len(near[n]) else label[n] for n in range(len(texts))])
        if (new == label).all():
            return sorted(zip([i for i, _ in texts], sizes.tolist(), label.tolist()))
        label = new


def grouped(rows):
    return sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in rows.collect())


def test_odd_rows(spark):
    with_ids = [x for x in ODD_TEXTS if x[0] is not None]
    assert grouped(near_duplicates(documents(spark, with_ids))) == slow_groups(with_ids)
    alone = near_duplicates(documents(spark, [(None, PROSE), (5, PROSE), (None, ""), (None, "other")])).collect()
    found = sorted(((r["doc_id"], r["component_id"]) for r in alone), key=repr)
    assert found == [(5, 5), (None, 5), (None, None), (None, None)]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_whole_table(spark, mid_dir):
    texts = [tuple(r) for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect()]
    rows = documents_by_similarity(spark, mid_dir)
    assert grouped(rows) == slow_groups(texts)
    assert rows.where("kept != (doc_id = component_id)").count() == 0


def test_large_groups_near_the_threshold(spark, monkeypatch):
    """Copies of one text with some words changed, about as similar as the threshold, in many slices."""
    monkeypatch.setattr("sparselane.llm.minhash.SLICE_BYTES", 20_000)
    monkeypatch.setattr("sparselane.llm.minhash.SLICE_CLASSES", 40)
    rng = np.random.default_rng(2)
    base = [f"word{n}" for n in range(150)]
    texts = []
    for doc_id in range(400):
        words = list(base)
        for at in rng.choice(150, rng.integers(0, 16), replace=False):
            words[at] = f"other{rng.integers(1_000_000)}"
        texts.append((doc_id, " ".join(words)))
    rng.shuffle(texts)
    texts = [(int(i), str(t)) for i, t in texts]
    assert grouped(near_duplicates(documents(spark, texts))) == slow_groups(texts)
