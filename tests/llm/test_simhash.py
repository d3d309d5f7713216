from __future__ import annotations

import re

import numpy as np
import xxhash

from sparselane.llm.components import connected_components
from sparselane.llm.simhash import documents_by_fingerprint, keep_one_of_each, near_duplicates, near_links

from .rows import ODD_TEXTS, documents


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[n : n + 3]) for n in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_groups(rows):
    """The smallest id reachable over links of up to 3 bits, comparing every pair."""
    points = np.array([p for _, p in rows], np.uint64)
    root = list(range(len(rows)))
    changed = True
    near = [np.flatnonzero(np.bitwise_count(points ^ p) <= 3) for p in points]
    label = np.array([i for i, _ in rows])
    while changed:
        new = np.array([label[n].min() for n in near])
        changed = bool((new != label).any())
        label = new
    return {root[n]: int(v) for n, v in enumerate(label)}


def check(spark, texts, found):
    expected = [(i, slow_fingerprint(t)) for i, t in texts]
    groups = slow_groups(expected)
    assert sorted(found) == sorted((i, format(p, "016x"), groups[n]) for n, (i, p) in enumerate(expected))


def test_odd_rows(spark):
    rows = near_duplicates(documents(spark, ODD_TEXTS)).collect()
    prints = sorted(format(r["print"] % (1 << 64), "016x") for r in rows)
    assert prints == sorted(format(slow_fingerprint(t), "016x") for _, t in ODD_TEXTS)
    with_ids = [x for x in ODD_TEXTS if x[0] is not None]
    rows = near_duplicates(documents(spark, with_ids)).collect()
    check(spark, with_ids, [(r["doc_id"], format(r["print"] % (1 << 64), "016x"), r["component_id"]) for r in rows])


def test_whole_table(spark, mid_dir):
    texts = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect()
    rows = documents_by_fingerprint(spark, mid_dir).collect()
    check(spark, texts, [(r["doc_id"], r["fingerprint"], r["component_id"]) for r in rows])


def test_crowded_shards_lose_no_link(spark):
    rng = np.random.default_rng(3)
    points = {0}
    for _ in range(600):  # each point lies 1 to 4 bits from an earlier one
        flips = rng.choice(24, rng.integers(1, 5), replace=False)
        points.add(int(rng.choice(list(points))) ^ sum(1 << int(b) for b in flips))
    rows = [(n, p) for n, p in enumerate(sorted(points))]
    prints = spark.createDataFrame([(p, n) for n, p in rows], "print bigint, node bigint")
    roots = {r["node"]: r["root"] for r in connected_components(near_links(prints, 3, shard_limit=50)).collect()}
    assert {n: roots.get(n, n) for n, _ in rows} == slow_groups(rows)


def test_one_of_each_group_stays(spark):
    table = documents(spark, ODD_TEXTS)
    kept = keep_one_of_each(table)
    assert kept.columns == table.columns
    ids = sorted((r["doc_id"] for r in kept.collect()), key=repr)
    assert 1 in ids and 2 not in ids and 3 not in ids and 4 in ids and 5 not in ids
    assert keep_one_of_each(documents(spark, [])).count() == 0
