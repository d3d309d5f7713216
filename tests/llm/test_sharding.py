from __future__ import annotations

import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from sparselane.llm.sharding import assign, documents_in_shards, even_tree, grown, place, planned_tree

from .rows import ODD_TEXTS, documents


def test_slots_sizes_and_checksums(spark):
    tree = even_tree(4)
    rows = assign(documents(spark, ODD_TEXTS), tree, grown(tree)).collect()
    assert len(rows) == len(ODD_TEXTS)
    slots = defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
        assert row["grown_shard"] in (row["shard"], 4)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    expected = sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t in ODD_TEXTS)
    assert sorted((r["size"], r["text_crc32"]) for r in rows) == expected


def test_only_changed_subtrees_move(spark):
    keys = spark.range(20_000).selectExpr("id AS doc_id", "'' AS text")
    tree = even_tree(8)
    heavier = [leaf._replace(weight=3.0) if leaf.shard == 5 else leaf for leaf in tree]
    moved = assign(keys, tree, heavier).where("shard != grown_shard").select("grown_shard").distinct().collect()
    rack = {leaf.shard: (leaf.region, leaf.rack) for leaf in tree}
    assert {row[0] for row in moved} <= {s for s in rack if rack[s][0] == rack[5][0]}
    shares = {r["shard"]: r["count"] for r in assign(keys, tree).groupBy("shard").count().collect()}
    assert all(abs(count / 2500 - 1) < 0.1 for count in shares.values())


def test_each_further_shard_takes_documents_only_into_itself(spark):
    counts = (1, 2, 3, 7, 8, 15, 16, 17, 18, 39, 40)
    trees = {shards: planned_tree(shards) for shards in counts}
    columns = [place(F.col("id"), tree).alias(str(shards)) for shards, tree in trees.items()]
    placed = spark.range(4000).select(*columns).toPandas()
    for shards in counts:
        found = placed[str(shards)].value_counts()
        assert set(found.index) == set(range(shards))
        assert all(abs(n - 4000 / shards) < 6 * (4000 / shards) ** 0.5 for n in found)
        if shards - 1 in trees:
            moved = placed[str(shards)] != placed[str(shards - 1)]
            assert moved.any() and (placed[str(shards)][moved] == shards - 1).all()
            assert grown(trees[shards - 1]) == trees[shards]
    assert planned_tree(16) == even_tree(16)


def test_empty_table(spark):
    assert assign(documents(spark, []), even_tree(4)).count() == 0


def test_whole_table(spark, mid_dir):
    rows = documents_in_shards(spark, mid_dir)
    assert rows.select("doc_id").distinct().count() == 1000
    assert {r[0] for r in rows.select("shard").distinct().collect()} == set(range(16))
    assert rows.where("shard != grown_shard AND grown_shard != 16").count() == 0
