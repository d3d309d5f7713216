"""Placement of documents in storage shards by a weighted hash tree.

Regions hold racks and racks hold shards. A document descends the tree; at
each level every child draws a hash of the document, scaled by the child's
weight, and the lowest draw wins. A changed weight alters only the draws of
that node and its ancestors, so documents move only into or out of the
subtrees whose weights changed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparselane.llm.common import stored
from sparselane.session import read_table


class Shard(NamedTuple):
    """One leaf of the tree. Inner nodes weigh as much as their shards together.

    A planned shard that is not `ready` has its place in the tree but takes no
    documents yet; the shards that are ready share what falls to it.
    """

    region: str
    rack: str
    shard: int
    weight: float = 1.0
    ready: bool = True


def even_tree(shards: int, racks: int = 2, shards_per_rack: int = 2) -> list[Shard]:
    """A tree of equal shards, filled rack by rack and region by region."""
    per_region = racks * shards_per_rack
    return [Shard(f"r{n // per_region}", f"k{n % per_region // shards_per_rack}", n) for n in range(shards)]


def grown(tree: list[Shard], added: int = 1, weight: float = 1.0) -> list[Shard]:
    """The tree with more shards: planned ones first, then new ones, each in a region of its own.

    Either kind takes documents only into itself.
    """
    waiting = [leaf.shard for leaf in tree if not leaf.ready][:added]
    tree = [leaf._replace(ready=True) if leaf.shard in waiting else leaf for leaf in tree]
    start = max((leaf.shard for leaf in tree), default=-1) + 1
    return tree + [Shard(f"added{n}", "k0", n, weight) for n in range(start, start + added - len(waiting))]


def planned_tree(shards: int, planned: int = 16) -> list[Shard]:
    """A tree of `shards` even shards with room for `planned`; from any number on, one more takes documents only into itself."""
    return grown([leaf._replace(ready=False) for leaf in even_tree(planned)], shards)


def _winner(key: Column, children: Iterable[tuple[str, float, Column]]) -> Column:
    """The value of the child with the lowest draw -ln(u) / weight, u being uniform in (0, 1)."""
    draws = []
    for path, weight, value in children:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        draws.append(F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("draw"), value.alias("value")))
    return (F.array_min(F.array(*draws)) if len(draws) > 1 else draws[0])["value"]


def place(key: Column, tree: list[Shard]) -> Column:
    """The shard of each key. Only the key and the tree decide; null is a key like any other."""
    regions: dict[str, dict[str, list[Shard]]] = defaultdict(lambda: defaultdict(list))
    for leaf in tree:
        if leaf.weight > 0:
            regions[leaf.region][leaf.rack].append(leaf)
    ready = [leaf for leaf in tree if leaf.weight > 0 and leaf.ready]
    if not ready:
        raise ValueError("the tree has no ready shard with a weight above 0")

    def in_rack(region: str, rack: str) -> Column:
        leaves = regions[region][rack]
        return _winner(key, [(f"{region}/{rack}/{x.shard}", x.weight, F.lit(x.shard)) for x in leaves])

    def descend(key_of: Column, options: dict[str, Column]) -> Column:
        out = None
        for name, column in options.items():
            out = F.when(key_of == name, column) if out is None else out.when(key_of == name, column)
        return out

    weight = lambda leaves: sum(x.weight for x in leaves)
    region_of = _winner(
        key, [(r, sum(map(weight, racks.values())), F.lit(r)) for r, racks in regions.items()]
    )
    landed = descend(
        region_of,
        {
            r: descend(
                _winner(key, [(f"{r}/{k}", weight(leaves), F.lit(k)) for k, leaves in racks.items()]),
                {k: in_rack(r, k) for k in racks},
            )
            for r, racks in regions.items()
        },
    )
    waiting = [leaf.shard for leaf in tree if not leaf.ready]
    if not waiting:
        return landed
    spare = _winner(key, [(f"spare/{x.shard}", x.weight, F.lit(x.shard)) for x in ready])
    return F.when(landed.isin(waiting), spare).otherwise(landed)


def assign(documents: DataFrame, tree: list[Shard], wider: list[Shard] | None = None) -> DataFrame:
    """Place every row of `documents` (doc_id, text) in a shard and number the rows of each shard.

    Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, shard, slot (from
    0 without gaps) and grown_shard, the shard under the `wider` tree (null
    without one). A null text has the size 1 and the checksum of an empty
    text. Rows with one doc_id, null included, share a shard and get a slot
    each. An empty table gives an empty result.

    Slots are numbered in blocks, one per task of the scan, so that no shard
    is ever sorted as a whole.
    """
    text = F.coalesce("text", F.lit(""))
    placed = stored(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            place(F.col("doc_id"), tree).alias("shard"),
            (place(F.col("doc_id"), wider) if wider else F.lit(None).cast("int")).alias("grown_shard"),
            F.spark_partition_id().alias("block"),
            F.monotonically_increasing_id().alias("position"),
        ),
        "placed-documents",
    )
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "block")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("shard", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    )
    inside = Window.partitionBy("shard", "block").orderBy("position")
    return (
        placed.withColumn("rank", F.row_number().over(inside))
        .join(starts, ["shard", "block"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "shard",
            (F.col("start") + F.col("rank") - 1).alias("slot"),
            "grown_shard",
        )
    )


def documents_in_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """All documents in `shards` shards, and where each would be with one shard more.

    `law` names what holds: the key and the number of shards alone decide,
    and an added shard takes documents only into itself.
    """
    tree = planned_tree(shards)
    placed = assign(read_table(spark, tables_dir, "documents"), tree, grown(tree))
    return placed.withColumn("law", F.lit("key"))
