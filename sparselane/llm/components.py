"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparselane.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it can reach.

    `links` has the columns a and b of one orderable type. Returns node and
    root; nodes without a link to another node don't appear. Alternates the
    large-star and small-star steps of Kiveris et al. (2014) until the links
    stop changing. Every step is a grouped minimum and a join of stored
    tables, so a node with very many links is split among tasks.
    """
    edges = stored(
        links.where("a != b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct(),
        "links",
    )
    state = _state(edges)
    while True:
        edges = _small_star(_large_star(edges))
        state, before = _state(edges), state
        if state == before:
            return edges


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of its neighbours and itself."""
    both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    smallest = stored(
        both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least")), "smallest-neighbours"
    )
    linked = both.join(smallest, "node").where("root > node")
    return stored(linked.select(F.col("root").alias("node"), F.col("least").alias("root")).distinct(), "links")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = stored(edges.groupBy("node").agg(F.min("root").alias("least")), "smallest-neighbours")
    linked = edges.join(smallest, "node").where("root != least")
    return stored(
        linked.select(F.col("root").alias("node"), F.col("least").alias("root")).union(smallest).distinct(),
        "links",
    )
