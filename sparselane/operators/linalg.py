"""Sparse matrix products and weight-table updates.

A matrix is a table of cells (i, j, x) and a vector a table (id, value).
Products are an equi-join and a grouped sum; Spark's partial aggregation
sums cells of one output id inside each task before the shuffle, so a hot
id (a feature present in every row) costs one row per task, not one per
cell. A vector side is broadcast only after a count proves it small. Of a
larger vector, the values of the most frequent ids are, so that no task of the
shuffle gets all cells of such an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest vector, in rows, that is broadcast to every task. About 32 bytes
# per row in Spark's row format keeps a broadcast at this bound near 64 MiB.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark `df` for broadcast when a count shows at most `limit` rows.

    Larger tables stay as they are and join by shuffle; adaptive execution
    then splits a skewed key on the big side.
    """
    n = df.count()
    return F.broadcast(df) if n <= limit else df


# Ids that a frequent-items sketch reports, and how many it keeps count of.
FREQUENT_IDS = 100
TRACKED_IDS = 10_000


def frequent_ids(table: DataFrame, key: str, share: float = 0.001) -> list[int]:
    """The ids that hold at least about `share` of the rows of `table`, found in one pass by a sketch of fixed size."""
    top = F.expr(f"approx_top_k({key}, {FREQUENT_IDS}, {TRACKED_IDS})")
    row = table.where(F.col(key).isNotNull()).agg(top.alias("top"), F.count(F.lit(1)).alias("n")).first()
    return [item["item"] for item in row["top"] or [] if item["count"] >= share * row["n"]]


def join_vector(cells: DataFrame, vector: DataFrame, key: str, broadcast_limit: int) -> DataFrame:
    """`cells` with the values of `vector` at `key`, cells without one left out."""
    if vector.count() <= broadcast_limit:
        return cells.join(F.broadcast(vector), key)
    frequent = F.col(key).isin(frequent_ids(cells, key))
    often = cells.where(frequent).join(bounded_broadcast(vector.where(frequent), broadcast_limit), key)
    return often.unionByName(cells.where(~frequent).join(vector.where(~frequent), key))


def _cells(matrix: DataFrame) -> DataFrame:
    return matrix.select("i", "j", "x").filter(F.col("x").isNotNull())


def matvec(matrix: DataFrame, vector: DataFrame, broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """X·w: for each row id i, the sum of x·w over cells whose j has a weight.

    Rows without a paired cell are absent; a sum of exactly 0 stays.
    Repeated cells and repeated vector ids each count.
    """
    w = vector.select(F.col("id").alias("j"), F.col("value").alias("w"))
    return (
        join_vector(_cells(matrix), w, "j", broadcast_limit)
        .groupBy("i")
        .agg(F.sum(F.col("x") * F.col("w")).alias("value"))
        .select(F.col("i").alias("id"), "value")
    )


def transpose_matvec(
    matrix: DataFrame, vector: DataFrame, broadcast_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Xᵀ·δ: for each feature id j, the sum of x·δ over cells whose row has a δ."""
    d = vector.select(F.col("id").alias("i"), F.col("value").alias("d"))
    return (
        join_vector(_cells(matrix), d, "i", broadcast_limit)
        .groupBy("j")
        .agg(F.sum(F.col("x") * F.col("d")).alias("value"))
        .select(F.col("j").alias("id"), "value")
    )


def merge_repeated_cells(matrix: DataFrame) -> DataFrame:
    """One cell per (i, j) holding the sum of its non-null values."""
    return _cells(matrix).groupBy("i", "j").agg(F.sum("x").alias("x"))


def apply_updates(weights: DataFrame, updates: DataFrame) -> DataFrame:
    """w - u per weight id; weights without an update stay, unknown ids are ignored.

    `weights` and `updates` are (id, value) vectors; the result has one row
    per weights row.
    """
    u = updates.groupBy("id").agg(F.sum("value").alias("u"))
    return weights.join(u, "id", "left").select(
        "id", (F.col("value") - F.coalesce(F.col("u"), F.lit(0.0))).alias("value")
    )


def zero_weights(spark: SparkSession, width: int) -> DataFrame:
    """Start state: weight and velocity 0.0 for every id 0..width-1."""
    return spark.range(0, width).select(
        F.col("id").alias("j"),
        F.lit(0.0).alias("weight"),
        F.lit(0.0).alias("velocity"),
    )


def momentum_update(
    state: DataFrame,
    gradient: DataFrame,
    rate: float,
    momentum: float,
    l2: float,
    n: int,
) -> DataFrame:
    """One momentum step on a weight table from a mean gradient.

    state is (j, weight, velocity); gradient is (j, g), the mean gradient.
    velocity ← momentum·velocity + g + l2·weight/n and weight ← weight −
    rate·velocity. Ids without a gradient row use g = 0; gradient ids
    without a state row are ignored.
    """
    g = gradient.select("j", F.col("g").alias("_g"))
    joined = state.join(g, "j", "left")
    velocity = (
        F.lit(momentum) * F.col("velocity")
        + F.coalesce(F.col("_g"), F.lit(0.0))
        + F.lit(l2) * F.col("weight") / F.lit(float(n))
    )
    return joined.select("j", "weight", velocity.alias("velocity")).select(
        "j", (F.col("weight") - F.lit(rate) * F.col("velocity")).alias("weight"), "velocity"
    )
