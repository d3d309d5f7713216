"""Row numbers and value ranges of sorted tables, with no task that holds the whole table.

Spark deals the rows into ranges of the sort key, and the result is written
once, so that every later step sees the same ranges. Only one row for each
range is ever brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparselane.session import new_folder

# monotonically_increasing_id keeps a row's position in its partition in the lower 33 bits.
POSITION_BITS = 33


def in_order(df: DataFrame, *keys) -> DataFrame:
    """`df` in partitions that follow each other in the order of `keys`, each one sorted."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def with_range(df: DataFrame, *keys: str) -> DataFrame:
    """Store `df` with `_range`, a number that rises with `keys`; ranges hold about as many rows each."""
    return _stored(df.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()), "ranges")


def number_rows(ordered: DataFrame, name: str = "i") -> DataFrame:
    """Store `ordered` (from `in_order`, filters and projections included) with its row numbers from 0 as first column."""
    rows = _stored(ordered.withColumn("_id", F.monotonically_increasing_id()), "numbered")
    partition = F.shiftright("_id", POSITION_BITS)
    before = Window.orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(partition.alias("_partition")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select("_partition", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    position = F.col("_id").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    # one row for each partition, so the broadcast stays small
    numbered = rows.withColumn("_partition", partition).join(F.broadcast(offsets), "_partition")
    return numbered.select((F.col("_before") + position).cast("bigint").alias(name), *ordered.columns)
