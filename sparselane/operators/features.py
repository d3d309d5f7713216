"""Dense renumbering of the feature ids in use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparselane.numbering import in_order, number_rows
from sparselane.operators.linalg import bounded_broadcast
from sparselane.sources.libsvm import FEATURE_TYPE, merged_sorted_entries


def feature_dictionary(examples: DataFrame) -> DataFrame:
    """(j, new_j): the ids in use numbered from 1, those in most examples first, then by id."""
    used = examples.select(F.explode(F.array_distinct("features.j")).alias("j"))
    counted = used.groupBy("j").agg((-F.count(F.lit(1))).alias("_order"))
    numbered = number_rows(in_order(counted, "_order", "j"), "_n")
    return numbered.select("j", (F.col("_n") + 1).alias("new_j"))


def with_shared_ids(dictionary: DataFrame, own: int, shared: int) -> DataFrame:
    """The dictionary with the first `own` new ids as they are, and all later ones dealt over `shared` ids after them."""
    later = F.lit(own + 1) + F.pmod(F.col("new_j") - (own + 1), F.lit(shared))
    return dictionary.select("j", F.when(F.col("new_j") <= own, F.col("new_j")).otherwise(later).cast("bigint").alias("new_j"))


def with_new_ids(examples: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(i, label, features) under the new ids, in ascending order, with repeated ids added up."""
    entries = examples.select("i", "label", F.explode_outer("features").alias("e"))
    renamed = entries.withColumn("j", F.col("e.j")).join(bounded_broadcast(dictionary), "j", "left")
    entry = F.when(F.col("new_j").isNotNull(), F.struct(F.col("new_j").alias("j"), F.col("e.x").alias("x")))
    rows = renamed.groupBy("i", "label").agg(F.collect_list(entry).cast(FEATURE_TYPE).alias("features"))
    return rows.select("i", "label", merged_sorted_entries(F.col("features")).cast(FEATURE_TYPE).alias("features"))
