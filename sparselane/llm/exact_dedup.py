"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. Each load is reduced to
one row per distinct text, anti-joined with the index, and what is new is
appended, so the cost of a load follows its own size plus one ordered read
of the index, which is never shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselane.llm.common import ROW, nulls_last, stored, with_row
from sparselane.session import new_folder, read_table

WHITE_SPACE = " \t\n\x0b\f\r"

INDEX_SCHEMA = "digest binary, keep_id bigint, load string"


def without_white_space(text: Column) -> Column:
    """The text without its ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def create_index(spark: SparkSession, name: str, buckets: int | None = None, folder: str | None = None) -> str:
    """Create an empty digest index in `folder` (by default a new one in the shared folder) and return its name."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    _append(spark.createDataFrame([], INDEX_SCHEMA), name, buckets, folder or new_folder(spark, name))
    return name


def open_index(spark: SparkSession, name: str, buckets: int, folder: str) -> str:
    """Open an index that an earlier session created in `folder` with `buckets` under the name `name`."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT, load STRING) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION :folder",
        args={"folder": folder},
    )
    return name


def _append(rows: DataFrame, name: str, buckets: int, path: str | None = None) -> None:
    writer = rows.repartition(buckets, "digest").write.mode("append").format("parquet")
    writer = writer.bucketBy(buckets, "digest").sortBy("digest")
    (writer.option("path", path) if path else writer).saveAsTable(name)


def _buckets(spark: SparkSession, name: str) -> int:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Num Buckets'")
    return int(described.first()["data_type"])


def deduplicate(documents: DataFrame, index: str, load: str | None = None) -> DataFrame:
    """Decide for every row of `documents` (doc_id, text) whether it stays, and add new texts to `index`.

    Texts are equal when they are identical without ASCII white space. Of
    equal texts in one load the row with the most characters stays, then the
    smallest doc_id (null last), then the first stored row, so of fully repeated
    rows exactly one stays. A text that an earlier load brought is dropped
    and points at the row that stayed then. Null and empty texts are equal.
    An empty table gives an empty result.

    `load` names the load. One that stopped before its result was stored can be
    repeated under its name: texts that it has already added to the index count as
    new again. Without a name each call is a load of its own. Returns __row, doc_id, digest,
    keep_id, group_size (rows of this load with the text) and kept.
    """
    spark = documents.sparkSession
    load = load or uuid.uuid4().hex
    source = documents if ROW in documents.columns else with_row(documents.select("doc_id", "text"))
    rows = stored(
        source.select(
            ROW,
            "doc_id",
            F.unhex(F.sha2(without_white_space(F.col("text")), 256)).alias("digest"),
            F.length(F.coalesce("text", F.lit(""))).alias("characters"),
        ),
        "text-digests",
    )
    best = F.min(F.struct((-F.col("characters")).alias("length"), nulls_last("doc_id").alias("id"), ROW))
    groups = stored(
        rows.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")), "text-groups"
    )
    new = groups.join(spark.table(index).select("digest").hint("merge"), "digest", "left_anti")
    _append(
        new.select("digest", F.col("best.id.value").alias("keep_id"), F.lit(load).alias("load")),
        index,
        _buckets(spark, index),
    )
    settled = stored(
        groups.join(spark.table(index), "digest").select(
            "digest",
            "keep_id",
            "group_size",
            F.when(F.col("load") == load, F.col(f"best.{ROW}")).alias("keep_row"),
        ),
        "settled-groups",
    )
    # both sides come straight from storage, so a text that fills a third of the rows is split at run time
    return rows.join(settled, "digest").select(
        ROW,
        "doc_id",
        "digest",
        "keep_id",
        "group_size",
        F.coalesce(F.col(ROW) == F.col("keep_row"), F.lit(False)).alias("kept"),
    )


def keep_distinct(documents: DataFrame, index: str, load: str | None = None) -> DataFrame:
    """The rows of `documents` that stay, with all their columns. See `deduplicate`."""
    keyed = with_row(documents)
    dropped = deduplicate(keyed, index, load).where(~F.col("kept")).select(ROW)
    return keyed.join(dropped, ROW, "left_anti").select(*[F.col(f"`{name}`") for name in documents.columns])


def new_index(spark: SparkSession) -> str:
    """A fresh, empty index under a name of its own."""
    return create_index(spark, f"text_digests_{uuid.uuid4().hex[:12]}")


def documents_by_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays for its text, starting from an empty index."""
    documents = read_table(spark, tables_dir, "documents")
    return deduplicate(documents, new_index(spark)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
