"""Margins, gradients, loss and scores of the parsed examples under `weights`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselane.functions.numeric import sigmoid
from sparselane.operators import scoring
from sparselane.plans.ingest import LIBSVM_ROWS_SQL, examples, libsvm_quarantine, libsvm_rows
from sparselane.session import new_folder, read_table


def weight_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weights").select("j", "w")


def example_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.row_margins(libsvm_rows(spark, tables_dir), weight_table(spark, tables_dir))


def keyed_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples named by file and line, for sums that need no row number."""
    return examples(spark, tables_dir).select(F.struct("file", "line_no").alias("i"), "label", "features")


def example_gradient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.row_gradient(keyed_examples(spark, tables_dir), weight_table(spark, tables_dir))


def example_loss_and_gradient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.loss_and_gradient(keyed_examples(spark, tables_dir), weight_table(spark, tables_dir))


def example_log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.log_loss_nats(keyed_examples(spark, tables_dir), weight_table(spark, tables_dir))


def score_examples(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """(i, file, line_no, label, z, p) for every example."""
    return scoring.with_margins(rows, weights).select(
        "i", "file", "line_no", "label", "z", sigmoid(F.col("z")).alias("p")
    )


def score_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every valid LIBSVM line and return the written scores."""
    return score_lines_to(spark, tables_dir, new_folder(spark, "scores"))


def score_lines_to(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Write `scores` and, for invalid lines, `quarantine` below `folder`; returns the scores."""
    scored = score_examples(libsvm_rows(spark, tables_dir), weight_table(spark, tables_dir))
    scored.write.parquet(f"{folder}/scores")
    libsvm_quarantine(spark, tables_dir).write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/scores")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ENTRIES_SQL = f"""
SELECT r.i, r.label, e.j AS j, e.x AS x
FROM (SELECT i, label, unnest(features) AS e FROM ({LIBSVM_ROWS_SQL})) r
"""

_MARGINS_SQL = f"""
SELECT r.i, r.label, coalesce(m.z, 0.0) AS z
FROM ({LIBSVM_ROWS_SQL}) r
LEFT JOIN (
  SELECT e.i, sum(coalesce(e.x * w.w, 0.0)) AS z
  FROM ({_ENTRIES_SQL}) e LEFT JOIN weights w ON e.j = w.j GROUP BY e.i
) m ON r.i = m.i
"""

EXAMPLE_MARGINS_SQL = f"SELECT i, z FROM ({_MARGINS_SQL})"

EXAMPLE_GRADIENT_SQL = f"""
SELECT e.j, sum(e.x * (1.0 / (1.0 + exp(-m.z)) - m.label)) AS gradient
FROM ({_ENTRIES_SQL}) e JOIN ({_MARGINS_SQL}) m ON e.i = m.i GROUP BY e.j
"""

_LOSS_TERM = "greatest(z, 0.0) - label * z + ln(1 + exp(-abs(z)))"

EXAMPLE_LOG_LOSS_SQL = f"""
SELECT count(*)::BIGINT AS examples, avg({_LOSS_TERM}) AS log_loss_nats FROM ({_MARGINS_SQL})
"""

EXAMPLE_LOSS_AND_GRADIENT_SQL = f"""
SELECT j, gradient AS value FROM ({EXAMPLE_GRADIENT_SQL})
UNION ALL
SELECT -1::BIGINT AS j, sum({_LOSS_TERM}) AS value FROM ({_MARGINS_SQL})
"""

SCORE_LINES_SQL = f"""
SELECT r.i, r.file, r.line_no, r.label, m.z, 1.0 / (1.0 + exp(-m.z)) AS p
FROM ({LIBSVM_ROWS_SQL}) r JOIN ({_MARGINS_SQL}) m ON r.i = m.i
"""
