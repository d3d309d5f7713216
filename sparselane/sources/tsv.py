"""Headerless tab-separated matrices and vectors: parse, quarantine, write, read.

Raw lines arrive as (file, line_no, line). Files under `matrix/` hold cells
`i<TAB>j<TAB>x`; files under `vector/` hold `id<TAB>value`. Parsing is
Spark SQL on each line, so it runs in the scan's tasks with no shuffle.

Rules: blank lines (and, in matrix files, a header `i<TAB>j<TAB>x`) are
skipped. A line must have exactly the expected number of tab-separated
fields (`field_count` otherwise), integer ids and a finite decimal value,
exponent notation allowed (`bad_number` otherwise). Repeated cells and
repeated vector ids stay as separate rows; products add them up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparselane.functions.numeric import DECIMAL, INTEGER, is_finite
from sparselane.sources.libsvm import is_blank

MATRIX_PREFIX = "matrix/"
VECTOR_PREFIX = "vector/"
MATRIX_HEADER = "i\tj\tx"

VECTOR_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("value", T.DoubleType())]
)
MATRIX_SCHEMA = T.StructType(
    [
        T.StructField("i", T.LongType()),
        T.StructField("j", T.LongType()),
        T.StructField("x", T.DoubleType()),
    ]
)


def _integer(field: Column) -> Column:
    return F.when(field.rlike(rf"^{INTEGER}\z"), field.try_cast("bigint"))


def _decimal(field: Column) -> Column:
    value = F.when(field.rlike(rf"^{DECIMAL}\z"), field.try_cast("double"))
    return F.when(is_finite(value), value)


def parse_tsv(lines: DataFrame) -> DataFrame:
    """Classify every non-blank matrix or vector line.

    Returns file, line_no, line, kind ('matrix' or 'vector'), reason (null
    when valid) and the parsed fields a, b, c (i, j, x for cells; id, value
    in a and c for vectors). Matrix header lines are dropped here.
    """
    fields = F.split(F.col("line"), "\t", -1)
    kind = (
        F.when(F.col("file").startswith(MATRIX_PREFIX), F.lit("matrix"))
        .when(F.col("file").startswith(VECTOR_PREFIX), F.lit("vector"))
    )
    f0, f1, f2 = F.get(fields, 0), F.get(fields, 1), F.get(fields, 2)
    expected = F.when(F.col("kind") == "matrix", F.lit(3)).otherwise(F.lit(2))
    a = _integer(f0)
    b = F.when(F.col("kind") == "matrix", _integer(f1))
    c = F.when(F.col("kind") == "matrix", _decimal(f2)).otherwise(_decimal(f1))
    numbers_ok = a.isNotNull() & c.isNotNull() & ((F.col("kind") == "vector") | b.isNotNull())
    reason = (
        F.when(F.size(fields) != expected, F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    header = (F.col("kind") == "matrix") & (F.trim(F.col("line")) == MATRIX_HEADER)
    staged = (
        lines.filter(~is_blank(F.col("line")))
        .withColumn("kind", kind)
        .filter(F.col("kind").isNotNull() & ~header)
    )
    return staged.select(
        "file", "line_no", "line", "kind", reason.alias("reason"),
        a.alias("a"), b.alias("b"), c.alias("c"),
    )


def read_matrix_lines(lines: DataFrame) -> DataFrame:
    """Valid matrix cells (i, j, x) from `matrix/` lines."""
    parsed = parse_tsv(lines)
    return parsed.filter((F.col("kind") == "matrix") & F.col("reason").isNull()).select(
        F.col("a").alias("i"), F.col("b").alias("j"), F.col("c").alias("x")
    )


def read_vector_lines(lines: DataFrame) -> DataFrame:
    """Valid vector rows (id, value) from `vector/` lines."""
    parsed = parse_tsv(lines)
    return parsed.filter((F.col("kind") == "vector") & F.col("reason").isNull()).select(
        F.col("a").alias("id"), F.col("c").alias("value")
    )


def quarantine_tsv(lines: DataFrame) -> DataFrame:
    """Invalid matrix and vector lines: file, line_no, line, reason."""
    return parse_tsv(lines).filter(F.col("reason").isNotNull()).select(
        "file", "line_no", "line", "reason"
    )


def write_vector_tsv(vector: DataFrame, path: str, id_col: str = "id", value_col: str = "value") -> None:
    """Write a vector as headerless `id<TAB>value` part files into a new folder.

    The write fails if the folder exists. Doubles are written in Spark's
    shortest round-trip form, so reading them back is exact.
    """
    vector.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(value_col).cast("double").alias("value")
    ).write.mode("errorifexists").option("sep", "\t").option("header", "false").csv(path)


def read_vector_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of headerless `id<TAB>value` files; a malformed line fails the job."""
    return (
        spark.read.schema(VECTOR_SCHEMA)
        .option("sep", "\t")
        .option("header", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_matrix_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of headerless `i<TAB>j<TAB>x` files; a malformed line fails the job."""
    return (
        spark.read.schema(MATRIX_SCHEMA)
        .option("sep", "\t")
        .option("header", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
