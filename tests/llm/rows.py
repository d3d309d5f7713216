"""Small document tables for the tests, odd rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, digest string, shard int, spans string, kept boolean"
PROSE = "the quick brown fox jumps over the lazy dog while seven wizards pack their boxes with liquor jugs"

ODD_TEXTS = [
    (1, PROSE),
    (2, PROSE.replace(" ", "  ").upper()),
    (3, PROSE.replace(" ", "\n")),
    (3, PROSE.replace(" ", "\n")),
    (4, None),
    (5, ""),
    (6, " \t\n"),
    (None, PROSE),
    (None, None),
    (7, "1234 !!! \U0001f600 é ß"),
    (8, (PROSE + " ") * 2000),
    (9, "x" * 50_000),
    (10, "É́ naïve İstanbul K"),
]


def documents(spark: SparkSession, texts: list[tuple]) -> DataFrame:
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "x", 1, "y", True) for i, text in texts], SCHEMA)
