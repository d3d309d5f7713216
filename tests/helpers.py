"""Builders for small inputs shared by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TINY = [
    "1 1:1.0 3:2.0",
    "0 2:1.0 3:-1.0",
    "1 1:0.5 2:0.5 4:1.0",
    "0 2:2.0 4:-1.0",
    "1 3:1.0 4:0.5",
]


def lines_frame(spark: SparkSession, lines: list[str], file: str = "part-0.svm") -> DataFrame:
    rows = [(file, k + 1, line) for k, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")
