"""Storage, row identity and text buffers shared by the corpus operations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparselane.session import new_folder

ROW = "__row"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared folder and read it back.

    Later steps then start from files that every executor can read, so the
    work above is neither repeated nor lost with an executor.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row(documents: DataFrame) -> DataFrame:
    """Add `__row`, which names each physical row even where ids repeat or are null.

    Rows read from Parquet are named by their file and position, which costs
    nothing. Any other table is stored first and numbered as it is written.
    """
    if "_metadata" not in documents.columns:
        try:
            return documents.withColumn(ROW, F.struct("_metadata.file_path", "_metadata.row_index"))
        except AnalysisException:
            pass
    numbered = F.struct(F.lit("").alias("file_path"), F.monotonically_increasing_id().alias("row_index"))
    return stored(documents.withColumn(ROW, numbered), "documents")


def nulls_last(column: str) -> Column:
    """A struct that sorts by `column` with nulls after every value."""
    return F.struct(F.col(column).isNull().alias("missing"), F.col(column).alias("value"))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all `texts` in a row, and where each text starts, with the end of the last."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds.astype(np.int64) - bounds[0]
