"""Streams that run over several arrivals."""

from __future__ import annotations

import pytest

from sparselane.streaming import jobs

from .helpers import lines_frame


def test_online_weights_learn_ids_that_arrive_later(spark, tmp_path):
    for number, lines in enumerate((["1 1:1", "0 2:1"], ["1 1:1 9000000000:2"])):
        lines_frame(spark, lines, f"{number}.svm").coalesce(1).write.mode("append").parquet(f"{tmp_path}/lines")
        stream = spark.readStream.schema("file string, line_no bigint, line string").parquet(f"{tmp_path}/lines")
        jobs.online_sgd_stream(stream, f"{tmp_path}/weights", f"{tmp_path}/checkpoint", rate=1.0)
    weights = {r["j"]: r["weight"] for r in jobs.read_online_weights(spark, f"{tmp_path}/weights").collect()}
    # first step: residuals -1/2 and 1/2 over two rows; second step at margin 1/4
    left = 1 - 1 / (1 + 2.718281828459045**-0.25)
    assert weights == pytest.approx({1: 0.25 + left, 2: -0.25, 9_000_000_000: 2 * left})


def test_ingest_without_end_starts_both_queries(spark, tmp_path):
    lines_frame(spark, ["1 1:1", "bad"]).write.parquet(f"{tmp_path}/lines")
    stream = spark.readStream.schema("file string, line_no bigint, line string").parquet(f"{tmp_path}/lines")
    queries = jobs.ingest_libsvm_stream(
        stream, f"{tmp_path}/examples", f"{tmp_path}/bad", f"{tmp_path}/checkpoint", available_now=False
    )
    for query in queries:
        query.processAllAvailable()
        query.stop()
    assert spark.read.parquet(f"{tmp_path}/examples").count() == 1
    assert spark.read.parquet(f"{tmp_path}/bad").count() == 1
