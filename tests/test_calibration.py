"""Calibrated scores, model comparison and compact feature ids on small tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sparselane.operators import features
from sparselane.operators.calibrate import calibration_table, pools
from sparselane.sources import libsvm
from tests.helpers import lines_frame


def _least_squares(points):
    """The fit by its minimum-of-maximum formula; points are (pairs, total)."""
    mean = lambda a, b: sum(t for _, t in points[a : b + 1]) / sum(n for n, _ in points[a : b + 1])
    last = len(points)
    return [min(max(mean(a, b) for a in range(k + 1)) for b in range(k, last)) for k in range(last)]


def test_calibration_matches_the_closed_formula(spark):
    rows = [(k, "m", (k * 37 % 50) / 100, float(k * k % 7 < (k * 37 % 50) / 8)) for k in range(400)]
    preds = spark.createDataFrame([r[:3] for r in rows], "row_id bigint, model string, p double")
    outs = spark.createDataFrame([(r[0], r[3]) for r in rows], "row_id bigint, y double")
    got = calibration_table(preds, outs).orderBy("p").collect()
    points = [(sum(r[2] == p for r in rows), sum(r[3] for r in rows if r[2] == p)) for p in sorted({r[2] for r in rows})]
    assert [r["pairs"] for r in got] == [n for n, _ in points]
    assert [r["calibrated"] for r in got] == pytest.approx(_least_squares(points))
    assert len({r["calibrated"] for r in got}) > 3


def test_scores_without_outcomes_take_a_neighbours_value(spark):
    preds = [(1, "m", 0.1), (2, "m", 0.2), (3, "m", 0.3), (4, "m", math.nan), (5, "m", None), (6, "n", 0.5), (1, "m", -0.0), (2, "m", 0.0)]
    preds = spark.createDataFrame(preds, "row_id bigint, model string, p double")
    outs = spark.createDataFrame([(1, 0.0), (3, 1.0), (4, 1.0), (6, None)], "row_id bigint, y double")
    got = {(r["model"], r["p"]): (r["pairs"], r["calibrated"]) for r in calibration_table(preds, outs).collect()}
    assert got.pop(("m", 0.2))[1] in (0.0, 1.0)
    assert got == {("m", 0.0): (1, 0.0), ("m", 0.1): (1, 0.0), ("m", 0.3): (1, 1.0), ("n", 0.5): (0, None)}


def test_pools_merge_falling_means():
    owners, means = pools([0, 1, 1, 2, 1], [0.0, 1.0, 0.0, 1.0, 1.0])
    assert owners == [0, 0, 0, 0, 1] and means == [0.5, 1.0]


def test_compact_ids_by_number_of_examples(spark, tmp_path):
    rows = libsvm.read_libsvm_rows(lines_frame(spark, ["1 9:1 9:2 4:1e-7", "0.25", "0 70:3 9:0.1", "1 70:5 5:0"]))
    dictionary = features.feature_dictionary(rows)
    assert {r["j"]: r["new_j"] for r in dictionary.collect()} == {9: 1, 70: 2, 4: 3, 5: 4}
    compact = features.with_new_ids(rows, dictionary)
    got = {r["i"]: (r["label"], [tuple(e) for e in r["features"]]) for r in compact.collect()}
    assert got == {0: (1.0, [(1, 3.0), (3, 1e-7)]), 1: (0.25, []), 2: (0.0, [(1, 0.1), (2, 3.0)]), 3: (1.0, [(2, 5.0), (4, 0.0)])}
    folder = str(tmp_path / "compact")
    libsvm.write_libsvm(compact, folder)
    back = libsvm.examples_unnumbered(libsvm.read_text_lines(spark, folder))
    plain = lambda df: sorted(map(str, df.select("label", F.col("features").cast(libsvm.FEATURE_TYPE)).collect()))
    assert plain(back) == plain(compact)
