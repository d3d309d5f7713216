"""Trainers on a five-row example whose expected weights were worked out by hand in NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparselane.operators import train
from sparselane.operators.linalg import zero_weights
from sparselane.plans import training
from sparselane.sources import libsvm
from tests.helpers import TINY, lines_frame


@pytest.fixture(scope="module")
def tiny(spark):
    return libsvm.examples_unnumbered(lines_frame(spark, TINY))


def dense(weights):
    """The weights by id, as an array; every id from the first on must be there once."""
    rows = weights.orderBy("j").collect()
    assert [r["j"] for r in rows] == list(range(rows[0]["j"], rows[0]["j"] + len(rows)))
    return np.array([r["weight"] for r in rows])


@pytest.mark.parametrize(
    "steps, expected, last_loss_bits",
    [
        (1, [0.15, -0.25, 0.4, 0.25], 1.0),
        (2, [0.314609908, -0.512979961, 0.828852201, 0.540879576], 0.633843269),
        (10, [1.103183104, -1.372801832, 2.539550549, 2.125315199], 0.059994231),
    ],
)
def test_decay_trainer(tiny, steps, expected, last_loss_bits):
    model = train.fit_decay(tiny, iterations=steps)
    np.testing.assert_allclose(dense(model.weights), [0.0, *expected], atol=1e-8)
    assert model.losses[-1][1] / math.log(2) == pytest.approx(last_loss_bits, abs=1e-8)
    assert model.losses[0][1] / math.log(2) == pytest.approx(1.0, abs=1e-12)


@pytest.mark.parametrize(
    "steps, intercept, expected, last_loss",
    [
        (1, 0.405465108, [0.12, -0.32, 0.36, 0.24], 0.673011667),
        (2, 0.418887565, [0.297388945, -0.779084491, 0.882162591, 0.611296783], 0.420902135),
        (100, 1.689603787, [2.003522583, -3.033562147, 4.381495582, 4.310940974], 0.001575006),
    ],
)
def test_bias_trainer(tiny, steps, intercept, expected, last_loss):
    model = train.fit_bias(tiny, iterations=steps)
    # after one step the intercept is still the prior log-odds, ln 1.5
    np.testing.assert_allclose(dense(model.weights), [intercept, *expected], atol=1e-8)
    assert model.losses[-1][1] == pytest.approx(last_loss, abs=1e-8)


def _distributed(spark, tiny_lines, steps, original=False):
    rows = libsvm.examples_unnumbered(tiny_lines)
    n = rows.count()
    m = rows.agg(F.max(F.array_max("features.j"))).first()[0]
    divisor = n - 1 if original else n
    width = m if original else m + 1
    out = train.fit_momentum_table(
        rows, zero_weights(spark, width), steps, train.constant_rate(0.1), divisor=divisor
    )
    return {r["j"]: r["weight"] for r in out.collect()}


@pytest.mark.parametrize(
    "steps, original, expected",
    [
        (1, False, [0.015, -0.025, 0.04, 0.025]),
        (2, False, [0.029475359, -0.048975464, 0.078463388, 0.049393959]),
        (1, True, [0.01875, -0.03125, 0.05]),
        (2, True, [0.036778215, -0.06119194, 0.097697399]),
    ],
)
def test_distributed_trainer(spark, steps, original, expected):
    got = _distributed(spark, lines_frame(spark, TINY), steps, original)
    assert sorted(got) == list(range(len(expected) + 1))
    assert got[0] == 0.0
    np.testing.assert_allclose([got[j] for j in range(1, len(expected) + 1)], expected, atol=1e-8)


@pytest.mark.parametrize(
    "limit, ran, intercept, expected",
    [
        (10, 10, 0.520198387, [0.244312141, -0.759921036, 0.754969262, 0.5974787]),
        (200, 79, 0.359739644, [0.362655659, -0.723866923, 0.951826589, 0.849084916]),
    ],
)
def test_sgd_trainer(tiny, limit, ran, intercept, expected):
    model = train.fit_sgd(tiny, width=4, iterations=limit)
    assert model.iterations_run == ran
    assert model.intercept == pytest.approx(intercept, abs=1e-8)
    np.testing.assert_allclose(dense(model.weights), expected, atol=1e-8)


def test_decay_resume_matches_unbroken_run(spark, tiny, tmp_path):
    state = str(tmp_path / "decay-state")
    full = train.fit_decay(tiny)
    first = train.fit_decay(tiny, state_dir=state, stop_after=4)
    assert first.iterations_run == 4
    resumed = train.fit_decay(tiny, state_dir=state)
    np.testing.assert_allclose(dense(resumed.weights), dense(full.weights), atol=1e-12)
    assert [t for t, _ in resumed.losses] == list(range(1, 11))
    np.testing.assert_allclose([v for _, v in resumed.losses], [v for _, v in full.losses], atol=1e-12)


def test_bias_resume_matches_unbroken_run(spark, tiny, tmp_path):
    state = str(tmp_path / "bias-state")
    full = train.fit_bias(tiny, iterations=12)
    train.fit_bias(tiny, iterations=12, state_dir=state, stop_after=5)
    resumed = train.fit_bias(tiny, iterations=12, state_dir=state)
    np.testing.assert_allclose(dense(resumed.weights), dense(full.weights), atol=1e-12)
    assert train.last_save(spark, state, 5)[0] == 12


def test_distributed_resume_matches_unbroken_run(spark, tmp_path):
    lines = lines_frame(spark, TINY)
    rows = libsvm.examples_unnumbered(lines)
    state = str(tmp_path / "table-state")
    start = zero_weights(spark, 5)

    def run(**kw):
        out = train.fit_momentum_table(rows, start, 3, train.constant_rate(0.1), divisor=5, **kw)
        return {r["j"]: r["weight"] for r in out.collect()}

    full = run()
    run(state_dir=state, stop_after=1)
    resumed = run(state_dir=state)
    assert resumed == pytest.approx(full)


def test_bias_rejects_feature_zero(spark):
    ex = libsvm.examples_unnumbered(lines_frame(spark, ["1 0:1 2:1", "0 2:1"]))
    with pytest.raises(Exception):
        train.fit_bias(ex, iterations=1)


def test_extreme_margins_stay_finite(spark):
    # made-up rows whose margins reach ±800 after one large step
    ex = libsvm.examples_unnumbered(lines_frame(spark, ["1 1:800", "0 2:800", "1"]))
    w = np.array([0.0, 1.0, 1.0])
    result = train.gradient_pass(ex.select("label", "features"), w)
    assert math.isfinite(result.loss)
    assert result.loss == pytest.approx(800.0 + math.log(2.0), rel=1e-9)


def test_wide_model_gives_the_same_result(tiny, monkeypatch):
    narrow = train.fit_decay(tiny, iterations=3)
    monkeypatch.setattr(train, "DENSE_LIMIT", 2)
    wide = train.fit_decay(tiny, iterations=3)
    np.testing.assert_allclose(dense(wide.weights), dense(narrow.weights), atol=1e-12)
    np.testing.assert_allclose([v for _, v in wide.losses], [v for _, v in narrow.losses], atol=1e-12)


def test_wide_bias_model_matches(tiny, monkeypatch):
    narrow = train.fit_bias(tiny, iterations=3)
    monkeypatch.setattr(train, "DENSE_LIMIT", 2)
    wide = train.fit_bias(tiny, iterations=3)
    np.testing.assert_allclose(dense(wide.weights), dense(narrow.weights), atol=1e-12)


def test_wide_model_needs_no_file_names(tiny, monkeypatch):
    narrow = train.fit_decay(tiny.select("label", "features"), iterations=2)
    monkeypatch.setattr(train, "DENSE_LIMIT", 2)
    wide = train.fit_decay(tiny.select("label", "features"), iterations=2)
    np.testing.assert_allclose(dense(wide.weights), dense(narrow.weights), atol=1e-12)


def test_resume_passes_over_a_save_that_was_cut_off(spark, tiny, tmp_path):
    state = str(tmp_path / "cut")
    full = train.fit_decay(tiny, iterations=4)
    train.fit_decay(tiny, iterations=4, state_dir=state, stop_after=2)
    partial = [(1, 99.0, 99.0, None, "cut"), (2, 99.0, 99.0, None, "cut")]
    rows = spark.createDataFrame(partial, "j bigint, weight double, velocity double, loss double, save string")
    rows.write.parquet(f"{state}/iteration=3")
    resumed = train.fit_decay(tiny, iterations=4, state_dir=state)
    np.testing.assert_allclose(dense(resumed.weights), dense(full.weights), atol=1e-12)
    assert [t for t, _ in resumed.losses] == [1, 2, 3, 4]


def test_wide_gradient_descent_gives_the_same_result(tiny, monkeypatch):
    narrow = train.fit_sgd(tiny, width=4, iterations=5, tolerance=0.3)
    monkeypatch.setattr(train, "DENSE_LIMIT", 2)
    wide = train.fit_sgd(tiny, width=4, iterations=5, tolerance=0.3)
    assert 1 < wide.iterations_run == narrow.iterations_run < 5
    assert wide.intercept == pytest.approx(narrow.intercept)
    np.testing.assert_allclose(dense(wide.weights), dense(narrow.weights), atol=1e-12)


def test_gradient_descent_with_a_very_large_id(spark):
    rows = libsvm.examples_unnumbered(lines_frame(spark, ["1 2147483000:1", "0 1:1"]))
    model = train.fit_sgd_examples(rows, iterations=1)
    got = {r["j"]: r["weight"] for r in model.weights.where(F.col("j").isin(1, 2, 2147483000)).collect()}
    p = 1 / (1 + math.exp(-1))
    assert got == pytest.approx({1: -p / 2, 2: 0.0, 2147483000: (1 - p) / 2})


def test_training_on_files_reports_both_losses(spark, tmp_path):
    spark.createDataFrame([(line,) for line in [*TINY, "x"]], "line string").write.text(str(tmp_path / "training"))
    held = spark.createDataFrame([("1 3:1 99:5",), ("",), ("0 1:x",), ("0",)], "line string")
    held.write.option("compression", "gzip").text(str(tmp_path / "validation"))
    out = str(tmp_path / "out")
    rows = training.train_and_validate(spark, str(tmp_path / "training"), str(tmp_path / "validation"), folder=out)
    rows = rows.orderBy("iteration").collect()
    assert [r["iteration"] for r in rows] == list(range(1, 12))
    assert rows[0][1:] == pytest.approx((1.0, 1.0))
    assert rows[9]["training_loss_bits"] == pytest.approx(0.059994231, abs=1e-8)
    assert rows[10]["validation_loss_bits"] == pytest.approx((math.log2(1 + math.exp(-2.539550549)) + 1) / 2, abs=1e-8)
    bad = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted((r["part"], r["line"]) for r in bad) == [("training", "x"), ("validation", "0 1:x")]


def test_training_keeps_the_splits_of_its_input(spark, tiny):
    with train.training_frame(tiny.repartition(70)) as data:
        assert data.rdd.getNumPartitions() == 70


def test_a_pass_brings_the_driver_eight_bytes_for_each_weight(spark, tiny, monkeypatch):
    width, received = 3 * train.CHUNK + 5, []
    fetch = type(tiny).toArrow
    monkeypatch.setattr(type(tiny), "toArrow", lambda self: received.append(fetch(self)) or received[-1])
    every_id = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda j: F.struct(j.cast("bigint").alias("j"), F.lit(1.0).alias("x")))
    result = train.gradient_pass(tiny.select("label", every_id.alias("features")), np.zeros(width))
    assert result.gradient.tolist() == [result.residual] * width
    assert sum(table.nbytes for table in received) < 8 * (width + train.CHUNK) + 1000


def test_cached_examples_hold_plain_arrays(tiny):
    with train.training_frame(tiny) as data:
        assert dict(data.dtypes) == {"label": "double", "ids": "array<bigint>", "xs": "array<double>"}
