"""Matrix products, updates and the momentum table step on a small matrix."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparselane.operators import linalg


@pytest.fixture(scope="module")
def small(spark):
    cells = spark.createDataFrame(
        [(0, 0, 1.0), (0, 2, 2.0), (1, 1, 3.0), (1, 1, 1.0), (2, 5, 7.0), (3, 0, 4.0), (3, 2, -1.0)],
        "i bigint, j bigint, x double",
    )
    weights = spark.createDataFrame([(0, 0.5), (1, -1.0), (2, 2.0), (9, 8.0)], "id bigint, value double")
    deltas = spark.createDataFrame([(0, 1.0), (1, 0.5), (2, -2.0)], "id bigint, value double")
    return cells, weights, deltas


def _pairs(df):
    return sorted((r[0], r[1]) for r in df.collect())


def test_matvec(small):
    cells, weights, _ = small
    assert _pairs(linalg.matvec(cells, weights)) == [(0, 4.5), (1, -4.0), (3, 0.0)]


def test_transpose_matvec(small):
    cells, _, deltas = small
    assert _pairs(linalg.transpose_matvec(cells, deltas)) == [(0, 1.0), (1, 2.0), (2, 2.0), (5, -14.0)]


def test_apply_updates(small):
    cells, weights, deltas = small
    out = linalg.apply_updates(weights, linalg.transpose_matvec(cells, deltas))
    assert _pairs(out) == [(0, -0.5), (1, -3.0), (2, 0.0), (9, 8.0)]


def test_shuffle_joins_give_the_same_products(small):
    cells, weights, deltas = small
    assert _pairs(linalg.matvec(cells, weights, broadcast_limit=0)) == [(0, 4.5), (1, -4.0), (3, 0.0)]
    assert _pairs(linalg.transpose_matvec(cells, deltas, broadcast_limit=0)) == [
        (0, 1.0), (1, 2.0), (2, 2.0), (5, -14.0),
    ]


def test_merge_repeated_cells(spark, small):
    cells, weights, _ = small
    merged = linalg.merge_repeated_cells(cells)
    assert merged.count() == 6
    assert _pairs(linalg.matvec(merged, weights)) == _pairs(linalg.matvec(cells, weights))


def test_momentum_update(spark):
    state = spark.createDataFrame([(0, 1.0, 0.5), (1, -2.0, 0.0)], "j bigint, weight double, velocity double")
    grad = spark.createDataFrame([(0, 0.2), (7, 9.0)], "j bigint, g double")
    out = {r["j"]: (r["weight"], r["velocity"]) for r in linalg.momentum_update(state, grad, 0.5, 0.9, 0.1, 4).collect()}
    v0 = 0.9 * 0.5 + 0.2 + 0.1 * 1.0 / 4
    v1 = 0.1 * -2.0 / 4
    assert out[0] == pytest.approx((1.0 - 0.5 * v0, v0))
    assert out[1] == pytest.approx((-2.0 - 0.5 * v1, v1))
    assert sorted(out) == [0, 1]


cell = st.tuples(st.integers(0, 5), st.integers(0, 5), st.floats(-10, 10, allow_nan=False))


@settings(max_examples=10, deadline=None)
@given(st.lists(cell, min_size=1, max_size=20), st.lists(st.floats(-5, 5, allow_nan=False), min_size=6, max_size=6),
       st.lists(st.floats(-5, 5, allow_nan=False), min_size=6, max_size=6))
def test_adjoint_law(spark, cells, w, d):
    m = spark.createDataFrame(cells, "i bigint, j bigint, x double")
    wv = spark.createDataFrame(list(enumerate(w)), "id bigint, value double")
    dv = spark.createDataFrame(list(enumerate(d)), "id bigint, value double")
    xw = dict(_pairs(linalg.matvec(m, wv)))
    xtd = dict(_pairs(linalg.transpose_matvec(m, dv)))
    left = sum(v * d[i] for i, v in xw.items())
    right = sum(v * w[j] for j, v in xtd.items())
    assert left == pytest.approx(right, rel=1e-9, abs=1e-9)


def test_wide_vectors_with_a_frequent_id(spark):
    """With a vector beyond the broadcast limit, one id that half of all cells share changes nothing."""
    cells = spark.range(4000).selectExpr("id % 1500 AS i", "if(id % 2 = 0, 7, id) AS j", "cast(id % 9 AS double) AS x")
    vector = spark.range(3000).selectExpr("id", "id / 10.0D AS value").union(spark.sql("SELECT 7L, 1.5D"))
    assert linalg.frequent_ids(cells, "j", share=0.1) == [7]
    for product in (linalg.matvec, linalg.transpose_matvec):
        plain = dict(_pairs(product(cells, vector)))
        assert dict(_pairs(product(cells, vector, broadcast_limit=10))) == pytest.approx(plain)
