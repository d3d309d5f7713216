"""Errors of ROC areas and areas over days against plain counting of pairs."""

from __future__ import annotations
from statistics import variance

import numpy as np
import pytest

from sparselane.operators.areas import compare_areas


def won(high, low):
    return [sum((h > x) + (h == x) / 2 for x in low) / len(low) for h in high]


def test_error_of_the_difference(spark):
    rng = np.random.default_rng(4)
    y = {n: float(n % 3 == 0) for n in range(60)}
    scores = {m: {n: round(float(rng.random() * 0.4 + 0.3 * y[n] * k), 1) for n in y if n % 7 != k} for k, m in enumerate("Bab")}
    rows = [(n, m, p) for m in scores for n, p in scores[m].items()] + [(1000, "a", 0.5), (1000, "b", 0.5)]
    outs = [*y.items(), (1000, 0.5)]  # neither 0 nor 1
    found = compare_areas(
        spark.createDataFrame(rows, "row_id bigint, model string, p double"), spark.createDataFrame(outs, "row_id bigint, y double")
    ).collect()
    assert sorted((r["model_a"], r["model_b"]) for r in found) == [("B", "a"), ("B", "b"), ("a", "b")]
    for r in found:
        a, b = scores[r["model_a"]], scores[r["model_b"]]
        pos, neg = ([n for n in a.keys() & b.keys() if y[n] == c] for c in (1.0, 0.0))
        u = [won([s[n] for n in pos], [s[n] for n in neg]) for s in (a, b)]
        v = [won([-s[n] for n in neg], [-s[n] for n in pos]) for s in (a, b)]
        assert (r["positives"], r["negatives"]) == (len(pos), len(neg))
        assert [r["roc_auc_a"], r["roc_auc_b"]] == pytest.approx([np.mean(x) for x in u])
        error = variance(np.subtract(*u)) / len(pos) + variance(np.subtract(*v)) / len(neg)
        assert r["standard_error"] == pytest.approx(error**0.5)


def test_few_examples_have_no_error(spark):
    rows = [(1, "a", 0.5), (1, "b", 0.5), (2, "a", 0.1), (2, "b", 0.9)]
    scores = spark.createDataFrame(rows, "row_id bigint, model string, p double")
    one = compare_areas(scores, spark.createDataFrame([(1, 1.0), (2, 0.0)], "row_id bigint, y double")).first()
    assert (one["difference"], one["standard_error"]) == (1.0, None)
    same = compare_areas(scores, spark.createDataFrame([(1, 1.0), (2, 1.0)], "row_id bigint, y double")).first()
    assert (same["positives"], same["roc_auc_a"], same["difference"]) == (2, None, None)
