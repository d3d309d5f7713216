"""Whole jobs leave their losses and the lines they could not use beside the result."""

from __future__ import annotations

import pytest

from sparselane.plans import ingest, scoring, training


def test_training_and_scoring_jobs(spark, small_dir, tmp_path):
    bad = ingest.libsvm_quarantine(spark, small_dir).count()
    assert bad > 0
    training.momentum_decay_job(spark, small_dir, f"{tmp_path}/decay")
    losses = spark.read.parquet(f"{tmp_path}/decay/losses").orderBy("iteration").collect()
    assert [r["iteration"] for r in losses] == list(range(1, 11))
    assert losses[0]["loss_bits"] == pytest.approx(1.0)
    training.sgd_job(spark, small_dir, f"{tmp_path}/sgd")
    scoring.score_lines_to(spark, small_dir, f"{tmp_path}/scores")
    for job in ("decay", "sgd", "scores"):
        assert spark.read.parquet(f"{tmp_path}/{job}/quarantine").count() == bad


def test_loss_and_gradient_scans_the_lines_once(spark, small_dir):
    plan = scoring.example_loss_and_gradient(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [file") == 1
