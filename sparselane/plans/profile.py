"""Profiles of the examples parsed from `svm_lines`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparselane.operators import linalg, stats
from sparselane.operators.train import profile
from sparselane.plans.ingest import LIBSVM_ROWS_SQL, examples


def example_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.row_count(examples(spark, tables_dir))


def feature_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.feature_dim(examples(spark, tables_dir))


def base_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.label_mean(examples(spark, tables_dir))


def starting_intercept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.prior_log_odds(examples(spark, tables_dir))


def base_rate_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.label_entropy(examples(spark, tables_dir))


def per_feature_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.feature_moments(examples(spark, tables_dir))


def per_day_feature_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.feature_moments_by_day(examples(spark, tables_dir))


def distinct_feature_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_distinct_features(examples(spark, tables_dir))


def start_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero weight and velocity for ids 0..d-1, d the width as written."""
    prof = profile(examples(spark, tables_dir))
    width = 1 if prof.max_id is None else prof.max_id + 1
    return linalg.zero_weights(spark, width)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ROWS = LIBSVM_ROWS_SQL

EXAMPLE_COUNT_SQL = f"SELECT count(*)::BIGINT AS n FROM ({_ROWS})"

FEATURE_WIDTH_SQL = f"""
SELECT coalesce(max(m) + 1, 1)::BIGINT AS width_as_written, coalesce(max(m), 1)::BIGINT AS width_zero_based
FROM (SELECT list_max(list_transform(features, lambda e: e.j)) AS m FROM ({_ROWS}))
"""

BASE_RATE_SQL = f"SELECT avg(label) AS label_mean FROM ({_ROWS})"

BASE_RATE_ENTROPY_SQL = f"""
SELECT CASE WHEN y <= 0 OR y >= 1 THEN 0.0 ELSE -(y * log2(y) + (1 - y) * log2(1 - y)) END
  AS label_entropy_bits
FROM (SELECT avg(label) AS y FROM ({_ROWS}))
"""

PRIOR_LOG_ODDS_SQL = f"SELECT ln(y) - ln(1 - y) AS prior_log_odds FROM (SELECT avg(label) AS y FROM ({_ROWS}))"

START_STATE_SQL = f"""
SELECT range::BIGINT AS j, 0.0::DOUBLE AS weight, 0.0::DOUBLE AS velocity
FROM range((SELECT coalesce(max(list_max(list_transform(features, lambda e: e.j))) + 1, 1) FROM ({_ROWS})))
"""

FEATURE_MOMENTS_SQL = f"""
WITH per AS (
  SELECT i, e.j AS j, sum(e.x) AS v FROM (SELECT i, unnest(features) AS e FROM ({_ROWS})) GROUP BY i, j
), n AS (SELECT count(*) AS n FROM ({_ROWS}))
SELECT j, count(*)::BIGINT AS count, sum(v) / n.n AS mean,
  CASE WHEN n.n <= 1 THEN 0.0
       ELSE sqrt(greatest((sum(v * v) - sum(v) * sum(v) / n.n) / (n.n - 1), 0)) END AS std
FROM per, n GROUP BY j, n.n
"""

FEATURE_MOMENTS_BY_DAY_SQL = f"""
WITH rows AS (
  SELECT i, regexp_extract(file, '(?:^|/)day=([^/]+)/', 1) AS day, features FROM ({_ROWS})
), per AS (
  SELECT day, i, e.j AS j, sum(e.x) AS v FROM (SELECT day, i, unnest(features) AS e FROM rows)
  GROUP BY day, i, j
), n AS (SELECT day, count(*) AS n FROM rows GROUP BY day)
SELECT per.day, j, count(*)::BIGINT AS count, sum(v) / n.n AS mean,
  CASE WHEN n.n <= 1 THEN 0.0
       ELSE sqrt(greatest((sum(v * v) - sum(v) * sum(v) / n.n) / (n.n - 1), 0)) END AS std
FROM per JOIN n ON per.day = n.day GROUP BY per.day, j, n.n
"""
