"""Calibration of scores: the non-decreasing function of a score that fits the outcomes best.

The least-squares fit pools neighbouring scores whose mean outcomes fall as
the score rises. Pooling inside ranges of scores first, and then among the
pools that are left, gives the same fit as pooling all scores at once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparselane.numbering import with_range
from sparselane.session import new_folder


def pools(weights: list[float], sums: list[float]) -> tuple[list[int], list[float | None]]:
    """The pool of each point, and the mean of each pool; points come in the order of their scores.

    Points without weight join a neighbour. The mean is None if no point has any.
    """
    stack: list[list[float]] = []  # weight, sum and number of points of each pool
    for weight, total in zip(weights, sums):
        stack.append([weight, total, 1])
        while len(stack) > 1:
            (low, low_sum, _), (high, high_sum, _) = stack[-2:]
            if low and high and low_sum * high < high_sum * low:
                break
            for at, value in enumerate(stack.pop()):
                stack[-1][at] += value
    owners = [pool for pool, (_, _, points) in enumerate(stack) for _ in range(int(points))]
    return owners, [total / weight if weight else None for weight, total, _ in stack]


def _pool_range(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("p")
    return rows.assign(_pool=pools(rows["pairs"].tolist(), rows["total"].tolist())[0])


def _pool_model(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["_range", "_pool"])
    owners, means = pools(rows["pairs"].tolist(), rows["total"].tolist())
    values = pd.Series([means[owner] for owner in owners], index=rows.index, dtype="float64")
    return rows[["model", "_range", "_pool"]].assign(calibrated=values)


def calibration_table(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(model, p, pairs, calibrated) for every distinct non-null score of each model.

    Only scores and outcomes from 0 to 1 make a pair; repeated predictions
    count each time. A score without pairs takes the value of a neighbour,
    and a model without pairs has nulls. NaN scores are left out. A task holds
    one range of a model's distinct scores, or the pools left of one model: with
    outcomes of 0 and 1 these have distinct fractions as means, so their number
    grows more slowly than that of the pairs.
    """
    known = outcomes.where(F.col("y").between(0.0, 1.0)).select("row_id", "y")
    scored = predictions.where(F.col("p").isNotNull() & ~F.isnan("p")).select("model", "row_id", "p")
    y = F.when(F.col("p").between(0.0, 1.0), F.col("y"))
    counts = (
        scored.join(known, "row_id", "left")
        .groupBy("model", "p")
        .agg(F.count(y).alias("pairs"), F.coalesce(F.sum(y), F.lit(0.0)).alias("total"))
    )
    ranged = with_range(counts, "model", "p")
    schema = "model string, p double, pairs bigint, total double, _range int, _pool int"
    folder = new_folder(predictions.sparkSession, "score-pools")
    ranged.groupBy("model", "_range").applyInPandas(_pool_range, schema).write.parquet(folder)
    points = predictions.sparkSession.read.schema(schema).parquet(folder)
    left = points.groupBy("model", "_range", "_pool").agg(F.sum("pairs").alias("pairs"), F.sum("total").alias("total"))
    fitted = left.groupBy("model").applyInPandas(_pool_model, "model string, _range int, _pool int, calibrated double")
    return points.join(fitted, ["model", "_range", "_pool"]).select("model", "p", "pairs", "calibrated")
