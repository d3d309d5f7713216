"""How sure a difference of ROC areas is, and ROC areas over days from small stored summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparselane.operators.metrics import cumulative_counts, scoring_day
from sparselane.session import cut_lineage


def _placements(rows: DataFrame, side: str) -> DataFrame:
    """`rows` with `v_{side}`: the share of the other class that the example is on the right side of, ties one half."""
    key = F.struct("model_a", "model_b", F.lit(side).alias("side")).alias("model")
    repeated = rows.select(key, F.col(f"p_{side}").alias("p"), "y", "examples")
    counts = repeated.groupBy("model", "p").agg(
        F.sum(F.when(F.col("y") == 1.0, F.col("examples")).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("y") == 0.0, F.col("examples")).otherwise(0)).alias("neg"),
    )
    cum = cumulative_counts(counts)
    lower = F.try_divide(F.col("n_neg") - F.col("fp") + F.col("neg") / 2, F.col("n_neg"))
    higher = F.try_divide(F.col("tp") - F.col("pos") / 2, F.col("n_pos"))
    placed = cum.select(
        F.col("model.model_a"), F.col("model.model_b"), F.col("p").alias(f"p_{side}"),
        lower.alias(f"_lower_{side}"), higher.alias(f"_higher_{side}"),
    )
    v = F.when(F.col("y") == 1.0, F.col(f"_lower_{side}")).otherwise(F.col(f"_higher_{side}"))
    joined = rows.join(placed, ["model_a", "model_b", f"p_{side}"])
    return joined.withColumn(f"v_{side}", v).drop(f"_lower_{side}", f"_higher_{side}")


def compare_areas(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """ROC areas of every two models on the examples that both have scored, and the error of their difference.

    `scores` has one row for each (row_id, model). Only scores from 0 to 1 and
    outcomes of exactly 0 or 1 count. The standard error is that of DeLong et al.
    (1988): an example's share of the other class that it is ranked right against
    is compared between the models, which takes account of the examples they share.
    Examples with the same two scores are counted before they are ranked.
    """
    known = outcomes.where(F.col("y").isin(0.0, 1.0)).select("row_id", "y")
    scored = scores.where(F.col("p").between(0.0, 1.0)).select("row_id", "model", "p").join(known, "row_id")
    a = scored.select("row_id", "y", F.col("model").alias("model_a"), F.col("p").alias("p_a"))
    b = scored.select("row_id", F.col("model").alias("model_b"), F.col("p").alias("p_b"))
    both = a.join(b, "row_id").where("model_a < model_b").groupBy("model_a", "model_b", "p_a", "p_b", "y")
    rows = cut_lineage(both.agg(F.count(F.lit(1)).alias("examples")))
    placed = _placements(_placements(rows, "a"), "b")

    def of_class(label: float, value: Column) -> Column:
        return F.sum(F.when(F.col("y") == label, F.col("examples") * value).otherwise(0))

    u = F.col("v_a") - F.col("v_b")
    sums = {"positives": (1.0, F.lit(1)), "negatives": (0.0, F.lit(1)), "_a": (1.0, F.col("v_a")), "_b": (1.0, F.col("v_b"))}
    sums |= {"_u": (1.0, u), "_uu": (1.0, u * u), "_v": (0.0, u), "_vv": (0.0, u * u)}
    totals = placed.groupBy("model_a", "model_b").agg(*[of_class(*args).alias(name) for name, args in sums.items()])

    def squared_error(total: str, squares: str, count: str) -> Column:
        n = F.col(count)
        spread = F.greatest(F.col(squares) - F.col(total) * F.col(total) / n, F.lit(0.0))
        return F.when(n > 1, spread / (n - 1) / n)

    both_classes = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return totals.select(
        "model_a", "model_b", "positives", "negatives",
        F.when(both_classes, F.col("_a") / F.col("positives")).alias("roc_auc_a"),
        F.when(both_classes, F.col("_b") / F.col("positives")).alias("roc_auc_b"),
        F.when(both_classes, (F.col("_a") - F.col("_b")) / F.col("positives")).alias("difference"),
        F.sqrt(squared_error("_u", "_uu", "positives") + squared_error("_v", "_vv", "negatives")).alias("standard_error"),
    )


def daily_summaries(predictions: DataFrame, outcomes: DataFrame, quantiles: int = 1200) -> DataFrame:
    """(model, day, y, pairs, points): number and score quantiles of a day's pairs, for each model and outcome.

    Summaries of any days add up to one of all their pairs. Days are those of
    `scored_at` in UTC.
    """
    middles = [(k + 0.5) / quantiles for k in range(quantiles)]
    dated = predictions.where(F.col("p").between(0.0, 1.0)).select("row_id", "model", "p", scoring_day(F.col("scored_at")).alias("day"))
    known = outcomes.where(F.col("y").isin(0.0, 1.0)).select("row_id", "y")
    return dated.join(known, "row_id").groupBy("model", "day", "y").agg(
        F.count(F.lit(1)).alias("pairs"), F.percentile_approx("p", middles, 20 * quantiles).alias("points")
    )


def rolling_areas(summaries: DataFrame, days: int = 7) -> DataFrame:
    """(model, day, pairs, roc_auc) over each day with pairs and the `days` - 1 calendar days before it.

    Works on the quantiles alone: an area is off by about one part in their number.
    """
    ends = summaries.select("model", F.col("day").alias("end")).distinct()
    reach = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("after")
    spread = summaries.select("*", reach).withColumn("end", F.date_add("day", F.col("after"))).join(ends, ["model", "end"])
    count = spread.groupBy("model", "end").agg(F.sum("pairs").alias("pairs"))
    share = F.col("pairs") / F.size("points")
    points = spread.select("model", "end", "y", share.alias("share"), F.explode("points").alias("p"))
    by_score = points.groupBy("model", "end", "p").agg(
        F.sum(F.when(F.col("y") == 1.0, F.col("share")).otherwise(0.0)).alias("pos"),
        F.sum(F.when(F.col("y") == 0.0, F.col("share")).otherwise(0.0)).alias("neg"),
    )
    below = Window.partitionBy("model", "end").orderBy("p").rowsBetween(Window.unboundedPreceding, 0)
    won = F.col("pos") * (F.sum("neg").over(below) - F.col("neg") / 2)
    ranked = by_score.withColumn("won", won).groupBy("model", "end")
    areas = ranked.agg(F.try_divide(F.sum("won"), F.sum("pos") * F.sum("neg")).alias("roc_auc"))
    return areas.join(count, ["model", "end"]).select("model", F.col("end").alias("day"), "pairs", "roc_auc")
