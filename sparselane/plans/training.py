"""Training jobs: LIBSVM lines to logistic models, their loss histories and scores.

Each job parses `svm_lines` once (invalid lines are left to the quarantine
and never trained on), trains, writes its model table to a new folder in
the shared checkpoint folder and returns the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselane.functions.numeric import LN2, log_loss_nats, sigmoid
from sparselane.operators import lbfgs, train
from sparselane.operators.linalg import bounded_broadcast, zero_weights
from sparselane.plans.ingest import examples, libsvm_rows, parsed_lines
from sparselane.session import new_folder
from sparselane.sources import libsvm


def _write_back(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    folder = new_folder(spark, name)
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def write_training(parsed: DataFrame, weights: DataFrame, losses: DataFrame | None, folder: str) -> DataFrame:
    """Write `weights`, `losses` (if any) and the `quarantine` of invalid lines below `folder`; returns the weights."""
    weights.write.parquet(f"{folder}/weights")
    if losses is not None:
        losses.write.parquet(f"{folder}/losses")
    libsvm.invalid_lines(parsed).write.parquet(f"{folder}/quarantine")
    return parsed.sparkSession.read.parquet(f"{folder}/weights")


# ---------------------------------------------------------------- 1/√t momentum, no intercept


def decay_model(spark: SparkSession, tables_dir: str, **options) -> train.MomentumModel:
    return train.fit_decay(examples(spark, tables_dir), **options)


def momentum_decay_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Ten momentum steps at rate 1/√t with L2 0.1; the weights table, with losses in bits beside it."""
    folder = folder or new_folder(spark, "decay")
    parsed = parsed_lines(spark, tables_dir, f"{folder}/parsed")
    model = train.fit_decay(libsvm.valid_examples(parsed))
    return write_training(parsed, model.weights, model.loss_frame(spark, bits=True), folder)


def momentum_decay_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss in bits at the start of each of the ten iterations."""
    return decay_model(spark, tables_dir).loss_frame(spark, bits=True)


def momentum_decay_constant_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decaying-rate job with a constant rate of 1."""
    model = decay_model(spark, tables_dir, schedule=train.constant_rate(1.0))
    return model.weights


def momentum_decay_resumed(spark: SparkSession, tables_dir: str, stop_after: int = 4) -> DataFrame:
    """Stop the decaying-rate job after `stop_after` iterations, then resume it."""
    state = new_folder(spark, "decay-state")
    data = examples(spark, tables_dir)
    train.fit_decay(data, state_dir=state, stop_after=stop_after)
    model = train.fit_decay(data, state_dir=state)
    return model.weights


def mean_losses(examples_: DataFrame, states: DataFrame, iterations: int) -> DataFrame:
    """(iteration, loss_bits) of examples (file, line_no, label, features) at the start of each iteration, and at the end.

    `states` (iteration, j, weight) holds the weights after each iteration;
    before the first all are 0, as are missing ones. One pass scores the
    examples with every state. The mean over no examples is null.
    """
    steps = range(1, iterations + 1)
    by_id = states.where("j >= 0").groupBy("j").agg(
        *[F.max(F.when(F.col("iteration") == t, F.col("weight"))).alias(f"w{t}") for t in steps]
    )
    entries = examples_.select("file", "line_no", "label", F.explode_outer("features").alias("e")).withColumn("j", F.col("e.j"))
    margins = entries.join(bounded_broadcast(by_id), "j", "left").groupBy("file", "line_no", "label").agg(
        F.lit(0.0).alias("z0"), *[F.coalesce(F.sum(F.col("e.x") * F.col(f"w{t}")), F.lit(0.0)).alias(f"z{t}") for t in steps]
    )
    means = margins.agg(*[(F.avg(log_loss_nats(F.col(f"z{t}"), F.col("label"))) / LN2).alias(f"m{t}") for t in (0, *steps)])
    rows = [F.struct(F.lit(t + 1).alias("iteration"), F.col(f"m{t}").alias("loss_bits")) for t in (0, *steps)]
    return means.select(F.inline(F.array(*rows)))


def train_and_validate(
    spark: SparkSession, training_path: str, validation_path: str, iterations: int = 10, folder: str | None = None
) -> DataFrame:
    """Train the 1/√t momentum model on LIBSVM files and report both losses after every iteration.

    Returns (iteration, training_loss_bits, validation_loss_bits); the last row
    belongs to the final weights. Writes the `weights`, the `losses` and the
    `quarantine` of both paths' invalid lines below `folder`.
    """
    folder = folder or new_folder(spark, "train-validate")
    parts = {}
    for name, path in (("training", training_path), ("validation", validation_path)):
        libsvm.parse_libsvm(libsvm.read_text_lines(spark, path)).write.parquet(f"{folder}/parsed/part={name}")
        parts[name] = spark.read.parquet(f"{folder}/parsed/part={name}")
    valid = {name: part.where("reason IS NULL").select("file", "line_no", "label", "features") for name, part in parts.items()}
    model = train.fit_decay(valid["training"], iterations=iterations, state_dir=f"{folder}/state")
    model.weights.write.parquet(f"{folder}/weights")
    states = spark.read.schema(train.STATE_SCHEMA).parquet(f"{folder}/state")
    losses = [
        mean_losses(valid[name], states, iterations).withColumnRenamed("loss_bits", f"{name}_loss_bits") for name in parts
    ]
    losses[0].join(losses[1], "iteration").write.parquet(f"{folder}/losses")
    bad = spark.read.parquet(f"{folder}/parsed").where("reason IS NOT NULL")
    bad.select("part", "file", "line_no", "line", "reason").write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/losses")


# ---------------------------------------------------------------- bias momentum


def bias_model(spark: SparkSession, tables_dir: str, **options) -> train.MomentumModel:
    return train.fit_bias(examples(spark, tables_dir), **options)


def momentum_bias_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """100 momentum steps at rate 1 with a bias starting at the prior log-odds; losses in nats beside the weights."""
    folder = folder or new_folder(spark, "bias")
    parsed = parsed_lines(spark, tables_dir, f"{folder}/parsed")
    model = train.fit_bias(libsvm.valid_examples(parsed))
    return write_training(parsed, model.weights, model.loss_frame(spark, bits=False), folder)


def momentum_bias_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss in nats at the start of each of the 100 iterations."""
    return bias_model(spark, tables_dir).loss_frame(spark, bits=False)


def momentum_bias_sqrt_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bias job with the rate 1/√t."""
    model = bias_model(spark, tables_dir, schedule=train.inverse_sqrt_rate(1.0))
    return model.weights


def momentum_bias_resumed(spark: SparkSession, tables_dir: str, stop_after: int = 37) -> DataFrame:
    """Stop the bias job after `stop_after` iterations, then resume it."""
    state = new_folder(spark, "bias-state")
    data = examples(spark, tables_dir)
    train.fit_bias(data, state_dir=state, stop_after=stop_after)
    model = train.fit_bias(data, state_dir=state)
    return model.weights


def bias_train_and_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the bias model, write it, then score and write every example."""
    model = bias_model(spark, tables_dir)
    weights = _write_back(model.weights, "bias-model")
    rows = train.with_bias_entry(libsvm_rows(spark, tables_dir))
    entries = rows.select("i", "label", F.inline("features"))
    scored = (
        entries.join(bounded_broadcast(weights), "j", "left")
        .groupBy("i", "label")
        .agg(F.sum(F.coalesce(F.col("x") * F.col("weight"), F.lit(0.0))).alias("z"))
        .select("i", "label", "z", sigmoid(F.col("z")).alias("p"))
    )
    return _write_back(scored, "bias-scores")


# ---------------------------------------------------------------- gradient descent with intercept


def _sgd_frame(spark: SparkSession, model: train.SGDModel, with_iterations: bool) -> DataFrame:
    extra = [(0, float(model.intercept))]
    if with_iterations:
        extra.append((-1, float(model.iterations_run)))
    return model.weights.unionByName(spark.createDataFrame(extra, "j bigint, weight double"))


def sgd_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Ten gradient steps with L2 0.1; j = written id, j = 0 the intercept."""
    folder = folder or new_folder(spark, "sgd")
    parsed = parsed_lines(spark, tables_dir, f"{folder}/parsed")
    model = train.fit_sgd_examples(libsvm.valid_examples(parsed), iterations=10)
    return write_training(parsed, _sgd_frame(spark, model, False), None, folder)


def sgd_until_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient descent up to 200 steps; j = −1 holds the iterations run."""
    model = train.fit_sgd_examples(examples(spark, tables_dir), iterations=200)
    return _sgd_frame(spark, model, True)


def sgd_intercept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The intercept of the ten-step gradient-descent model."""
    model = train.fit_sgd_examples(examples(spark, tables_dir), iterations=10)
    return spark.createDataFrame([(float(model.intercept),)], "intercept double")


# ---------------------------------------------------------------- distributed weights


def distributed_fit(
    spark: SparkSession, tables_dir: str, steps: int, original: bool = False,
    state_dir: str | None = None, stop_after: int | None = None,
) -> DataFrame:
    """Plain gradient steps (rate 0.1) with the weights as a distributed table.

    Weights cover ids 0..m (m the largest written id) and the divisor is n.
    With `original`, the divisor is the largest row number, n - 1, and the
    weights cover ids 0..m−1, so feature m is never learned.
    """
    rows = libsvm.valid_examples(parsed_lines(spark, tables_dir, new_folder(spark, "parsed")))
    prof = train.profile(rows)
    if original and prof.n <= 1:
        raise ValueError("the largest row id is 0, so the original divisor is 0")
    width = (prof.max_id or 0) + (0 if original else 1)
    result = train.fit_momentum_table(
        rows, zero_weights(spark, width), steps, train.constant_rate(0.1),
        divisor=prof.n - 1 if original else prof.n, state_dir=state_dir, stop_after=stop_after,
    )
    return result.select("j", "weight")


def distributed_step_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One distributed gradient step from zero weights; the weights table."""
    return distributed_fit(spark, tables_dir, 1)


def distributed_ten_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten distributed gradient steps, each written out to cut the lineage."""
    return distributed_fit(spark, tables_dir, 10)


def distributed_step_original(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One step with the original divisor (largest row id) and range (ids below m)."""
    return distributed_fit(spark, tables_dir, 1, original=True)


def distributed_resumed(spark: SparkSession, tables_dir: str, stop_after: int = 6) -> DataFrame:
    """Stop the ten-step distributed fit after `stop_after` steps, then resume it."""
    state = new_folder(spark, "distributed-state")
    distributed_fit(spark, tables_dir, 10, state_dir=state, stop_after=stop_after)
    return distributed_fit(spark, tables_dir, 10, state_dir=state)


# ---------------------------------------------------------------- weights wider than one machine


def wide_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """(j, coefficient) of the regularised logistic model at its optimum, -1 being the intercept.

    Writes the `objectives` after each solver step and the `quarantine` beside the model.
    """
    folder = folder or new_folder(spark, "wide")
    parsed = parsed_lines(spark, tables_dir, f"{folder}/parsed")
    model = lbfgs.fit_wide(libsvm.valid_examples(parsed))
    steps = [(step, value) for step, value in enumerate(model.objectives)]
    return write_training(parsed, model.coefficients, spark.createDataFrame(steps, "iteration int, objective double"), folder)
