"""Logistic-regression trainers.

Three families:

* `fit_momentum` — full-batch momentum descent on examples
  (label, features). Each iteration is ONE Spark job: every task gathers
  the broadcast weights for its entries, computes margins, residuals, the
  loss and a partial gradient with NumPy over Arrow batches, and emits it
  in chunks of neighbouring ids; a grouped sum combines the partials. The
  driver applies the momentum step to the d summed values, as Spark ML
  does. The weight vector is broadcast only while d is below
  `DENSE_LIMIT`; wider models run the same formula through
  `fit_momentum_table`, which keeps the weights in a distributed table.
  Presets cover the 1/√t decaying-rate job (no intercept, L2) and the bias
  job (intercept as feature 0, starting at the prior log-odds).
* `fit_sgd` — full-batch gradient descent with an L2 shrink of every
  component, intercept included, and a relative-change stopping rule.
* `fit_momentum_table` — the same momentum rule with weights, velocities and
  gradients held as a distributed table. The examples lie in stored blocks,
  which get the weights of their own ids at each step; the whole vector never
  reaches the driver. Each step is written to the shared folder, which cuts
  the lineage and lets a stopped run resume.

Training state can be saved after each iteration into a Parquet table
(iteration, j, weight, velocity, loss) in a shared folder; a run given the
same folder resumes after the last saved iteration.
"""

from __future__ import annotations

import math
import uuid
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparselane.functions.numeric import LN2
from sparselane.operators.blocks import LOSS_ID, Blocks
from sparselane.session import new_folder
from sparselane.sources.libsvm import FEATURE_TYPE

# Widest weight vector held on the driver and broadcast to tasks (8 bytes
# per weight, so 32 MiB); wider models use the table trainer.
DENSE_LIMIT = 1 << 22

Schedule = Callable[[int], float]


def constant_rate(rate: float = 1.0) -> Schedule:
    """Learning rate `rate` at every iteration."""
    return lambda t: rate


def inverse_sqrt_rate(rate: float = 1.0) -> Schedule:
    """Learning rate rate/√t at iteration t (from 1)."""
    return lambda t: rate / math.sqrt(t)


# ---------------------------------------------------------------- gradient pass

_PARTIAL_SCHEMA = "chunk bigint, sums array<double>"
# Gradients travel in arrays of so many neighbouring ids, without the ids themselves.
CHUNK = 1 << 14
# The chunk with the summed loss, the summed residual and the number of examples.
_TOTALS = -1


def _chunk_rows(numbers: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    """One row for each of `numbers`, with its equal share of `sums`."""
    ends = np.arange(len(numbers) + 1, dtype=np.int32) * (len(sums) // max(len(numbers), 1))
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(sums))], names=["chunk", "sums"])


def _sum_chunk(partials: pa.Table) -> pa.Table:
    """The sum of one chunk's arrays."""
    total = sum(part.values.to_numpy() for part in partials["sums"])
    return pa.Table.from_batches([_chunk_rows(partials["chunk"][:1].to_numpy(), total)])


def _partial_gradients(weights_bc, width: int, intercept: float):
    """Per-task gradient pass over Arrow batches of (label, ids, xs)."""
    size = min(CHUNK, width)

    def run(batches):
        w = weights_bc.value
        grad = np.zeros(-(-width // size) * size)
        loss = 0.0
        residual = 0.0
        count = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            y = batch.column("label").to_numpy(zero_copy_only=False).astype(np.float64)
            rows = pc.list_parent_indices(batch.column("ids")).to_numpy(zero_copy_only=False)
            j = batch.column("ids").flatten().to_numpy(zero_copy_only=False)
            x = batch.column("xs").flatten().to_numpy(zero_copy_only=False)
            z = np.bincount(rows, weights=x * w[j], minlength=batch.num_rows) + intercept
            with np.errstate(over="ignore"):
                p = 1.0 / (1.0 + np.exp(-z))
            d = p - y
            grad += np.bincount(j, weights=x * d[rows], minlength=grad.size)
            loss += float(np.sum(np.maximum(z, 0.0) - y * z + np.log1p(np.exp(-np.abs(z)))))
            residual += float(np.sum(d))
            count += batch.num_rows
        yield _chunk_rows(np.array([_TOTALS]), np.array([loss, residual, float(count)]))
        used = np.flatnonzero(grad.reshape(-1, size).any(axis=1))
        yield _chunk_rows(used, grad.reshape(-1, size)[used].ravel())

    return run


@dataclass
class PassResult:
    gradient: np.ndarray  # summed over examples, indexed by feature id
    loss: float  # summed log loss in nats
    residual: float  # summed p - y (the intercept's gradient)
    count: int


def gradient_pass(
    examples: DataFrame, weights: np.ndarray, intercept: float = 0.0
) -> PassResult:
    """One job: summed gradient, loss and residual at `weights` (+ `intercept`).

    `examples` is (label, features) or a `training_frame`. The weights are
    broadcast; tasks return their partial gradient in chunks, which are summed
    before they reach the driver, so it receives 8 bytes for each weight.
    """
    spark = examples.sparkSession
    size = min(CHUNK, weights.size)
    bc = spark.sparkContext.broadcast(weights)
    try:
        partial = _flat(examples).mapInArrow(_partial_gradients(bc, weights.size, intercept), _PARTIAL_SCHEMA)
        summed = partial.groupBy("chunk").applyInArrow(_sum_chunk, _PARTIAL_SCHEMA).toArrow()
    finally:
        bc.unpersist()
    grad = np.zeros(-(-weights.size // size) * size)
    totals = np.zeros(3)
    for chunk, sums in zip(summed.column("chunk").to_pylist(), summed.column("sums")):
        if chunk == _TOTALS:
            totals = sums.values.to_numpy()
        else:
            grad[chunk * size : (chunk + 1) * size] = sums.values.to_numpy()
    loss, residual, count = totals.tolist()
    return PassResult(gradient=grad[: weights.size], loss=loss, residual=residual, count=int(round(count)))


# ---------------------------------------------------------------- saved state

STATE_SCHEMA = T.StructType(
    [
        T.StructField("iteration", T.IntegerType()),
        T.StructField("j", T.LongType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("velocity", T.DoubleType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("save", T.StringType()),
    ]
)


def _read_state(spark: SparkSession, state_dir: str | None) -> DataFrame | None:
    if state_dir is None:
        return None
    try:
        return spark.read.schema(STATE_SCHEMA).parquet(state_dir)
    except AnalysisException:
        return None


def last_save(spark: SparkSession, state_dir: str | None, weights: int) -> tuple[int, DataFrame | None]:
    """The largest iteration saved in full under `state_dir` and its rows, or 0 and None.

    A complete save has a row for each of the `weights` and one for the
    loss. One that was cut off has fewer and is passed over.
    """
    state = _read_state(spark, state_dir)
    if state is None:
        return 0, None
    saves = state.groupBy("iteration", "save").agg(F.count(F.lit(1)).alias("rows"))
    row = saves.where(F.col("rows") == weights + 1).agg(F.max(F.struct("iteration", "save")).alias("last")).first()
    if row["last"] is None:
        return 0, None
    last = row["last"]
    return last["iteration"], state.where((F.col("iteration") == last["iteration"]) & (F.col("save") == last["save"]))


def saved_losses(spark: SparkSession, state_dir: str) -> DataFrame:
    """(iteration, loss) saved so far, loss in nats at the start of each iteration."""
    state = _read_state(spark, state_dir)
    if state is None:
        return spark.createDataFrame([], "iteration int, loss double")
    return state.filter(F.col("j") == -1).groupBy("iteration").agg(F.max("loss").alias("loss"))


def _save_dense(spark, state_dir, t, w, v, loss, intercept=None):
    j = np.arange(w.size, dtype=np.int64)
    cols = {
        "iteration": np.full(w.size + 1, t, dtype=np.int32),
        "j": np.concatenate([j, [-1]]),
        "weight": np.concatenate([w, [np.nan if intercept is None else intercept]]),
        "velocity": np.concatenate([v, [0.0]]),
        "loss": np.concatenate([np.full(w.size, np.nan), [loss]]),
        "save": [uuid.uuid4().hex] * (w.size + 1),
    }
    table = pa.table(cols)
    spark.createDataFrame(table, STATE_SCHEMA).write.mode("append").partitionBy(
        "iteration"
    ).parquet(state_dir)


def _load_dense(saved: DataFrame, width: int):
    rows = saved.select("j", "weight", "velocity").toArrow()
    j = rows.column("j").to_numpy()
    wv = rows.column("weight").to_numpy(zero_copy_only=False)
    vv = rows.column("velocity").to_numpy(zero_copy_only=False)
    w = np.zeros(width)
    v = np.zeros(width)
    real = j >= 0
    w[j[real]] = wv[real]
    v[j[real]] = vv[real]
    extra = wv[~real]
    intercept = None if extra.size == 0 or np.isnan(extra[0]) else float(extra[0])
    return w, v, intercept


# ---------------------------------------------------------------- momentum descent


@dataclass
class MomentumModel:
    """Fitted weights (j, weight) and the loss (nats) at the start of each iteration."""

    weights: DataFrame
    losses: list[tuple[int, float]] = field(default_factory=list)  # (iteration, nats)
    iterations_run: int = 0

    def loss_frame(self, spark: SparkSession, bits: bool = False) -> DataFrame:
        scale = 1.0 / LN2 if bits else 1.0
        name = "loss_bits" if bits else "loss_nats"
        rows = [(int(t), float(loss * scale)) for t, loss in self.losses]
        return spark.createDataFrame(rows, f"iteration int, {name} double")


def dense_frame(spark: SparkSession, values: np.ndarray, name: str, offset: int = 0) -> DataFrame:
    """A (j, name) DataFrame from a driver-side array; j = index + offset."""
    table = pa.table({"j": np.arange(values.size, dtype=np.int64) + offset, name: values})
    schema = T.StructType([T.StructField("j", T.LongType()), T.StructField(name, T.DoubleType())])
    return spark.createDataFrame(table, schema)


def _start_state(spark: SparkSession, width: int, initial: dict[int, float]) -> DataFrame:
    """(j, weight, velocity) for ids 0 to width - 1, zero but for the `initial` weights."""
    weight = F.lit(0.0)
    for j, value in initial.items():
        weight = F.when(F.col("id") == j, F.lit(float(value))).otherwise(weight)
    return spark.range(0, width).select(F.col("id").alias("j"), weight.alias("weight"), F.lit(0.0).alias("velocity"))


def _momentum_with_table(
    data, n, width, iterations, schedule, momentum, l2, initial, state_dir, stop_after
) -> MomentumModel:
    """The momentum rule with weights as a table, for models wider than `DENSE_LIMIT`."""
    spark = data.sparkSession
    folder = state_dir or new_folder(spark, "momentum-state")
    table = fit_momentum_table(
        data, _start_state(spark, width, initial or {}), iterations, schedule, momentum=momentum, l2=l2,
        divisor=n, state_dir=folder, stop_after=stop_after,
    )
    losses = [(r["iteration"], r["loss"]) for r in saved_losses(spark, folder).orderBy("iteration").collect()]
    return MomentumModel(weights=table.select("j", "weight"), losses=losses, iterations_run=len(losses))


def _flat(examples: DataFrame) -> DataFrame:
    """(label, ids, xs) of (label, features): an array of numbers takes half the memory of one of entries."""
    if "features" not in examples.columns:
        return examples
    features = F.col("features").cast(FEATURE_TYPE)
    return examples.select("label", features["j"].alias("ids"), features["x"].alias("xs"))


def _with_features(data: DataFrame) -> DataFrame:
    """(label, features) of a `training_frame`."""
    return data.select("label", F.arrays_zip("ids", "xs").cast(FEATURE_TYPE).alias("features"))


@contextmanager
def training_frame(examples: DataFrame):
    """Cache the examples as (label, ids, xs) for the length of a fit, then release them.

    The splits of the input stay as they are. Spark bounds their size, so what
    a task reads in each pass does not grow with the data.
    """
    data = _flat(examples).persist()
    try:
        yield data
    finally:
        data.unpersist()


def fit_momentum(
    examples: DataFrame,
    width: int,
    iterations: int,
    schedule: Schedule,
    momentum: float,
    l2: float,
    initial: dict[int, float] | None = None,
    state_dir: str | None = None,
    stop_after: int | None = None,
) -> MomentumModel:
    """Momentum descent with the weights on the driver.

    For iteration t: G = Σ (p − y)·x per feature, then
    v ← momentum·v + (G + l2·w)/n and w ← w − schedule(t)·v. The loss
    recorded for t is the mean log loss (nats) before the update, without
    the L2 term. With `state_dir`, the state after each iteration is saved
    and a later call resumes after the last saved iteration; `stop_after`
    ends the run early after that iteration, as an interrupted run would.
    """
    with training_frame(examples) as data:
        return _momentum_loop(
            data, data.count(), width, iterations, schedule, momentum, l2,
            initial, state_dir, stop_after,
        )


def _momentum_loop(
    data: DataFrame,
    n: int,
    width: int,
    iterations: int,
    schedule: Schedule,
    momentum: float,
    l2: float,
    initial: dict[int, float] | None,
    state_dir: str | None,
    stop_after: int | None,
) -> MomentumModel:
    if width > DENSE_LIMIT:
        return _momentum_with_table(
            _with_features(data), n, width, iterations, schedule, momentum, l2, initial, state_dir, stop_after
        )
    spark = data.sparkSession
    w = np.zeros(width)
    v = np.zeros(width)
    for j, value in (initial or {}).items():
        w[j] = value
    losses: list[tuple[int, float]] = []
    start, saved = last_save(spark, state_dir, width)
    if start > 0:
        w, v, _ = _load_dense(saved, width)
        earlier = saved_losses(spark, state_dir).where(F.col("iteration") <= start)
        losses = [(r["iteration"], r["loss"]) for r in earlier.orderBy("iteration").collect()]
    last = iterations if stop_after is None else min(iterations, stop_after)
    for t in range(start + 1, last + 1):
        result = gradient_pass(data, w)
        losses.append((t, result.loss / n))
        v = momentum * v + (result.gradient + l2 * w) / n
        w = w - schedule(t) * v
        if state_dir is not None:
            _save_dense(spark, state_dir, t, w, v, result.loss / n)
    return MomentumModel(weights=dense_frame(spark, w, "weight"), losses=losses, iterations_run=last)


# ---------------------------------------------------------------- gradient descent with L2


@dataclass
class SGDModel:
    """Weights (j, weight) by written feature id, and the intercept."""

    weights: DataFrame
    intercept: float
    iterations_run: int


def fit_sgd(
    examples: DataFrame,
    width: int,
    iterations: int = 10,
    step: float = 1.0,
    l2: float = 0.1,
    initial_intercept: float = 1.0,
    tolerance: float = 0.001,
) -> SGDModel:
    """Full-batch gradient descent on θ = (weights, intercept), all penalised.

    Iteration t: g = mean over rows of (p − y)·x (and of p − y for the
    intercept); every component becomes θ·(1 − step·l2/√t) − step·g/√t.
    From t = 2 on, it stops after an update whose change has Euclidean
    norm below tolerance·max(‖θ‖, 1). `width` is the number of weights;
    examples carry written (1-based) ids 1..width. Above `DENSE_LIMIT` the
    weights are kept as a table.
    """
    with training_frame(examples) as data:
        return _sgd_loop(data, data.count(), width, iterations, step, l2, initial_intercept, tolerance)


def _sgd_loop(data, n, width, iterations, step, l2, initial_intercept, tolerance) -> SGDModel:
    if width > DENSE_LIMIT:
        return _sgd_with_table(_with_features(data), n, width, iterations, step, l2, initial_intercept, tolerance)
    w = np.zeros(width + 1)
    b = float(initial_intercept)
    ran = 0
    for t in range(1, iterations + 1):
        result = gradient_pass(data, w, intercept=b)
        g = result.gradient / n
        gb = result.residual / n
        rate = step / math.sqrt(t)
        shrink = 1.0 - rate * l2
        new_w = w * shrink - rate * g
        new_b = b * shrink - rate * gb
        new_w[0] = 0.0
        diff = math.sqrt(float(np.sum((new_w - w) ** 2)) + (new_b - b) ** 2)
        norm = math.sqrt(float(np.sum(new_w**2)) + new_b**2)
        w, b, ran = new_w, new_b, t
        if t > 1 and diff < tolerance * max(norm, 1.0):
            break
    return SGDModel(weights=dense_frame(data.sparkSession, w[1:], "weight", offset=1), intercept=b, iterations_run=ran)


def _sgd_with_table(data, n, width, iterations, step, l2, initial_intercept, tolerance) -> SGDModel:
    """The same descent with the weights as a table and the intercept as the weight of a feature 0 that all examples have.

    Only ids that occur are trained; the others keep the weight 0.
    """
    spark = data.sparkSession
    examples = with_bias_entry(data)
    ids = examples.select(F.explode("features.j").alias("j")).distinct()
    start = F.when(F.col("j") == 0, float(initial_intercept)).otherwise(0.0)
    state = ids.select("j", start.alias("weight"), F.lit(0.0).alias("velocity"))
    folder = new_folder(spark, "descent-state")
    trained = fit_momentum_table(
        examples, state, iterations, inverse_sqrt_rate(step), l2=l2 * n, divisor=n, state_dir=folder, tolerance=tolerance
    ).select("j", "weight")
    intercept = trained.where("j = 0").first()
    known = spark.range(1, width + 1).select(F.col("id").alias("j"))
    weights = known.join(trained, "j", "left").select("j", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    return SGDModel(
        weights=weights,
        intercept=float(intercept["weight"]) if intercept else float(initial_intercept),
        iterations_run=saved_losses(spark, folder).count(),
    )


def fit_sgd_examples(examples: DataFrame, iterations: int = 10, **options) -> SGDModel:
    """`fit_sgd` on the examples whose label is exactly 0 or 1.

    The width is the largest written id over all examples (ids are used
    0-based, so id 0 fails the job, as does an id beyond 32 bits). The
    examples are cached once for the profile and every iteration.
    """
    with training_frame(examples) as data:
        prof = profile(data)
        if prof.min_id is not None and prof.min_id < 1:
            raise ValueError("feature id 0 has no 0-based index")
        if prof.max_id is not None and prof.max_id > np.iinfo(np.int32).max:
            raise ValueError("feature ids must fit in 32 bits")
        width = 1 if prof.max_id is None else prof.max_id
        rows = data.filter(F.col("label").isin(0.0, 1.0))
        return _sgd_loop(
            rows, rows.count(), width, iterations,
            options.get("step", 1.0), options.get("l2", 0.1),
            options.get("initial_intercept", 1.0), options.get("tolerance", 0.001),
        )


# ---------------------------------------------------------------- distributed weights


def fit_momentum_table(
    examples: DataFrame,
    state: DataFrame,
    iterations: int,
    schedule: Schedule,
    momentum: float = 0.0,
    l2: float = 0.0,
    divisor: float | None = None,
    state_dir: str | None = None,
    stop_after: int | None = None,
    tolerance: float | None = None,
) -> DataFrame:
    """Momentum descent with weights as a table; returns (j, weight, velocity).

    examples is (label, features), state (j, weight, velocity). Per step:
    z_i = Σ x·w over the entries of i that have a weight row; δ_i = p_i − y_i;
    G_j = Σ x·δ over the entries of j; v ← μ·v + (G + λ·w)/divisor,
    w ← w − rate(t)·v for weights with a row; weights whose id has no entry keep
    G = 0. `divisor` defaults to the number of examples. With a `tolerance`,
    training stops after a step from the second on whose change has a Euclidean
    norm below tolerance·max(‖w‖, 1). Each new state is written under
    `state_dir` (or a fresh folder in the shared checkpoint folder) and read
    back, so plans never grow and a lost executor only recomputes one step.

    The weights are never gathered in one place, and the entries are never
    shuffled: they are stored once in blocks, and each step sends a block the
    weights of the ids that occur in it.
    """
    spark = examples.sparkSession
    folder = state_dir or new_folder(spark, "weights")
    current = state.select("j", "weight", "velocity")
    start, saved = last_save(spark, state_dir, state.count() if state_dir else 0)
    if start > 0:
        current = saved.filter(F.col("j") >= 0).select("j", "weight", "velocity")
    last = iterations if stop_after is None else min(iterations, stop_after)
    nothing = F.lit(None).cast("double")
    # the loss takes the place of a weight with the id -1
    loss_row = spark.range(1).select(F.lit(-1).cast("bigint").alias("j"), nothing.alias("weight"), nothing.alias("velocity"))
    with Blocks(examples) as blocks:
        n = float(divisor) if divisor is not None else float(blocks.examples)
        if n == 0.0:
            raise ValueError("the gradient divisor is 0")
        for t in range(start + 1, last + 1):
            sums = blocks.sums(current.select("j", "weight", F.lit(0.0).alias("move")))
            sums = sums.select(F.when(F.col("j") == LOSS_ID, -1).otherwise(F.col("j")).alias("j"), "value")
            gradient = F.coalesce(F.col("value"), F.lit(0.0)) + F.lit(l2) * F.col("weight")
            velocity = F.lit(momentum) * F.col("velocity") + gradient / F.lit(n)
            save = uuid.uuid4().hex
            stepped = current.unionByName(loss_row).join(sums, "j", "left").withColumn("velocity", velocity)
            stepped.select(
                F.lit(t).cast("int").alias("iteration"),
                "j",
                (F.col("weight") - F.lit(schedule(t)) * F.col("velocity")).alias("weight"),
                "velocity",
                F.when(F.col("j") == -1, F.col("value") / blocks.examples).alias("loss"),
                F.lit(save).alias("save"),
            ).write.mode("append").partitionBy("iteration").parquet(folder)
            current = (
                spark.read.schema(STATE_SCHEMA)
                .parquet(folder)
                .filter((F.col("iteration") == t) & (F.col("save") == save) & (F.col("j") >= 0))
                .select("j", "weight", "velocity")
            )
            if tolerance is not None and t > 1:
                sums = current.agg(F.sum(F.col("velocity") ** 2), F.sum(F.col("weight") ** 2)).first()
                change, norm = (math.sqrt(value or 0.0) for value in sums)
                if schedule(t) * change < tolerance * max(norm, 1.0):
                    break
    return current


# ---------------------------------------------------------------- presets


@dataclass
class Profile:
    n: int
    label_sum: float
    max_id: int | None
    min_id: int | None = None

    @property
    def label_mean(self) -> float:
        return self.label_sum / self.n if self.n else float("nan")


def profile(examples: DataFrame) -> Profile:
    """n, the label sum and the largest feature id of examples or a `training_frame`, in one aggregate pass."""
    ids = F.col("ids") if "ids" in examples.columns else F.col("features.j")
    row = examples.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("label").alias("s"),
        F.max(F.array_max(ids)).alias("m"),
        F.min(F.array_min(ids)).alias("lo"),
    ).first()
    return Profile(
        int(row["n"]),
        float(row["s"] or 0.0),
        None if row["m"] is None else int(row["m"]),
        None if row["lo"] is None else int(row["lo"]),
    )


def prior_log_odds_value(mean: float) -> float:
    """ln ȳ − ln(1 − ȳ); raises for one class only."""
    if not (0.0 < mean < 1.0):
        raise ValueError("prior log-odds undefined: the labels hold one class only")
    return math.log(mean) - math.log(1.0 - mean)


def with_bias_entry(examples: DataFrame) -> DataFrame:
    """Append the bias entry (j = 0, x = 1) to every example's features.

    An example already using id 0 would share the bias weight, so it makes
    the job fail.
    """
    bias = F.array(F.struct(F.lit(0).cast("bigint").alias("j"), F.lit(1.0).alias("x")))
    clash = F.exists(F.col("features"), lambda e: e["j"] == 0)
    features = F.when(clash, F.raise_error(F.lit("feature id 0 is reserved for the bias"))).otherwise(
        F.concat(F.col("features"), bias)
    )
    return examples.withColumn("features", features.cast(FEATURE_TYPE))


def fit_decay(
    examples: DataFrame,
    iterations: int = 10,
    schedule: Schedule | None = None,
    momentum: float = 0.9,
    l2: float = 0.1,
    state_dir: str | None = None,
    stop_after: int | None = None,
) -> MomentumModel:
    """Momentum descent, 1/√t rate by default, L2 0.1, no intercept.

    Weights cover ids 0..m for the largest written id m. The examples are
    cached once; the profile pass that finds n and m fills the cache.
    """
    with training_frame(examples) as data:
        prof = profile(data)
        width = 1 if prof.max_id is None else prof.max_id + 1
        return _momentum_loop(
            data, prof.n, width, iterations, schedule or inverse_sqrt_rate(1.0), momentum, l2,
            None, state_dir, stop_after,
        )


def fit_bias(
    examples: DataFrame,
    iterations: int = 100,
    schedule: Schedule | None = None,
    momentum: float = 0.8,
    l2: float = 0.0,
    state_dir: str | None = None,
    stop_after: int | None = None,
) -> MomentumModel:
    """Momentum descent with a bias feature 0 that starts at the prior log-odds.

    Rate 1 by default, momentum 0.8, no L2. Weights cover ids 0..m.
    """
    with training_frame(with_bias_entry(examples)) as data:
        prof = profile(data)
        width = 1 if prof.max_id is None else prof.max_id + 1
        prior = prior_log_odds_value(prof.label_mean)
        return _momentum_loop(
            data, prof.n, width, iterations, schedule or constant_rate(1.0), momentum, l2,
            {0: prior}, state_dir, stop_after,
        )
