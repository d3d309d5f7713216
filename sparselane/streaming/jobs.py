"""Structured Streaming jobs over arriving LIBSVM lines, matrix cells and scores.

Sources are streaming DataFrames (for example `spark.readStream.schema(s)
.parquet(landing_folder)`); every job takes a checkpoint folder, so a
stopped query restarts where it left off. Exactly-once output comes from
two mechanisms: the Parquet file sink, which commits files through its own
log, and `foreachBatch` writes into a folder per batch id with overwrite,
so a batch replayed after a failure replaces its own output.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparselane.functions.numeric import sigmoid
from sparselane.operators import scoring
from sparselane.operators.linalg import bounded_broadcast
from sparselane.sources import libsvm


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, so it may outgrow the executors' memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, STATE_ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def _run(writer, path: str | None = None) -> StreamingQuery:
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    return query


def ingest_libsvm_stream(
    lines: DataFrame,
    examples_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Append parsed examples and quarantined lines as lines arrive.

    Two file-sink queries share the source; each commits its files through
    its own log, so no line is lost or written twice across restarts.
    Both are started before the call waits for them. Without `available_now`
    they run on, and the caller waits for or stops them.
    """
    parsed = libsvm.parse_libsvm(lines)
    examples = parsed.filter(F.col("reason").isNull()).select("file", "line_no", "label", "features")
    bad = parsed.filter(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")
    queries = []
    for frame, path, name in ((examples, examples_path, "examples"), (bad, quarantine_path, "quarantine")):
        writer = frame.writeStream.format("parquet").option(
            "checkpointLocation", f"{checkpoint}/{name}"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start(path))
    if available_now:
        for query in queries:
            query.awaitTermination()
    return queries


def score_libsvm_stream(
    lines: DataFrame, weights: DataFrame, out_path: str, checkpoint: str
) -> StreamingQuery:
    """Score arriving LIBSVM lines with a fixed (j, w) weight table.

    Each micro-batch is scored with a batch join and grouped sum and written
    to `out_path/batch=N`, replaced if that batch runs again.
    """
    w = bounded_broadcast(weights.select("j", F.col("w").alias("_w")))

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = libsvm.parse_libsvm(batch).filter(F.col("reason").isNull())
        entries = parsed.select("file", "line_no", F.explode_outer("features").alias("e")).select(
            "file", "line_no", F.col("e.j").alias("j"), F.col("e.x").alias("x")
        )
        scored = (
            entries.join(w, "j", "left")
            .groupBy("file", "line_no")
            .agg(F.sum(F.coalesce(F.col("x") * F.col("_w"), F.lit(0.0))).alias("z"))
            .select("file", "line_no", "z", sigmoid(F.col("z")).alias("p"))
        )
        scored.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    writer = (
        lines.writeStream.foreachBatch(score_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    return _run(writer)


def matvec_stream(cells: DataFrame, weights: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Keep X·w current while cells (i, j, x) arrive, with a fixed (j, w) table.

    A streaming aggregation holds one running sum per row id in the state
    store; in update mode each batch writes the sums it changed to
    `out_path/batch=N`. `read_matvec_stream` takes the latest value per id.
    """
    w = bounded_broadcast(weights.select("j", F.col("w").alias("_w")))
    sums = (
        cells.filter(F.col("x").isNotNull())
        .join(w, "j")
        .groupBy("i")
        .agg(F.sum(F.col("x") * F.col("_w")).alias("value"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("i").alias("id"), "value").write.mode("overwrite").parquet(
            f"{out_path}/batch={batch_id}"
        )

    writer = (
        sums.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    return _run(writer)


def read_matvec_stream(spark: SparkSession, out_path: str) -> DataFrame:
    """Latest running sum per row id from the batches written by `matvec_stream`."""
    return (
        spark.read.parquet(out_path)
        .groupBy("id")
        .agg(F.max_by("value", "batch").alias("value"))
    )


def pair_stream(predictions: DataFrame, outcomes: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Join arriving scores with arriving outcomes and append the pairs.

    The stream-stream inner join keeps the rows of both sides in its state,
    so an outcome finds its scores however late it comes. The state grows
    with the input and is kept on disk.
    """
    scored = predictions.filter(F.col("p").isNotNull()).select(
        "model", F.col("row_id").alias("s_row_id"), "p"
    )
    known = outcomes.filter(F.col("y").isNotNull()).select(F.col("row_id").alias("o_row_id"), "y")
    pairs = scored.join(known, F.col("s_row_id") == F.col("o_row_id")).select(
        "model", F.col("s_row_id").alias("row_id"), "p", "y"
    )
    writer = (
        pairs.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    with state_on_disk(predictions.sparkSession):
        return _run(writer, out_path)


def online_sgd_stream(
    lines: DataFrame, state_path: str, checkpoint: str, rate: float = 0.1, l2: float = 0.0
) -> StreamingQuery:
    """One logistic gradient step per micro-batch of arriving LIBSVM lines.

    The weights after batch N are saved as `state_path/batch=N`; batch N
    starts from the weights of the latest earlier batch, so a replayed
    batch recomputes the same step. The weights are a table with a row for
    every feature id seen so far, and new ids join it as they arrive. The
    step is w ← w − rate·(G + l2·w)/m for the batch's m examples and summed
    gradient G.
    """
    spark = lines.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        parsed = libsvm.parse_libsvm(batch).filter(F.col("reason").isNull())
        examples = parsed.select(F.struct("file", "line_no").alias("i"), "label", "features").persist()
        weights = _weights_before(spark, state_path, batch_id)
        m = max(examples.count(), 1)
        gradient = scoring.row_gradient(examples, weights)
        w = F.coalesce("w", F.lit(0.0))
        stepped = w - F.lit(rate) * (F.coalesce("gradient", F.lit(0.0)) + F.lit(l2) * w) / F.lit(m)
        weights.join(gradient, "j", "full").select("j", stepped.alias("weight")).write.mode("overwrite").parquet(
            f"{state_path}/batch={batch_id}"
        )
        examples.unpersist()

    writer = (
        lines.writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    return _run(writer)


def _weights_before(spark: SparkSession, state_path: str, batch_id: int) -> DataFrame:
    """(j, w) after the latest batch before `batch_id`; empty before the first."""
    try:
        saved = spark.read.parquet(state_path).filter(F.col("batch") < batch_id)
        last = saved.agg(F.max("batch")).first()[0]
    except AnalysisException:
        last = None
    if last is None:
        return spark.range(0).select(F.col("id").alias("j"), F.lit(0.0).alias("w"))
    return saved.filter(F.col("batch") == last).select("j", F.col("weight").alias("w"))


def read_online_weights(spark: SparkSession, state_path: str) -> DataFrame:
    """(j, weight) after the last processed batch."""
    saved = spark.read.parquet(state_path)
    last = saved.agg(F.max("batch")).first()[0]
    return saved.filter(F.col("batch") == last).select("j", "weight")
