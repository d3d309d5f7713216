"""Session helpers: table loading, the shared work folder and lineage cuts.

Every job reads its inputs with `read_table` and writes intermediate or
final folders below `shared_dir`, which is the folder the cluster names in
`spark.checkpoint.dir`. On a cluster that folder lives on shared storage,
so saved training state and checkpoints survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read one Parquet table `name` stored under `tables_dir`.

    With `spread`, a scan that yields fewer partitions than the session's
    default parallelism (one small file, one row group) is spread round
    robin over that many partitions, so parsing and every later pass use
    all cores. Large inputs already split into many partitions and skip
    this shuffle.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return spread_partitions(df) if spread else df


def spread_partitions(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """Repartition round robin when `df` has fewer than `minimum` partitions."""
    target = minimum or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, from `spark.checkpoint.dir`.

    When the setting is unset and Spark runs in local mode (tests, a
    laptop), a fresh folder is created and registered as the checkpoint
    folder. On a cluster the setting must be given, since a folder local to
    one machine would not be seen by the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_CONF)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sparselane-"))
    else:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder on shared storage for this cluster"
        )
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new output folder below the shared folder; not created yet."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` as a reliable checkpoint so later plans start from it.

    Reliable checkpoints are written to the shared folder, so a lost
    executor does not force a recomputation of the whole lineage.
    """
    spark = df.sparkSession
    shared_dir(spark)
    return df.checkpoint(eager=True)


__all__ = [
    "CHECKPOINT_CONF",
    "cut_lineage",
    "new_folder",
    "read_table",
    "shared_dir",
    "spread_partitions",
]
