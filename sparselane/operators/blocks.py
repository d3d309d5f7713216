"""Examples in compressed blocks, for models with more weights than one machine holds.

A block holds up to some thousand neighbouring examples: their labels, the feature
ids that occur in them, and the entries as positions in that list of ids. The
blocks are stored once and stay where they are. Each pass sends a block only
the weights of its own ids and gets one sum back for each of these, so neither
the entries nor the whole weight vector ever move. The number of partitions
grows with that of the blocks, so the memory of a task does not grow with the data.

Blocks are stored as a checkpoint, which Spark writes and reads row by row.
Parquet gathers at least a hundred rows before it writes a page and reads
thousands at once, which with rows of this size takes gigabytes for each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparselane.session import cut_lineage

# A task holds several copies of a block, inside and outside the Java heap, so blocks stay below a MB.
BLOCK_ENTRIES = 1 << 15
# A task sorts the weights sent to its blocks in memory.
BLOCKS_PER_TASK = 32
# Row of the summed loss among the sums by feature id; one for each trial step, downwards.
LOSS_ID = -2
# monotonically_increasing_id leaves as many numbers to each partition.
BLOCKS_PER_PARTITION = 1 << 33

_SCHEMA = "block bigint, ids array<bigint>, labels array<double>, sizes array<int>, places array<int>, xs array<double>"


def _pack(entries_per_block: int):
    def block(held: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        features = table["features"].combine_chunks()
        j, x = (side.to_numpy(zero_copy_only=False) for side in features.flatten().flatten())
        ids, places = np.unique(j, return_inverse=True)
        columns = [ids, table["label"].to_numpy(), pc.list_value_length(features), places, x]
        types = [pa.int64(), pa.float64(), pa.int32(), pa.int32(), pa.float64()]
        lists = [pa.ListArray.from_arrays([0, len(c)], pa.array(c).cast(t)) for c, t in zip(columns, types)]
        names = [field.split()[0] for field in _SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([number]), *lists], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() * BLOCKS_PER_PARTITION
        held, room = [], entries_per_block
        for batch in batches:
            ends = np.cumsum(pc.list_value_length(batch["features"]).to_numpy())
            first = before = 0
            while first < batch.num_rows:
                last = int(np.searchsorted(ends, before + room, side="right"))
                if not held:
                    last = max(last, first + 1)  # an example that is larger than a block has one to itself
                if last > first:
                    held.append(batch.slice(first, last - first))
                    room -= ends[last - 1] - before
                    first, before = last, ends[last - 1]
                if first < batch.num_rows:
                    yield block(held, number)
                    held, room, number = [], entries_per_block, number + 1
        if held:
            yield block(held, number)

    return run


def _visit(steps: tuple[float, ...]):
    """Loss at each step and, at the first one, the gradient of a block's examples."""

    def run(block: pa.Table, slices: pa.Table) -> pa.Table:
        ids, y, sizes, places, x = (block[name][0].values.to_numpy() for name in ("ids", "labels", "sizes", "places", "xs"))
        rows = np.repeat(np.arange(len(y)), sizes)
        margins = []
        for name in ("weight", "move"):
            dense = np.zeros(len(ids))
            dense[slices["place"].to_numpy()] = slices[name].to_numpy()
            margins.append(np.bincount(rows, x * dense[places], len(y)))
        losses = []
        for step in steps:
            z = margins[0] + step * margins[1]
            losses.append(np.sum(np.maximum(z, 0.0) - y * z + np.log1p(np.exp(-np.abs(z)))))
        with np.errstate(over="ignore"):
            residual = 1.0 / (1.0 + np.exp(-(margins[0] + steps[0] * margins[1]))) - y
        sums = np.bincount(places, x * residual[rows], len(ids))
        j = np.concatenate([ids, LOSS_ID - np.arange(len(steps))])
        return pa.table({"j": j, "value": np.concatenate([sums, losses])})

    return run


class Blocks:
    """`examples` (label, features) in stored blocks. Use it in a `with` statement, which frees the cache."""

    def __init__(self, examples: DataFrame, entries_per_block: int = BLOCK_ENTRIES):
        spark = examples.sparkSession
        stored = cut_lineage(examples.select("label", "features").mapInArrow(_pack(entries_per_block), _SCHEMA))
        ids = stored.select(F.col("block").alias("home"), F.posexplode("ids").alias("place", "j"))
        count, self.examples = stored.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("labels")), F.lit(0))).first()
        parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-count // BLOCKS_PER_TASK))
        # sorted once here, so that no pass sorts them, and kept on disk, so that the heap does not fill with the data
        self.blocks = stored.repartition(parts, "block").sortWithinPartitions("block").persist(StorageLevel.DISK_ONLY)
        self.places = ids.repartition(parts, "j").sortWithinPartitions("j").persist(StorageLevel.DISK_ONLY)

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *error) -> None:
        self.blocks.unpersist()
        self.places.unpersist()

    def sums(self, weights: DataFrame, steps: tuple[float, ...] = (0.0,)) -> DataFrame:
        """(j, value): summed gradient by feature id at weight + steps[0] * move.

        `weights` is (j, weight, move); ids without a row weigh 0. The row
        `LOSS_ID - k` has the summed loss in nats at weight + steps[k] * move.
        """
        visited = self.visited(weights.select("j", "weight", "move"), _visit(steps), "j bigint, value double")
        return visited.groupBy("j").agg(F.sum("value").alias("value"))

    def visited(self, sent: DataFrame, visit: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """What `visit` makes of each block and the rows of `sent` (j, ...) for its ids, which have `place` instead of j."""
        slices = self.places.join(sent, "j").drop("j")
        return self.blocks.groupBy("block").cogroup(slices.groupBy("home")).applyInArrow(visit, schema)
