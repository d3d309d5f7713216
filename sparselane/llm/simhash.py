"""Near-duplicate documents by 64-bit SimHash fingerprints.

Similar texts get fingerprints that differ in few bits. Distinct fingerprints
are dealt to shards by equal blocks of bits, each shard is searched in the order
of distance to a vantage point with triangle bounds, and the links found are
joined into components.

With two blocks more than differing bits, a close pair agrees in two whole
blocks. Each pair of blocks deals all fingerprints once, so every close pair
meets in some shard, and a fingerprint has as many copies as there are pairs of
blocks, however many shards there are. Shards cut by distance to vantage points
would overlap more with every cut: distances between unrelated fingerprints
crowd around 32, so over half of them lie within reach of any boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselane.llm.common import ROW, nulls_last, stored, with_row
from sparselane.llm.components import connected_components
from sparselane.session import read_table

BITS = 64
LANES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: a bit is 1 where over half of the shingle hashes have it.

    Words are split at ASCII white space and A-Z are lower-cased. A text with
    fewer words than a shingle is one shingle; one without words, or null, has
    the fingerprint 0. Repeated shingles count each time.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, 42)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps[: len(gaps) - shingle_words + 1] + 1).tolist()]
    ends = [*gaps[shingle_words - 1 :].tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], 42) for s, e in zip(starts, ends)), np.uint64, len(ends))
    return majority(hashes)


def majority(hashes: np.ndarray) -> int:
    """The bits set in over half of the 64-bit `hashes`.

    Eight bits are counted at once in the bytes of one number, over blocks of
    255 hashes so that no byte overflows.
    """
    counts = np.zeros((8, 8), np.int64)
    blocks = np.arange(0, len(hashes), 255)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, blocks)
        counts[:, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """The fingerprint of every row of `documents` (doc_id, text) as a signed 64-bit number."""

    @F.arrow_udf("bigint")
    def of_text(texts: pa.Array) -> pa.Array:
        values = [fingerprint(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    keyed = documents if ROW in documents.columns else with_row(documents.select("doc_id", "text"))
    return keyed.select(ROW, "doc_id", of_text("text").alias("print"))


def block_masks(max_bits: int) -> list[int]:
    """For each dealing, the mask of the bits that must be equal: every pair of max_bits + 2 blocks."""
    edges = np.linspace(0, BITS, max_bits + 3).astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def vantage_links(points: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """A spanning forest of the graph that links points (distinct, uint64) at `max_bits` or fewer bits.

    Points are ordered by their distance to a vantage point. By the triangle
    inequality, all within reach of a point lie in the rings at most `max_bits`
    nearer or farther. A point leaves the search once linked, so a dense group
    of near copies takes about as many steps as it has points.
    """
    rings = np.bitwise_count(points ^ points[0]).astype(np.int64)
    order = np.argsort(rings, kind="stable")
    left, ring = order, rings[order]
    sources, targets = [], []
    while len(left):
        frontier = [left[0]]
        left, ring = left[1:], ring[1:]
        while frontier and len(left):
            point = frontier.pop()
            low = np.searchsorted(ring, rings[point] - max_bits)
            high = np.searchsorted(ring, rings[point] + max_bits, side="right")
            near = np.flatnonzero(np.bitwise_count(points[left[low:high]] ^ points[point]) <= max_bits) + low
            if len(near):
                found = left[near].tolist()
                sources += [int(point)] * len(found)
                targets += found
                frontier += found
                left, ring = np.delete(left, near), np.delete(ring, near)
    return sources, targets


def _link_shards(max_bits: int):
    """Links within each shard of a partition that is sorted by its shard columns."""

    def of_groups(table: pa.Table) -> pa.RecordBatch:
        points = table["print"].to_numpy().view(np.uint64)
        keys = [table[name].to_numpy() for name in ("tree", "part", "one", "two")]
        change = np.any([key[1:] != key[:-1] for key in keys], axis=0)
        bounds = np.concatenate([[0], np.flatnonzero(change) + 1, [len(points)]])
        sizes = np.diff(bounds)
        pairs = bounds[:-1][sizes == 2]
        pairs = pairs[np.bitwise_count(points[pairs] ^ points[pairs + 1]) <= max_bits]
        left, right = [pairs], [pairs + 1]
        for at in np.flatnonzero(sizes > 2).tolist():
            start, end = bounds[at], bounds[at + 1]
            a, b = vantage_links(points[start:end], max_bits)
            left.append(np.array(a, np.int64) + start)
            right.append(np.array(b, np.int64) + start)
        nodes = table["node"].combine_chunks()
        take = lambda parts: nodes.take(pa.array(np.concatenate(parts).astype(np.int64)))
        return pa.RecordBatch.from_arrays([take(left), take(right)], names=["a", "b"])

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # the last shard may go on in the next batch
            last = [batch[name][-1].as_py() for name in ("tree", "part", "one", "two")]
            same = np.all(
                [batch[n].to_numpy() == v for n, v in zip(("tree", "part", "one", "two"), last)], axis=0
            )
            cut = batch.num_rows - int(same.sum())
            if cut:
                yield of_groups(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif held and any(
                held[-1][n][-1].as_py() != v for n, v in zip(("tree", "part", "one", "two"), last)
            ):
                yield of_groups(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield of_groups(pa.Table.from_batches(held))

    return of_partition


def near_links(prints: DataFrame, max_bits: int, shard_limit: int = 10_000) -> DataFrame:
    """Links that connect all of `prints` (print bigint, unique; node) within `max_bits` of each other.

    Not every close pair is returned, but any two are connected by links. A
    shard of more than `shard_limit` fingerprints is cut into slices, and each
    pair of slices is searched on its own, so no task holds more than twice
    the limit.
    """
    masks = block_masks(max_bits)
    parts = prints.select(
        "print",
        "node",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(tree).alias("tree"), F.col("print").bitwiseAND(F.lit(_signed(mask))).alias("part"))
                    for tree, mask in enumerate(masks)
                ]
            )
        ).alias("shard"),
    ).select("print", "node", "shard.tree", "shard.part")
    large = stored(
        parts.groupBy("tree", "part")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > shard_limit)
        .select("tree", "part", F.ceil(F.col("rows") / shard_limit).cast("int").alias("slices")),
        "large-shards",
    )
    own = F.pmod(F.xxhash64("print"), "slices").cast("int")
    sliced = (
        parts.join(large, ["tree", "part"], "left")
        .withColumn("slices", F.coalesce("slices", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select(
            "print", "node", "tree", "part", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")
        )
    )
    keys = ["tree", "part", "one", "two"]
    node = prints.schema["node"].dataType.simpleString()
    return (
        sliced.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(_link_shards(max_bits), f"a {node}, b {node}")
    )


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group the rows of `documents` (doc_id, text) whose fingerprints are linked by small differences.

    Two rows are linked when their fingerprints differ in at most `max_bits`
    bits; groups are closed under links. Texts without words share the
    fingerprint 0 and link like any other. Repeated rows fall in one group,
    and null ids sort last. An empty table gives an empty result. Returns
    __row, doc_id, print (signed), component_id (the smallest doc_id of the
    group) and group (a value that only this group has).
    """
    rows = stored(fingerprints(documents, shingle_words), "fingerprints")
    node = F.struct(F.min(nulls_last("doc_id")).alias("id"), F.col("print").alias("print")).alias("node")
    prints = stored(rows.groupBy("print").agg(node), "distinct-fingerprints")
    roots = connected_components(near_links(prints, max_bits))
    grouped = stored(
        prints.join(roots, "node", "left").select("print", F.coalesce("root", "node").alias("group")),
        "fingerprint-groups",
    )
    return rows.join(grouped, "print").select(
        ROW, "doc_id", "print", F.col("group.id.value").alias("component_id"), F.col("group.print").alias("group")
    )


def keep_one_of_each(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest doc_id, with all its columns."""
    keyed = with_row(documents)
    rows = near_duplicates(keyed, shingle_words, max_bits)
    first = rows.groupBy("group").agg(F.min(F.struct(nulls_last("doc_id"), ROW)).alias("first"))
    kept = first.select(F.col(f"first.{ROW}").alias(ROW))
    return keyed.join(kept, ROW, "left_semi").select(*[F.col(f"`{name}`") for name in documents.columns])


def documents_by_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint (3-word shingles) and its group at up to 3 differing bits."""
    grouped = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return grouped.select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
