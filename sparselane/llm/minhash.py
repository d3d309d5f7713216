"""Near-duplicate documents by b-bit MinHash, confirmed on their full sets of shingles.

A document is the set of its word shingles. For each of 128 hash functions the
least value over the set is taken. Four of these minima together make a band,
and documents that agree in a band are candidates. Of each of the minima only
the lowest four bits are kept, packed in 64 bytes: two documents are compared by
counting equal groups of bits, less those that agree by chance.

1. Equal sets become one class, which is one node from then on.
2. Within each band, classes whose estimated similarity is within reach of the
   threshold are linked, with no more links than classes.
3. The classes that these links connect meet once with their texts. Their full
   sets decide which of them are linked.

At a similarity of 0.8 a pair shares no band with a chance of 5e-8, and its
estimate is five standard deviations above the least that is looked at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselane.llm.common import ROW, nulls_last, stored, text_bytes, with_row
from sparselane.llm.components import connected_components
from sparselane.session import read_table

MINIMA = 128
ROWS_PER_BAND = 4
KEPT_BITS = 4
CHANCE = 2.0**-KEPT_BITS  # how often two different minima agree in the bits kept
DEVIATIONS = 5.0
SLICE_BYTES = 8 << 20  # text of a group that meets in one task; larger groups are cut into slices
SLICE_CLASSES = 10_000
TEXT_AT_ONCE = 1 << 20
FILTER_BITS = 1 << 27  # 16 MiB

_random = np.random.default_rng(13)
BYTE_KEYS = _random.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_KEYS[65:91] = BYTE_KEYS[97:123]  # A-Z count as a-z
FACTORS = _random.integers(0, 1 << 63, MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)
TERMS = _random.integers(0, 1 << 63, MINIMA, np.uint64)
PLACE = np.uint64(0x9E3779B97F4A7C15)
NEXT_WORD = np.uint64(0xD6E8FEB86659FD93)
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(values: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of the UTF-8 texts in `data`, and how many each text has, repeats included.

    Words are split at ASCII white space and A-Z count as a-z. A text with fewer
    words than a shingle is one shingle, and one without words has none.
    """
    none = np.zeros(0, np.uint64), np.zeros(len(bounds) - 1, np.int64)
    if not len(data):
        return none
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    first = np.flatnonzero(inside & (edge[:-1] | np.concatenate([[True], ~inside[:-1]])))
    if not len(first):
        return none
    letters = BYTE_KEYS[data[inside]]
    start = np.concatenate([[0], np.cumsum(inside)])[first]
    sizes = np.diff(np.append(start, len(letters)))
    position = np.arange(len(letters)) - np.repeat(start, sizes)
    powers = np.multiply.accumulate(np.full(int(sizes.max()), PLACE))
    word = mixed(np.add.reduceat(letters * powers[position], start))
    counts = np.diff(np.searchsorted(first, bounds))
    per_text = np.where(counts, np.maximum(counts - words + 1, 1), 0)
    text_end = np.repeat(np.cumsum(counts), per_text)
    begin = np.repeat(np.cumsum(counts) - counts - np.cumsum(per_text) + per_text, per_text) + np.arange(per_text.sum())
    joined = np.zeros(len(begin), np.uint64)
    for n in range(words):
        at = begin + n
        more = joined * NEXT_WORD + word[np.minimum(at, len(word) - 1)]
        joined = np.where(at < text_end, more, joined)
    return mixed(joined), per_text


def sets(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text one after another, and where each text's begin, with the end of the last."""
    hashes, counts = shingles(data, bounds, words)
    parts = [np.unique(part) for part in np.split(hashes, np.cumsum(counts)[:-1])] if len(counts) else []
    return np.concatenate([np.zeros(0, np.uint64), *parts]), np.cumsum([0, *map(len, parts)])


def signatures(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of band keys and a row of packed minima for each of the sets, none of which is empty."""
    minima = np.empty((len(starts), MINIMA), np.uint64)
    for n in range(MINIMA):
        minima[:, n] = np.minimum.reduceat((hashes * FACTORS[n] + TERMS[n]) >> np.uint64(32), starts)
    bands = np.zeros((len(starts), MINIMA // ROWS_PER_BAND), np.uint64) + np.arange(MINIMA // ROWS_PER_BAND, dtype=np.uint64)
    for n in range(ROWS_PER_BAND):
        bands = mixed(bands * NEXT_WORD + minima[:, n::ROWS_PER_BAND])
    low = (minima & np.uint64((1 << KEPT_BITS) - 1)).astype(np.uint8)
    return bands, low[:, ::2] | low[:, 1::2] << 4


def agreeing(packed: np.ndarray, one: np.ndarray) -> np.ndarray:
    """How many of the kept minima `one` shares with each row of `packed` (both as 64-bit numbers)."""
    different = packed ^ one
    different |= different >> np.uint64(2)
    different |= different >> np.uint64(1)
    return MINIMA - np.bitwise_count(different & np.uint64(0x1111111111111111)).sum(axis=-1, dtype=np.int64)


def least_agreeing(similarity: float) -> int:
    """The number of equal minima that a pair of this similarity has but for a chance of `DEVIATIONS` deviations."""
    share = CHANCE + (1 - CHANCE) * similarity
    return int(MINIMA * share - DEVIATIONS * (MINIMA * share * (1 - share)) ** 0.5)


def spanning_links(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Links that connect whatever `near(one, others)` links, at most one for each of the `count` points.

    A point leaves the search once it is linked, so a dense group takes few steps.
    """
    left, sources, targets = np.arange(count), [], []
    while len(left):
        frontier, left = [int(left[0])], left[1:]
        while frontier and len(left):
            point = frontier.pop()
            hit = near(point, left)
            found = left[hit].tolist()
            sources += [point] * len(found)
            targets += found
            frontier += found
            left = left[~hit]
    return sources, targets


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows of a partition sorted by `keys` (integers), in tables that end with a group, and the groups' bounds."""
    held: list[pa.RecordBatch] = []

    def bounds(rows) -> np.ndarray:
        columns = [rows[key].to_numpy() for key in keys]
        change = np.any([column[1:] != column[:-1] for column in columns], axis=0)
        return np.concatenate([[0], np.flatnonzero(change) + 1, [rows.num_rows]])

    for batch in batches:
        if not batch.num_rows:
            continue
        if held and any(held[-1][key][-1] != batch[key][0] for key in keys):
            table = pa.Table.from_batches(held)
            yield table, bounds(table)
            held = []
        last = int(bounds(batch)[-2])
        if last:
            table = pa.Table.from_batches([*held, batch.slice(0, last)])
            yield table, bounds(table)
            held = []
        held.append(batch.slice(last))
    if held:
        table = pa.Table.from_batches(held)
        yield table, bounds(table)


def linked_in_groups(rows: DataFrame, keys: list[str], slices: Column, links: Callable) -> DataFrame:
    """(a, b): links between the nodes of each group of `rows` (*keys, node, ...).

    `links(table)` finds them among the rows of one group. A group with more than
    one of its `slices` is searched for each two of them on its own, so that no
    task holds more than two slices.
    """
    own = F.pmod(F.xxhash64("node"), "slices").cast("int")
    sliced = (
        rows.withColumn("slices", slices)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumn("one", F.least("own", "other"))
        .withColumn("two", F.greatest("own", "other"))
        .drop("own", "other", "slices")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, [*keys, "one", "two"]):
            nodes = table["node"].to_numpy()
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if end - start > 1:
                    a, b = links(table.slice(start, end - start))
                    found.append((nodes[np.array(a, np.int64) + start], nodes[np.array(b, np.int64) + start]))
            ends = [pa.array(np.concatenate(side)) for side in zip(*found)]
            yield pa.RecordBatch.from_arrays(ends, names=["a", "b"])

    groups = [*keys, "one", "two"]
    return sliced.repartition(*groups).sortWithinPartitions(*groups).mapInArrow(run, "a bigint, b bigint")


def _estimated_links(least: int):
    def links(group: pa.Table) -> tuple[list[int], list[int]]:
        packed = np.frombuffer(b"".join(group["packed"].to_pylist()), np.uint64).reshape(group.num_rows, -1)
        return spanning_links(len(packed), lambda one, others: agreeing(packed[others], packed[one]) >= least)

    return links


def _confirmed_links(words: int, similarity: float):
    percent = round(similarity * 100)

    def links(group: pa.Table) -> tuple[list[int], list[int]]:
        hashes, bounds = sets(*text_bytes(group["text"].combine_chunks()), words)
        sizes = np.diff(bounds)
        names, ids = np.unique(hashes, return_inverse=True)
        marked = np.zeros(len(names), bool)

        def near(one: int, others: np.ndarray) -> np.ndarray:
            own = ids[bounds[one] : bounds[one + 1]]
            close = 100 * np.minimum(sizes[others], sizes[one]) >= percent * np.maximum(sizes[others], sizes[one])
            tried = others[close]
            if len(tried):
                marked[own] = True
                ends = np.cumsum(sizes[tried])
                flat = np.arange(ends[-1]) + np.repeat(bounds[tried] - ends + sizes[tried], sizes[tried])
                shared = np.add.reduceat(marked[ids[flat]], ends - sizes[tried], dtype=np.int64)
                marked[own] = False
                close[close] = 100 * shared >= percent * (sizes[one] + sizes[tried] - shared)
            return close

        return spanning_links(group.num_rows, near)

    return links


def likely_in(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The `rows` (__row, text) that `wanted` (__row) names, and a few others.

    A broadcast bitmap of fixed size drops most of the rest where they are read,
    so that a join need not shuffle their texts. Where `wanted` fills the bitmap,
    only that saving is lost.
    """
    bit = F.pmod(F.xxhash64(ROW), F.lit(FILTER_BITS))
    marks = wanted.select(bit.alias("bit")).selectExpr("bit >> 6 AS at", "shiftleft(1L, cast(bit & 63 AS int)) AS mark")
    marks = marks.groupBy("at").agg(F.bit_or("mark").alias("marks")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, np.uint64)
    bitmap[marks["at"].to_numpy()] = marks["marks"].to_numpy().view(np.uint64)
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["bit"].to_numpy()
            hit = shared.value[bits >> 6] >> (bits & 63).astype(np.uint64) & np.uint64(1)
            yield batch.select([ROW, "text"]).filter(pa.array(hit.astype(bool)))

    named = rows.select(ROW, "text")
    return named.withColumn("bit", bit).mapInArrow(run, named.schema)


SET_SCHEMA = "n_shingles bigint, same binary, bands array<bigint>, packed binary"


def _described(words: int):
    """Size, digest, band keys and packed minima of each text's set; the last three are null for an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            parts = np.flatnonzero(np.diff(np.cumsum(sizes) // TEXT_AT_ONCE)) + 1
            for start, end in zip([0, *parts.tolist()], [*parts.tolist(), batch.num_rows]):
                if end > start:
                    yield describe(batch.slice(start, end - start))

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, bounds = sets(*text_bytes(batch["text"].fill_null("")), words)
        sizes = np.diff(bounds)
        filled = np.flatnonzero(sizes)
        same, bands, packed = ([None] * batch.num_rows for _ in range(3))
        if len(filled):
            keys, low = signatures(hashes, bounds[:-1][filled])
            digests = np.stack([np.add.reduceat(hashes, bounds[:-1][filled]), np.bitwise_xor.reduceat(mixed(hashes + PLACE), bounds[:-1][filled])], 1)
            for n, at in enumerate(filled.tolist()):
                same[at], bands[at], packed[at] = digests[n].tobytes(), keys[n].view(np.int64), low[n].tobytes()
        columns = [
            batch[ROW], batch["doc_id"], pa.array(sizes), pa.array(same, pa.binary()),
            pa.array(bands, pa.list_(pa.int64())), pa.array(packed, pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=[ROW, "doc_id", "n_shingles", "same", "bands", "packed"])

    return run


def near_duplicates(documents: DataFrame, shingle_words: int = 2, similarity: float = 0.8) -> DataFrame:
    """Group the rows of `documents` (doc_id, text) whose sets of shingles are linked by their Jaccard similarity.

    Texts are linked from `similarity` on (in whole percent), and groups are closed
    under links. Null texts and texts without words have an empty set and are
    linked with nothing; texts with fewer words than a shingle are one shingle.
    Repeated rows fall in one group, and null ids sort last. An empty table gives
    an empty result.

    Returns __row, doc_id, n_shingles (size of the set) and component_id (the
    smallest doc_id of the group, the row's own for an empty set).
    """
    keyed = with_row(documents.select("doc_id", "text"))
    schema = f"{ROW} {keyed.schema[ROW].dataType.simpleString()}, doc_id bigint, {SET_SCHEMA}"
    described = keyed.select(ROW, "doc_id", "text").mapInArrow(_described(shingle_words), schema)
    rows = stored(described, "shingle-sets")
    first = F.min(F.struct(nulls_last("doc_id").alias("id"), ROW)).alias("first")
    classes = stored(
        rows.where("same IS NOT NULL")
        .groupBy("same")
        .agg(first, F.first("bands").alias("bands"), F.first("packed").alias("packed"))
        .withColumn("node", F.monotonically_increasing_id()),
        "classes",
    )
    members = classes.select("node", F.explode("bands").alias("band"))
    shared = stored(
        members.groupBy("band").agg(F.count(F.lit(1)).alias("classes")).where("classes > 1"), "shared-bands"
    )
    candidates = members.join(shared, "band").join(classes.select("node", "packed"), "node")
    slices = F.ceil(F.col("classes") / SLICE_CLASSES).cast("int")
    estimated = linked_in_groups(candidates, ["band"], slices, _estimated_links(least_agreeing(similarity)))
    groups = connected_components(estimated)

    in_group = groups.union(groups.select("root", "root").distinct()).toDF("node", "group")
    wanted = stored(
        in_group.join(classes, "node").select("node", "group", F.col(f"first.{ROW}").alias(ROW)), "candidate-rows"
    )
    texts = stored(likely_in(keyed, wanted).join(wanted, ROW).select("group", "node", "text"), "candidate-texts")
    sizes = stored(
        texts.groupBy("group").agg(F.ceil(F.sum(F.octet_length("text")) / SLICE_BYTES).cast("int").alias("parts")),
        "candidate-groups",
    )
    confirmed = linked_in_groups(
        texts.join(sizes, "group"), ["group"], F.col("parts"), _confirmed_links(shingle_words, similarity)
    )
    roots = connected_components(confirmed)

    grouped = classes.join(roots, "node", "left").select(
        "same", F.col("first.id").alias("id"), F.coalesce("root", "node").alias("root")
    )
    grouped = stored(grouped, "grouped-classes")
    least = grouped.groupBy("root").agg(F.min("id").alias("least"))
    named = stored(grouped.join(least, "root").select("same", F.col("least.value").alias("least")), "named-classes")
    return rows.join(named, "same", "left").select(
        ROW, "doc_id", "n_shingles", F.when(F.col("same").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id")
    )


def documents_by_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group at a similarity of 0.8 on 2-word shingles, and whether it is the one to keep."""
    grouped = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2, similarity=0.8)
    return grouped.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
