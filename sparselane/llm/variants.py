"""Groups of spelling variants: rare words that are one slip away from a frequent one.

All words that one slip makes of a word are generated, but hardly any exists.
Blocked Bloom filters of the vocabulary, one for each word length, answer that
where the word lies. Only edits that a filter has seen are shuffled, to an
exact join with the vocabulary, which removes the filter's errors.

A filter's blocks are 64 bits wide, so a word costs one look. The filters of
all lengths share one row of blocks, which is broadcast in sections of fixed
size: a vocabulary of any size costs more passes, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparselane.llm.common import stored

RUN = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What words consist of once A-Z are lower-cased.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.int64)
SECTION_BLOCKS = 1 << 22  # 32 MiB
LONGEST_SHARD = 255  # longer words share one filter
#: A word of n letters has about 45 * n edits to look up, so its share of the filter grows with n.
LETTERS_PER_BLOCK = 20
EDITS_AT_ONCE = 1 << 20


def words(documents: DataFrame, shortest: int = 7) -> DataFrame:
    """(doc_id, word) for each run of at least `shortest` letters in the texts, with A-Z in lower case.

    Null and empty texts have no words.
    """
    run = F.explode(F.regexp_extract_all("text", F.lit(RUN), 0)).alias("run")
    plain = F.octet_length("run") == F.length("run")
    lower = F.when(plain, F.lower("run")).otherwise(F.translate("run", CAPITALS, CAPITALS.lower()))
    return documents.select("doc_id", run).where(F.length("run") >= shortest).select("doc_id", lower.alias("word"))


def _mixed(values: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def letter_keys(places: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """A random number for each letter at each place. A word's hash is the exclusive or of its letters' numbers."""
    return _mixed((places.astype(np.uint64) << np.uint64(21)) + letters.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))


def _bits(hashes: np.ndarray) -> np.ndarray:
    """Four bits of a 64-bit block, from the lower 24 bits of each hash."""
    out = np.uint64(1) << (hashes & np.uint64(63))
    for shift in (6, 12, 18):
        out |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
    return out


class Layout:
    """Where the blocks of each word length lie."""

    def __init__(self, letters: dict[int, int]):
        self.start, self.blocks, end = np.zeros(LONGEST_SHARD + 1, np.int64), np.zeros(LONGEST_SHARD + 1, np.int64), 0
        for shard, total in sorted(letters.items()):
            self.start[shard], self.blocks[shard] = end, total // LETTERS_PER_BLOCK + 64
            end += int(self.blocks[shard])
        self.end = end

    def address(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """The block of each hash of a word with `length` letters; -1 if there are no such words."""
        shard = min(length, LONGEST_SHARD)
        if not self.blocks[shard]:
            return np.full(hashes.shape, -1)
        return ((hashes >> np.uint64(24)) % np.uint64(self.blocks[shard])).astype(np.int64) + self.start[shard]

    def lengths(self, start: int, end: int) -> Column:
        """Whether some edit of a word can have its block in [start, end)."""
        shards = np.flatnonzero((self.blocks > 0) & (self.start < end) & (self.start + self.blocks > start)).tolist()
        shard = F.least(F.length("word"), F.lit(LONGEST_SHARD))
        shorter = F.least(F.length("word") - 1, F.lit(LONGEST_SHARD))
        return shard.isin(shards) | shorter.isin(shards)


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of each length as rows of letters, with their positions in `column`."""
    lengths = pc.utf8_length(column).to_numpy()
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        text = "".join(column.take(pa.array(at)).to_pylist())
        yield at, np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(-1, length).astype(np.int64)


def _addresses(layout: Layout):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch["word"]):
                hashes = np.bitwise_xor.reduce(letter_keys(np.arange(letters.shape[1]), letters), axis=1)
                address = layout.address(hashes, letters.shape[1])
                columns = [pa.array(address), pa.array(_bits(hashes).view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["address", "bits"])

    return run


def _seen(edited: np.ndarray, length: int, layout: Layout, section: np.ndarray, start: int) -> np.ndarray:
    """Which hashes of edited words the filter section that begins at block `start` has seen."""
    address = layout.address(edited, length) - start
    inside = (address >= 0) & (address < len(section))
    bits = _bits(edited)
    return inside & ((section[np.where(inside, address, 0)] & bits) == bits)


def _edits(letters: np.ndarray, layout: Layout, section: np.ndarray, start: int) -> Iterator[tuple[int, str]]:
    """(row, edited word) for edits of equally long words that the filter section has seen.

    Words that differ by a replaced letter meet when the one with the lesser letter
    there is edited, and those that differ by an inserted one when the longer is.
    """
    count, length = letters.shape
    places = np.arange(length)
    keys = letter_keys(places, letters)
    whole = np.bitwise_xor.reduce(keys, axis=1)
    text = lambda row: "".join(map(chr, row.tolist()))
    step = max(1, EDITS_AT_ONCE // (count * len(LETTERS)))
    for low in range(0, length, step):
        here = places[low : low + step]
        new = letter_keys(here[:, None], LETTERS[None, :])
        edited = (whole[:, None] ^ keys[:, here])[:, :, None] ^ new[None, :, :]
        found = _seen(edited, length, layout, section, start) & (LETTERS > letters[:, here, None])
        for row, place, letter in zip(*np.nonzero(found)):
            at = low + int(place)
            yield int(row), text(letters[row, :at]) + chr(LETTERS[letter]) + text(letters[row, at + 1 :])
    if length > 1:
        before = np.bitwise_xor.accumulate(keys, axis=1) ^ keys
        moved = np.zeros_like(keys)
        moved[:, 1:] = letter_keys(places[:-1], letters[:, 1:])
        after = np.bitwise_xor.accumulate(moved[:, ::-1], axis=1)[:, ::-1] ^ moved
        found = _seen(before ^ after, length - 1, layout, section, start)
        found[:, 1:] &= letters[:, 1:] != letters[:, :-1]  # in a run of one letter, any gives the same word
        for row, at in zip(*np.nonzero(found)):
            yield int(row), text(letters[row, :at]) + text(letters[row, at + 1 :])


def _candidates(layout: Layout, section, start: int, batch_letters: int = 1 << 24):
    """(word, n, near) for the edits of each word that the broadcast filter section has seen."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, letters in _by_length(batch["word"]):
                rows, near, held = [], [], 0
                for row, edited in _edits(letters, layout, section.value, start):
                    rows.append(at[row])
                    near.append(edited)
                    held += len(edited)
                    if held > batch_letters:
                        yield _batch(batch, rows, near)
                        rows, near, held = [], [], 0
                yield _batch(batch, rows, near)

    return run


def _batch(batch: pa.RecordBatch, rows: list[int], near: list[str]) -> pa.RecordBatch:
    own = batch.take(pa.array(rows, pa.int64()))
    return pa.RecordBatch.from_arrays([own["word"], own["n"], pa.array(near, pa.string())], names=["word", "n", "near"])


def near_words(vocabulary: DataFrame, section_blocks: int = SECTION_BLOCKS) -> DataFrame:
    """(word, n, near, near_n) for every two words of `vocabulary` (word, n) that differ by one letter.

    The letter may be inserted, deleted or replaced. Each pair comes once. Words
    are unique and consist of `LETTERS`.
    """
    spark = vocabulary.sparkSession
    shard = F.least(F.length("word"), F.lit(LONGEST_SHARD)).alias("shard")
    sizes = vocabulary.groupBy(shard).agg(F.sum(F.length("word")).alias("letters")).collect()
    layout = Layout({row["shard"]: row["letters"] for row in sizes})
    filters = stored(
        vocabulary.select("word")
        .mapInArrow(_addresses(layout), "address bigint, bits bigint")
        .groupBy("address")
        .agg(F.bit_or("bits").alias("bits")),
        "word-filters",
    )
    found = vocabulary.select("word", "n", F.col("word").alias("near")).limit(0)
    for start in range(0, layout.end, section_blocks):
        end = min(start + section_blocks, layout.end)
        blocks = filters.where(F.col("address").between(start, end - 1)).toArrow()
        section = np.zeros(end - start, np.uint64)
        section[blocks["address"].to_numpy() - start] = blocks["bits"].to_numpy().view(np.uint64)
        shared = spark.sparkContext.broadcast(section)
        probed = vocabulary.where(layout.lengths(start, end)).select("word", "n")
        edits = probed.mapInArrow(_candidates(layout, shared, start), "word string, n bigint, near string")
        found = found.unionByName(stored(edits, "seen-edits"))
        shared.unpersist()
    known = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    return found.join(known, "near").select("word", "n", "near", "near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the steps of `forms` (word, form) lead in the end. They must not lead in a circle."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(further, "root", "left")
        moved = stored(joined.select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = moved.select("word", "root")
        if moved.where("next IS NOT NULL").isEmpty():
            return roots


def spelling_variants(
    words: DataFrame, shortest: int = 7, fewest: int = 2, ratio: int = 10, section_blocks: int = SECTION_BLOCKS
) -> DataFrame:
    """The more usual spelling of every word in `words` (word), one row for each occurrence.

    Words have at least `shortest` letters and `fewest` occurrences. Two words are
    near if they differ by one inserted, deleted or replaced letter. A word's form
    is its near word with the most occurrences (on a tie the first in code-point
    order), if it occurs at least `ratio` times as often; its root is where the
    forms lead in the end, or the word itself.

    Returns word, form (null without one), root, n (occurrences), n_near (near
    words) and form_n. Null words are left out, other columns are ignored, and an
    empty table gives an empty result.
    """
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= fewest), "vocabulary")
    pairs = near_words(vocabulary, section_blocks)
    sides = F.array(
        F.struct("word", F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")).alias("best")),
        F.struct(F.col("near").alias("word"), F.struct((-F.col("n")).alias("less"), F.col("word").alias("form")).alias("best")),
    )
    near = (
        pairs.select(F.inline(sides))
        .groupBy("word")
        .agg(F.min("best").alias("best"), F.count(F.lit(1)).alias("n_near"))
    )
    frequent = -F.col("best.less") >= ratio * F.col("n")
    rows = stored(
        vocabulary.join(near, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = last_forms(rows.where("form IS NOT NULL"))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
