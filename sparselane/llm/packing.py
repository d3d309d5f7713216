"""Packing of tokenised documents into training sequences of one length.

Documents are cut into pieces, and the pieces of some hundred sequences at a
time are divided by the Karmarkar-Karp differencing method: of all partial
divisions the two most uneven ones are merged, the fullest sequence of one
with the emptiest of the other, until one nearly even division is left. If
its fullest sequence exceeds the capacity, the division is made anew with
one sequence more.
"""

from __future__ import annotations

import heapq
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselane.session import read_table

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
ARROW_PIECES = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")]
    + [("ids", pa.binary())]
)
ENCODERS: dict[str, WordEncoder] = {}
LAST_PLAIN = "\u00ff"
IS_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz"))
IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?*&%$#|)"))


class WordEncoder:
    """Token ids of texts, with each distinct word encoded once.

    The tokenizer never joins characters across white space, so a text's ids
    are those of its words in a row. Up to `cached_words` words are kept for
    later texts.
    """

    def __init__(self, definition: str, cached_words: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.cached_words = cached_words
        self.known: dict[str, bytes] = {}
        names = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(names.values()) + 1, bool)
        self.ends[[i for name, i in names.items() if name.endswith("</w>")]] = True

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of new words: those of plain letters in one go, cut at the word ends, others one by one."""
        out: dict[str, bytes] = {}
        plain = [word for word in words if word.isalpha() and max(word) <= LAST_PLAIN]
        ids = self._encode(" ".join(plain))
        stops = np.flatnonzero(self.ends[ids]) + 1
        if len(stops) == len(plain):
            raw, start = ids.astype("<u4").tobytes(), 0
            for word, stop in zip(plain, (stops * 4).tolist()):
                out[word] = raw[start:stop]
                start = stop
        for word in words:
            if word not in out:
                out[word] = self._encode(word).astype("<u4").tobytes()
        return out

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of each of the distinct `words` as bytes."""
        found = [self.known.get(word) for word in words]
        new = [n for n, ids in enumerate(found) if ids is None]
        if new:
            learned = self._encode_words([words[n] for n in new])
            for n in new:
                found[n] = learned[words[n]]
            if len(self.known) + len(learned) > self.cached_words:
                self.known.clear()
            if len(learned) <= self.cached_words:
                self.known.update(learned)
        return found

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        special = pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False)
        words = pc.ascii_split_whitespace(punctuation_apart(pc.ascii_lower(texts)))
        coded = words.flatten().dictionary_encode()
        encoded = self._words(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.array([len(ids) // 4 for ids in encoded], np.int32)
        pool = np.frombuffer(b"".join(encoded), "<u4")
        codes = coded.indices.to_numpy()
        lengths = sizes[codes]
        ends = np.cumsum(lengths, dtype=np.int32)
        shift = (np.cumsum(sizes, dtype=np.int32) - sizes)[codes] - (ends - lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = pool[np.repeat(shift, lengths) + np.arange(total, dtype=np.int32)]
        offsets = words.offsets.to_numpy()
        bounds = np.concatenate([[0], ends])[offsets - offsets[0]]
        return [
            self._encode(texts[n].as_py()) if special[n] else ids[bounds[n] : bounds[n + 1]]
            for n in range(len(texts))
        ]


def punctuation_apart(texts: pa.Array) -> pa.Array:
    """Put a space between a Latin letter and punctuation after it.

    The tokenizer cuts there anyway, and "word" and "word," then share one
    lookup. Apostrophes stay, since they start contractions.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    letter = IS_LETTER[data]
    # the second byte of an accented Latin letter follows 0xC3, except in the signs for times and divide
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cuts = np.flatnonzero(letter[:-1] & IS_PUNCTUATION[data[1:]]) + 1
    ends = (offsets - offsets[0]).astype(np.int64)
    moved = ends + np.searchsorted(cuts, ends, side="left")
    spaced = np.insert(data, cuts, 32)
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(moved.astype(np.int32).tobytes()), pa.py_buffer(spaced.tobytes())
    )


def divide(sizes: list[int], windows: int) -> list[list[int]]:
    """Divide items into `windows` parts of nearly equal size by largest differencing.

    Returns the positions of the items in each part.
    """
    heap = []
    for item, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[-1] = size
        heap.append((-size, item, sums, [()] * (windows - 1) + [(item,)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, sums, parts = heapq.heappop(heap)
        _, _, other, more = heapq.heappop(heap)
        sums = sums + other[::-1]
        parts = [a + b for a, b in zip(parts, reversed(more))]
        by_size = np.argsort(sums, kind="stable")
        sums = sums[by_size]
        heapq.heappush(
            heap, (int(sums[0] - sums[-1]), order, sums - sums[0], [parts[n] for n in by_size.tolist()])
        )
    return [list(part) for part in heap[0][3]] if heap else []


def windows_of(sizes: list[int], capacity: int) -> list[list[int]]:
    """Divide items, none above `capacity`, into as few nearly equal windows as the method finds."""
    windows = -(-sum(sizes) // capacity)
    while True:
        parts = divide(sizes, windows)
        if all(sum(sizes[n] for n in part) <= capacity for part in parts):
            return parts
        windows += 1


class Packer:
    """Turns the documents of one task into packed pieces."""

    def __init__(self, capacity: int, group_windows: int, first_sequence: int):
        self.capacity = capacity
        self.group_windows = group_windows
        self.sequence = first_sequence
        self.waiting: list[tuple[int | None, int, int, np.ndarray]] = []
        self.waiting_tokens = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Cut full sequences off a document and keep the rest, in pieces of a quarter at most, for dividing."""
        whole = len(ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            self._place(doc_id, start, len(ids), ids[start : start + self.capacity], 0)
            self.sequence += 1
        step = max(1, self.capacity // 4)
        for start in range(whole, len(ids), step):
            piece = ids[start : start + step].copy()
            self.waiting.append((doc_id, start, len(ids), piece))
            self.waiting_tokens += len(piece)
        if self.waiting_tokens >= self.capacity * self.group_windows:
            self.divide_waiting()

    def _place(self, doc_id: int | None, start: int, total: int, ids: np.ndarray, offset: int) -> None:
        self.rows.append((doc_id, start, len(ids), total, self.sequence, offset, ids.astype("<u4").tobytes()))

    def divide_waiting(self) -> None:
        """Pack the waiting pieces into sequences."""
        for part in windows_of([len(piece[3]) for piece in self.waiting], self.capacity):
            offset = 0
            for n in part:
                doc_id, start, total, ids = self.waiting[n]
                self._place(doc_id, start, total, ids, offset)
                offset += len(ids)
            self.sequence += bool(part)
        self.waiting, self.waiting_tokens = [], 0

    def batches(self, at_least: int) -> Iterator[pa.RecordBatch]:
        """The rows so far, once there are enough of them."""
        while self.rows and len(self.rows) >= at_least:
            rows, self.rows = self.rows[:2000], self.rows[2000:]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*rows), ARROW_PIECES)],
                schema=ARROW_PIECES,
            )


def slices(texts: pa.Array, most_bytes: int = 8 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of `texts`, each of one text or at most `most_bytes`, with their positions."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def shared_encoder(name: str, definition) -> WordEncoder:
    """The encoder of one broadcast tokenizer file, built once for each Python worker."""
    if name not in ENCODERS:
        ENCODERS.clear()
        ENCODERS[name] = WordEncoder(definition.value)
    return ENCODERS[name]


def pack(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    group_windows: int = 64,
) -> DataFrame:
    """Pack `documents` (doc_id, text) into sequences of at most `capacity` token ids.

    A document is its token ids without special tokens, then `end_id`; a null
    text counts as empty. Each id lies in exactly one piece. Rows with equal
    or null doc_id are documents of their own, and an empty table gives an
    empty result. Each task packs what it reads, so no document is moved;
    `group_windows` sequences are divided at a time. Returns one row for each
    piece: doc_id, start (ids of the document before it), length, doc_tokens,
    sequence_id, offset in the sequence and ids as little-endian unsigned
    32-bit numbers.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    name = uuid.uuid4().hex

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared_encoder(name, definition)
        packer = Packer(capacity, group_windows, TaskContext.get().partitionId() << 40)
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            for start, part in slices(texts):
                for n, ids in enumerate(encode(part), start):
                    packer.add(batch["doc_id"][n].as_py(), np.append(ids, np.uint32(end_id)))
                yield from packer.batches(2000)
        packer.divide_waiting()
        yield from packer.batches(1)

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(of_partition, PIECES)


def vocabulary_file(tokenizer_dir: str | None = None) -> str:
    """The file `word_bpe_49k.json` in a folder, which the environment variable TOKENIZER_DIR names unless given."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack(read_table(spark, tables_dir, "documents"), vocabulary_file())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
