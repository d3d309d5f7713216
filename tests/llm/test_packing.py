from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparselane.llm.packing import WordEncoder, divide, pack, packed_documents, vocabulary_file, windows_of

from .rows import ODD_TEXTS, documents


def joined(pieces):
    """The ids of each document from its pieces, checking that they leave no gap."""
    by_document = defaultdict(list)
    for row in pieces:
        by_document[row["doc_id"]].append((row["start"], row["length"], row["doc_tokens"], bytes(row["ids"])))
    out = {}
    for doc_id, parts in by_document.items():
        at = 0
        for start, length, total, ids in sorted(parts):
            assert start == at and len(ids) == 4 * length
            at += length
        assert at == total
        out[doc_id] = np.frombuffer(b"".join(p[3] for p in sorted(parts)), "<u4").tolist()
    return out


def check_sequences(rows, capacity=2048):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= capacity
    return sum(r["length"] for r in rows) / (capacity * len(sequences))


def test_round_trip_of_odd_rows(spark):
    texts = [(n, text) for n, (_, text) in enumerate(ODD_TEXTS)]
    rows = pack(documents(spark, texts).coalesce(2), vocabulary_file()).collect()
    check_sequences(rows)
    plain = Tokenizer.from_file(vocabulary_file())
    assert joined(rows) == {n: plain.encode(t or "", add_special_tokens=False).ids + [1] for n, t in texts}
    assert pack(documents(spark, []), vocabulary_file()).count() == 0


def test_whole_table(spark, mid_dir):
    rows = packed_documents(spark, mid_dir).collect()
    assert check_sequences(rows) > 0.98
    texts = dict(spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect())
    plain = Tokenizer.from_file(vocabulary_file())
    assert {r["doc_id"] for r in rows} == set(texts)
    for row in rows[:300]:
        ids = np.array(plain.encode(texts[row["doc_id"]], add_special_tokens=False).ids + [1], "<u4")
        part = ids[row["start"] : row["start"] + row["length"]]
        assert row["doc_tokens"] == len(ids) and row["ids_crc32"] == zlib.crc32(part.tobytes())


ENCODER = None


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from("abZé.,'|<> \n\t!s1İ́ ß÷"), st.characters(exclude_categories=["Cs"])), max_size=30), max_size=4))
def test_words_encode_as_whole_texts_do(texts):
    global ENCODER
    if ENCODER is None:
        with open(vocabulary_file(), encoding="utf-8") as file:
            definition = file.read()
        ENCODER = WordEncoder(definition), Tokenizer.from_str(definition)
    fast, plain = ENCODER
    assert [ids.tolist() for ids in fast(pa.array(texts, pa.string()))] == [
        plain.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_more_distinct_words_than_the_cache_holds():
    with open(vocabulary_file(), encoding="utf-8") as file:
        definition = file.read()
    encode, plain = WordEncoder(definition, cached_words=4), Tokenizer.from_str(definition)
    for text in ("one two three", "one two 1 22 333 4444 55555 three", "two six", "one two"):
        assert encode(pa.array([text]))[0].tolist() == plain.encode(text, add_special_tokens=False).ids
        assert len(encode.known) <= 4


def test_differencing_is_even():
    parts = divide([8, 7, 6, 5, 4], 2)
    assert sorted(sum([8, 7, 6, 5, 4][n] for n in part) for part in parts) == [14, 16]
    sizes = [60] * 5
    assert len(windows_of(sizes, 100)) == 5
    assert sorted(n for part in windows_of(sizes, 120) for n in part) == list(range(5))
