"""Toxicity scores from a sparse linear model.

Texts are described by hashed words, neighbouring pairs of words, and pairs
with one or two words between them. A word also counts by its first letters,
so that inflected and compound forms of one stem share what is learned. Logistic regression is fitted by the
FTRL-proximal method (McMahan et al., 2013): each weight has a learning rate
of its own, and weights without enough evidence stay exactly zero, so the
model is small enough to send to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselane.llm.common import text_bytes
from sparselane.session import read_table

FEATURE_BITS = 20
PART_BYTES = 1 << 20
FARTHEST = 3
STEM_BYTES = (4, 6)
BASE = 0x9E3779B97F4A7C15


def _word_codes() -> np.ndarray:
    """A code for each byte of a word, the same for upper and lower case; 0 for bytes between words."""
    codes = np.zeros(256, np.uint64)
    codes[ord("0") : ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
    for first in (ord("a"), ord("A")):
        codes[first : first + 26] = np.arange(ord("a"), ord("z") + 1)
    codes[128:] = np.arange(128, 256)
    return codes


WORD_CODES = _word_codes()
# cumulative products wrap around at 64 bits; since the base is odd, its inverse exists there
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count, base, np.uint64)))


POWERS, INVERSES = _powers(BASE, PART_BYTES), _powers(pow(BASE, -1, 1 << 64), PART_BYTES)


class Model(NamedTuple):
    """The weights that aren't zero, by feature number, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def hashed_grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and feature number of every word, stem and pair of words, some at a time."""
    data, bounds = text_bytes(texts)
    start, size, powers, inverses = 0, PART_BYTES, POWERS, INVERSES
    hashes, owners = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    while start < len(data):
        codes = WORD_CODES[data[start : start + size]]
        inside = codes > 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        text_starts = bounds[np.searchsorted(bounds, start) : np.searchsorted(bounds, start + len(codes))] - start
        begins[text_starts] = inside[text_starts]
        first = np.flatnonzero(begins)
        used = len(codes)
        if start + used < len(data) and inside[-1]:  # the last word may go on
            if not first[-1]:
                size *= 2
                if size >= len(powers):
                    powers, inverses = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)
                continue
            used, first = int(first[-1]), first[:-1]
        if len(first):
            new = np.add.reduceat(codes[:used] * powers[:used], first) * inverses[first]
            new ^= new >> np.uint64(29)
            known = len(hashes)
            hashes = np.concatenate([hashes, new])
            owners = np.concatenate([owners, np.searchsorted(bounds, first + start, side="right") - 1])
            yield owners[known:], _feature(new)
            room = np.minimum(bounds[owners[known:] + 1] - start, len(codes)) - first
            for stem in STEM_BYTES:
                long = np.flatnonzero(room >= stem)
                letters = codes[first[long][:, None] + np.arange(stem)]
                whole = letters.all(axis=1)
                yield owners[known:][long[whole]], _feature(letters[whole] @ POWERS[1 : stem + 1] + np.uint64(stem))
            for apart in range(1, FARTHEST + 1):
                second = np.arange(max(known, apart), len(hashes))
                second = second[owners[second] == owners[second - apart]]
                pairs = hashes[second - apart] * np.uint64(2 * apart + 1) + hashes[second] * np.uint64(BASE)
                yield owners[second], _feature(pairs)
            hashes, owners = hashes[-FARTHEST:], owners[-FARTHEST:]
        start, size = start + used, PART_BYTES


def _feature(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def fit(
    examples: list[np.ndarray],
    labels: list[int],
    passes: int = 4,
    rate: float = 1.0,
    smoothing: float = 1.0,
    l1: float = 8.0,
    l2: float = 1.0,
) -> Model:
    """Fit weights to `examples`, each an array of distinct feature numbers. Without examples every score is one half."""
    bias = 1 << FEATURE_BITS
    gradients, squares = np.zeros(bias + 1), np.zeros(bias + 1)

    def weights_of(at: np.ndarray, threshold: np.ndarray | float) -> np.ndarray:
        beyond = np.maximum(np.abs(gradients[at]) - threshold, 0)
        return -np.sign(gradients[at]) * beyond / ((smoothing + np.sqrt(squares[at])) / rate + l2)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for n in order.permutation(len(examples)):
            at = np.append(examples[n], bias)
            threshold = np.full(len(at), l1)
            threshold[-1] = 0
            weights = weights_of(at, threshold)
            error = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - labels[n]
            before = np.sqrt(squares[at])
            squares[at] += error * error
            gradients[at] += error - (np.sqrt(squares[at]) - before) / rate * weights
    weights = weights_of(np.arange(bias), l1)
    kept = np.flatnonzero(weights)
    return Model(kept, weights[kept], float(weights_of(np.array([bias]), 0.0)[0]))


def features_of(texts: pa.Array) -> list[np.ndarray]:
    """The distinct feature numbers of each text."""
    keys = np.unique(np.concatenate([np.zeros(0, np.int64), *(o << FEATURE_BITS | f for o, f in hashed_grams(texts))]))
    cuts = np.searchsorted(keys, np.arange(1, len(texts)) << FEATURE_BITS)
    return np.split(keys & ((1 << FEATURE_BITS) - 1), cuts)


def learn(documents: DataFrame, labels: DataFrame, texts_per_label: int = 2500, longest: int = 100_000) -> Model:
    """Fit a model on a sample of `documents` (doc_id, text) with `labels` (doc_id, label 0 or 1).

    About `texts_per_label` labels of each value are drawn, and texts above
    `longest` bytes are left out, so the sample has a fixed size. It is sent to
    the documents, which are read once and not moved.
    """
    usable = labels.where("label IN (0, 1)")
    counts = {row["label"]: row["count"] for row in usable.groupBy("label").count().collect()}
    shares = {label: min(1.0, texts_per_label / count) for label, count in counts.items()}
    drawn = usable.sampleBy("label", shares, seed=7) if shares else usable
    sample = documents.where(F.octet_length("text") <= longest).join(F.broadcast(drawn), "doc_id")
    rows = sample.select("text", "label").collect()
    examples: list[np.ndarray] = []
    for start in range(0, len(rows), 200):
        examples += features_of(pa.array([row["text"] for row in rows[start : start + 200]]))
    return fit(examples, [row["label"] for row in rows])


def scores(weights: np.ndarray, intercept: float, texts: pa.Array) -> np.ndarray:
    """The probability of label 1 for each text; each feature counts once in a text."""
    hits = [np.zeros(0, np.int64)]
    for owners, features in hashed_grams(texts):
        found = np.flatnonzero(weights[features])
        hits.append(owners[found] << FEATURE_BITS | features[found])
    keys = np.unique(np.concatenate(hits))
    total = np.bincount(keys >> FEATURE_BITS, weights[keys & ((1 << FEATURE_BITS) - 1)], len(texts))
    return 1 / (1 + np.exp(-np.clip(total + intercept, -35, 35)))


def toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """Add `toxicity` (0 to 1) to `documents`, judging the whole text and nothing else.

    A null text counts as empty and gets the score of the intercept. A column
    of this name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        weights = np.zeros(1 << FEATURE_BITS)
        weights[shared.value.features] = shared.value.weights
        return pa.array(scores(weights, shared.value.intercept, pc.fill_null(texts, "")))

    return documents.withColumn("toxicity", judge("text"))


def documents_by_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones.

    `held_out` marks the fifth that the model never saw; `predicted` is 1 from
    a score of one half on.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = learn(documents, labels.select("doc_id", F.col("toxic").alias("label")))
    return toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
