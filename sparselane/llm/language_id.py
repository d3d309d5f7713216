"""Language identification with a string kernel.

Two texts are as similar as the letter sequences of two to four characters
that both contain (a blended-spectrum presence kernel). A sample of labelled
texts gives landmarks, on which kernel ridge regression fits one score for
each language against the rest (the Nyström approximation). Texts are judged
in blocks, since a very long text contains nearly every short sequence.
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

UNKNOWN = "und"
LENGTHS = (2, 3, 4)
FEATURE_BITS = 14
BLOCK_BYTES = 1024
BLOCKS_AT_ONCE = 64


def _letter_codes() -> np.ndarray:
    """6-bit codes: 0 for all but letters, and the same for both cases of Latin letters, accented ones included."""
    codes = np.zeros(256, np.uint32)
    for first in (ord("a"), ord("A")):
        codes[first : first + 26] = np.arange(1, 27)
    codes[128:] = 32 + (np.arange(128, 256) & 31)
    return codes


LETTER_CODES = _letter_codes()


class Model(NamedTuple):
    """The languages, and for each letter sequence the score that it adds for each language."""

    languages: list[str]
    weights: np.ndarray


def block_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some blocks at a time: the text of each, its number of letters, and which sequences it contains."""
    data, bounds = text_bytes(texts)
    data = np.append(data, np.zeros(max(LENGTHS), np.uint8))
    counts = -(-np.diff(bounds) // BLOCK_BYTES)
    owners = np.repeat(np.arange(len(counts)), counts)
    starts = bounds[owners] + BLOCK_BYTES * (np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts))
    ends = np.minimum(starts + BLOCK_BYTES, bounds[owners + 1])
    for first in range(0, len(owners), BLOCKS_AT_ONCE):
        part = slice(first, first + BLOCKS_AT_ONCE)
        low, high = starts[part][0], ends[part][-1]
        codes = LETTER_CODES[data[low : high + max(LENGTHS)]]
        size = high - low
        rows = np.repeat(np.arange(len(owners[part]), dtype=np.int64) << FEATURE_BITS, ends[part] - starts[part])
        present = np.zeros((len(owners[part]), 1 << FEATURE_BITS), np.float32)
        text_ends = np.unique(bounds[owners[part] + 1]) - low
        grams = codes[:size].copy()
        for length in range(2, max(LENGTHS) + 1):
            grams |= codes[length - 1 : length - 1 + size] << np.uint32(6 * (length - 1))
            if length in LENGTHS:
                slots = (grams * np.uint32(2654435761) + np.uint32(length * 40503)) >> np.uint32(32 - FEATURE_BITS)
                beyond = (text_ends[:, None] - np.arange(1, length)).ravel()
                slots[beyond[(beyond >= 0) & (beyond < size)]] = 0  # these would run into the next text
                present.ravel()[rows + slots] = 1
        letters = np.add.reduceat((codes[:size] > 0).astype(np.int64), starts[part] - low)
        yield owners[part], letters, present


def fit(texts: list[str], labels: list[str], landmarks: int = 256, ridge: float = 0.01) -> Model:
    """Fit a model on labelled texts. Without any text the model knows no language."""
    languages = sorted(set(labels))
    if not languages:
        return Model([], np.zeros((1 << FEATURE_BITS, 0), np.float32))
    array = pa.array(texts, pa.string())
    classes = np.searchsorted(languages, labels)
    marks = _landmarks(array, classes, len(languages), landmarks)
    sizes = np.sqrt(marks.sum(axis=1, keepdims=True))
    marks /= sizes
    kernel, targets = [], []
    for owners, _, present in block_features(array):
        kernel.append(present @ marks.T / np.sqrt(present.sum(axis=1, keepdims=True)))
        targets.append(np.where(classes[owners][:, None] == np.arange(len(languages)), 1.0, -1.0))
    k, y = np.concatenate(kernel).astype(np.float64), np.concatenate(targets)
    among = (marks @ marks.T).astype(np.float64)
    normal = k.T @ k / len(k) + ridge * among + 1e-6 * np.eye(len(among))
    return Model(languages, (marks.T @ np.linalg.solve(normal, k.T @ y / len(k))).astype(np.float32))


def _landmarks(texts: pa.Array, classes: np.ndarray, languages: int, most: int) -> np.ndarray:
    """The sequences of the first blocks of each language, as many of each as fit."""
    share, taken, chosen = max(1, most // languages), np.zeros(languages, int), []
    for owners, _, present in block_features(texts):
        for owner, row in zip(classes[owners], present):
            if taken[owner] < share:
                taken[owner] += 1
                chosen.append(row.copy())
    return np.array(chosen)


def scores(model: Model, texts: pa.Array) -> np.ndarray:
    """The mean score of each text's blocks for each language, weighted by their letters; about 1 for its own."""
    total = np.zeros((len(texts), len(model.languages)))
    weight = np.zeros(len(texts))
    columns = np.hstack([model.weights, np.ones((len(model.weights), 1), np.float32)])
    for owners, letters, present in block_features(texts):
        product = present @ columns
        np.add.at(total, owners, product[:, :-1] / np.sqrt(product[:, -1:]) * letters[:, None])
        np.add.at(weight, owners, letters)
    return total / np.maximum(weight, 1)[:, None]


def learn(labelled: DataFrame, texts_per_language: int = 400, longest: int = 100_000) -> Model:
    """Fit a model on a sample of `labelled` (text, lang).

    About `texts_per_language` texts of each language are drawn, none above
    `longest` bytes, so the sample has a fixed size. Rows without text or
    lang are left out.
    """
    usable = labelled.where("lang IS NOT NULL")
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    shares = {lang: min(1.0, texts_per_language / count) for lang, count in counts.items()}
    short = F.octet_length("text").between(1, longest)
    rows = usable.sampleBy("lang", shares, seed=7).where(short).select("text", "lang").collect() if shares else []
    return fit([row["text"] for row in rows], [row["lang"] for row in rows])


def with_language(documents: DataFrame, model: Model) -> DataFrame:
    """Add `lang_pred` and `lang_score` (0 to 1) to `documents`, judging the whole text and nothing else.

    A text that is null or has no letter gets "und" and 0, as does every text
    if the model knows no language. Columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def judge(texts: pa.Array) -> pa.Array:
        found = scores(shared.value, pc.fill_null(texts, ""))
        names = pa.array(shared.value.languages, pa.string()).take(pa.array(found.argmax(axis=1)))
        return pa.StructArray.from_arrays(
            [names, pa.array(np.clip((found.max(axis=1) + 1) / 2, 0, 1))], names=["lang", "score"]
        )

    columns = [F.col(f"`{c}`") for c in documents.columns if c not in ("lang_pred", "lang_score")]
    if not model.languages:
        return documents.select(*columns, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("lang_score"))
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    judged = documents.select(*columns, judge("text").alias("__judged"), has_letter.alias("__letter"))
    return judged.select(
        *columns,
        F.when(F.col("__letter"), F.col("__judged.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("__letter"), F.col("__judged.score")).otherwise(0.0).alias("lang_score"),
    )


def in_known_language(documents: DataFrame, model: Model, least_score: float = 0.4) -> DataFrame:
    """The rows of `documents` written in a language that the model knows, with their columns.

    Texts without letters go, and those that resemble no known language. A
    model that knows no language keeps every text with a letter.
    """
    columns = [F.col(f"`{c}`") for c in documents.columns]
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    judged = with_language(documents.select(F.struct(*columns).alias("row"), "text"), model)
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= least_score)
    return judged.where(known).select("row.*")


def documents_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    `held_out` marks the third that the model never saw.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = learn(documents.where(~held_out).select("text", "lang"))
    return with_language(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
