"""Benchmark passages in training documents, found by approximate matching.

An item may differ from its copy by a share of its characters. Cut into one
piece more than the errors allowed, at least one piece must occur unchanged
(pigeonhole). All pieces of all items are looked up in one pass over a text,
and the surroundings of each hit are checked with Myers' bit-parallel edit
distance. An item must also begin and end where words do, give or take the
errors allowed, so that a short one is not found inside longer words.
"""

from __future__ import annotations

import math
import re
import unicodedata
import uuid

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselane.session import read_table

MATCHES = "array<struct<item_id:bigint,errors:int>>"
MATCHERS: dict[str, Matcher] = {}
#: Letters of scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile(
    "[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
    "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)


def normalised(text: str | None) -> str:
    """Lower case, with white space runs as one space."""
    return " ".join((text or "").lower().split())


def _in_spaced_word(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN" and not UNSPACED.match(character)


def whole_words(text: str, start: int, end: int, errors: int = 0) -> bool:
    """Whether text[start:end] begins and ends outside of words, or at most `errors` characters from there."""
    return all(
        any(
            not 0 < at < len(text) or not (_in_spaced_word(text[at - 1]) and _in_spaced_word(text[at]))
            for at in range(bound - errors, bound + errors + 1)
        )
        for bound in (start, end)
    )


def fewest_errors(pattern_masks: dict[str, int], length: int, text: str) -> int:
    """The smallest edit distance of a pattern to any part of `text` (Myers, 1999)."""
    full = (1 << length) - 1
    last = 1 << (length - 1)
    positive, negative, score = full, 0, length
    best = score
    for character in text:
        equal = pattern_masks.get(character, 0)
        vertical = equal | negative
        horizontal = (((equal & positive) + positive) ^ positive) | equal
        up = negative | ~(horizontal | positive) & full
        down = positive & horizontal
        if up & last:
            score += 1
        elif down & last:
            score -= 1
            best = min(best, score)
        up = up << 1 & full
        positive = down << 1 & full | ~(vertical | up) & full
        negative = up & vertical
    return best


class Matcher:
    """Finds items in texts as whole words, with up to `error_rate` edits for each character of the item."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            budget = int(len(text) * error_rate)
            masks: dict[str, int] = {}
            for at, character in enumerate(text):
                masks[character] = masks.get(character, 0) | 1 << at
            bounds = [round(n * len(text) / (budget + 1)) for n in range(budget + 2)]
            for start, end in zip(bounds, bounds[1:]):
                pieces.setdefault(text[start:end], []).append((len(self.items), start))
            self.items.append((item_id, len(text), budget, masks))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def __call__(self, text: str | None) -> list[dict[str, int]]:
        """The items found in a text, each once, with the errors of its first place."""
        if not self.items:
            return []
        text = normalised(text)
        found: dict[int, int] = {}
        seen = set()
        for end, (size, places) in self.automaton.iter(text):
            for item, offset in places:
                start = end + 1 - size - offset
                if item in found or (item, start) in seen:
                    continue
                seen.add((item, start))
                _, length, budget, masks = self.items[item]
                if not whole_words(text, start, start + length, budget):
                    continue
                around = text[max(0, start - budget) : start + length + budget]
                errors = fewest_errors(masks, length, around)
                if errors <= budget:
                    found[item] = errors
        return [{"item_id": self.items[item][0], "errors": errors} for item, errors in sorted(found.items())]


def benchmark_matches(
    text: Column, benchmark: DataFrame, error_rate: float = 0.06, block_bytes: int = 16 << 20
) -> Column:
    """An array of the `benchmark` items (item_id, text) that occur in each text, with their errors.

    Upper and lower case and the amount of white space don't matter. An item
    is found as whole words with up to `error_rate` edits for each of its
    characters, so one of a single common word is found in most texts. Null and empty items are never found. Repeated items are found once
    for each row. A null text and an empty benchmark give empty arrays. The
    benchmark is sent to the executors in blocks of about `block_bytes`, and
    each block is looked up in every text.
    """
    spark = benchmark.sparkSession
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    found = [
        _matches_in_block(spark, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == n), error_rate)(text)
        for n in range(blocks)
    ]
    return F.concat(*found) if blocks > 1 else found[0]


def shared_matcher(name: str, items, error_rate: float) -> Matcher:
    """The matcher of one broadcast block of items, built once for each Python worker."""
    if name not in MATCHERS:
        MATCHERS.clear()
        MATCHERS[name] = Matcher(items.value, error_rate)
    return MATCHERS[name]


def _matches_in_block(spark: SparkSession, items: DataFrame, error_rate: float):
    texts = [(row["item_id"], normalised(row["text"])) for row in items.toLocalIterator()]
    shared = spark.sparkContext.broadcast([(i, text) for i, text in texts if text])

    name = uuid.uuid4().hex

    @F.arrow_udf(MATCHES)
    def matches(texts: pa.Array) -> pa.Array:
        find = shared_matcher(name, shared, error_rate)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("errors", pa.int32())]))
        return pa.array([find(text.as_py()) for text in texts], kind)

    return matches


def without_benchmark(documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.06) -> DataFrame:
    """The rows of `documents` in which no benchmark item occurs, with all their columns."""
    return documents.where(F.size(benchmark_matches(documents["text"], benchmark, error_rate)) == 0)


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and its errors."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    matches = benchmark_matches(F.col("text"), read_table(spark, tables_dir, "benchmark"))
    return documents.select("doc_id", F.inline(matches))
