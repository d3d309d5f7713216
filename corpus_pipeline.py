"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack.

Every stage takes (spark, docs, tables_dir) and works on all rows that the one
before it kept. All but the last return the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparselane.llm import decontaminate, exact_dedup, language_id, packing, simhash
from sparselane.llm.common import stored
from sparselane.session import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the languages that the labels name."""
    return language_id.in_known_language(docs, language_id.learn(docs.select("text", "lang")))


def drop_equal_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.keep_distinct(docs, exact_dedup.new_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of 3-word shingles differ in up to 3 bits."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontaminate.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 token ids."""
    return packing.pack(docs, packing.vocabulary_file())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_equal_texts),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over `documents`, each one's result stored before the next begins."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
