"""Secrets in every version of every document, each text scanned once.

A ledger records the spans found in each text, addressed by its digest, for
each version of the rules. A load scans only texts that the ledger lacks for
the current rules; the findings then go to every document with that text.
"""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselane.llm.common import ROW, stored, with_row
from sparselane.session import new_folder, read_table

SPANS = "array<struct<start:int,end:int,kind:string>>"
LEDGER_SCHEMA = f"blob binary, spans {SPANS}, rules string"


class Rule(NamedTuple):
    """A pattern and the least number of characters of one of its groups; shorter matches are dropped."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0


#: In the order in which spans with the same start are listed.
RULES = (
    Rule(
        "assign",
        r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", shortest=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES_VERSION = "1"


def find_spans(text: str, rules: tuple[Rule, ...] = RULES) -> list[dict]:
    """The spans of all rules in a text, by start and then by the order of the rules; positions count characters."""
    found = []
    for order, rule in enumerate(rules):
        for match in re.finditer(rule.pattern, text):
            if match.end(rule.group) - match.start(rule.group) >= rule.shortest:
                found.append((match.start(), order, match.end(), rule.kind))
    return [{"start": start, "end": end, "kind": kind} for start, _, end, kind in sorted(found)]


def create_ledger(spark: SparkSession, name: str | None = None) -> str:
    """Create an empty ledger table in the shared folder and return its name."""
    name = name or f"secret_ledger_{uuid.uuid4().hex[:12]}"
    empty = spark.sql("SELECT CAST(NULL AS BINARY) AS blob").where("false")
    empty = empty.select("blob", F.lit(None).cast(SPANS).alias("spans"), F.lit(None).cast("string").alias("rules"))
    empty.write.format("parquet").option("path", new_folder(spark, name)).saveAsTable(name)
    return name


def scan(
    documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, version: str = RULES_VERSION
) -> DataFrame:
    """Find secrets in every row of `documents` (doc_id, text) and record new texts in `ledger`.

    `version` names the rules: after a change of rules a new name makes every
    text be scanned again. A null text counts as empty. Rows that repeat, or
    share a doc_id, are versions of their own with their own findings. An
    empty table gives an empty result. Returns __row, doc_id, blob (SHA-256 of
    the text) and spans.
    """
    spark = documents.sparkSession
    rows = with_row(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    versions = stored(rows.select(ROW, "doc_id", F.unhex(F.sha2("text", 256)).alias("blob")), "text-versions")
    known = spark.table(ledger).where(F.col("rules") == version)
    unseen = versions.groupBy("blob").agg(F.min(ROW).alias(ROW)).join(known.select("blob"), "blob", "left_anti")

    @F.arrow_udf(SPANS)
    def spans_of(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        return pa.array((find_spans(text.as_py(), rules) for text in pc.fill_null(texts, "")), kind, size=len(texts))

    scanned = rows.select(ROW, "text").join(unseen, ROW)
    scanned.select("blob", spans_of("text").alias("spans"), F.lit(version).alias("rules")).write.mode(
        "append"
    ).format("parquet").saveAsTable(ledger)
    found = spark.table(ledger).where(F.col("rules") == version).select("blob", "spans")
    return versions.join(found, "blob").select(ROW, "doc_id", "blob", "spans")


def listed(spans: Column) -> Column:
    """Spans as text, kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document, starting from an empty ledger.

    Counts and `base_sha256` cover assigned passwords, access keys and long
    hexadecimal numbers; `spans` lists all kinds.
    """
    found = scan(read_table(spark, tables_dir, "documents"), create_ledger(spark))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
