from __future__ import annotations

import hashlib

from sparselane.llm.secrets import Rule, create_ledger, documents_with_secrets, find_spans, scan

from .rows import ODD_TEXTS, documents

# None of these credentials is real; all are made up for the tests.
KEY = "AKIA" + "Q7" * 8
TEXT = f"é Password: 'abc123' token=abc {KEY} {'0a' * 12} token=secret=abcdef api_KEY = zzzzzz"


def test_spans():
    found = {(s["kind"], TEXT[s["start"] : s["end"]]) for s in find_spans(TEXT)}
    assert found == {
        ("assign", "Password: 'abc123"),
        ("access", KEY),
        ("hex", "0a" * 12),
        ("assign", "token=secret=abcdef"),
        ("assign", "api_KEY = zzzzzz"),
    }
    assert find_spans("paſſword=abcdefgh") == []  # a long s is no ASCII letter


def test_each_text_is_scanned_once_for_each_version(spark):
    ledger = create_ledger(spark)
    table = documents(spark, ODD_TEXTS + [(20, TEXT), (21, TEXT), (22, TEXT)])
    found = scan(table, ledger).collect()
    assert len(found) == len(ODD_TEXTS) + 3
    assert sorted(len(r["spans"]) for r in found)[-4:] == [0, 5, 5, 5]
    texts = len({t or "" for _, t in ODD_TEXTS} | {TEXT})
    assert spark.table(ledger).count() == texts
    scan(documents(spark, [(1, TEXT), (2, "new")]), ledger).collect()
    assert spark.table(ledger).count() == texts + 1
    again = scan(documents(spark, [(1, TEXT)]), ledger, (Rule("access", "AKIA"),), "2").collect()
    assert [s["kind"] for s in again[0]["spans"]] == ["access"]
    assert spark.table(ledger).count() == texts + 2
    assert scan(documents(spark, []), ledger).count() == 0


def test_whole_table(spark, mid_dir):
    texts = dict(spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect())
    rows = documents_with_secrets(spark, mid_dir).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for row in rows:
        spans = [f"{s['kind']}:{s['start']}:{s['end']}" for s in find_spans(texts[row["doc_id"]] or "")]
        assert row["spans"] == ",".join(spans)
        assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
    assert sum(r["n_assign"] for r in rows) > 0 and sum(r["n_hex"] for r in rows) > 0
