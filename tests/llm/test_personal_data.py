from __future__ import annotations

import hashlib
import ipaddress
import re

from pyspark.sql import functions as F

from sparselane.llm.personal_data import (
    CALLING_CODE,
    CARD_ISSUER,
    SERVICE_MAIL,
    SPECIAL_NETWORK,
    documents_with_personal_data,
    estimate,
    personal_data,
)

from .rows import ODD_TEXTS, documents

# All addresses and numbers are made up for the tests.
TEXTS = [
    (20, "é\U0001f600 write to a.b@c.com_x@d.org, a@b@c.de or 4111 1111 1111 1111 now"),
    (21, "1.2.3.4.5 and 256.1.1.1 and 12.34.56.78.90.12.34.56"),
    (22, "+1 (243) 555-5526, +12 34, ++49 30 1234567 +"),
    (23, "4111-1111-1111-1112 " + "7" * 5000),
    (24, "call (243) 555-5526 today"),
    (25, "1 " * 3000 + "@" * 3000 + "a" * 20000),
]


def luhn(digits):
    doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def slow_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return {
        kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text or "") if test(m)]
        for kind, (pattern, test) in tests.items()
    }


def check(row, text):
    expected = slow_spans(text)
    for kind, spans in expected.items():
        assert row[f"n_{kind}"] == len(spans)
    base = [span for spans in expected.values() for span in spans]
    assert row["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
    assert row["spans"].split(",")[: len(base)] == (base or [""])[: len(base)]


def test_odd_rows(spark):
    rows = personal_data(documents(spark, ODD_TEXTS + TEXTS)).collect()
    assert len(rows) == len(ODD_TEXTS) + len(TEXTS)
    found = {r["doc_id"]: {f"{s['kind']}:{s['start']}:{s['end']}" for s in r["spans"] if s["strict"]} for r in rows}
    for doc_id, text in TEXTS:
        assert found[doc_id] == {span for spans in slow_spans(text).values() for span in spans}
    assert personal_data(documents(spark, [])).count() == 0
    assert [r["spans"] for r in personal_data(documents(spark, [(1, "none")])).collect()] == [[]]


def test_whole_table(spark, mid_dir):
    texts = dict(spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect())
    rows = documents_with_personal_data(spark, mid_dir).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for row in rows:
        check(row, texts[row["doc_id"]])


def test_reliability_of_labelers():
    """Two labelers that agree outvote one that contradicts them at random."""
    patterns = [((1, 1, v, 0), 50) for v in (-1, 1)] + [((-1, -1, v, 0), 50) for v in (-1, 1)]
    log_odds = estimate(patterns).log_odds
    assert log_odds["form", 1] > 2 and log_odds["listed", -1] < -2
    assert abs(log_odds["context", 1]) < 0.5


def test_lists():
    """Addresses and numbers on the lists and close to them, all made up for the test."""
    special = ipaddress.ip_address
    for first in range(256):
        for second in (0, 16, 18, 31, 32, 51, 63, 64, 88, 127, 128, 168, 254):
            address = f"{first}.{second}.7.9"
            expected = not special(address).is_global or first >= 224
            assert bool(re.search(SPECIAL_NETWORK, address)) == expected, address
    assert re.search(SERVICE_MAIL, "Support@shop.fr") and re.search(SERVICE_MAIL, "ann@example.org")
    assert not re.search(SERVICE_MAIL, "ann.support@shop.fr")
    assert all(re.search(CALLING_CODE, f"+{code} 5550100") for code in (1, 7, 20, 44, 49, 81, 98, 212, 353, 420, 971))
    assert not any(re.search(CALLING_CODE, f"+{code} 5550100") for code in (2, 21, 83, 999 * 10))
    assert all(re.match(CARD_ISSUER, start + "0" * 12) for start in ("4", "2221", "2720", "34", "3528", "6011", "62"))
    assert not any(re.match(CARD_ISSUER, start + "9" * 12) for start in ("1", "2220", "2721", "3527", "7", "9"))


def test_shape_decides_where_labelers_are_silent(spark):
    """Grouped numbers follow a cue elsewhere, unbroken ones an order number; then both stand without any cue."""
    grouped = lambda n: f"9{n:03d} 1234 5678 90{n % 10}"
    unbroken = lambda n: f"9{n:03d}" + "0" * 30
    texts = [(n, f"account {grouped(n)}") for n in range(100)]
    texts += [(100 + n, f"order no {unbroken(n)}") for n in range(100)]
    texts += [(900, f"then {grouped(7)}"), (901, f"then {unbroken(7)}")]
    spans = {r["doc_id"]: r["spans"] for r in personal_data(documents(spark, texts), least_probability=0.0).collect()}
    assert spans[900][0]["kind"] == spans[901][0]["kind"] == "account"
    assert spans[900][0]["probability"] > spans[901][0]["probability"]
