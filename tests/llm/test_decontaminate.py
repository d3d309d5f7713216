from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparselane.llm.decontaminate import Matcher, benchmark_matches, fewest_errors, leaked_items, normalised, without_benchmark

from .rows import ODD_TEXTS, PROSE, documents


def slow_errors(pattern, text):
    row = [0] * (len(text) + 1)
    for n, a in enumerate(pattern, 1):
        new = [n]
        for m, b in enumerate(text, 1):
            new.append(min(row[m - 1] + (a != b), row[m] + 1, new[m - 1] + 1))
        row = new
    return min(row)


@settings(max_examples=300, deadline=None)
@given(st.text("ab", min_size=1, max_size=12), st.text("abc", max_size=20))
def test_edit_distance(pattern, text):
    masks = {}
    for at, character in enumerate(pattern):
        masks[character] = masks.get(character, 0) | 1 << at
    assert fewest_errors(masks, len(pattern), text) == slow_errors(pattern, text)


def test_every_copy_within_budget_is_found():
    rng = random.Random(5)
    matcher = Matcher([(1, PROSE)], 0.06)
    for _ in range(200):
        copy = list(PROSE)
        for _ in range(int(len(PROSE) * 0.06)):
            at = rng.randrange(len(copy))
            copy[at : at + 1] = rng.choice(["", "q", copy[at] + "z"])
        assert matcher("words before " + "".join(copy) + " and after")


def test_items_of_every_length(spark):
    """A copy is found if the plain edit distance to some run of whole words is within the budget."""
    rng = random.Random(9)
    words = "how many moons does the planet saturn have in all and who counted them first".split()
    for length in range(10, 61):
        item = " ".join(rng.choices(words, k=20))[:length].strip()
        matcher = Matcher([(1, item)], 0.06)
        budget = int(len(item) * 0.06)
        for edits in range(budget + 1):
            copy = list(item)
            for at in rng.sample(range(len(copy)), edits):
                copy[at] = rng.choice(["", "q", copy[at] + "z"])
            text = normalised("zz (" + "".join(copy) + ") zz")
            assert slow_errors(item, text) <= budget and matcher(text), (item, text)
        assert not matcher("zz " + item[: len(item) // 2] + " 0000000000 zz")


def test_odd_rows(spark):
    benchmark = spark.createDataFrame([(1, PROSE), (2, None), (3, "too short"), (None, PROSE)], "item_id bigint, text string")
    table = documents(spark, ODD_TEXTS)
    found = table.select("doc_id", F.size(benchmark_matches(F.col("text"), benchmark)).alias("n")).collect()
    assert sorted(((r["doc_id"], r["n"]) for r in found), key=repr) == sorted(
        ((i, 2 if PROSE in normalised(t) else 0) for i, t in ODD_TEXTS), key=repr
    )
    assert without_benchmark(table, benchmark).columns == table.columns
    assert without_benchmark(table, benchmark.limit(0)).count() == len(ODD_TEXTS)
    assert without_benchmark(documents(spark, []), benchmark).count() == 0


def test_short_items(spark):
    """Found unchanged as whole words, also in scripts without spaces; the questions are made up for the test."""
    items = [(1, "Who wrote Faust?"), (2, "水在标准大气压下的沸点是多少摄氏度"), (3, "art"), (4, " "), (5, "日本で一番高い山は何ですか。"), (6, "How many moons does Saturn have")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    texts = {
        "Quiz: who  wrote\nFaust? Goethe.": [1],
        "Who wrote Fausta?": [],
        "How many moon does Saturn have": [6],
        "请问水在标准大气压下的沸点是多少摄氏度呢": [2],
        "a party, smart and arty": [],
        "a party (art)": [3],
        "問題:日本で一番高い山は何ですか。富士山": [5],
    }
    table = documents(spark, list(enumerate(texts)))
    rows = table.select("doc_id", benchmark_matches(F.col("text"), benchmark).alias("found")).collect()
    assert {r["doc_id"]: [m["item_id"] for m in r["found"]] for r in rows} == dict(enumerate(texts.values()))
    assert {r["doc_id"] for r in without_benchmark(table, benchmark).collect()} == {1, 4}


def test_small_blocks_find_the_same(spark):
    items = spark.createDataFrame([(n, PROSE[n:]) for n in range(20)], "item_id bigint, text string")
    table = documents(spark, [(1, PROSE), (2, "x")])
    count = lambda size: [r[0] for r in table.orderBy("doc_id").select(F.size(benchmark_matches(F.col("text"), items, block_bytes=size))).collect()]
    assert count(300) == count(1 << 20) == [20, 0]


def test_whole_table(spark, mid_dir):
    texts = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect()
    items = [(r["item_id"], normalised(r["text"])) for r in spark.read.parquet(f"{mid_dir}/benchmark.parquet").collect()]
    exact = {(i, n) for i, text in texts for n, item in items if item in normalised(text)}
    found = {(r["doc_id"], r["item_id"]) for r in leaked_items(spark, mid_dir).collect()}
    assert exact and exact <= found
