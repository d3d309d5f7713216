from __future__ import annotations

import numpy as np
import pyarrow as pa

from sparselane.llm import toxicity

from .rows import ODD_TEXTS, documents


def test_odd_rows(spark):
    # "grumph" stands for an insult here; it is made up.
    labelled = [(f"you are a grumph {n}", 1) for n in range(30)] + [(f"you are a friend {n}", 0) for n in range(90)]
    table = [(n, text, label) for n, (text, label) in enumerate(labelled + [(None, 1), ("x", None)])]
    table = spark.createDataFrame(table, "doc_id bigint, text string, label int")
    model = toxicity.learn(table.select("doc_id", "text"), table.select("doc_id", "label"))
    rows = toxicity.toxicity(documents(spark, ODD_TEXTS + [(20, "what a GRUMPH!")]), model).collect()
    assert all(0 <= r["toxicity"] <= 1 for r in rows)
    assert [r["doc_id"] for r in rows if r["toxicity"] >= 0.5] == [20]
    empty = {r["toxicity"] for r in rows if not (r["text"] or "").strip()}
    assert len(empty) == 1
    assert toxicity.toxicity(documents(spark, []), model).count() == 0


def test_without_labels_every_score_is_one_half(spark):
    model = toxicity.learn(documents(spark, ODD_TEXTS), spark.createDataFrame([], "doc_id bigint, label int"))
    assert {r["toxicity"] for r in toxicity.toxicity(documents(spark, ODD_TEXTS), model).collect()} == {0.5}


def test_parts_and_neighbours_change_nothing(monkeypatch):
    texts = ["one two three four five", "", "six", "one-two, THREE " * 50, "é", "a" * 300 + " b", "x " + "ab" * 700 + " y"]
    whole = toxicity.features_of(pa.array(texts))
    alone = [toxicity.features_of(pa.array([text]))[0] for text in texts]
    monkeypatch.setattr(toxicity, "PART_BYTES", 301)
    parts = toxicity.features_of(pa.array(texts))
    for a, b, c in zip(whole, alone, parts):
        assert np.array_equal(a, b) and np.array_equal(a, c)


def test_held_out_accuracy(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    truth = spark.read.parquet(f"{tables}/labels.parquet")
    found = toxicity.documents_by_toxicity(spark, tables).where("held_out").join(truth, "doc_id").collect()
    toxic = [r for r in found if r["toxic"] == 1]
    clean = [r for r in found if r["toxic"] == 0]
    assert sum(r["predicted"] for r in toxic) > 0.85 * len(toxic)
    assert sum(r["predicted"] for r in clean) < 0.01 * len(clean)
