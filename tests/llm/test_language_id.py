from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sparselane.llm import language_id

from .rows import ODD_TEXTS, documents

# Sentences made up for these tests.
ENGLISH = "the old house near the river was sold to a family from the city and they like the garden "
GERMAN = "das alte haus am fluss wurde an eine familie aus der stadt verkauft und sie mag den garten "


def test_odd_rows(spark):
    labelled = spark.createDataFrame([(ENGLISH, "en"), (GERMAN, "de"), (None, "en"), ("x", None), ("", "de")], "text string, lang string")
    model = language_id.learn(labelled)
    assert model.languages == ["de", "en"]
    rows = language_id.with_language(documents(spark, ODD_TEXTS + [(20, "der garten der familie")]), model).collect()
    for row in rows:
        has_letter = any(c.isalpha() for c in row["text"] or "")
        assert (row["lang_pred"] == "und") == (not has_letter)
        assert 0 <= row["lang_score"] <= 1
    assert [r["lang_pred"] for r in rows if r["doc_id"] in (1, 20)] == ["en", "de"]
    table = documents(spark, ODD_TEXTS)
    kept = language_id.in_known_language(table, model)
    assert kept.columns == table.columns
    assert {1, 3}.issubset(r["doc_id"] for r in kept.collect()) and kept.where("text IS NULL OR text = ''").count() == 0


def test_without_labels_every_text_is_unknown(spark):
    model = language_id.learn(spark.createDataFrame([], "text string, lang string"))
    table = documents(spark, ODD_TEXTS)
    assert {r[0] for r in language_id.with_language(table, model).select("lang_pred").collect()} == {"und"}
    assert language_id.in_known_language(table, model).count() == sum(any(c.isalpha() for c in t or "") for _, t in ODD_TEXTS)


def test_neighbours_in_a_batch_change_nothing():
    model = language_id.fit([ENGLISH, GERMAN], ["en", "de"])
    texts = ["a", "", ENGLISH * 30, "é", GERMAN]
    together = language_id.scores(model, pa.array(texts))
    alone = np.concatenate([language_id.scores(model, pa.array([text])) for text in texts])
    assert np.allclose(together, alone, atol=1e-5)


def test_held_out_accuracy(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = language_id.documents_by_language(spark, tables).join(truth, "doc_id").where("held_out AND lang IS NOT NULL")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.98
