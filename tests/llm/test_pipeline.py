from __future__ import annotations

import corpus_pipeline

from .rows import PROSE


def test_stages_keep_clean_documents(spark, tmp_path):
    # Texts made up for the test; 2 repeats 1, 3 nearly repeats 1, 5 holds a benchmark item.
    item = "seventeen green bottles stood on the wall until the cat came home and knocked over every one"
    clean = [(n, f"{PROSE[n:]} number {n} " + " ".join(f"word{n}a{k}" for k in range(40)), "en") for n in range(10, 30)]
    base = " ".join(f"token{k} of the story" for k in range(400))
    rows = [(1, base, "en"), (2, base + "\n", "en"), (3, base + " end", "en"), (4, None, "en"), (5, f"so {item} again", "en")]
    spark.createDataFrame(rows + clean, "doc_id bigint, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert kept & {1, 2, 3} and len(kept & {1, 2, 3}) == 1
    assert not kept & {4, 5}
    assert kept >= {n for n, _, _ in clean}
    assert len(corpus_pipeline.STAGES) == 5
