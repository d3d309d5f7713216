from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from sparselane.llm.exact_dedup import create_index, deduplicate, documents_by_text, keep_distinct, new_index, open_index

from .rows import ODD_TEXTS, PROSE, documents


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()
        groups[digest].append((-len(text or ""), doc_id is None, doc_id or 0))
    out = []
    for digest, members in groups.items():
        _, missing, keep = min(members)
        out += [(digest, None if missing else keep, len(members))] * len(members)
    return sorted(out, key=repr)


def test_odd_rows(spark):
    rows = deduplicate(documents(spark, ODD_TEXTS), new_index(spark)).collect()
    assert sorted([(r["digest"].hex(), r["keep_id"], r["group_size"]) for r in rows], key=repr) == brute_force(ODD_TEXTS)
    assert sum(r["kept"] for r in rows) == len({r["digest"].hex() for r in rows})


def test_second_load_adds_only_new_texts(spark):
    index = new_index(spark)
    first = keep_distinct(documents(spark, [(1, PROSE), (2, "b")]), index)
    assert sorted(r["doc_id"] for r in first.collect()) == [1, 2]
    load = [(0, PROSE + " "), (3, "c"), (4, "c"), (5, "b")]
    again = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in deduplicate(documents(spark, load), index).collect()}
    assert again == {0: (1, False), 3: (3, True), 4: (3, False), 5: (2, False)}
    assert spark.table(index).count() == 3


def test_a_load_that_stopped_can_be_repeated(spark, tmp_path):
    folder = str(tmp_path / "index")
    index = create_index(spark, "repeated_loads", 4, folder)
    rows = documents(spark, [(1, "a"), (2, "a "), (3, "b")])
    deduplicate(rows, index, load="monday")  # its result is never used
    spark.sql(f"DROP TABLE {index}")  # as in a new session, only the files are left
    open_index(spark, index, 4, folder)
    again = {r["doc_id"]: r["kept"] for r in deduplicate(rows, index, load="monday").collect()}
    assert again == {1: False, 2: True, 3: True}
    assert spark.table(index).count() == 2
    assert not any(r["kept"] for r in deduplicate(rows, index, load="tuesday").collect())


def test_empty_table_and_columns(spark):
    table = documents(spark, [])
    assert keep_distinct(table, new_index(spark)).columns == table.columns
    assert deduplicate(table, new_index(spark)).count() == 0


def test_whole_table(spark, mid_dir):
    texts = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect()
    rows = documents_by_text(spark, mid_dir).collect()
    assert sorted([(r["text_sha256"], r["keep_id"], r["group_size"]) for r in rows], key=repr) == brute_force(texts)
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in rows)
