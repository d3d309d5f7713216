from __future__ import annotations

import re

from sparselane.llm.licenses import NOTICES as DEFAULT_NOTICES
from sparselane.llm.licenses import NOT_WORD, PHRASES, documents_by_license, license_facts, window_length, words_of

from .rows import ODD_TEXTS, documents

NOTICES = [
    (20, "Some text.\nReleased under the MIT License.\nmore"),
    (21, "cc by nc cc-by-nc CC BY  NC x"),
    (22, "This work is licensed by all under the GNU General Public License, v3"),
    (23, "under the apache license"),
    (24, "mit der lizenz " * 50),
]


def slow_places(text):
    words = [w for w in re.split(NOT_WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    places = [
        (at, label)
        for phrase, label in PHRASES.items()
        for at in range(len(words))
        if words[at : at + len(phrase.split())] == phrase.split()
    ]
    starts = [at for at, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_odd_rows(spark):
    found = license_facts(documents(spark, ODD_TEXTS + NOTICES)).collect()
    assert len(found) == len(ODD_TEXTS) + len(NOTICES)
    assert sorted(r["n_words"] for r in found) == sorted(slow_places(t)[0] for _, t in ODD_TEXTS + NOTICES)
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[20]["notices"] == ["mit"] and by_id[20]["containment"] == 1.0
    assert [(p["label"], p["places"], p["first"], p["last"]) for p in by_id[21]["places"]] == [("cc-by-nc", 3, 0, 6)]
    assert by_id[22]["notices"] == ["gpl"] and by_id[23]["notices"] == [] and by_id[24]["notices"] == []
    assert license_facts(documents(spark, [])).count() == 0


def test_wrapped_headers(spark):
    """The usual headers, with their usual line breaks and with others."""
    headers = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
        "of this software and associated documentation files",
        "gpl": "# This program is free software: you can redistribute it and/or modify\n"
        "# it under the terms of the GNU General Public License as published by",
        "bsd": " * Redistribution and use in source and binary forms, with or without\r\n"
        " * modification, are permitted provided that the following conditions",
        "mpl-2": "/* This Source Code Form is subject to the terms of the Mozilla Public\n"
        " * License, v. 2.0. If a copy of the MPL was not distributed with this",
    }
    wrapped = [(label, "import os\n\n" + text + "\nmore") for label, text in headers.items()]
    wrapped += [(label, text.replace(" ", "\n")) for label, text in headers.items()]
    wrapped += [(label, "rem " + "\nrem ".join(re.findall(r"(?:\S+\s*){1,4}", text))) for label, text in headers.items()]
    found = license_facts(documents(spark, [(n, text) for n, (_, text) in enumerate(wrapped)])).collect()
    assert {r["doc_id"]: r["notices"] for r in found} == {n: [label] for n, (label, _) in enumerate(wrapped)}


def test_similar_licenses_keep_their_own_labels(spark):
    """Headers that open like a more common license, with text on both sides so that windows start early and late."""
    headers = {
        "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by",
        "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as",
        "agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as",
        "boost": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    }
    short = {label: f"This work is licensed under the GNU {name}General Public License" for label, name in [("gpl", ""), ("lgpl", "Lesser "), ("agpl", "Affero ")]}
    texts = []
    for before in (0, 1, 7, 20, 33, 38, 39, 40, 41, 75):
        texts += [(label, "x " * before + text + " y" * 90) for kind in (headers, short) for label, text in kind.items()]
    found = license_facts(documents(spark, [(n, text) for n, (_, text) in enumerate(texts)])).collect()
    assert {r["doc_id"]: r["notices"] for r in found} == {n: [label] for n, (label, _) in enumerate(texts)}


def test_both_of_two_similar_headers_are_found(spark):
    gpl, lgpl = (text for label, text in DEFAULT_NOTICES if label in ("gpl", "lgpl") and "redistribute" in text)
    (row,) = license_facts(documents(spark, [(1, f"{gpl} {'x ' * 20} {lgpl}")])).collect()
    assert sorted(row["notices"]) == ["gpl", "lgpl"]


def test_scattered_words_are_no_notice(spark):
    words = words_of("This work is licensed under the GNU General Public License")
    (row,) = license_facts(documents(spark, [(1, " ".join(word + " z" * 90 for word in words))])).collect()
    assert row["notices"] == [] and row["containment"] == 0


def test_join_finds_what_comparing_every_window_finds(spark, mid_dir):
    """Every window of every text against every notice, without the filters."""
    notices = (("a", "the of and to licensed"), ("b", "under the license version"), ("c", "in is that it"))
    table = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text")
    texts = [(doc_id, words_of(text or "")) for doc_id, text in table.collect()]
    for containment in (0.5, 0.75, 1.0):
        found = {r["doc_id"]: set(r["notices"]) for r in license_facts(table, {}, notices, containment).collect()}
        for doc_id, text in texts:
            expected = set()
            for label, notice in notices:
                words, length = set(words_of(notice)), window_length(notice)
                if any(len(words & set(text[at : at + length])) >= containment * len(words) for at in range(len(text))):
                    expected.add(label)
            assert found[doc_id] == expected


def test_whole_table(spark, mid_dir):
    texts = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect()
    rows = documents_by_license(spark, mid_dir).collect()
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels")
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in rows} == {i: slow_places(t) for i, t in texts}
    assert {"apache-2", "cc-by-nc", "gpl", "mit"} <= {label for r in rows for label in r["labels"].split(",")}
    assert all(0 <= r["score"] <= 1 for r in rows)
