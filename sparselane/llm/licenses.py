"""License notices in documents, found by an exact set-similarity join.

Headers are wrapped anywhere and comment marks can stand between their words.
So a notice is found where a window of words, half as long again as the notice,
contains nearly all of its words. Words are ordered by the number of texts that
contain them, rarest first. A block of text with such a window must contain one
of the first few words of the notice (prefix filter), enough words at all
(length filter), and enough of them after the first one shared (positional
filter), so that only a few blocks are ever compared window by window.

Some licenses open with nearly the same words. Where notices of several match
at about the same place, the one that matches best counts.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparselane.llm.common import ROW, stored, with_row
from sparselane.session import read_table

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening sentences of common license notices.
NOTICES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    (
        "boost",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
        "software and accompanying documentation covered by this license",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("lgpl", "This work is licensed under the GNU Lesser General Public License"),
    ("agpl", "This work is licensed under the GNU Affero General Public License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License",
    ),
    (
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the "
        "GNU Lesser General Public License",
    ),
    (
        "agpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU Affero General Public License",
    ),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "epl-2",
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License 2.0",
    ),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)


def words_of(text: str) -> list[str]:
    """The lower-case words of a notice or phrase."""
    return [word for word in re.split(NOT_WORD, text.lower()) if word]


def window_length(notice: str) -> int:
    """How many words of a text are compared with a notice at once: half as many again as it has."""
    return math.ceil(1.5 * len(words_of(notice)))


def similar_notices(sets: list[set[str]], shared: float = 0.7) -> list[int]:
    """A family number for each notice; one that has `shared` of its words in common with another is in its family."""
    family = list(range(len(sets)))
    for a, first in enumerate(sets):
        for b, second in enumerate(sets[:a]):
            if len(first & second) >= shared * min(len(first), len(second)):
                family = [family[b] if f == family[a] else f for f in family]
    return family


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def rarest_first(documents: DataFrame, words: set[str]) -> list[str]:
    """`words` by the number of texts that contain them, then by spelling."""
    found = F.array_intersect(F.split(F.lower("text"), NOT_WORD), _strings(sorted(words)))
    counted = documents.select(F.explode(found).alias("word")).groupBy("word").count()
    counts = {row["word"]: row["count"] for row in counted.collect()}
    return sorted(words, key=lambda word: (counts.get(word, 0), word))


def _count_words(spaced: Column) -> Column:
    """The number of words in a text in which each word has a space on either side."""
    inner = F.octet_length(spaced) - F.octet_length(F.replace(spaced, F.lit("  "), F.lit(" ")))
    return F.when(F.octet_length(spaced) > 1, inner + 1).otherwise(0)


def _places(phrases: dict[str, str]) -> list[Column]:
    """For each phrase: its label, number of places, and first and last place in `spaced`, or null without any."""
    out = []
    for phrase, label in phrases.items():
        words = words_of(phrase)
        needle = " " + "  ".join(words) + " "
        rest = F.split("spaced", needle)
        last = F.col("n_words") - _count_words(F.element_at(rest, -1)) - len(words)
        place = F.struct(
            F.lit(label).alias("label"),
            (F.size(rest) - 1).cast("long").alias("places"),
            _count_words(F.element_at(rest, 1)).cast("long").alias("first"),
            last.cast("long").alias("last"),
        )
        out.append(F.when(F.col("spaced").contains(needle), place))
    return out


def license_facts(
    documents: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: tuple[tuple[str, str], ...] = NOTICES,
    containment: float = 0.9,
) -> DataFrame:
    """Find license phrases and notices in every row of `documents` (doc_id, text).

    A phrase counts wherever its words stand one after another. A notice is
    found where `window_length` successive words hold at least `containment`
    of its distinct words, unless a similar notice matches better there.
    A null text counts as empty, repeated rows are judged one by one, and an
    empty table gives an empty result. Returns __row, doc_id, n_words, places
    (array of label, places, first, last, one for each phrase found, positions
    in words from 0), notices (labels of the notices found) and containment (of
    the best notice, 0 without any).
    """
    rows = with_row(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    sets = [set(words_of(text)) for _, text in notices]
    order = rarest_first(rows, set().union(*sets))
    ranked = [sorted(words, key=order.index) for words in sets]
    needed = [math.ceil(round(containment * len(words), 9)) for words in ranked]
    prefixes = {word for words, need in zip(ranked, needed) for word in words[: len(words) - need + 1]}
    lengths = [window_length(text) for _, text in notices]
    stride = max(lengths, default=1)

    lowered = rows.select(ROW, "doc_id", F.lower("text").alias("text"))
    holds = F.lit(False)
    for word in sorted(prefixes):
        holds = holds | F.col("text").contains(word)
    any_prefix = rf"(?<![a-z0-9\x80-\x{{10FFFF}}])(?:{'|'.join(sorted(prefixes))})(?![a-z0-9\x80-\x{{10FFFF}}])"
    # a block starts every `stride` words and is twice as long, so every window lies in the block where it starts
    word = rf"(?:{WORD}+{NOT_WORD.removesuffix('+')}*+)"
    block = rf"(?=({word}{{1,{2 * stride}}}+)){word}{{1,{stride}}}+"
    numbered = F.transform(
        F.regexp_extract_all("text", F.lit(block), F.lit(1)), lambda text, at: F.struct(at.alias("block"), text.alias("text"))
    )
    with_prefix = F.filter(numbered, lambda entry: entry["text"].rlike(any_prefix))
    split = F.transform(
        with_prefix, lambda entry: F.struct(entry["block"].alias("block"), F.split(entry["text"], NOT_WORD).alias("text"))
    )
    enough = F.filter(
        split, lambda entry: F.size(F.array_intersect(_strings(order), entry["text"])) >= min(needed, default=0)
    )
    blocks_of_text = F.when(holds & F.col("text").rlike(any_prefix), enough)
    trimmed = F.trim(F.regexp_replace("text", NOT_WORD, "  "))
    spaced = lowered.select(
        ROW, "doc_id", blocks_of_text.alias("blocks"), F.concat(F.lit(" "), trimmed, F.lit(" ")).alias("spaced")
    )
    counted = spaced.select(
        "*", F.when(F.octet_length("spaced") > 2, _count_words(F.col("spaced"))).otherwise(0).cast("long").alias("n_words")
    )
    facts = stored(
        counted.select(ROW, "doc_id", "n_words", F.array_compact(F.array(*_places(phrases))).alias("places"), "blocks"),
        "license-facts",
    )

    blocks = facts.select(ROW, F.inline("blocks")).withColumn("words", F.array_intersect(_strings(order), "text"))
    entries = [
        F.struct(
            F.lit(number).alias("notice"),
            F.lit(label).alias("label"),
            F.lit(family).alias("family"),
            _strings(words).alias("notice_words"),
            F.lit(need).alias("need"),
            F.lit(length).alias("length"),
            F.lit(at).alias("notice_at"),
            F.lit(words[at]).alias("word"),
        )
        for number, ((label, _), family, words, need, length) in enumerate(
            zip(notices, similar_notices(sets), ranked, needed, lengths)
        )
        for at in range(len(words) - need + 1)
    ]
    prefix_table = documents.sparkSession.range(1).select(F.inline(F.array(*entries)))
    shared = (
        blocks.select("*", F.posexplode("words").alias("at", "word"))
        .join(F.broadcast(prefix_table), "word")  # as long as the list of notices
        .where(F.size("words") >= F.col("need"))
    )
    columns = ("notice_at", "at", "label", "family", "notice_words", "need", "length", "words", "text")
    candidates = shared.groupBy(ROW, "block", "notice").agg(F.min(F.struct(*columns)).alias("first"))
    candidates = candidates.select(ROW, "block", "first.*")
    rest = F.least(F.size("notice_words") - F.col("notice_at"), F.size("words") - F.col("at"))
    in_window = F.transform(
        F.sequence(F.lit(1), F.least(F.lit(stride), F.size("text"))),
        lambda start: F.size(F.array_intersect("notice_words", F.slice("text", start, F.col("length")))),
    )
    windows = (
        candidates.where((rest >= F.col("need")) & (F.size(F.array_intersect("notice_words", "words")) >= F.col("need")))
        .select(ROW, "block", "label", "family", "need", F.size("notice_words").alias("all"), F.posexplode(in_window).alias("at", "common"))
        .where("common >= need")
        .select(ROW, "family", "label", (F.col("block") * stride + F.col("at")).alias("start"), (F.col("common") / F.col("all")).alias("containment"), "common")
    )
    # a window can start before its notice by as many words as it is longer
    near = Window.partitionBy(ROW, "family").orderBy("start").rangeBetween(-(stride // 3), stride // 3)
    matches = (
        windows.withColumn("best", F.max(F.struct("containment", "common", "label")).over(near))
        .where("label = best.label")
        .groupBy(ROW)
        .agg(F.collect_set("label").alias("notices"), F.max("containment").alias("containment"))
    )
    return facts.join(matches, ROW, "left").select(
        ROW,
        "doc_id",
        "n_words",
        "places",
        F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
    )


def documents_by_license(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license phrases and notices of every document.

    `base_labels` come from phrases alone, `labels` from phrases and notices.
    The score is 1 with a phrase, else the containment of the best notice.
    """
    facts = license_facts(read_table(spark, tables_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    total = F.aggregate("places", F.lit(0).cast("long"), lambda total, place: total + place["places"])
    return facts.select(
        "doc_id",
        "n_words",
        total.alias("n_base"),
        F.array_min("places.first").alias("first_word"),
        F.array_max("places.last").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "notices")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.col("containment")).alias("score"),
    )
