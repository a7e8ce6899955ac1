r"""Licence notices in texts: fixed phrases, and an exact set-similarity join.

Words are runs of ASCII digits, letters and all non-ASCII characters, in ASCII
lower case.  Fixed phrases are found wherever their words stand consecutively.

Beyond them, every block of a text is joined with the notices below if it holds at
least CONTAINMENT of a notice's distinct words.  Words are ordered by how many
documents of the corpus hold them, rarest first.  A block can only reach the
threshold if it has one of the notice's rarest words (prefix filter), enough
words at all (length filter), and enough words after the first shared one
(positional filter); what is left is counted.  Only DataFrame functions are used.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareloom.llm.storage import stored

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Opening sentences of public licence notices.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                 "except in compliance with the License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]
CONTAINMENT = 0.8
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """All words of a text in order; none for null."""
    spaced = F.trim(F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NO_WORD, " "))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " "))


def phrase_places(words: Column, phrases: Mapping[str, str]) -> Column:
    """array<struct<start,label>> of all places of the phrases in ``words``."""
    return F.concat(*[_places(words, phrase.split(), label) for phrase, label in phrases.items()])


def _places(words: Column, parts: list[str], label: str) -> Column:
    def is_place(i: Column) -> Column:
        return reduce(and_, [F.get(words, i + k) == part for k, part in enumerate(parts)])

    starts = F.filter(F.sequence(F.lit(0), F.size(words) - len(parts)), is_place)
    places = F.transform(starts, lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))
    has_all_words = F.size(F.array_except(F.array(*map(F.lit, parts)), words)) == 0
    return F.when((F.size(words) >= len(parts)) & has_all_words, places).otherwise(
        F.array().cast("array<struct<start:bigint,label:string>>")
    )


def notice_words(text: str) -> list[str]:
    """All words of a notice in order, cut as the texts are."""
    return re.sub(NO_WORD, " ", text.lower()).split()


def rarest_first(words: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    """``vocabulary`` by the number of rows whose array ``words`` holds each word."""
    shared = F.array_intersect("words", F.array(*map(F.lit, sorted(vocabulary))))
    counts = dict(words.select(F.explode(shared).alias("word")).groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def scan_licenses(
    documents: DataFrame, phrases: Mapping[str, str] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES, containment: float = CONTAINMENT,
) -> DataFrame:
    """One row per document with its licence labels.

    doc_id; n_words; n_base, first_word and last_word: number, smallest and
    largest start of the phrases' places; base_labels from phrases; labels from
    phrases and notices; score: 1 for a phrase, else the largest part of a notice
    found.  Null and empty texts have no words and no labels.  Rows that repeat a
    doc_id share the labels found in any of them.
    """
    words = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    wordings = [(label, notice_words(text)) for label, text in notices]
    order = rarest_first(words, sorted(set().union(*(s for _, s in wordings))))
    rank = {word: i for i, word in enumerate(order, 1)}
    templates = []
    for label, wording in wordings:
        sequence = [rank[w] for w in wording]
        ranks = sorted(set(sequence))
        needed = math.ceil(containment * len(ranks))
        prefix = len(ranks) - needed + 1
        templates.append((label, sequence, ranks, needed, prefix))
    signal = sorted({r for _, _, ranks, _, prefix in templates for r in ranks[:prefix]})
    width = 2 * max(len(wording) for _, wording in wordings)

    known = F.array(*map(F.lit, order))
    signal_words = F.array(*[F.lit(order[r - 1]) for r in signal])
    cut = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(width // 2)),
        lambda i: F.slice("words", i, width),
    )
    blocks = F.transform(
        F.filter(cut, lambda block: F.arrays_overlap(block, signal_words)),
        lambda block: F.transform(block, lambda w: F.array_position(known, w)),
    )
    none = F.array().cast("array<array<bigint>>")
    scanned = stored(
        words.select(
            "doc_id", F.size("words").cast("long").alias("n_words"),
            phrase_places(F.col("words"), phrases).alias("places"),
            F.when(F.arrays_overlap("words", signal_words), blocks).otherwise(none).alias("blocks"),
        ),
        "license-blocks",
    )
    found = _notice_labels(scanned, templates)
    base = F.array_distinct(F.col("places.label"))
    both = F.array_distinct(F.concat(base, F.coalesce("found", F.array().cast("array<string>"))))
    return scanned.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(both), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("contained", F.lit(0.0))).alias("score"),
    )


def _notice_labels(scanned: DataFrame, templates: list[tuple]) -> DataFrame:
    """doc_id, found (labels) and contained of documents with a notice in a block.

    Blocks hold the rank of each word, 0 for words of no notice.  Every notice that
    fits a block counts, unless another one explains the same words better.
    """
    entries = [
        F.struct(
            F.lit(rank).cast("long").alias("rank"), F.lit(place).alias("at"), F.lit(label).alias("label"),
            F.array(*[F.lit(r).cast("long") for r in ranks]).alias("notice"), F.lit(needed).alias("needed"),
            F.array(*[F.lit(r).cast("long") for r in sequence]).alias("wording"),
        )
        for label, sequence, ranks, needed, prefix in templates for place, rank in enumerate(ranks[:prefix], 1)
    ]
    index = scanned.sparkSession.range(1).select(F.inline(F.array(*entries)))
    blocks = scanned.select("doc_id", F.explode("blocks").alias("places")).withColumn(
        "block", F.array_sort(F.array_distinct(F.filter("places", lambda rank: rank > 0)))
    )
    words = blocks.select("doc_id", "places", "block", F.posexplode("block").alias("position", "rank"))
    after = F.least(F.size("notice") - F.col("at"), F.size("block") - F.col("position") - 1)
    matches = (
        words.join(F.broadcast(index), "rank")
        .where((F.size("block") >= F.col("needed")) & (F.col("at") + after >= F.col("needed")))
        .withColumn("shared", F.array_intersect("block", "notice")).where(F.size("shared") >= F.col("needed"))
        .withColumn("contained", F.size("shared") / F.size("notice"))
    )
    fitting = matches.groupBy("doc_id", "places").agg(
        F.collect_set(F.struct("label", "contained", "shared", "needed", "wording")).alias("fits")
    )
    kept = F.filter("fits", lambda one: ~F.exists("fits", lambda other: _explained(F.col("places"), one, other)))
    return fitting.select("doc_id", F.explode(kept).alias("best")).groupBy("doc_id").agg(
        F.collect_set("best.label").alias("found"), F.max("best.contained").alias("contained")
    )


def _explained(places: Column, one: Column, other: Column) -> Column:
    """Whether the notice ``other`` explains all words that ``one`` has in a block.

    With the same words, the notice found more completely explains them.  With more
    words, ``other`` stands around each place of the rarest word it has beyond
    ``one``; if ``one`` fits what is left as well, it is a notice of its own.
    """
    beyond = F.array_min(F.array_except(other.shared, one.shared))
    starts = F.filter(
        F.transform(places, lambda rank, i: F.when(rank == beyond, i + 1 - F.array_position(other.wording, beyond))),
        lambda start: start.isNotNull(),
    )
    left = F.filter(
        places, lambda _, i: ~F.exists(starts, lambda start: (i >= start) & (i < start + F.size(other.wording)))
    )
    stands_alone = F.size(F.array_intersect(one.shared, left)) >= one.needed
    within = F.size(F.array_except(one.shared, other.shared)) == 0
    return within & F.when(beyond.isNull(), other.contained > one.contained).otherwise(~stands_alone)


def document_licenses(spark, data_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
