"""License scan: an exact set-similarity join of text blocks with license templates.

A block is one line, or a short run of words that may cross line breaks, as a set of words.
It meets a template when it contains at least a given share of the template's words.  Words are ordered by how many blocks hold them,
rarest first; two sets that share enough words must share one near the front of both, so
only blocks with a rare template word are compared at all.  Length and position bounds
remove most of those before the exact count.

The few words of a short notice also turn up by chance in ordinary sentences, so a short
template counts only where its words stand one after the other.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.corpus import keep, lower_ascii, read_documents

#: Everything but ASCII letters, digits and non-ASCII characters parts words.
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Label and wording of common license notices.
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "You may not use this file except in compliance with the License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "You can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc", "Licensed under CC BY-NC 4.0"),
    ("cc", "This work is licensed under a Creative Commons Attribution License"),
    ("rights-reserved", "All rights reserved"),
)
CONTAINED = 0.8
#: Templates with fewer words must stand word for word.
SHORT_WORDS = 10


def _words(text: str) -> list[str]:
    return [w for w in re.split(NO_WORD, text.lower()) if w]


def _places(words: Column, phrase: str) -> Column:
    """(start, length known) of every place where the phrase's words stand consecutively."""
    first, *rest = phrase.split()

    def here(w: Column, i: Column) -> Column:
        match = w == first
        for k, other in enumerate(rest, 1):
            match = match & F.coalesce(F.get(words, i + k) == other, F.lit(False))
        return match

    starts = F.transform(words, lambda w, i: F.when(here(w, i), i.cast("bigint")))
    return F.filter(starts, lambda i: i.isNotNull())


def scan_licenses(spark: SparkSession, df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: tuple[tuple[str, str], ...] = TEMPLATES, contained: float = CONTAINED) -> DataFrame:
    """One row for each row of ``df``: ``id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    ``n_base`` counts the places of the plain phrases, ``first_word`` and ``last_word`` their
    outermost word positions.  ``labels`` adds those of all templates that a line, or a wrapped
    notice's run of words, contains to at least ``contained``, and of short ones that stand word
    for word; ``score`` is the largest share contained, 1 where a phrase stands, 0 for none.  A null or empty text has no words and no label.  Ids should be distinct;
    rows that share one also share their labels, and a null id gets phrase labels only.
    """
    worded = [(label, words) for label, text in templates if (words := _words(text))]
    sets = [(label, sorted(set(words))) for label, words in worded]
    phrases = [f" {' '.join(words)} " if len(words) < SHORT_WORDS else None for _, words in worded]
    need = {i: math.ceil(contained * len(words) - 1e-9) for i, (_, words) in enumerate(sets)}
    least = min(need.values())
    longest = max(len(_words(text)) for _, text in templates)
    vocabulary = sorted({w for _, words in sets for w in words})

    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    lines = F.transform(F.split(F.lower(text), "\n"), lambda line: F.array_intersect(F.lit(vocabulary), F.split(line, NO_WORD)))
    # Runs twice as long as the longest template, each half a run after the last, hold any notice whole, however it is wrapped.
    # The array around the words has them split once for all runs.
    runs = F.flatten(F.transform(F.array(F.array_remove(F.split(F.lower(text), NO_WORD), "")), lambda words: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(longest)),
        lambda at: F.array_intersect(F.lit(vocabulary), F.slice(words, at, F.lit(2 * longest))))))
    blocks = F.filter(F.array_union(lines, runs), lambda block: F.size(block) >= least)
    # Only texts with this word can hold a phrase; the exact words are taken from those alone.
    exact = F.when(F.lower(text).contains("license"), F.array_remove(F.split(lower_ascii(text), NO_WORD), ""))
    spaced = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), NO_WORD, " "), F.lit(" "))
    short = F.lit([p for p in phrases if p]) if any(phrases) else F.array().cast("array<string>")
    said = F.flatten(F.transform(F.array(spaced), lambda t: F.filter(short, lambda p: F.contains(t, p))))
    rows = df.select(F.col(f"`{id_col}`").alias("id"), F.array_remove(F.split(text, NO_WORD), "").alias("words"),
                     blocks.alias("blocks"), exact.alias("exact"), said.alias("said"))
    rows = rows.select("id", F.size("words").cast("bigint").alias("n_words"), "blocks", "said",
                       *[F.coalesce(_places(F.col("exact"), phrase), F.array().cast("array<bigint>")).alias(label) for phrase, label in PHRASES])
    rows = keep(spark, rows)

    counts = rows.select(F.explode(F.flatten("blocks")).alias("word")).groupBy("word").count().collect()  # template words only
    frequency = {r["word"]: r["count"] for r in counts}
    order = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    place = {w: i for i, w in enumerate(order)}
    prefixes = []
    for i, (label, words) in enumerate(sets):
        ordered = sorted(words, key=place.__getitem__)
        prefixes += [(w, label, ordered, at, need[i], phrases[i]) for at, w in enumerate(ordered[: len(ordered) - need[i] + 1])]
    index = spark.createDataFrame(prefixes, "word string, label string, template array<string>, at int, need int, phrase string")

    sets_of_words = rows.select("id", "said", F.explode("blocks").alias("block")).select(
        "id", "said", F.array_intersect(F.lit(order), F.col("block")).alias("block"))
    probes = sets_of_words.select("id", "said", "block", F.posexplode(F.slice("block", F.lit(1), F.size("block") - least + 1)).alias("seat", "word"))
    near = probes.join(F.broadcast(index), "word").where(  # the templates' own words
        (F.col("phrase").isNull() | F.array_contains("said", F.col("phrase"))) & (F.size("block") >= F.col("need"))
        & (1 + F.least(F.size("template") - F.col("at"), F.size("block") - F.col("seat")) - 1 >= F.col("need")))
    shares = near.select("id", "label", "need", F.size("template").alias("n"), F.size(F.array_intersect("template", "block")).alias("common"))
    found = shares.where("common >= need").groupBy("id").agg(
        F.collect_set("label").alias("found"), F.max(F.col("common") / F.col("n")).alias("share"))

    places = F.flatten(F.array(*[F.col(label) for _, label in PHRASES]))
    base = F.array_compact(F.array(*[F.when(F.size(label) > 0, F.lit(label)) for _, label in PHRASES]))
    return rows.join(found, "id", "left").select(
        "id", "n_words", F.size(places).cast("bigint").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size(places) > 0, F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(spark, read_documents(spark, data_dir)).withColumnRenamed("id", "doc_id")
