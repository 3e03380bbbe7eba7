"""License scan: exact phrases, and an exact set-similarity join of word windows with notices.

A window is a run of neighbouring words, as long as the notice and ``OTHER_WORDS`` more,
wherever the lines break. It matches when it holds at least ``CONTAINMENT`` of the notice's
distinct words. Texts are cut into overlapping stretches, so that each window lies whole in
one of them. Notice words are ordered by how often the corpus uses them, rare ones first. A
matching window can't miss all of a notice's first words, so only stretches with one of
these are joined, and their windows are counted exactly. All steps are Spark expressions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.workarea import run_area

#: Share of a notice's distinct words that a matching window holds.
CONTAINMENT = 0.9
#: Words of a window beyond the notice's own: "under the terms of the" may stand for "under the".
OTHER_WORDS = 3

#: Label of each phrase whose words stand one after the other.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: License notices as they are customarily worded, with their labels.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "Licensed under the Apache License Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl-3", "licensed under the GNU General Public License version 3"),
    ("gpl", "redistribute it and or modify it under the terms of the GNU General Public License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike International License"),
    ("rights-reserved", "All rights reserved"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _spaced(text: Column) -> Column:
    """The words of a text with one space before, between and after them."""
    return F.regexp_replace(F.concat(F.lit(" "), F.translate(text, _UPPER, _LOWER), F.lit(" ")), _BREAK, " ")


def _count(spaced: Column) -> Column:
    return F.greatest(F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) - 1, F.lit(0)).cast("long")


def phrase_places(docs: DataFrame) -> DataFrame:
    """Where the known phrases stand in each row of ``docs`` (doc_id, spaced)."""
    spaced = F.col("spaced")
    found, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        n = F.size(F.regexp_extract_all(spaced, F.lit(f" {phrase}(?= )"), F.lit(0)))
        has = spaced.contains(f" {phrase} ")
        before = F.substring_index(spaced, f" {phrase} ", 1)
        after = F.substring_index(spaced, f" {phrase} ", -1)
        spaces = lambda c: F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit("")))
        found.append(F.when(has, n).otherwise(0))
        firsts.append(F.when(has, spaces(before)))
        lasts.append(F.when(has, F.col("n_words") - F.when(after == "", 0).otherwise(spaces(after)) - len(phrase.split())))
        labels.append(F.when(has, F.lit(label)))
    return docs.select(
        "doc_id",
        "n_words",
        sum(found[1:], found[0]).cast("long").alias("n_base"),
        F.least(*firsts).cast("long").alias("first_word"),
        F.greatest(*lasts).cast("long").alias("last_word"),
        F.array_compact(F.array(*labels)).alias("base_labels"),
    )


def matching_windows(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """Label and containment of the ``notices`` that windows of ``docs`` (doc_id, spaced) match."""
    spark = docs.sparkSession
    lowered = [(label, re.sub(_BREAK, " ", text.translate(str.maketrans(_UPPER, _LOWER))).split()) for label, text in notices]
    lowered = [(label, tokens) for label, tokens in lowered if tokens]
    if not lowered:
        return spark.createDataFrame([], docs.select("doc_id").schema.add("label", "string").add("containment", "double"))
    texts = docs.select("doc_id", F.split(F.trim("spaced"), " ").alias("tokens"))
    known = sorted(set().union(*(tokens for _, tokens in lowered)))
    used = texts.select(F.explode("tokens").alias("token")).where(F.col("token").isin(known)).groupBy("token").count()
    often = {r["token"]: r["count"] for r in used.collect()}
    order = sorted(known, key=lambda token: (often.get(token, 0), token))
    rank = {token: i for i, token in enumerate(order)}
    index = []
    for label, tokens in lowered:
        ranked = sorted(set(tokens), key=rank.get)
        needed = math.ceil(CONTAINMENT * len(ranked) - 1e-9)
        index += [(token, label, ranked, needed, len(tokens) + OTHER_WORDS) for token in ranked[: len(ranked) - needed + 1]]
    table = spark.createDataFrame(index, "token string, label string, words array<string>, needed int, length int")
    in_order = lambda tokens: F.array(*map(F.lit, tokens))
    first = in_order(sorted({row[0] for row in index}, key=rank.get))

    longest = max(row[4] for row in index)
    cut = F.expr(f"transform(sequence(0, (size(tokens) - 1) div {longest}), i -> slice(tokens, cast(i * {longest} + 1 as int), {2 * longest - 1}))")
    found = texts.where(F.arrays_overlap("tokens", first)).select("doc_id", F.explode(cut).alias("stretch"))
    # The notice words of the stretch, each once and rare ones first.
    found = found.withColumn("held", F.array_intersect(in_order(order), "stretch")).where(F.size("held") >= min(row[3] for row in index))
    found = found.withColumn("token", F.explode(F.array_intersect("held", first))).join(F.broadcast(table), "token")
    found = found.where("size(held) - array_position(held, token) + 1 >= needed")
    found = found.where("get(array_intersect(words, held), 0) = token and size(array_intersect(words, held)) >= needed")
    windows = "transform(sequence(1, greatest(size(stretch) - length + 1, 1)), i -> size(array_intersect(words, slice(stretch, i, length))))"
    found = found.withColumn("overlap", F.array_max(F.expr(windows))).where("overlap >= needed")
    return found.select("doc_id", "label", (F.col("overlap") / F.size("words")).alias("containment"))


def scan(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """Scan every row of ``docs`` (doc_id, text) for licenses.

    ``notices`` are pairs of a label and a notice's text. Their words travel with the plan, so
    a few thousand notices are the most.

    One row comes back for each: doc_id, n_words, n_base (places of the known phrases),
    first_word and last_word (their smallest and largest start), base_labels, labels (those
    of matching notices too) and score: the largest share of a notice found in one window,
    1 for a whole phrase, else 0. A null text counts as empty. Rows repeated with one doc_id
    share the labels of all of them; an empty table gives no rows; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spaced = texts.select("doc_id", _spaced(F.col("text")).alias("spaced"))
    base = phrase_places(spaced.withColumn("n_words", _count(F.col("spaced"))))
    matches = matching_windows(spaced, notices).groupBy("doc_id").agg(F.collect_set("label").alias("found"), F.max("containment").alias("containment"))
    matches = run_area(docs.sparkSession, "licenses").write(matches, "matches")
    text_of = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return base.join(matches, "doc_id", "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        text_of("base_labels").alias("base_labels"),
        text_of(F.concat("base_labels", F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
        F.greatest(F.when(F.col("n_base") > 0, 1.0).otherwise(0.0), F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
