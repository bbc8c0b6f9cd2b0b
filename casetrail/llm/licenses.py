"""Finding licence notices by diagonal voting.

Every run of two neighbouring words of a document is joined to the places where
it stands in known phrases and notices. A match votes for a diagonal: its place
in the document less its place in the template. A copied notice shows up as
many votes on one diagonal, or on a few neighbouring ones where words were
added or lost. Votes of neighbouring diagonals are put together, and a span counts
only if enough of its matches stand in the notice's own order.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Phrases that count only when all their words stand consecutively: (label, phrase).
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

#: Sentences of common licences and notices, found also when slightly changed: (label, text).
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("apache", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    ("apache", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl", "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl", "if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("cc", "this work is licensed under a creative commons attribution license"),
    ("cc", "licensed under cc by nc 4 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
)

#: Words that may be added to a copy of a notice, or be lost from it, in all.
DRIFT = 8
#: Share of a notice's word pairs that must be found, in order.
LEAST_COVERAGE = 0.6

WORD_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, with A-Z in lower case; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, WORD_SEPARATORS), "")


def _template_pairs(phrases: tuple, notices: tuple) -> list[tuple]:
    """One row for each word pair of each template."""
    rows = []
    for template, (label, text) in enumerate((*phrases, *notices)):
        words = text.split()
        rows += [(template, label, template < len(phrases), len(words) - 1, place, a, b) for place, (a, b) in enumerate(zip(words, words[1:]))]
    return rows


def longest_ordered(matches: list) -> tuple[int, int, int]:
    """The longest run of matches that rises in the template and in the document.

    ``matches`` holds ``(diagonal, places)`` pairs. Returns the run's length and
    its first and last place in the document.
    """
    # Of the matches of one template place, only one can follow in a falling order.
    points = sorted(((place, -(diagonal + place)) for diagonal, places in matches for place in places))
    ends: list[int] = []  # the smallest last word of a run of each length
    firsts: list[int] = []  # and the first word of that run
    for _, at in points:
        length = bisect_left(ends, -at)
        first = firsts[length - 1] if length else -at
        ends[length : length + 1], firsts[length : length + 1] = [-at], [first]
    return len(ends), firsts[-1], ends[-1]


def scan_licenses(documents: DataFrame, phrases: tuple = PHRASES, notices: tuple = NOTICES) -> DataFrame:
    """Licence spans of ``documents`` (doc_id, text): one row per phrase or notice found.

    Returns ``doc_id``, ``label``, ``exact`` (a phrase), ``first_word`` and
    ``last_word`` (words from 0), and ``coverage`` (0 to 1). A span is at most
    ``DRIFT`` words longer than its notice; of spans of one notice that begin
    within ``DRIFT`` words of each other, the best covered counts. Phrases and
    notices have two words at least. Null and empty texts have no spans, repeated
    rows count once, and other columns are ignored.
    """
    templates = documents.sparkSession.createDataFrame(
        _template_pairs(phrases, notices), "template int, label string, exact boolean, n_pairs int, place int, a string, b string")
    templates = templates.withColumn("pair", F.xxhash64("a", "b"))
    words = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    pairs = (words.select("doc_id", F.posexplode(F.arrays_zip(F.col("words").alias("v"), F.slice("words", F.lit(2), F.size("words")).alias("w"))).alias("at", "pair"))
             .select("doc_id", "at", F.col("pair.v").alias("v"), F.col("pair.w").alias("w")).where("w IS NOT NULL")
             .withColumn("pair", F.xxhash64("v", "w")))
    # The templates are the two fixed lists above or the caller's, a few hundred rows.
    votes = pairs.join(F.broadcast(templates), "pair").where("v = a AND w = b")
    diagonals = votes.groupBy("doc_id", "template", "label", "exact", "n_pairs", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"))
    return _verified(diagonals)


def _verified(diagonals: DataFrame) -> DataFrame:
    """Put the votes of neighbouring diagonals together and keep the spans that cover enough of their template."""
    order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    own = F.struct("diagonal", "places")
    # A phrase stands on one diagonal; a notice on DRIFT + 1 at most.
    near = F.when(F.col("exact"), F.array(own)).otherwise(F.collect_list(own).over(order.rangeBetween(0, DRIFT)))
    needed = F.col("n_pairs") * F.when(F.col("exact"), 1.0).otherwise(LEAST_COVERAGE)
    ordered = F.udf(longest_ordered, "found int, first int, last int", useArrow=False)
    spans = (diagonals.withColumn("near", near).where(F.size(F.array_distinct(F.flatten("near.places"))) >= needed)
             .withColumn("span", ordered("near")).where(F.col("span.found") >= needed))
    rank = F.struct("span.found", F.col("span.first") - F.col("span.last"), -F.col("diagonal"))
    best = F.max(rank).over(order.rangeBetween(-DRIFT, DRIFT))
    return spans.withColumn("best", F.col("exact") | (best == rank)).where("best").select(
        "doc_id", "label", "exact", F.col("span.first").alias("first_word"), (F.col("span.last") + 1).alias("last_word"),
        (F.col("span.found") / F.col("n_pairs")).alias("coverage"))


def summarize_licenses(documents: DataFrame) -> DataFrame:
    """One row per doc_id: word count, exact phrases and their places, and all labels.

    ``score`` is the coverage of the best span, 0 without one.
    """
    base = F.col("exact")
    none = [F.lit(None).cast(t).alias(n) for n, t in (("label", "string"), ("exact", "boolean"), ("first_word", "int"), ("last_word", "int"), ("coverage", "double"))]
    counted = documents.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"), *none)
    found = scan_licenses(documents).withColumn("n_words", F.lit(None).cast("long"))
    return counted.unionByName(found).groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score"))
