"""License notices in texts, as an exact set-similarity join with notice templates.

A template is found where a stretch of text holds at least its share of the template's distinct
words. Template words are ordered from rare to frequent in the whole corpus; a stretch that
reaches the share must hold one of the first ``words - needed + 1`` of them, so only those places
are looked at. A stretch has a bounded length, and a place counts only if the template fits around
it. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.tables import table_path

#: License names that count wherever their words stand in a row, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices found by their share of words, with their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance": "apache",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution license": "cc-by",
    "all rights reserved": "reserved",
}
#: Share of a notice's distinct words that a stretch of text must hold.
CONTAINMENT = 0.8
_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _SEPARATOR), "")


def _templates(notices: Mapping[str, str]) -> list[tuple[int, str, list[str], int, bool]]:
    """Number, label, words, words needed and whether they must stand in a row."""
    rows = [(label, text.split(), len(text.split()), True) for text, label in PHRASES.items()]
    for text, label in notices.items():
        distinct = [w for w in dict.fromkeys(re.split(_SEPARATOR, text.translate(_LOWER))) if w]
        if not distinct:
            raise ValueError(f"the notice for {label} has no words")
        rows.append((label, distinct, -int(-CONTAINMENT * len(distinct) // 1), False))
    return [(i, *row) for i, row in enumerate(rows)]


def license_places(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """The rows of ``docs`` with ``row_id`` and ``n_words``, once for each place of a template.

    A place has ``start`` (its first word, from 0), ``label``, ``exact`` (a license name in a row)
    and ``containment``. Texts without a place, null and empty ones included, have one row with
    nulls there. ``notices`` maps the text of each license notice to its label.
    """
    spark = docs.sparkSession
    templates = _templates(notices)
    known = sorted({w for t in templates for w in t[2]})
    counts = dict(docs.select(F.explode(F.filter(_words(F.col("text")), lambda w: w.isin(known))).alias("word"))
                  .groupBy("word").count().collect())
    prefixes = []
    for number, label, words, needed, exact in templates:
        rare = sorted(words, key=lambda w: (counts.get(w, 0), w))
        prefixes += [(w, number, label, words, needed, exact, words.index(w)) for w in rare[: len(words) - needed + 1]]
    prefixes = spark.createDataFrame(
        prefixes, "word string, template int, label string, words array<string>, needed int, exact boolean, offset int")
    seeds = sorted({r["word"] for r in prefixes.select("word").distinct().collect()})
    reach = max(len(t[2]) for t in templates) * 3 // 2

    read = docs.withColumn("row_id", F.monotonically_increasing_id()).withColumn("all_words", _words(F.col("text")))
    places = F.filter(F.transform("all_words", lambda w, i: F.when(w.isin(seeds), i)), lambda i: i.isNotNull())
    near = F.transform(places, lambda i: F.struct(
        i.alias("at"), F.slice("all_words", F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach + 1)).alias("near")))
    read = read.select("doc_id", "row_id", F.size("all_words").cast("long").alias("n_words"), near.alias("places"))
    read = read.select("doc_id", "row_id", "n_words", F.explode_outer("places").alias("place")).select(
        "doc_id", "row_id", "n_words", "place.at", "place.near", F.least("place.at", F.lit(reach)).alias("k"))
    read = read.withColumn("word", F.try_element_at("near", F.col("k") + 1))

    joined = read.join(F.broadcast(prefixes), "word", "left")
    fits = F.expr("k >= offset and slice(near, greatest(k - offset, 0) + 1, size(words)) = words")
    shares = F.expr("""
        transform(sequence(greatest(0, k - int(size(words) * 3 / 2) + 1), k),
                  s -> struct(size(array_intersect(slice(near, s + 1, int(size(words) * 3 / 2)), words)) as found, s as s))""")
    joined = joined.withColumn("best", F.when(~F.col("exact"), F.array_max(shares)))
    found = F.when(F.col("exact"), fits).otherwise(F.col("best.found") >= F.col("needed"))
    start = F.when(F.col("exact"), F.col("at") - F.col("offset")).otherwise(F.col("at") - F.col("k") + F.col("best.s"))
    share = F.when(F.col("exact"), 1.0).otherwise(F.col("best.found") / F.size("words"))
    return joined.select(
        "doc_id", "row_id", "n_words", F.when(found, start).cast("long").alias("start"), F.when(found, F.col("label")).alias("label"),
        F.when(found, F.col("exact")).alias("exact"), F.when(found, share).alias("containment"))


def license_summary(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its license names, all labels and best share.

    Repeated rows each have their own. ``notices`` are those of ``license_places``.
    """
    base = F.col("exact")
    labels = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    return license_places(docs, notices).groupBy("row_id", "doc_id", "n_words").agg(
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"), labels(F.when(base, F.col("label"))).alias("base_labels"),
        labels("label").alias("labels"), F.coalesce(F.max("containment"), F.lit(0.0)).alias("score")).drop("row_id")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses named and quoted in every document."""
    return license_summary(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
