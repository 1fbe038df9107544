"""License notices in texts, found by diagonal voting.

Every pair of neighbouring words is joined to the places where license templates
have it.  The difference of the two places, the diagonal, is the same for all
pairs of one occurrence, so counting by diagonal gathers its votes.  Words left
out or added move the rest to a neighbouring diagonal; those are merged.  Merged
diagonals count each pair of the template once, and lie so close together that the
pairs stand in the template's order but for a few words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases that name a license wherever their words stand consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Wordings of well-known licenses and notices, found with small changes too.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "the software is provided as is without warranty of any kind express or implied": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
}
# Words by which parts of one notice may be shifted against each other, and the
# share of its word pairs that must stand there.
SHIFT = 6
ENOUGH = 0.75

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text: runs of digits, letters and anything beyond ASCII; A-Z lower-cased."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), F.lit(_WORD), F.lit(0))


def word_pairs(texts: DataFrame, id_col: str, word_col: str) -> DataFrame:
    """``id``, ``place``, ``first``, ``second`` and their hash ``pair`` for all neighbouring words."""
    both = F.arrays_zip(F.col(word_col).alias("first"), F.slice(word_col, 2, F.greatest(F.size(word_col) - 1, F.lit(0))).alias("second"))
    rows = texts.select(F.col(id_col).alias("id"), F.posexplode(both).alias("place", "w"))
    rows = rows.select("id", "place", F.col("w.first").alias("first"), F.col("w.second").alias("second"))
    return rows.withColumn("pair", F.xxhash64("first", "second"))


def templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    rows = [(i, label, exact, text.split()) for i, (text, label, exact) in enumerate(
        [(t, x, True) for t, x in phrases.items()] + [(t, x, False) for t, x in notices.items()])]
    if not all(2 <= len(r[3]) <= 64 for r in rows):
        raise ValueError("phrases and notices have from 2 to 64 words")
    table = spark.createDataFrame(rows, "template int, label string, exact boolean, words array<string>")
    return table.withColumn("length", F.size("words"))


def license_scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licenses that each document names or quotes.

    Returns ``doc_id``, ``n_words``; ``n_base`` (places where a phrase's words
    stand consecutively), ``first_word`` and ``last_word`` (the smallest and
    largest of those places, words counted from 0; else null), ``base_labels``
    (of the phrases) and ``labels`` (of notices too), each distinct, sorted and
    joined by commas; and ``score``: 1 where a phrase stands, else the largest
    share of a notice that was found, 0 without any.  Phrases and notices have
    from 2 to 64 words.

    A null or empty text has no words and no labels.  ``id_col`` must be unique.
    The number of templates is fixed, so they are sent to every executor.  An empty
    table gives an empty result; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), words(F.col(text_col)).alias("words"))
    known = templates(docs.sparkSession, phrases, notices)
    pairs = word_pairs(known, "template", "words").select(
        F.col("id").alias("template"), F.col("place").alias("offset"), "pair",
        F.col("first").alias("t1"), F.col("second").alias("t2"))
    pairs = pairs.join(known.select("template", "label", "exact", "length"), "template")

    # The words themselves are compared too, since two pairs may share a hash.
    hits = word_pairs(docs, "doc_id", "words").join(F.broadcast(pairs), "pair").where("first = t1 and second = t2")
    votes = hits.groupBy("id", "template", "label", "exact", "length", (F.col("place") - F.col("offset")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.bit_or(F.expr("shiftleft(1L, offset)")).alias("seen"))
    # The pairs seen on this diagonal or the next few, each counted once however often it stands there.
    near = Window.partitionBy("id", "template").orderBy("diagonal").rangeBetween(0, SHIFT)
    found = F.when(F.col("exact"), F.col("votes")).otherwise(F.bit_count(F.bit_or("seen").over(near)))
    spans = votes.withColumn("share", found / (F.col("length") - 1)).withColumnRenamed("diagonal", "start")
    spans = spans.where(F.when(F.col("exact"), F.col("share") == 1).otherwise(F.col("share") >= ENOUGH))

    base = lambda c: F.when(F.col("exact"), c)
    joined = lambda c: F.array_join(F.sort_array(F.collect_set(c)), ",")
    found = spans.groupBy("id").agg(
        F.count(base(F.lit(1))).alias("n_base"), F.min(base(F.col("start"))).alias("first_word"),
        F.max(base(F.col("start"))).alias("last_word"), joined(base(F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"), F.max("share").alias("score"))
    counted = docs.select("doc_id", F.size("words").cast("long").alias("n_words"))
    out = counted.join(found, counted.doc_id == found.id, "left")
    return out.select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
