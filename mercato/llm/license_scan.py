"""License notices in documents, found by voting for diagonals.

Every run of two words in a text is joined to the places where the known
notices have the same two words.  A copy of a notice puts all its pairs on one
diagonal (place in the text minus place in the notice); a missing or extra word moves
the rest to a neighbouring one.  Diagonals with votes are merged with their neighbours
and kept if the notice is covered well enough within a span of about its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.shared import staged
from mercato.sources.tables import read_table

#: Phrases that must stand word for word.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]

#: Usual notices of public licenses; small changes of wording are accepted.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("apache-2.0", "you may not use this file except in compliance with the license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl", "this work is licensed under the gnu general public license version"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc0", "to the extent possible under law the author has waived all copyright"),
]
COVERED = 0.8  # share of a notice's word pairs that a span must hold
DRIFT = 2  # words by which neighbouring diagonals may differ
WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text with A-Z in lower case: runs of digits, letters and non-ASCII characters."""
    # The Kelvin sign is the one other character whose lower case is an ASCII letter.
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("å")))
    return F.filter(F.split(plain, WORD_BREAK), lambda w: w != "")


def pair_hashes(tokens: Column) -> Column:
    """Rolling hashes of two neighbouring words each."""
    return F.zip_with(F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))),
                      F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))), lambda a, b: F.xxhash64(a, b))


def template_places(spark: SparkSession) -> DataFrame:
    """Word pairs of all phrases and notices: ``(hash, template, label, exact, place, pairs, pair)``."""
    rows = [(k, label, exact, text) for k, (label, text, exact) in enumerate(
        [(*x, True) for x in PHRASES] + [(*x, False) for x in NOTICES])]
    table = spark.createDataFrame(rows, "template int, label string, exact boolean, text string")
    tokens = F.split("text", " ")
    return table.select("template", "label", "exact", (F.size(tokens) - 1).alias("pairs"), tokens.alias("tokens"),
                        F.posexplode(pair_hashes(tokens)).alias("place", "hash")).select(
        "hash", "template", "label", "exact", "place", "pairs", F.slice("tokens", F.col("place") + 1, 2).alias("pair"))


def scan(docs: DataFrame) -> DataFrame:
    """Spans that hold a phrase or notice, and one row without a label for every document.

    Returns ``(doc_id, n_words, template, label, exact, first, last, score)``: the
    span's first and last word, counted from 0, and the share of the notice that
    it holds.  Null and empty texts have no words and no spans.  ``doc_id`` tells documents apart:
    the spans of rows that repeat one are merged.
    """
    texts = docs.select("doc_id", words(F.col("text")).alias("tokens"))
    # Place -1 stands for the document itself, so that texts without any match stay.
    hashes = F.concat(F.array(F.lit(0).cast("long")), pair_hashes(F.col("tokens")))
    places = texts.select("doc_id", "tokens", F.size("tokens").alias("n_words"), F.posexplode(hashes).alias("at", "hash"))
    known = template_places(docs.sparkSession)
    marker = docs.sparkSession.range(1).select(F.lit(0).cast("long").alias("hash"))
    # As many rows as the notices above have words.
    known = F.broadcast(known.unionByName(marker, allowMissingColumns=True))
    is_document = F.col("template").isNull() & (F.col("at") == 0)
    same_words = F.slice("tokens", F.greatest(F.col("at"), F.lit(1)), 2) == F.col("pair")
    votes = (places.join(known, "hash").where(is_document | (F.col("at") > 0) & same_words)
             .select("doc_id", "n_words", "template", "label", "exact", "pairs", "place", (F.col("at") - 1).alias("at"))
             .withColumn("diagonal", F.col("at") - F.col("place")))
    diagonals = (votes.groupBy("doc_id", "template", "label", "exact", "pairs", "diagonal")
                 .agg(F.max("n_words").alias("n_words"), F.collect_set("place").alias("places"),
                      F.min("at").alias("first"), F.max("at").alias("last")))
    return merged(diagonals)


def merged(diagonals: DataFrame) -> DataFrame:
    """Neighbouring diagonals of one notice joined to spans, and spans verified."""
    in_order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    # Exact phrases are never merged; for notices a new span begins after a gap.
    apart = (F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(in_order) > DRIFT)
             | (F.col("first") - F.lag("last").over(in_order) > DRIFT + 1))
    spans = (diagonals.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(in_order))
             .groupBy("doc_id", "template", "label", "exact", "pairs", "span")
             .agg(F.max("n_words").cast("long").alias("n_words"), F.min("first").cast("long").alias("first"),
                  (F.max("last") + 1).cast("long").alias("last"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("covered")))
    score = F.col("covered") / F.col("pairs")
    # A span much longer than the notice holds its words by chance.
    whole = F.when(F.col("exact"), score == 1).otherwise(
        (score >= COVERED) & (F.col("last") - F.col("first") <= F.col("pairs") / COVERED + DRIFT))
    return spans.where(F.col("template").isNull() | whole).select(
        "doc_id", "n_words", "template", "label", "exact", "first", "last", score.alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every row of ``documents``: places of exact phrases, and all labels with a score."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # Ids can repeat or be null, so each row is told apart by a key that is written with it.
    docs = staged(docs.withColumn("row", F.monotonically_increasing_id()), "keyed-documents")
    found = scan(docs.select(F.col("row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(which)), ",")
    exact = lambda value: F.when(F.col("exact"), value)
    labelled = found.groupBy("row").agg(
        F.max("n_words").alias("n_words"), F.count(exact(F.col("first"))).alias("n_base"),
        F.min(exact(F.col("first"))).alias("first_word"), F.max(exact(F.col("first"))).alias("last_word"),
        labels(exact(F.col("label"))).alias("base_labels"), labels(F.col("label")).alias("labels"),
        F.coalesce(F.max("score"), F.lit(0.0)).alias("score"))
    return docs.select("row", "doc_id").join(labelled, "row").drop("row")
