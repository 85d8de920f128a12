"""License notices found by diagonal voting of word pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.sources.tables import read_table

GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Short names that mark a license wherever they stand, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# The sentence by which a license's text or notice is known, and its label.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "you may not use this file except in compliance with the license": "apache",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "licensed under a creative commons attribution license": "cc",
    "all rights reserved no part of this publication may be reproduced": "reserved",
}
# Pairs of these words alone say nothing about a license.
COMMON = frozenset("a and any are be by for in is it no not of or part the this to under with you".split())

# Ends every text's list of pairs, so that texts without any match keep a row.
END = 0
COVERED = 0.6
SHIFT = 3


def template_pairs(spark: SparkSession) -> DataFrame:
    """Every telling pair of neighbouring words of the templates, by hash, with its place; and END."""
    rows = []
    for template, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        words = text.split()
        pairs = [(i, a, b) for i, (a, b) in enumerate(zip(words, words[1:])) if not {a, b} <= COMMON]
        rows += [(template, label, template < len(PHRASES), i, a, b, len(pairs)) for i, a, b in pairs]
    names = "template int, label string, is_phrase boolean, place int, one string, two string, pairs int"
    known = spark.createDataFrame(rows, names).withColumn("gram", F.xxhash64("one", "two")).drop("one", "two")
    return known.unionByName(spark.range(1).select(F.lit(END).alias("gram")), allowMissingColumns=True)


def matched_pairs() -> str:
    """How many pairs of its template a run of diagonals holds in order.

    One diagonal holds all its pairs in order.  Of several, the longest chain
    counts: each pair stands after the one before it in both the template and
    the text, at most SHIFT words off its distance there.
    """
    matches = (
        "array_sort(flatten(transform(hits, h -> transform(filter(sequence(0, 62), p -> getbit(h.places, p) = 1), "
        "p -> struct(h.diagonal + p AS at, p AS place, 0 AS n)))))"
    )
    before = f"r -> r.at < m.at AND r.place < m.place AND abs(m.at - m.place - r.at + r.place) <= {SHIFT}"
    longest = f"1 + coalesce(array_max(transform(filter(s.recent, {before}), r -> r.n)), 0)"
    chain = (
        f"aggregate({matches}, struct(0 AS best, slice({matches}, 1, 0) AS recent), (s, m) -> struct("
        "greatest(s.best, coalesce(get(s.recent, size(s.recent) - 1).n, 0)) AS best, "
        f"concat(filter(s.recent, r -> r.at >= m.at - {62 + SHIFT}), array(struct(m.at AS at, m.place AS place, {longest} AS n))) AS recent), "
        "s -> greatest(s.best, element_at(s.recent, -1).n))"
    )
    return f"IF(size(hits) = 1, bit_count(hits[0].places), {chain})"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License labels of every whole text, one row per input row.

    All pairs of neighbouring words are joined to the templates' pairs by
    their 64-bit hash.  Matches of one template vote for the
    diagonal (place in the text less place in the template); neighbouring
    diagonals, up to SHIFT words apart, are merged, since words may be added
    or missing, and the span they cover is verified by :func:`matched_pairs`.
    A short phrase counts where all its pairs match; a notice gives its label
    where COVERED of its pairs do, each counted once and in order.

    Returns doc_id, n_words, n_base (places of phrases), first_word and
    last_word (their first and last, or NULL), base_labels, labels (distinct,
    sorted, comma-joined) and score (the best share of matched pairs).  A NULL
    or empty text has no words, labels or score.
    """
    padded = F.split(F.concat(F.lit("x "), F.lower(F.coalesce("text", F.lit(""))), F.lit(" x")), GAP)
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), padded.alias("words"))
    grams = F.expr(f"concat(transform(words, (w, i) -> xxhash64(w, get(words, i + 1))), array({END}L))")
    pairs = rows.select("doc_id", "row", F.posexplode(grams).alias("at", "gram"))
    votes = (
        pairs.join(F.broadcast(template_pairs(docs.sparkSession)), "gram")  # the templates above
        .groupBy("row", "template", "label", "is_phrase", "pairs", (F.col("at") - 1 - F.coalesce("place", F.lit(0))).alias("diagonal"))
        .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("places"), F.max("doc_id").alias("doc_id"))
        .withColumn("n_words", F.when(F.col("template").isNull(), F.col("diagonal") - 1))
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("is_phrase"), 0).otherwise(SHIFT)
    merged = (
        votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("apart").over(along))
        .groupBy("row", "template", "label", "is_phrase", "pairs", "run")
        .agg(F.collect_list(F.struct("diagonal", "places")).alias("hits"), F.min("diagonal").alias("start"), F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"))
        .withColumn("share", F.when(F.col("template").isNotNull(), F.expr(matched_pairs()) / F.col("pairs")))
    )
    base = F.col("is_phrase") & (F.col("share") == 1)
    found = base | (~F.col("is_phrase") & (F.col("share") >= COVERED))
    joined = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return merged.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_words").cast("long").alias("n_words"),
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(found).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).drop("row")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(read_table(spark, folder, "documents"))
