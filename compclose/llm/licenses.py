"""License notices in texts, by diagonal voting.

Every k words in a row of a text are looked up, by hash, among the k-grams of the
license templates.  Matches of one template that lie on the same diagonal (place
in the text minus place in the template) belong to one copy of it.  Diagonals that
lie side by side are merged, so a copy with some words put in or left out still
counts as one.  The words of every match are compared, not only their hashes.

Short phrases must match whole; longer notices need a share of their k-grams.

Everything runs as DataFrame expressions.  Matching happens in the scan, against
the broadcast templates; only matches are shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased.
Null and empty texts have none.  Repeated rows and null ids each keep their own
output row, an empty table gives an empty result, other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 3


@dataclass(frozen=True)
class Template:
    """A license text.  ``least``: share of its k-grams that a copy must have."""

    label: str
    text: str
    least: float = 1.0


#: Phrases whose places are counted.
PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)

#: Notices of public licenses, in their usual wording.
NOTICES = (
    Template("gpl-3", "licensed under the gnu general public license version 3", 0.7),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms "
             "of the gnu general public license as published by the free software foundation", 0.6),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
             "and associated documentation files the software to deal in the software without restriction "
             "including without limitation the rights to use copy modify merge publish distribute sublicense "
             "and or sell copies of the software", 0.6),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met", 0.6),
    Template("apache-2", "you may not use this file except in compliance with the license you may obtain a copy "
             "of the license at", 0.6),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", 0.7),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", 0.7),
)


def _words(text: Column) -> Column:
    # The Kelvin sign is the one other character whose lower case is an ASCII letter.
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("å")))
    return F.split(lower, "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")


def _with_words(docs: DataFrame) -> DataFrame:
    """``_words`` of each text without the empty strings that splitting leaves at its ends."""
    first = F.when(F.element_at("_split", 1) == "", 2).otherwise(1)
    last = F.size("_split") - F.when(F.element_at("_split", -1) == "", 1).otherwise(0)
    return (
        docs.withColumn("_split", _words(F.col("text")))
        .withColumn("_words", F.slice("_split", first, F.greatest(last - first + 1, F.lit(0)))).drop("_split")
    )


def _grams(words: str) -> Column:
    """All runs of K words, in order."""
    n = F.greatest(F.size(words) - K + 1, F.lit(0))
    return F.arrays_zip(*[F.slice(words, F.lit(i + 1), n).alias(f"w{i}") for i in range(K)])


def _template_grams(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    rows = [(i, t.label, t.text, t.least) for i, t in enumerate(templates)]
    table = spark.createDataFrame(rows, "template int, label string, text string, least double")
    return (
        _with_words(table).withColumn("grams", F.size("_words") - K + 1)
        .select("template", "grams", F.posexplode(_grams("_words")).alias("at", "g"))
        .select("template", "grams", "at", F.xxhash64("g.w0", "g.w1", "g.w2").alias("hash"),
                *[F.col(f"g.w{i}").alias(f"t{i}") for i in range(K)])
    )


def license_copies(docs: DataFrame, templates: tuple[Template, ...], max_shift: int = 3) -> DataFrame:
    """Copies of ``templates`` in ``docs`` (doc_id, text).

    Columns: doc_id, text_hash, template (its place in ``templates``), first_word,
    last_word and share (of the template's k-grams).
    """
    grams = (
        _with_words(docs.select("doc_id", "text"))
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_grams("_words")).alias("place", "g"))
        .select("doc_id", "text_hash", "place", "g", F.xxhash64("g.w0", "g.w1", "g.w2").alias("hash"))
    )
    votes = (
        grams.join(F.broadcast(_template_grams(docs.sparkSession, templates)), "hash")
        .where(" and ".join(f"g.w{i} = t{i}" for i in range(K)))
        .groupBy("doc_id", "text_hash", "template", "grams", (F.col("place") - F.col("at")).alias("diagonal"))
        .agg(F.collect_set("at").alias("ats"), F.min("place").alias("first"), F.max("place").alias("last"))
    )
    whole = [i for i, t in enumerate(templates) if t.least == 1]
    order = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal").over(order) > max_shift) | F.col("template").isin(whole)
    return (
        votes.withColumn("copy", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(order))
        .groupBy("doc_id", "text_hash", "template", "grams", "copy")
        .agg(F.array_distinct(F.flatten(F.collect_list("ats"))).alias("ats"),
             F.min("first").alias("first_word"), F.max("last").alias("last"))
        .select("doc_id", "text_hash", "template", "first_word", (F.col("last") + K - 1).alias("last_word"),
                (F.size("ats") / F.col("grams")).alias("share"))
    )


def scanned(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES,
            notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """Per row of ``docs`` the license phrases and notices that its text holds.

    n_base, first_word, last_word (smallest and largest start) and base_labels tell
    of the phrases, labels of both.  score is the largest share of a template found.
    """
    templates = (*phrases, *notices)
    number = F.col("template")
    label = F.element_at(F.array(*[F.lit(t.label) for t in templates]), number + 1)
    least = F.element_at(F.array(*[F.lit(float(t.least)) for t in templates]), number + 1)
    enough, base = F.col("share") >= least, number < len(phrases)

    def listed(when: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(when, label))), ",")

    found = license_copies(docs, templates).groupBy("doc_id", "text_hash").agg(
        F.count_if(base & enough).alias("_n"),
        F.min(F.when(base & enough, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(base & enough, F.col("first_word"))).cast("long").alias("last_word"),
        listed(base & enough).alias("_base"), listed(enough).alias("_all"), F.max("share").alias("_score"),
    ).withColumnsRenamed({"doc_id": "_doc", "text_hash": "_hash"})
    rows = _with_words(docs.select("doc_id", "text")).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.size("_words").cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_hash"))
    return rows.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("_n", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("_base", F.lit("")).alias("base_labels"), F.coalesce("_all", F.lit("")).alias("labels"),
        F.coalesce("_score", F.lit(0.0)).alias("score"))
