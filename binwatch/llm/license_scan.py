"""Finding license notices in texts, whole or with small changes.

Every run of three words of every text is joined with those of known notices. A notice that a text
quotes from word d on yields matches on one diagonal, d words apart; added or missing words move the
rest of it to a neighbouring one. Neighbouring diagonals are put together and count if they hold
enough of the notice. Everything runs as built-in column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from binwatch.llm.batches import read_texts

#: Names of licenses as they stand in running text, by label.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: Notices that put a text under a license, by label.
NOTICES = (
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
            "sublicense, and/or sell copies of the Software"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
)

GRAM = 3
#: Words that may be added or missing between two matches of one notice.
SLACK = 3
#: Least share of a notice's words that a text must hold.
LEAST_SHARE = 0.8
#: Notices are broadcast to every task; this bounds their three-word runs.
MAX_GRAMS = 100_000


def words_of(text: Column) -> Column:
    """Runs of letters and digits, with A-Z in lower case; other scripts count as letters."""
    plain = F.coalesce(text.cast("string"), F.lit(""))
    for letter in "İK":  # the two other letters whose lower case begins with an ASCII one
        plain = F.replace(plain, F.lit(letter), F.lit("é"))
    return F.array_remove(F.split(F.lower(plain), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def phrase_starts(words: Column, phrase: str) -> Column:
    """Numbers of the words at which `phrase` begins, in order."""
    parts = phrase.split()

    def begins(word: Column, i: Column) -> Column:
        rest = [F.get(words, i + k) == part for k, part in enumerate(parts) if k]
        return F.when(reduce(Column.__and__, rest, word == parts[0]), i)

    found = F.filter(F.transform(words, begins), lambda i: i.isNotNull())
    return F.when(F.array_contains(words, parts[-1]), found).otherwise(F.expr("array()").cast("array<int>"))


def grams(texts: DataFrame, *kept: str) -> DataFrame:
    """`kept` columns with the number `at` and the hash `gram` of every run of GRAM words."""
    def hashed(words: Column) -> Column:
        starts = F.when(F.size(words) >= GRAM, F.sequence(F.lit(0), F.size(words) - GRAM))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(GRAM))))

    listed = F.transform(F.array(words_of(F.col("text"))), hashed)[0]
    return texts.select(*kept, F.posexplode(listed).alias("at", "gram"))


def with_keys(docs: DataFrame) -> DataFrame:
    """Two hashes of id and text, which tell rows apart unless they are copies."""
    return docs.select(
        F.col("doc_id").cast("long"), "text",
        *(F.xxhash64(F.lit(k), "doc_id", "text").alias(f"key{k}") for k in (1, 2)),
    )


KEYS = ["key1", "key2"]


def joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def noticed(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """For every text and notice with a match: the keys, label, first and last word and `share`.

    `share` is the part of the notice's words found in their order, give or take SLACK words, at
    the one place of the text that holds most of it.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(n, *notice) for n, notice in enumerate(notices)], "notice int, label string, text string")
    if sum(len(text.split()) for _, text in notices) > MAX_GRAMS:
        raise ValueError(f"the notices hold more than {MAX_GRAMS} words")
    sized = known.withColumn("size", F.size(words_of(F.col("text"))))
    marks = grams(sized, "notice", "label", "size").withColumnRenamed("at", "place")
    hits = grams(docs, *KEYS).join(F.broadcast(marks), "gram").select(
        *KEYS, "notice", "label", "size", "place", "at", (F.col("at") - F.col("place")).alias("diagonal")
    ).distinct()
    along = Window.partitionBy(*KEYS, "notice").orderBy("diagonal", "place")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > SLACK, F.lit(False))
    spans = hits.withColumn("apart", apart).withColumn("span", F.sum(F.col("apart").cast("int")).over(along))
    covered = F.flatten(F.transform(F.collect_set("place"), lambda t: F.sequence(t, t + GRAM - 1)))
    return (
        spans.groupBy(*KEYS, "notice", "label", "size", "span")
        .agg(F.min("at").alias("first"), (F.max("at") + GRAM - 1).alias("last"),
             F.size(F.array_distinct(covered)).alias("held"))
        .withColumn("share", F.col("held") / F.col("size"))
    )


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """One row per row of `docs` (doc_id, text): the licenses it names and the notices it holds.

    n_base counts the places where a phrase stands, first_word and last_word are the smallest and
    largest of them, base_labels the phrases' labels. labels adds those of notices of which the
    text holds at least LEAST_SHARE. score is the largest share of a notice in the text, and 1 where
    a phrase stands. Labels are distinct, sorted and joined by commas.

    A null text counts as an empty one: no words, no places, empty labels, score 0. Repeated rows
    keep a row each, other columns are ignored, an empty table gives no rows, and a text of any
    length is read whole.
    """
    rows = with_keys(docs)
    found = rows.select("doc_id", *KEYS, words_of(F.col("text")).alias("words")).select(
        "doc_id", *KEYS, F.size("words").cast("long").alias("n_words"),
        F.array(*(phrase_starts(F.col("words"), p) for p in phrases.values())).alias("found"),
    )
    named = F.filter(
        F.transform(F.array(*map(F.lit, phrases)), lambda label, k: F.when(F.size(F.get("found", k)) > 0, label)),
        lambda label: label.isNotNull(),
    )
    base = found.select(
        "doc_id", *KEYS, "n_words", F.flatten("found").alias("starts"), named.alias("named")
    )
    quoted = noticed(rows, notices).groupBy(*KEYS).agg(
        F.collect_set(F.when(F.col("share") >= LEAST_SHARE, F.col("label"))).alias("quoted"),
        F.max("share").alias("share"),
    )
    none = F.expr("array()").cast("array<string>")
    return base.join(quoted, KEYS, "left").select(
        "doc_id", "n_words", F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").cast("long").alias("first_word"),
        F.array_max("starts").cast("long").alias("last_word"),
        joined(F.col("named")).alias("base_labels"),
        joined(F.concat("named", F.coalesce("quoted", none))).alias("labels"),
        F.when(F.size("starts") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def scan_licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_licenses(read_texts(spark, tables_dir))
