"""License scan: find licence phrases and notices in documents.

Fixed phrases are found where their words stand one after the other. Longer
notices rarely stand word for word, so they are found by a set-similarity join:
a text block carries a notice when at least ``CONTAINMENT`` of the notice's
distinct words stand within a stretch of twice the notice's length. Blocks are
overlapping runs of words across all lines, so long that every such stretch
lies whole in one; wrapped notices are found like others, and words strewn
over a long text make no notice.

The join is exact and compares few pairs. All words of the notices are ordered
by their count over the whole corpus, rarest first. A block that meets the
threshold must hold one of the first few words of the notice in that order
(prefix filter), must hold enough notice words at all (length filter), and must
have enough of them left from the first shared word on (positional filter).
Only the notices are broadcast; their number is fixed here.

Null texts count as empty. Extra columns are dropped.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmetrics.llm.common import let, rows_where, table

#: Phrases and the labels they give.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Wording of common licence notices and the labels they give.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License as published by the Free Software Foundation",
    "gpl-work": "This work is licensed under the GNU General Public License",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "public-domain": "This is free and unencumbered software released into the public domain",
}
CONTAINMENT = 0.8
#: Short forms of the same licences, found like phrases: their words stand one after the other.
SHORT_FORMS = {
    "mit": ("mit license", "mit licence"),
    "apache-2.0": ("apache license 2 0", "apache license version 2 0", "apache 2 0"),
    "bsd": ("bsd license", "bsd licence", "bsd 2 clause", "bsd 3 clause"),
    "cc-by-nc": ("cc by nc", "creative commons attribution noncommercial"),
    "cc-by-sa": ("cc by sa", "creative commons attribution sharealike"),
    "gpl-work": ("gnu general public license", "gnu gpl", "gpl license", "gplv2", "gplv3"),
    "mpl-2.0": ("mozilla public license 2 0", "mozilla public license version 2 0", "mozilla public license v 2 0", "mpl 2 0"),
    "public-domain": ("released into the public domain", "dedicated to the public domain", "placed in the public domain"),
}

LETTER = r"0-9A-Za-z\x{80}-\x{10FFFF}"
WORD = f"[{LETTER}]+"


def _phrase_pattern(phrases: list[str]) -> str:
    wordings = "|".join(f"[^{LETTER}]++".join(phrase.split()) for phrase in phrases)
    return f"(?i)(?<![{LETTER}])(?:{wordings})(?![{LETTER}])"


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def find_phrases(docs: DataFrame) -> DataFrame:
    """Per document: ``n_words``, the number and the first and last place of phrases, and the labels of phrases and short forms."""
    anywhere = _phrase_pattern(list(PHRASES))
    text, found = F.col("text"), F.col("n_base") > 0
    last = F.element_at(F.regexp_extract_all(text, F.lit(anywhere), F.lit(0)), -1)
    after = F.element_at(F.split(text, anywhere), -1)
    labels = [F.when(text.rlike(_phrase_pattern([phrase])), F.lit(label)) for phrase, label in PHRASES.items()]
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("n_words", _count(text, WORD))
            .withColumn("n_base", F.when(text.rlike(anywhere), _count(text, anywhere)).otherwise(F.lit(0)))
            .select("doc_id", "n_words", "n_base",
                    F.when(found, _count(F.element_at(F.split(text, anywhere, 2), 1), WORD)).alias("first_word"),
                    F.when(found, F.col("n_words") - _count(after, WORD) - _count(last, WORD)).alias("last_word"),
                    F.when(found, F.array_compact(F.array(*labels))).otherwise(F.array().cast("array<string>"))
                    .alias("phrase_labels"),
                    find_short_forms(text).alias("short_labels")))


def find_short_forms(text: Column) -> Column:
    """The labels of the short forms that a text holds."""
    every = _phrase_pattern([form for forms in SHORT_FORMS.values() for form in forms])
    labels = [F.when(text.rlike(_phrase_pattern(list(forms))), F.lit(label)) for label, forms in SHORT_FORMS.items()]
    return F.when(text.rlike(every), F.array_compact(F.array(*labels))).otherwise(F.array().cast("array<string>"))


def word_order(docs: DataFrame, words: list[str]) -> list[str]:
    """``words``, rarest in the corpus first. The result has no more rows than ``words``."""
    used = F.explode(F.filter(_words(F.col("text")), lambda w: w.isin(words)))
    counts = dict(docs.select(used.alias("word")).groupBy("word").count().collect())
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def find_notices(docs: DataFrame, notices: dict[str, str] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Every block that carries a notice: ``doc_id``, ``run`` (the block's number), ``label`` and the ``share`` of its words."""
    spark = docs.sparkSession
    spelled = spark.range(1).select(*[_words(F.lit(text)).alias(label) for label, text in notices.items()]).first().asDict()
    wordings = {label: set(words) for label, words in spelled.items()}
    order = word_order(docs, sorted(set().union(*wordings.values())))
    prefixes, rare, least = [], set(), len(order)
    for label, words in wordings.items():
        size, needed = len(words), ceil(containment * len(words))
        least = min(least, needed)
        ranked = [w for w in order if w in words]
        rare.update(ranked[:size - needed + 1])
        prefixes += [F.struct(F.lit(w).alias("word"), F.lit(label).alias("label"), F.lit(size - i).alias("left"),
                              F.lit(needed).alias("needed"), F.lit(2 * len(spelled[label])).alias("stretch"),
                              F.array(*map(F.lit, ranked)).alias("notice"))
                     for i, w in enumerate(ranked[:size - needed + 1])]
    prefixes = spark.range(1).select(F.inline(F.array(*prefixes)))

    longest = max(map(len, spelled.values()))
    runs = let(_words(F.col("text")), lambda words: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - 2 * longest - 1, F.lit(0)), F.lit(longest)),
        lambda start: F.slice(words, start + 1, F.lit(3 * longest))))
    held = F.array_intersect(F.array(*map(F.lit, order)), F.col("words"))
    blocks = rows_where(docs.select("doc_id", F.posexplode(runs).alias("run", "words")), held, lambda found: F.size(found) >= least)
    starts = F.filter(F.transform("found", lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda s: s["word"].isin(rare))
    placed = blocks.select("row.*", F.col("found").alias("held"), F.inline(starts))
    enough = (F.least("left", F.size("held") - F.col("at")) >= F.col("needed")) & (
        F.size(F.array_intersect("notice", "held")) >= F.col("needed"))
    within = F.array_max(F.transform("words", lambda _, i: F.size(F.array_intersect("notice", F.slice("words", i + 1, F.col("stretch"))))))
    found = rows_where(placed.join(F.broadcast(prefixes), "word").where(enough).dropDuplicates(["doc_id", "run", "label"]),
                       within, lambda most: most >= F.col("needed"))
    return found.select("row.doc_id", "row.run", "row.label", (F.col("found") / F.size("row.notice")).alias("share"))


def scan(docs: DataFrame) -> DataFrame:
    """Phrases and notices of every document.

    ``score`` is the largest share of a notice's words in one block; a phrase
    or short form, which is always found whole, gives 1 and a document without any 0.
    """
    notices = (find_notices(docs).groupBy("doc_id")
               .agg(F.collect_set("label").alias("notice_labels"), F.max("share").alias("share")))
    joined = find_phrases(docs).join(notices, "doc_id", "left")
    names = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    none = F.array().cast("array<string>")
    return joined.select("doc_id", "n_words", F.col("n_base").cast("long").alias("n_base"), "first_word", "last_word",
                         names("phrase_labels").alias("base_labels"),
                         names(F.concat("phrase_labels", "short_labels", F.coalesce("notice_labels", none))).alias("labels"),
                         F.when((F.col("n_base") > 0) | (F.size("short_labels") > 0), F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def run_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in all documents."""
    return scan(table(spark, data_dir, "documents"))
