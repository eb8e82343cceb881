"""License scan: places in a text where it runs along the text of a license notice.

The hash of every two neighbouring words of a document is joined to the places
of the same two words in the templates. The difference of both places is the
same all along a copied passage, so hits are counted by this diagonal.
Neighbouring diagonals merge, as an inserted or missing word moves a passage to
the next one. A span is verified before it counts: enough different places of the
template must occur in it, and it must not be much longer than the template.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.llm.leaks import word_places
from postflow.llm.tables import ascii_lower, table


class Template(NamedTuple):
    """Words of a notice and its label. A phrase has to occur word for word."""

    label: str
    text: str
    phrase: bool = False


TEMPLATES = (
    Template("gpl", "gnu general public license", True), Template("apache", "apache license", True),
    Template("cc-by", "cc by", True), Template("mit", "mit license", True),
    Template("cc-by-nc", "licensed under cc by nc 4 0"), Template("cc-by-sa", "licensed under cc by sa 4 0"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
)


def template_pairs(spark: SparkSession, templates: Iterable[Template]) -> DataFrame:
    """``pair, words, template, place, votes_needed, phrase, label``: the word pairs of the templates."""
    rows = []
    for number, (label, text, phrase) in enumerate(templates):
        parts = text.split()
        if not 2 <= len(parts) <= 64:
            raise ValueError(f"a template has 2 to 64 words: {text}")
        needed = len(parts) - 1 if phrase else -(-3 * (len(parts) - 1) // 4)
        rows += [(f"{a} {b}", number, place, len(parts) - 1, needed, phrase, label) for place, (a, b) in enumerate(zip(parts, parts[1:]))]
    kind = "words string, template int, place int, pairs int, votes_needed int, phrase boolean, label string"
    return spark.createDataFrame(rows, kind).withColumn("pair", F.xxhash64(F.split("words", " ")[0], F.split("words", " ")[1]))


def scan_licenses(docs: DataFrame, templates: Iterable[Template] = TEMPLATES, slack: int = 2) -> DataFrame:
    """License labels of every document, with the places of the phrases.

    Columns: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score, spans``. ``n_base`` counts the phrases' places. Null and empty texts
    have no words and no labels. Each of repeated rows gets its own, equal result.
    ``templates`` are few and have 2 to 64 words each.
    """
    row = ["doc_id", "text_key", "n_words"]
    after = F.get(F.col("w"), F.col("at") + 1)
    pairs = word_places(docs).select(*row, "at", "word", after.alias("after")).withColumn("pair", F.xxhash64(F.lower("word"), F.lower("after")))
    same = (F.col("d.pair") == F.col("t.pair")) & (ascii_lower(F.concat_ws(" ", "d.word", "d.after")) == F.col("t.words"))
    voted = pairs.alias("d").join(F.broadcast(template_pairs(docs.sparkSession, templates)).alias("t"), same, "left")
    voted = voted.where((F.col("d.word") == "") | F.col("t.template").isNotNull())
    notice = ["template", "pairs", "votes_needed", "phrase", "label"]
    diagonals = voted.groupBy(*row, *notice, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.count("*").alias("rows"), F.bit_or(F.expr("shiftleft(1L, place)")).alias("places"), F.min("at").alias("start"), (F.max("at") + 1).alias("end"))
    along = Window.partitionBy(*row, "template").orderBy("diagonal")
    jump = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("phrase"), 0).otherwise(slack)
    merged = diagonals.withColumn("jump", F.coalesce(jump.cast("int"), F.lit(1))).withColumn("run", F.sum("jump").over(along))
    span = F.struct(F.bit_count("places").alias("votes"), "start", "end")
    spans = merged.groupBy(*row, *notice, "run").agg(F.sum("rows").alias("rows"), F.max(span).alias("best"), F.bit_or("places").alias("places"),
                                                     F.min("start").alias("start"), F.max("end").alias("end"))
    fits = F.col("end") - F.col("start") <= F.col("pairs") + F.greatest(F.lit(slack), F.floor(F.col("pairs") / 2))
    spans = spans.withColumn("span", F.when(fits, span).otherwise(F.col("best"))).select(*row, *notice, "rows", "span.*")  # else its best diagonal
    spans = spans.where("template is null or votes >= votes_needed")
    base = F.col("phrase")
    share = F.least(F.col("votes") / F.col("pairs"), F.lit(1.0))
    names = lambda what: F.array_join(F.array_sort(F.collect_set(what)), ",")
    whole = spans.groupBy(*row).agg(
        F.sum(F.when(F.col("template").isNull(), F.col("rows"))).cast("int").alias("rows"), F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"), F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        names(F.when(base, F.col("label"))).alias("base_labels"), names("label").alias("labels"), F.coalesce(F.max(share), F.lit(0.0)).alias("score"),
        F.collect_list(F.when(F.col("template").isNotNull(), F.struct("label", "start", "end"))).alias("spans"))
    copies = whole.select("*", F.explode_outer(F.array_repeat(F.lit(0), F.col("rows"))))
    return copies.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every stored document."""
    return scan_licenses(table(spark, tables_dir, "documents"))
