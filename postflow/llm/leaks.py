"""Benchmark decontamination: which documents hold passages of benchmark items.

Items are cut into windows of consecutive words. The words of a window are
ordered by how rare they are in all documents. A text that contains the window
must contain its rarest word, so only that word joins windows to documents.
The window's length and the place of the word in it then give the one place
where the window can stand, and the words there are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.tables import ascii_lower, stored, table, words

BLOCK = 100_000    # windows sent to the documents at once


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """``passage, parts, items``: every window as text and words, with the ids of its items."""
    split = items.select(F.col("item_id").cast("string").alias("item"), words(ascii_lower(F.col("text"))).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    cut = split.select("item", "w", F.explode_outer(starts).alias("at")).select("item", F.slice("w", F.col("at"), size).alias("parts"))
    return cut.groupBy(F.array_join("parts", " ").alias("passage")).agg(F.first("parts").alias("parts"), F.collect_set("item").alias("items"))


def word_places(docs: DataFrame) -> DataFrame:
    """One row for each word of a document and, with an empty word, one for its end."""
    split = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("w"))
    return split.select("*", F.size("w").cast("long").alias("n_words"), F.posexplode_outer(F.array_append("w", F.lit(""))).alias("at", "word"))


def rarest_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``windows`` with ``rarest`` and its ``offset``, by counts over all documents.

    Words are counted before they meet the windows, so a task passes on each word once.
    The join is an inner one, because Spark moves semi joins below the count.
    """
    each = windows.select("passage", F.posexplode_outer("parts").alias("offset", "part")).withColumn("part", F.lower("part"))
    counts = word_places(docs).groupBy(F.lower("word").alias("part")).count().join(each.select("part").distinct(), "part")
    ranked = each.join(counts, "part", "left").groupBy("passage").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)), "part", "offset")).alias("least"))
    return windows.join(ranked, "passage").select("passage", F.size("parts").alias("size"), "items", F.col("least.part").alias("rarest"), F.col("least.offset").alias("offset"))


def find_leaks(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, items`` of every document.

    ``n_hit`` counts the words inside any window of ``size`` item words; a shorter
    item is one window. Null and empty texts have no words. Items without an id
    mark words but are not listed. Each of repeated rows gets its result.
    Windows go to the documents in blocks of bounded size.
    """
    windows = rarest_words(docs, item_windows(items, size)).checkpoint()
    blocks = windows.count() // BLOCK + 1
    found = None
    for block in range(blocks):
        some = F.broadcast(windows.where(F.pmod(F.xxhash64("passage"), F.lit(blocks)) == block))
        start = F.col("at") - F.col("offset")
        stands = (F.lower("word") == F.col("rarest")) & (start >= 0) & (start + F.col("size") <= F.col("n_words")) & (
            ascii_lower(F.array_join(F.slice("w", F.greatest(start, F.lit(0)) + 1, F.col("size")), " ")) == F.col("passage"))
        hits = word_places(docs).join(some, stands, "left").where((F.col("word") == "") | F.col("passage").isNotNull()).select(
            "doc_id", "text_key", "n_words", F.when(F.col("word") == "", F.lit(int(block == 0))).alias("rows"),
            F.when(F.col("passage").isNotNull(), F.sequence(start, start + F.col("size") - 1)).alias("places"), "items")
        found = hits if found is None else found.union(hits)
    per_row = found.groupBy("doc_id", "text_key", "n_words").agg(
        F.sum("rows").cast("int").alias("rows"), F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    copies = per_row.select("*", F.explode_outer(F.array_repeat(F.lit(0), F.col("rows"))))
    return copies.select("doc_id", "n_words", F.size("places").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("places") > 0).alias("contaminated"), "items")


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every stored document."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a passage of a benchmark item."""
    leaks = stored(find_leaks(docs, items).where("contaminated and doc_id is not null").select("doc_id").distinct())
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
