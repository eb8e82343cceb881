"""Document fingerprints: all word shingles whose hash lies below a fixed share of the range.

Such a sketch grows with its text, so the sketches of a short text and of a long
one that contains it stay comparable, and the sketch of two texts together is
made from their sketches. The smallest hashes are kept in any case, which gives
short texts a sketch as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.llm.tables import table

SHINGLE = 5
LEAST = 64                                # smallest hashes kept in any case
BELOW = -(1 << 63) + (1 << 64) // 16      # hashes are signed: the lowest 1/16 of their range


def sketch(words: Column) -> Column:
    """Sorted hashes of the sketch of an array of words; fewer than SHINGLE words are one shingle."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - SHINGLE + 1, F.least(F.size(words), F.lit(1))))
    hashes = F.transform(starts, lambda word, at: F.xxhash64(word, *[F.get(words, at + k) for k in range(1, SHINGLE)]))
    return keep_low(F.array_distinct(hashes))


def keep_low(hashes: Column) -> Column:
    """The hashes below the border and the LEAST smallest ones, sorted."""
    marked = F.sort_array(F.array_append(F.array_remove(hashes, F.lit(BELOW)), F.lit(BELOW)))
    below = F.array_position(marked, F.lit(BELOW)).cast("int") - 1
    return F.when(below >= LEAST, F.slice(marked, 1, below)).otherwise(F.slice(F.array_remove(marked, F.lit(BELOW)), 1, LEAST))


def merge(a: Column, b: Column) -> Column:
    """Sketch of two texts together."""
    return keep_low(F.array_union(a, b))


def comparable(a: Column, b: Column) -> tuple[Column, Column]:
    """Both sketches up to the hash below which neither lacks any."""
    end = lambda s: F.when(F.size(s) < LEAST, F.lit((1 << 63) - 1)).otherwise(F.greatest(F.element_at(s, F.greatest(F.size(s), F.lit(1))), F.lit(BELOW)))
    limit = F.least(end(a), end(b))
    return F.filter(a, lambda h: h <= limit), F.filter(b, lambda h: h <= limit)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts; two texts without words are alike."""
    a, b = comparable(a, b)
    return F.when(F.size(F.array_union(a, b)) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(F.size(F.array_union(a, b)), F.lit(1)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second one holds."""
    a, b = comparable(a, b)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.lit(1)))


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"\s+"), "")


def with_next(docs: DataFrame, carried: list[str]) -> DataFrame:
    """``docs`` with the ``carried`` columns of the next row by descending ``doc_id``, as ``next_*``.

    The first row follows the last; rows without an id come last. Ids are dealt
    into ranges that end at existing ids. The row at such an end is also sent to
    the range above, where it follows the last row, so no task sorts all rows.
    """
    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = docs.agg(F.percentile_approx("doc_id", [(k + 1) / parts for k in range(parts)], 100 * parts).alias("e"), F.max("doc_id").alias("m")).first()
    ends = sorted({*(ends.e or []), *([] if ends.m is None else [ends.m])}) or [0]
    at = F.size(F.filter(F.array(*map(F.lit, ends)), lambda e: e < F.col("doc_id")))
    dealt = docs.withColumn("range", F.when(F.col("doc_id").isNull(), 0).otherwise(at))
    last = F.col("doc_id").isin(ends) if len(ends) < 2 else F.array_contains(F.array(*map(F.lit, ends)), F.col("doc_id"))
    only_null = F.lit(ends == [0]) & F.col("doc_id").isNull()
    sent = F.when(last | only_null, F.array(F.struct(F.col("range"), F.lit(False).alias("again")), F.struct(((F.col("range") + 1) % len(ends)).alias("range"), F.lit(True).alias("again")))).otherwise(
        F.array(F.struct(F.col("range"), F.lit(False).alias("again"))))
    dealt = dealt.withColumn("sent", sent).select(*docs.columns, F.explode_outer("sent").alias("sent"))
    order = Window.partitionBy("sent.range").orderBy("sent.again", F.desc_nulls_last("doc_id"), *carried)
    following = dealt.select(*docs.columns, "sent", *[F.lead(c).over(order).alias(f"next_{c}") for c in carried])
    return following.where("not sent.again").drop("sent")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the text with its last third taken from the next document.

    Columns: ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. Null texts count as empty. Among rows with the same
    id the order of their texts decides which is next.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    split = texts.select("*", split_words(F.col("text")).alias("w"))
    marked = with_next(split.select("doc_id", "text", sketch(F.col("w")).alias("marks")), ["text", "marks"])
    third = F.floor(F.length("text") / 3).cast("int")
    edited = marked.select("*", F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 3) as int))"), F.substring(F.col("next_text"), F.lit(1), third)).alias("edited"))
    edited = edited.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "marks", "next_marks", split_words(F.col("edited")).alias("w"))
    both = edited.select("*", sketch(F.col("w")).alias("edited_marks"))
    shown = lambda marks: F.array_join(F.transform(marks, lambda h: F.hex(h)), " ")
    return both.select("doc_id", "n_chars", "edited_sha256", shown("marks").alias("fingerprint"), shown("edited_marks").alias("edited_fingerprint"),
                       likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"), likeness(F.col("marks"), F.col("next_marks")).alias("near_next"))


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all stored documents."""
    return fingerprint_documents(table(spark, tables_dir, "documents"))
