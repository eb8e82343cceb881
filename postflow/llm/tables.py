"""Readers and small column helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.session import new_work_dir

# Everything in ASCII but digits and letters; what is beyond ASCII belongs to words.
WORD_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table. Whole texts are long, so Python gets them in batches of few rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "200")
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared folder and read again.

    Spark then knows their size, and sends them to all tasks if they are few.
    The shuffle files behind them are dropped at once, not when the driver next
    collects its garbage.
    """
    spark, path = rows.sparkSession, new_work_dir(rows.sparkSession, "rows")
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(rows.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """Words of ``text`` in their own case; null and empty texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAKS), "")


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a row: CRC-32 of its id as text, modulo ``folds`` (null id: 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: Column, per_class: int) -> DataFrame:
    """``text, label`` of at most ``per_class`` documents of each of the labels 0, 1, 2.

    Rows are taken in the order of a hash of their id, so the sample is the
    same in every run. Its ids are few and go to the documents by broadcast.
    """
    rated = labels.select("doc_id", label.cast("int").alias("label")).where("label is not null and doc_id is not null")
    rated = rated.groupBy("doc_id").agg(F.max("label").alias("label"))
    picks = [rated.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in range(3)]
    chosen = F.broadcast(picks[0].unionByName(picks[1]).unionByName(picks[2]))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")
