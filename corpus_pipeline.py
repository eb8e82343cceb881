"""Corpus cleaning from raw documents to token ids, stage by stage.

Every stage reads what its predecessor has written and keeps all columns of the
documents; the last one returns the ids of the text's pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.llm import leaks, pieces, secrets, similar, toxicity
from postflow.llm.tables import table
from postflow.session import new_work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Toxic documents go."""
    return toxicity.drop_toxic(spark, docs, tables_dir)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return similar.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items go."""
    return leaks.drop_leaks(docs, table(spark, tables_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Secrets in texts are replaced by a mark; all documents stay."""
    return secrets.redact(docs)


def as_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Ids of the pieces of each text, with the hash of what they decode to."""
    return pieces.encoded_then_decoded(docs, pieces.default_model())


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("secret scan", without_secrets),
    ("piece encoding", as_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written to the shared folder."""
    docs, folder = table(spark, tables_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
