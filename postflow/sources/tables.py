"""Explicit schemas of the stored tables and their batch and stream readers.

Tables are Parquet files named ``<table>.parquet`` inside one folder. They
are always read with a fixed schema, never inferred, so a stream and a batch
over the same table see the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.sources.storage import is_directory

SCHEMAS = {
    "social_posts": "post_id BIGINT, ts TIMESTAMP, user_id BIGINT, text STRING, lang STRING, "
                    "lon DOUBLE, lat DOUBLE, ingested_at TIMESTAMP",
    "feed_messages": "msg_offset BIGINT, received_at TIMESTAMP, value STRING",
    "relay_lines": "arrived_at TIMESTAMP, line STRING",
    "history_lines": "run_id BIGINT, app STRING, line_no BIGINT, line STRING",
    "snapshot_lines": "run_id BIGINT, app STRING, line_no BIGINT, line STRING",
    "rated_lines": "rating_id BIGINT, line_id BIGINT, rater_id BIGINT, line STRING, label STRING",
    "tag_lists": "list_name STRING, tag STRING",
    "topic_keywords": "keyword STRING, topic STRING, topic_rank INT",
    "lexicon": "token STRING, valence DOUBLE",
    "modifier_words": "token STRING, kind STRING, weight DOUBLE",
}


# Tables that grow with the data; the others are small dictionaries.
GROWING = {"social_posts", "feed_messages", "relay_lines", "history_lines", "snapshot_lines", "rated_lines"}


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over every core when its input has fewer partitions.

    A large input already has many more splits than cores and is returned
    as it is; a small input held in one file is spread round-robin so that
    the text work after the scan runs on every core.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one stored table with its declared schema.

    Growing tables are spread over all cores (see :func:`spread`).
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return spread(df) if name in GROWING else df


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one stored table with its declared schema.

    A table stored as a folder of Parquet files is streamed file by file; a
    table stored as a single file is streamed from its folder with a name
    filter, as one batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


def tag_list(spark: SparkSession, tables_dir: str, list_name: str) -> DataFrame:
    """One list of ``tag_lists`` (watch, track or stop) as a one-column table."""
    tags = read_table(spark, tables_dir, "tag_lists")
    return tags.where(tags.list_name == list_name).select("tag")
