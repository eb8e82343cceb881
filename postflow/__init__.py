"""postflow: Spark-native batch and streaming analytics over short social posts.

The library turns raw feed messages, relay text and archived posts into
hashtag trends, topic and sentiment counts, snapshots and histories. Every
operator is a function from DataFrame (or Column) to DataFrame (or Column),
so the same code serves batch jobs and Structured Streaming queries.
"""

__version__ = "0.1.0"
