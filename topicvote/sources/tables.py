"""The input tables and their schemas.

Every job reads Parquet tables from one data folder, ``<dir>/<name>.parquet``.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_POSTS = "feed_posts"
LABELLED_BATCHES = "labelled_batches"
UNLABELLED_POSTS = "unlabelled_posts"
TIMELINE_POSTS = "timeline_posts"
CONTROL_SIGNALS = "control_signals"
TOPIC_CLASSES = "topic_classes"
ACCOUNT_TOPICS = "account_topics"
WORD_VECTORS = "word_vectors"
PAIR_WEIGHTS = "pair_weights"

LABELLED_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("batch_key", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("hour_key", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("file_time", T.TimestampType()),
])

UNLABELLED_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("batch_key", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("file_time", T.TimestampType()),
])

MODEL_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("class_a", T.IntegerType()),
    T.StructField("class_b", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("saved_at", T.TimestampType()),
])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
