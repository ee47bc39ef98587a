"""Reading documents and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from topicvote import session

#: Documents are long, so fewer of them go to a Python worker at a time.
BATCH_ROWS = 1000


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings and the smaller Arrow batches."""
    session.prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a folder, ``<data_dir>/<name>.parquet``."""
    return prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """The URI of a new folder for one run, below the shared checkpoint folder."""
    return f"{session.checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def keep(frame: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it from there.

    Later steps then neither repeat the work before it nor depend on the
    executors that did it.
    """
    path = new_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
