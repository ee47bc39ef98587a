"""Ranks within a few large groups, without a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicvote.session import work_dir


def rank_within(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Add ``rank``: 1, 2, ... without gaps within each value of ``group``, in ``order``.

    A window by group would sort each group in one task.  Here all rows are
    sorted over all tasks and written with their place; a rank is the place
    within the task plus the group's rows in earlier tasks.  End ``order`` with
    a unique column, so that equal values can be spread over tasks too.
    """
    spark = rows.sparkSession
    unsorted, placed = work_dir(spark, "unranked"), work_dir(spark, "ranked")
    rows.write.parquet(unsorted)  # sorting reads its input twice
    (spark.read.parquet(unsorted).orderBy(group, *order)
     .select("*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_place"))
     .write.parquet(placed))
    table = spark.read.parquet(placed)
    # One row per task and group: small however many rows there are.
    runs = table.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_run")).agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = table.join(runs, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_task") == F.col("_run")))
    return joined.select(*rows.columns, (F.col("_place") - F.col("_first") + F.col("_before") + 1).alias("rank"))
