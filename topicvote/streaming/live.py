"""Classify posts once, as they are first fetched."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicvote.functions.text import ascii_replace
from topicvote.operators.scoring import classify
from topicvote.plans.inputs import Inputs


def first_lines(lines: DataFrame, columns: Sequence[str] = ("account", "fetched_at", "text")) -> DataFrame:
    """Per post of a stream of fetched lines, ``columns`` of its first line and when the stream first and last met it.

    The times are those of the micro-batches, which a replay repeats; equal ones
    mean that the post is new.  The state has one row per post, so large feeds
    want the RocksDB state store.
    """
    line = F.struct(*columns)
    return lines.withColumn("_met", F.current_timestamp()).groupBy("status_id").agg(
        F.min_by(line, "fetched_at").alias("line"), F.min("_met").alias("first_met"), F.max("_met").alias("last_met"))


def classify_new_posts(inp: Inputs, lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Classify each post of the stream ``lines`` once, from its first line; stop when it is drained.

    Later lines of a post change nothing.  Results go to one folder per
    micro-batch below ``out_dir``, which a replay replaces.
    """
    model = inp.model()

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first_met") == F.col("last_met")).select(
            "status_id", "line.account", "line.fetched_at", ascii_replace("line.text").alias("text"))
        rows = classify(inp.with_margins(new, model, id_col="status_id"), model)
        (rows.select("status_id", "account", "fetched_at", "text", "predicted")
         .write.mode("overwrite").parquet(f"{out_dir}/batch_{batch_id}"))

    query = (first_lines(lines).writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
