"""Jobs that classify posts together with others: their conversation, or the account's previous post.

A margin is linear in the mean word vector.  So texts are classified together
by the mean of their margins, each weighted by its known tokens; no text or
vector is moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicvote.functions.text import ascii_replace
from topicvote.functions.time import hour_key, parse_created_at
from topicvote.operators import metrics
from topicvote.operators.prepare import distinct_posts
from topicvote.operators.scoring import PairModel, classify, evaluate
from topicvote.plans.inputs import Inputs
from topicvote.session import work_dir
from topicvote.sources import tables as tb


def _keep(rows: DataFrame, name: str) -> DataFrame:
    """Write rows once and read them back, which cuts their lineage."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _post_margins(inp: Inputs, posts: DataFrame, model: PairModel) -> DataFrame:
    """``status_id``, ``margins`` and ``n_known`` of posts, from their ASCII text."""
    texts = posts.select("status_id", ascii_replace("text").alias("text"))
    return inp.with_margins(texts, model, id_col="status_id", keys=[])


def _weighted_mean(parts: list[tuple[Column, Column]], n_pairs: int, total=lambda c: c) -> Column:
    """The mean of margins weighted by known tokens; zeros without any."""
    known = total(sum((n for _, n in parts), F.lit(0)))
    sums = [total(sum((F.get(m, F.lit(p)) * n for m, n in parts), F.lit(0.0))) for p in range(n_pairs)]
    return F.when(known > 0, F.array(*(s / known for s in sums))).otherwise(F.array_repeat(F.lit(0.0), n_pairs))


def thread_roots(posts: DataFrame) -> DataFrame:
    """``status_id``, ``root_id`` and ``depth`` of posts, given the post each replies to as ``parent``.

    A post whose parent is null or missing is a root.  All others look up where
    their parent points, so the distance covered doubles with every step.  Posts
    that have found no root after as many steps as the longest chain could need
    reply to each other in a loop, or to such posts; their root is null.
    """
    ids = posts.select(F.col("status_id").alias("parent"), F.lit(True).alias("known"))
    linked = posts.join(ids, "parent", "left")
    up = F.when(F.col("known"), F.col("parent")).otherwise(F.col("status_id"))
    found = _keep(linked.select("status_id", up.alias("up"), F.col("known").cast("int").alias("steps"))
                  .select("status_id", "up", F.coalesce("steps", F.lit(0)).alias("steps"),
                          F.col("steps").isNull().alias("ended")), "thread-links")
    longest, covered = found.where(~F.col("ended")).count(), 1
    while covered <= longest:
        waiting = found.where(~F.col("ended"))
        if waiting.isEmpty():
            break
        above = found.select(F.col("status_id").alias("up"), F.col("up").alias("top"),
                             F.col("steps").alias("more"), F.col("ended").alias("done"))
        moved = waiting.join(above, "up").select("status_id", F.col("top").alias("up"),
                                                 (F.col("steps") + F.col("more")).alias("steps"), F.col("done").alias("ended"))
        found = _keep(found.where("ended").unionByName(moved), "thread-links")
        covered *= 2
    return found.select("status_id", F.when(F.col("ended"), F.col("up")).alias("root_id"),
                        F.when(F.col("ended"), F.col("steps")).alias("depth"))


def classify_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every collected post with its conversation's root, its depth there and the conversation's topic."""
    inp = Inputs(spark, data_dir)
    model = inp.model()
    feed = inp.table(tb.FEED_POSTS).select("status_id", "fetched_at", "text", "in_reply_to_status_id")
    posts = _keep(distinct_posts(feed), "thread-posts")
    roots = _keep(thread_roots(posts.select("status_id", F.col("in_reply_to_status_id").alias("parent"))), "thread-roots")
    rows = _post_margins(inp, posts, model).join(roots.where("root_id IS NOT NULL"), "status_id")
    pooled = rows.groupBy("root_id").agg(
        _weighted_mean([(F.col("margins"), F.col("n_known"))], len(model.pairs), F.sum).alias("margins"))
    threads = classify(pooled, model).select("root_id", "predicted")
    return roots.join(threads, "root_id", "left").select("status_id", "root_id", "depth", "predicted")


def previous_posts(records: DataFrame, posts: DataFrame) -> DataFrame:
    """For each account and hour of ``records``, the newest of ``posts`` from an earlier hour.

    ``records`` has ``account`` and ``hour_key``; ``posts`` also ``ts`` and
    ``status_id``.  Each account's posts are first reduced to the newest of every
    hour, so a busy account is no more work than a quiet one.
    """
    newest = posts.groupBy("account", "hour_key").agg(F.max(F.struct("ts", "status_id")).alias("post"))
    asked = records.select("account", "hour_key").distinct()
    both = newest.withColumn("asked", F.lit(False)).unionByName(
        asked.withColumns({"post": F.lit(None).cast(newest.schema["post"].dataType), "asked": F.lit(True)}))
    hours = Window.partitionBy("account").orderBy("hour_key")
    by_hour = both.groupBy("account", "hour_key").agg(F.max("post").alias("post"), F.max("asked").alias("asked"))
    before = F.last("post", ignorenulls=True).over(hours.rowsBetween(Window.unboundedPreceding, -1))
    return by_hour.withColumn("before", before).where("asked").select(
        "account", "hour_key", F.col("before.status_id").alias("previous_id"))


def classify_with_previous_post(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Whether labelled records are classified right alone, and together with their account's previous post.

    The accuracy of both is written to ``report_dir``.
    """
    inp = Inputs(spark, data_dir)
    model = inp.model()
    feed = inp.table(tb.FEED_POSTS).select("status_id", "fetched_at", "account", "created_at", "text")
    posts = distinct_posts(feed).withColumn("ts", parse_created_at("created_at")).where("ts IS NOT NULL")
    posts = posts.withColumn("hour_key", hour_key("ts"))
    records = inp.with_margins(inp.labelled_valid(), model, keys=["label_id", "account", "hour_key"])
    previous = _keep(previous_posts(inp.labelled_valid(), posts), "previous-posts")
    wanted = previous.select(F.col("previous_id").alias("status_id")).distinct()
    texts = _post_margins(inp, posts.join(wanted, "status_id", "left_semi"), model).select(
        F.col("status_id").alias("previous_id"), F.col("margins").alias("earlier"), F.col("n_known").alias("n_earlier"))
    both = records.join(previous, ["account", "hour_key"], "left").join(texts, "previous_id", "left")
    together = _weighted_mean([(F.col("margins"), F.col("n_known")), (F.col("earlier"), F.col("n_earlier"))],
                              len(model.pairs))
    alone = evaluate(both, model).withColumnRenamed("correct", "correct_alone")
    alone = alone.withColumn("margins", F.when(F.col("n_earlier") > 0, together).otherwise(F.col("margins")))
    rows = _keep(evaluate(alone, model).select("record_id", "previous_id", "correct_alone",
                                               F.col("correct").alias("correct_together")), "with-previous")
    parts = [metrics.accuracy(rows.select(F.col(f"correct_{how}").alias("correct"))).select(F.lit(how).alias("texts"), "*")
             for how in ("alone", "together")]
    parts[0].unionByName(parts[1]).write.parquet(report_dir or work_dir(spark, "previous-post-accuracy"))
    return rows
