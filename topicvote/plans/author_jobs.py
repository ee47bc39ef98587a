"""Author profiles: classify each author's timeline posts and name the dominant topic.

One plan covers every author: the model is loaded once, the posts of all
authors are featurised and scored together, and the counts come from one
grouped aggregate keyed by author and class.  A prolific author is many rows
of one group key; the partial aggregate collapses them map-side, so no task
ever holds an author's posts together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicvote.functions.text import strip_bytes_prefix
from topicvote.operators import metrics
from topicvote.operators.scoring import score
from topicvote.plans.feed_jobs import write_author_timelines
from topicvote.plans.file_jobs import read_timelines
from topicvote.plans.inputs import Inputs
from topicvote.session import work_dir
from topicvote.sources import tables as tb


def scored_timelines(inp: Inputs, posts: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Timeline posts (author, text as a bytes literal) scored with the saved model.

    The body is the text without its two-character bytes-literal marker.
    Posts without any vote (no model) are dropped.
    """
    model = inp.model()
    body = posts.withColumn("body", F.coalesce(strip_bytes_prefix("text"), F.lit("")))
    scored = score(inp.with_margins(body, model, id_col=id_col, text_col="body", keys=["author"]), model)
    return scored if model.pairs else scored.where(F.lit(False))


def author_counts(scored: DataFrame, names: list[str]) -> DataFrame:
    """Per author and class: posts having the class among their winners (zeros included)."""
    return metrics.winner_counts(scored, "author", names)


def author_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author and class, how many of the author's posts the class wins."""
    inp = Inputs(spark, data_dir)
    return author_counts(scored_timelines(inp, inp.table(tb.TIMELINE_POSTS)), inp.names)


def top_topics(scored: DataFrame, names: list[str]) -> DataFrame:
    """One class per author (most posts won, lowest id on a tie) with its count and n_posts."""
    counts = author_counts(scored, names)
    posts = scored.groupBy("author").agg(F.count(F.lit(1)).alias("n_posts"))
    return (metrics.top_class(counts, "author").join(posts, "author")
            .select("author", "label", "name", "n", "n_posts"))


def author_top_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """One topic per author: the class winning most of the author's posts."""
    inp = Inputs(spark, data_dir)
    return top_topics(scored_timelines(inp, inp.table(tb.TIMELINE_POSTS)), inp.names)


def profile(scored: DataFrame, names: list[str]) -> DataFrame:
    """Per author: n_posts, the six counts as an array, and the top class id and name."""
    k = len(names)
    counts = F.array(*[F.sum(F.when(F.array_contains("winners", c), 1).otherwise(0)).cast("long")
                       for c in range(k)])
    per_author = scored.groupBy("author").agg(F.count(F.lit(1)).alias("n_posts"), counts.alias("counts"))
    top = F.array_position("counts", F.array_max("counts")).cast("int") - 1
    names_arr = F.array(*[F.lit(n) for n in names])
    return per_author.select("author", "n_posts", "counts", top.alias("top_label"),
                             F.get(names_arr, top).alias("top_name"))


def author_topic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every author in one pass: post count, per-class counts and dominant topic."""
    inp = Inputs(spark, data_dir)
    return profile(scored_timelines(inp, inp.table(tb.TIMELINE_POSTS)), inp.names)


def profile_from_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every collected account's posts as timeline files, then profile the accounts from these."""
    inp = Inputs(spark, data_dir)
    target = out_dir or work_dir(spark, "author_timelines")
    write_author_timelines(spark, data_dir, target)
    return profile(scored_timelines(inp, read_timelines(spark, target)), inp.names)


def account_topic_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed account: how many of its posts the saved model gives the account's own topic.

    Labels come from the account list, so an account whose posts drift to
    another topic trains the models on wrong labels; this report finds them.
    Each post counts once (its first fetched line).  A post agrees when the
    account's class is among its winners; ``share`` = agreeing / posts, null
    for an account without posts.
    """
    from topicvote.operators import prepare as pp
    inp = Inputs(spark, data_dir)
    accounts = inp.table(tb.ACCOUNT_TOPICS).select("account", "label")
    posts = pp.distinct_posts(inp.table(tb.FEED_POSTS).select("status_id", "account", "text", "fetched_at"))
    listed = pp.label_by_account(posts, accounts)
    model = inp.model()
    scored = score(inp.with_margins(listed, model, id_col="status_id", keys=["account", "label"]), model)
    per_account = scored.groupBy("account").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum(F.when(F.array_contains("winners", F.col("label")), 1).otherwise(0)).cast("long").alias("n_agree"))
    names = F.array(*[F.lit(n) for n in inp.names])
    return (accounts.join(per_account, "account", "left")
            .select("account", "label", F.get(names, F.col("label")).alias("name"),
                    F.coalesce("n_posts", F.lit(0)).cast("long").alias("n_posts"),
                    F.coalesce("n_agree", F.lit(0)).cast("long").alias("n_agree"),
                    F.try_divide(F.col("n_agree"), F.col("n_posts")).alias("share")))
