"""Preparing collected posts: time and reply filters, labels, dedupe, top-n, batching.

All filters are plain predicates that Catalyst pushes towards the scan.  Joins
to the account list go through ``joins.join_dimension`` (broadcast only after
a size check).

Per-account rankings are two-phase so that one hot account never lands in a
single task: posts are first ranked within (account, salt bucket) and cut to
the limit there, then the survivors (at most buckets x limit per account) are
ranked per account.  The global newest ``n`` of an account are always among
the newest ``n`` of their own bucket, so the result is exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicvote.functions import text as tx
from topicvote.functions import time as tm
from topicvote.operators.joins import join_dimension


def with_created_ts(feed: DataFrame, col: str = "ts") -> DataFrame:
    """Add the parsed creation instant (null when unparseable)."""
    return feed.withColumn(col, tm.parse_created_at("created_at"))


def filter_time_range(posts: DataFrame, begin: dt.datetime, end: dt.datetime,
                      ts_col: str = "ts") -> DataFrame:
    """Keep begin <= ts <= end, both ends included; unparseable times drop out."""
    return posts.where(F.col(ts_col).between(tm.ts_literal(begin), tm.ts_literal(end)))


def drop_replies(posts: DataFrame) -> DataFrame:
    """Keep posts that are not replies (null reply id); reposts stay."""
    return posts.where(F.col("in_reply_to_status_id").isNull())


def filter_recent(posts: DataFrame, now: dt.datetime, delta: dt.timedelta,
                  t_col: str = "t") -> DataFrame:
    """Keep now - delta < t <= now (open on the left), t being the wall-clock reading."""
    lo = tm.ts_literal(now - delta)
    hi = tm.ts_literal(now)
    return posts.where((F.col(t_col) > lo) & (F.col(t_col) <= hi))


def label_by_account(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Give each post its account's label; posts of unlisted accounts are left out."""
    return join_dimension(posts, accounts.select("account", "label"), "account", "inner")


def unlisted_accounts(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Posts of accounts that are not in the account list."""
    return join_dimension(posts, accounts.select("account"), "account", "left_anti")


def week_posts(feed: DataFrame, accounts: DataFrame, begin: dt.datetime,
               end: dt.datetime) -> DataFrame:
    """Non-reply posts of listed accounts created within [begin, end]; repeats stay."""
    kept = drop_replies(filter_time_range(with_created_ts(feed), begin, end))
    return join_dimension(kept, accounts.select("account"), "account", "left_semi")


def dedupe_posts(feed: DataFrame) -> DataFrame:
    """One row per status_id: the first fetched line, with n_lines and last_fetched_at.

    Copies of a post are adjacent in time and few, so the group-by's partial
    aggregate collapses most of them before the shuffle.
    """
    cols = [c for c in feed.columns if c != "status_id"]
    first = F.min_by(F.struct(*cols), F.col("fetched_at"))
    grouped = feed.groupBy("status_id").agg(first.alias("_first"),
                                           F.count(F.lit(1)).alias("n_lines"),
                                           F.max("fetched_at").alias("last_fetched_at"))
    return grouped.select("status_id", *[F.col(f"_first.{c}").alias(c) for c in cols],
                          "n_lines", "last_fetched_at")


def distinct_posts(feed: DataFrame) -> DataFrame:
    """One row per status_id (the first fetched copy), without the bookkeeping columns."""
    return dedupe_posts(feed).drop("n_lines", "last_fetched_at")


#: Salt buckets of the first ranking phase.
RANK_BUCKETS = 32


def newest_per_account(posts: DataFrame, n, rank_col: str = "rn",
                       buckets: int = RANK_BUCKETS, most: int | None = None) -> DataFrame:
    """The newest ``n`` posts of each account by status_id (ids grow with time).

    ``n`` is an int or a column (a per-account cap).  With a column, ``most``
    names the largest cap: a plain number lets Spark drop rows before it sorts
    a whole account.
    """
    limit = F.lit(n) if isinstance(n, int) else n
    most = n if isinstance(n, int) else most
    salt = F.pmod(F.xxhash64("status_id"), F.lit(buckets))
    in_bucket = Window.partitionBy("account", "_salt").orderBy(F.desc("status_id"))
    first = (posts.withColumn("_salt", salt)
             .withColumn("_r1", F.row_number().over(in_bucket))
             .where((F.col("_r1") <= limit) & (F.lit(True) if most is None else F.col("_r1") <= most))
             .drop("_salt", "_r1"))
    per_account = Window.partitionBy("account").orderBy(F.desc("status_id"))
    return first.withColumn(rank_col, F.row_number().over(per_account)).where(F.col(rank_col) <= limit)


def capped_history(posts: DataFrame, accounts: DataFrame, before: dt.datetime) -> DataFrame:
    """Older non-reply posts of listed accounts, at most each account's cap, newest first.

    Each account's own cap bounds both ranking phases.
    """
    older = drop_replies(with_created_ts(posts).where(F.col("ts") < tm.ts_literal(before)))
    caps = accounts.select("account", "label", "history_cap")
    listed = join_dimension(older, caps, "account", "inner")
    most = caps.agg(F.max("history_cap")).first()[0] or 0
    ranked = newest_per_account(listed, F.col("history_cap"), most=most)
    return (ranked
            .select("account", "status_id", "rn", tx.ascii_replace("text").alias("text"),
                    "label", tm.hour_key("ts").alias("hour_key")))


def account_activity(kept: DataFrame, accounts: DataFrame, days: float = 7.0) -> DataFrame:
    """Per listed account: kept posts n (0 if none) and n / days, to two decimals."""
    counts = kept.groupBy("account").agg(F.count(F.lit(1)).alias("n"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return (accounts.select("account").join(counts, "account", "left")
            .select("account", n.alias("n"), F.round(n / F.lit(float(days)), 2).alias("per_day")))


def labelled_records(kept: DataFrame, begin: dt.datetime,
                     width_seconds: int = tm.TWELVE_HOURS) -> DataFrame:
    """Kept, labelled posts as batch records: batch_key, text, label, hour_key, account."""
    return kept.select(tm.batch_key("ts", begin, width_seconds).alias("batch_key"),
                       tx.ascii_replace("text").alias("text"), "label",
                       tm.hour_key("ts").alias("hour_key"), "account")


def batch_calendar(spark, begin: dt.datetime, end: dt.datetime,
                   width_seconds: int = tm.TWELVE_HOURS) -> DataFrame:
    """Every bucket start begin + k*width <= end: seq, bucket_start, batch_key."""
    b = int(begin.replace(tzinfo=dt.timezone.utc).timestamp()) if begin.tzinfo is None \
        else int(begin.timestamp())
    e = int(end.replace(tzinfo=dt.timezone.utc).timestamp()) if end.tzinfo is None \
        else int(end.timestamp())
    n = (e - b) // width_seconds + 1 if e >= b else 0
    seq = spark.range(n).select(F.col("id").cast("int").alias("seq"))
    start = F.timestamp_seconds(F.lit(b) + F.col("seq").cast("long") * F.lit(width_seconds))
    return seq.select("seq", start.alias("bucket_start"),
                      tm.hour_key(start).alias("batch_key"))
