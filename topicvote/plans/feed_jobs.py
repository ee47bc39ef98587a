"""Jobs over the collected feed: filters, labels, dedupe, rankings and batch files.

These rebuild the data-preparation side of the classifier: what a collection
round keeps, which week of posts becomes labelled or unlabelled 12-hour batch
files, and the per-account summaries that go with them.  Jobs that write files
take an output folder; by default each run gets a new folder below the
session's checkpoint root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicvote.functions import text as tx
from topicvote.functions import time as tm
from topicvote.operators import prepare as pp
from topicvote.operators.joins import join_dimension
from topicvote.plans.inputs import Inputs
from topicvote.session import keep, work_dir
from topicvote.sources import delimited, jsonlines
from topicvote.sources import tables as tb

#: The week the labelled batches are built from, and its 12-hour anchor.
WEEK_BEGIN = "2025-03-02 00:00:00"
WEEK_END = "2025-03-08 23:59:59"
#: The moment and interval of one polling round of the live poller.
POLL_NOW = "2025-03-15 12:00:00"
POLL_DELTA = dt.timedelta(minutes=15)
#: Posts before this instant may seed the starting history set.
HISTORY_BEFORE = "2025-03-02 00:00:00"
#: Most post ids that a join broadcasts (25 MB); more are shuffled.
MAX_BROADCAST_IDS = 200_000

FEED_COLUMNS = ["status_id", "account", "created_at", "text", "in_reply_to_status_id",
                "payload", "fetched_at"]


def _inputs(spark: SparkSession, data_dir: str) -> tuple[Inputs, DataFrame, DataFrame]:
    inp = Inputs(spark, data_dir)
    return inp, inp.table(tb.FEED_POSTS), inp.table(tb.ACCOUNT_TOPICS)


def filter_time_range(spark: SparkSession, data_dir: str, begin: str = WEEK_BEGIN,
                      end: str = WEEK_END) -> DataFrame:
    """Feed lines created within the closed range [begin, end]."""
    _, feed, _ = _inputs(spark, data_dir)
    kept = pp.filter_time_range(pp.with_created_ts(feed), tm.utc(begin), tm.utc(end))
    return kept.select("status_id", "account", "fetched_at", "ts")


def drop_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that are not replies; reposts and mentions stay."""
    _, feed, _ = _inputs(spark, data_dir)
    return pp.drop_replies(feed).select("status_id", "account", "fetched_at", "text")


def filter_recent(spark: SparkSession, data_dir: str, now: str = POLL_NOW,
                  delta: dt.timedelta = POLL_DELTA) -> DataFrame:
    """Feed lines created within the interval just before ``now`` (wall-clock times)."""
    _, feed, _ = _inputs(spark, data_dir)
    timed = feed.withColumn("t", tm.parse_wall_clock("created_at"))
    return pp.filter_recent(timed, tm.utc(now), delta).select("status_id", "account", "fetched_at", "t")


def label_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed line of a listed account with that account's topic label."""
    _, feed, accounts = _inputs(spark, data_dir)
    return pp.label_by_account(feed, accounts).select("status_id", "fetched_at", "account", "label")


def dedupe_feed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post: its first fetched line, how many lines it had, and the last fetch."""
    _, feed, _ = _inputs(spark, data_dir)
    return pp.dedupe_posts(feed.select(*FEED_COLUMNS))


def latest_per_account(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The newest ``n`` distinct posts of each account."""
    _, feed, _ = _inputs(spark, data_dir)
    posts = pp.distinct_posts(feed.select("status_id", "account", "created_at", "text", "fetched_at"))
    return pp.newest_per_account(posts, n).select("account", "rn", "status_id", "created_at", "text")


def capped_history(spark: SparkSession, data_dir: str, before: str = HISTORY_BEFORE) -> DataFrame:
    """Seed set of older non-reply posts, at most each listed account's cap, newest first."""
    _, feed, accounts = _inputs(spark, data_dir)
    posts = pp.distinct_posts(feed.select("status_id", "account", "created_at", "text",
                                          "in_reply_to_status_id", "fetched_at"))
    return pp.capped_history(posts, accounts, tm.utc(before))


def union_accounts(spark: SparkSession, data_dir: str, accounts: list[str] | None = None) -> DataFrame:
    """The lines of the given accounts (default: all), duplicates kept."""
    _, feed, _ = _inputs(spark, data_dir)
    rows = feed.select(*FEED_COLUMNS)
    return rows if accounts is None else rows.where(F.col("account").isin(list(accounts)))


def project_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed accounts' lines as four-field labelled records: text, label, own hour, account."""
    _, feed, accounts = _inputs(spark, data_dir)
    labelled = pp.label_by_account(feed, accounts)
    return labelled.select("text", "label", tm.hour_key(tm.parse_created_at("created_at")).alias("hour_key"),
                           "account")


def account_activity(spark: SparkSession, data_dir: str, begin: str = WEEK_BEGIN,
                     end: str = WEEK_END) -> DataFrame:
    """Per listed account: posts kept over the week and posts per day; silent accounts show 0."""
    _, feed, accounts = _inputs(spark, data_dir)
    kept = pp.week_posts(feed, accounts, tm.utc(begin), tm.utc(end))
    return pp.account_activity(kept, accounts, 7.0)


def filter_week_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      begin: str = WEEK_BEGIN, end: str = WEEK_END, report_dir: str | None = None) -> DataFrame:
    """One week of listed accounts' non-reply posts; rewritten as JSON lines per account.

    The kept lines are returned with their parsed time.  They are also written
    (overwriting each account's folder) below ``out_dir``, and each listed
    account's count and daily rate to a report table.
    """
    _, feed, accounts = _inputs(spark, data_dir)
    kept = pp.week_posts(feed.select(*FEED_COLUMNS), accounts, tm.utc(begin), tm.utc(end))
    target = out_dir or work_dir(spark, "filter_week_posts")
    jsonlines.write_posts_json(kept, target, mode="overwrite")
    pp.account_activity(kept, accounts, 7.0).write.parquet(report_dir or work_dir(spark, "week_activity"))
    return kept.select(*FEED_COLUMNS[:6], "fetched_at", "ts")


def collect_latest_posts(spark: SparkSession, data_dir: str, n: int = 1000,
                         out_dir: str | None = None) -> DataFrame:
    """One collection round: each account's newest ``n`` posts, appended as JSON lines.

    The newest posts are found by their ids alone, so the texts and payloads of
    older ones are never shuffled.
    """
    _, feed, _ = _inputs(spark, data_dir)
    ids = pp.newest_per_account(pp.distinct_posts(feed.select("status_id", "account", "fetched_at")), n)
    newest = keep(ids.select("status_id"), "latest_ids")
    lines = join_dimension(feed.select(*FEED_COLUMNS), newest, feed["status_id"].eqNullSafe(newest["status_id"]),
                           "left_semi", max_rows=MAX_BROADCAST_IDS)
    # All columns are kept: the store receives whole posts.
    posts = keep(pp.newest_per_account(pp.distinct_posts(lines), n, "rank"), "latest_posts")
    target = out_dir or work_dir(spark, "collect_latest_posts")
    jsonlines.write_posts_json(posts, target, mode="append")
    return posts.select("account", "status_id", "rank", "created_at", "text", "in_reply_to_status_id")


def write_posts_json(spark: SparkSession, data_dir: str, mode: str = "append",
                     out_dir: str | None = None) -> DataFrame:
    """Every feed line as a JSON line below its account's folder; returns account and line."""
    _, feed, _ = _inputs(spark, data_dir)
    target = out_dir or work_dir(spark, "write_posts_json")
    jsonlines.write_posts_json(feed, target, mode=mode)
    return feed.select("account", jsonlines.post_line().alias("line"))


def _write_batch_files(spark: SparkSession, records: DataFrame, target: str, layout: str,
                       begin: str, end: str) -> None:
    delimited.write_delimited(records, target, layout, partition_by="batch_key", order_by="status_id")
    calendar = pp.batch_calendar(spark, tm.utc(begin), tm.utc(end))
    keys = [r["batch_key"] for r in calendar.select("batch_key").collect()]
    delimited.touch_empty_partitions(spark, target, "batch_key", keys)


def build_labelled_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           begin: str = WEEK_BEGIN, end: str = WEEK_END) -> DataFrame:
    """A week of listed accounts' posts as labelled records in 12-hour batch files.

    Writes the filtered week as JSON lines per account, then one delimited file
    per bucket (empty buckets included).  Returns the records.
    """
    _, feed, accounts = _inputs(spark, data_dir)
    b, e = tm.utc(begin), tm.utc(end)
    kept = pp.week_posts(feed.select(*FEED_COLUMNS), accounts, b, e)
    target = out_dir or work_dir(spark, "build_labelled_batches")
    jsonlines.write_posts_json(kept, f"{target}/week", mode="overwrite")
    labelled = pp.label_by_account(kept, accounts)
    records = labelled.select("status_id", *[c.alias(n) for c, n in zip(
        [tm.batch_key("ts", b), tx.ascii_replace("text"), F.col("label"), tm.hour_key("ts"),
         F.col("account")], ["batch_key", "text", "label", "hour_key", "account"])])
    _write_batch_files(spark, records, f"{target}/batches", "labelled", begin, end)
    return records.drop("status_id")


def build_unlabelled_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             begin: str = WEEK_BEGIN, end: str = WEEK_END) -> DataFrame:
    """A week of unlisted accounts' non-reply posts as unlabelled records in batch files."""
    _, feed, accounts = _inputs(spark, data_dir)
    b, e = tm.utc(begin), tm.utc(end)
    posts = pp.drop_replies(pp.filter_time_range(pp.with_created_ts(feed.select(*FEED_COLUMNS)), b, e))
    kept = pp.unlisted_accounts(posts, accounts)
    records = kept.select("status_id", tm.batch_key("ts", b).alias("batch_key"),
                          tx.ascii_replace("text").alias("text"), "account")
    target = out_dir or work_dir(spark, "build_unlabelled_batches")
    _write_batch_files(spark, records, target, "unlabelled", begin, end)
    return records.drop("status_id")


def convert_feed_to_delimited(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every line of a listed account as one labelled delimited corpus (no filters)."""
    _, feed, accounts = _inputs(spark, data_dir)
    labelled = pp.label_by_account(feed, accounts)
    records = labelled.select(tx.ascii_replace("text").alias("text"), "label",
                              tm.hour_key(tm.parse_created_at("created_at")).alias("hour_key"),
                              "account")
    target = out_dir or work_dir(spark, "convert_feed_to_delimited")
    delimited.write_delimited(records, target, "labelled")
    return records


def write_author_timelines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every line as an ASCII bytes-literal text record, one delimited file per author."""
    _, feed, _ = _inputs(spark, data_dir)
    rows = feed.select("status_id", F.col("account").alias("author"),
                       tx.bytes_literal("text").alias("literal"))
    target = out_dir or work_dir(spark, "write_author_timelines")
    delimited.write_delimited(rows.withColumnRenamed("literal", "text"), target, "author",
                              partition_by="author", order_by="status_id")
    return rows.select("author", "literal")


def poll_recent_posts(spark: SparkSession, data_dir: str, now: str = POLL_NOW,
                      delta: dt.timedelta = POLL_DELTA, per_account: int = 100,
                      out_dir: str | None = None) -> DataFrame:
    """One polling round: each account's newest posts created within the last interval.

    Among an account's posts up to ``now`` the newest ``per_account`` are
    fetched; those created after ``now - delta`` are kept and written to one
    new delimited file named for ``now`` when there are any.
    """
    _, feed, _ = _inputs(spark, data_dir)
    posts = pp.distinct_posts(feed.select("status_id", "account", "created_at", "text", "fetched_at")) \
        .withColumn("t", tm.parse_wall_clock("created_at"))
    n = tm.utc(now)
    fetched = pp.newest_per_account(posts.where(F.col("t") <= tm.ts_literal(n)), per_account)
    kept = pp.filter_recent(fetched, n, delta).select(
        "status_id", "account", tx.ascii_replace("text").alias("text"))
    if kept.limit(1).count() > 0:
        target = out_dir or work_dir(spark, "poll_recent_posts")
        name = n.strftime("%Y%m%d_%H%M%S")
        delimited.write_delimited(kept, f"{target}/{name}", "unlabelled", order_by="status_id")
    return kept


# DuckDB SQL over the same tables (registered as views under their names), used by
# the tests as an independent statement of what the jobs above return.

NON_REPLY_LINES_SQL = """
SELECT status_id, account, fetched_at, text FROM feed_posts WHERE in_reply_to_status_id IS NULL
"""

LISTED_ACCOUNT_LINES_SQL = """
SELECT f.status_id, f.fetched_at, f.account, a.label
FROM feed_posts f JOIN account_topics a ON f.account = a.account
"""

ALL_ACCOUNT_LINES_SQL = """
SELECT status_id, account, created_at, text, in_reply_to_status_id, payload, fetched_at FROM feed_posts
"""

FIRST_FETCHED_POSTS_SQL = """
SELECT status_id, account, created_at, text, in_reply_to_status_id, payload, fetched_at,
       n_lines, last_fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY fetched_at) AS rn,
         count(*) OVER (PARTITION BY status_id) AS n_lines,
         max(fetched_at) OVER (PARTITION BY status_id) AS last_fetched_at
  FROM feed_posts)
WHERE rn = 1
"""

NEWEST_POSTS_PER_ACCOUNT_SQL = """
WITH posts AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY fetched_at) AS first_copy FROM feed_posts)
  WHERE first_copy = 1)
SELECT account, rn, status_id, created_at, text FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY account ORDER BY status_id DESC) AS INTEGER) AS rn
  FROM posts)
WHERE rn <= 100
"""

_PARSED_SQL = (
    "CASE WHEN regexp_full_match(created_at, "
    "'[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}') "
    "THEN CAST(timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')) AS TIMESTAMP) END")

LINES_IN_WEEK_SQL = f"""
SELECT status_id, account, fetched_at, ts FROM (SELECT *, {_PARSED_SQL} AS ts FROM feed_posts)
WHERE ts BETWEEN TIMESTAMP '{WEEK_BEGIN}' AND TIMESTAMP '{WEEK_END}'
"""

WEEKLY_ACCOUNT_ACTIVITY_SQL = f"""
WITH kept AS (
  SELECT account FROM (SELECT *, {_PARSED_SQL} AS ts FROM feed_posts)
  WHERE in_reply_to_status_id IS NULL AND ts BETWEEN TIMESTAMP '{WEEK_BEGIN}' AND TIMESTAMP '{WEEK_END}')
SELECT a.account, count(k.account) AS n, round(count(k.account) / 7.0, 2) AS per_day
FROM account_topics a LEFT JOIN kept k ON k.account = a.account
GROUP BY a.account
"""
