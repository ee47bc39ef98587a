"""Column jobs over every collected feed line: cleaning steps and time parsing.

Each is a single projection over ``feed_posts``: narrow, no shuffle, and only
the columns it needs are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from topicvote.functions import text as tx
from topicvote.functions import time as tm
from topicvote.plans.inputs import Inputs
from topicvote.sources import tables as tb

#: Start of the covered span; 12-hour buckets are anchored here.
SPAN_BEGIN = "2025-03-02 00:00:00"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table(tb.FEED_POSTS)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case, delete URLs, blank out 'via', spell out '$' (first cleaning steps)."""
    return _feed(spark, data_dir).select("status_id", "fetched_at", tx.normalize_text("text").alias("norm"))


def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop HTML tags and decode the common entities, ampersand last."""
    return _feed(spark, data_dir).select("status_id", "fetched_at", tx.strip_markup("text").alias("plain"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of the raw text (no lower-casing); never an empty list."""
    return _feed(spark, data_dir).select("status_id", "fetched_at", tx.tokenize("text").alias("tokens"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier's full cleaning of each labelled record's text into tokens."""
    recs = Inputs(spark, data_dir).table(tb.LABELLED_BATCHES)
    return recs.select("record_id", tx.clean_text("text").alias("tokens"))


def ascii_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text forced to ASCII: each non-ASCII code point becomes '?'."""
    return _feed(spark, data_dir).select("status_id", "fetched_at", tx.ascii_replace("text").alias("ascii_text"))


def scrub_social_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alternative social-text scrubber (off by default in the classifier)."""
    return _feed(spark, data_dir).select("status_id", "fetched_at", tx.scrub_social_text("text").alias("scrubbed"))


def strip_bytes_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author timeline text without its bytes-literal marker ("b'")."""
    posts = Inputs(spark, data_dir).table(tb.TIMELINE_POSTS)
    return posts.select("record_id", "author", F.coalesce(tx.strip_bytes_prefix("text"), F.lit("")).alias("body"))


def parse_created_at(spark: SparkSession, data_dir: str, report: Observation | None = None) -> DataFrame:
    """Creation times as UTC instants (offset honoured, weekday unchecked); null if unparseable.

    ``report`` receives ``n_unparseable`` when the result is first used, without
    another pass over the feed.
    """
    parsed = _feed(spark, data_dir).select(
        "status_id", "fetched_at", tm.parse_created_at("created_at").alias("ts"))
    return parsed.observe(report or Observation("parse_created_at"), F.count_if(F.col("ts").isNull()).alias("n_unparseable"))


def hour_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's own UTC creation hour as 'yyyyMMdd_HH'."""
    ts = tm.parse_created_at("created_at")
    return _feed(spark, data_dir).select("status_id", "fetched_at", tm.hour_key(ts).alias("hour_key"))


def time_bucket(spark: SparkSession, data_dir: str, begin: str = SPAN_BEGIN) -> DataFrame:
    """Each line's tumbling 12-hour bucket, anchored at the span start."""
    ts = tm.parse_created_at("created_at")
    start = tm.time_bucket(F.col("ts"), tm.utc(begin))
    return (_feed(spark, data_dir).select("status_id", "fetched_at", ts.alias("ts"))
            .withColumn("bucket_start", start)
            .withColumn("batch_key", tm.hour_key("bucket_start")))


# DuckDB SQL over the same tables (registered as views under their names), used by
# the tests as an independent statement of what the jobs above return.

#: The creation instant in UTC, or NULL: the written shape, then the parse from the month on.
PARSED_CREATED_AT_SQL = (
    "CASE WHEN regexp_full_match(created_at, "
    "'[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}') "
    "THEN CAST(timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')) AS TIMESTAMP) END")

CREATION_INSTANTS_SQL = f"SELECT status_id, fetched_at, {PARSED_CREATED_AT_SQL} AS ts FROM feed_posts"

CREATION_HOURS_SQL = f"""
SELECT status_id, fetched_at, strftime({PARSED_CREATED_AT_SQL}, '%Y%m%d_%H') AS hour_key FROM feed_posts
"""

#: clean_text on labelled records, as list functions over space-split tokens.
RECORD_TOKENS_SQL = r"""
WITH n AS (
  SELECT record_id,
    replace(replace(regexp_replace(lower(coalesce(text, '')), 'http[^ \t\n\r\f\x0B]*', '', 'g'),
                    'via', ' '), '$', 'dollar') AS s
  FROM labelled_batches),
m AS (
  SELECT record_id,
    replace(replace(replace(replace(replace(regexp_replace(s, '<[^<>]*>', '', 'g'),
      '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS s
  FROM n),
t AS (
  SELECT record_id,
    list_filter(
      list_transform(
        list_filter(string_split(regexp_replace(s, '[!-/:-@\[-`{-~]', '', 'g'), ' '),
                    lambda x: NOT regexp_full_match(x, '\p{Nd}+')),
        lambda x: regexp_replace(x, '[^\p{L}\p{N}]', '', 'g')),
      lambda x: x <> '') AS tokens
  FROM m)
SELECT record_id, CASE WHEN len(tokens) = 0 THEN [''] ELSE tokens END AS tokens FROM t
"""
