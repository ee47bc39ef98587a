"""Jobs over labelled batch records: counts, calendars, ordering, splits, checks and files.

The batch keys ('yyyyMMdd_HH' of a 12-hour bucket start) sort in time order,
so ordering and range predicates work on the text keys directly.  Tables of
batch keys are small (two per day of data) and are the only thing any of these
jobs brings to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicvote.functions import time as tm
from topicvote.functions.labels import REASON_OK, label_id, label_reason
from topicvote.operators import prepare as pp
from topicvote.operators.scoring import class_pairs, decode_labels
from topicvote.plans.inputs import Inputs
from topicvote.session import work_dir
from topicvote.sources import delimited
from topicvote.sources import tables as tb

#: The four weeks of labelled batches.
SPAN_BEGIN = "2025-03-02 00:00:00"
SPAN_END = "2025-03-29 23:59:59"
#: The run of batches the logged training runs leave out.
EXCLUDE_FIRST = "20250309_00"
EXCLUDE_LAST = "20250315_12"
TRAIN_FRACTION = 0.7
SPLIT_SEED = 42


def _labelled(spark: SparkSession, data_dir: str) -> tuple[Inputs, DataFrame]:
    inp = Inputs(spark, data_dir)
    return inp, inp.table(tb.LABELLED_BATCHES)


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per batch key present, every record counted."""
    _, recs = _labelled(spark, data_dir)
    return recs.groupBy("batch_key").agg(F.count(F.lit(1)).alias("n"))


def batch_calendar(spark: SparkSession, data_dir: str, begin: str = SPAN_BEGIN,
                   end: str = SPAN_END) -> DataFrame:
    """Every 12-hour batch of the range, empty ones included, with its record count."""
    _, recs = _labelled(spark, data_dir)
    calendar = pp.batch_calendar(spark, tm.utc(begin), tm.utc(end))
    counts = recs.groupBy("batch_key").agg(F.count(F.lit(1)).alias("n_records"))
    return (calendar.join(counts, "batch_key", "left")
            .select("seq", "bucket_start", "batch_key",
                    F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records")))


def batch_table(recs: DataFrame) -> DataFrame:
    """One row per batch key: n_records and arrival time (its files' time)."""
    return recs.groupBy("batch_key").agg(F.count(F.lit(1)).alias("n_records"),
                                         F.min("file_time").alias("file_time"))


def order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches in time order with the newest held out, and their order of arrival."""
    _, recs = _labelled(spark, data_dir)
    batches = batch_table(recs)
    by_key = Window.orderBy("batch_key")
    by_arrival = Window.orderBy("file_time", "batch_key")
    newest = Window.orderBy(F.desc("batch_key"))
    return (batches.withColumn("seq", F.row_number().over(by_key))
            .withColumn("arrival_seq", F.row_number().over(by_arrival))
            .withColumn("role", F.when(F.row_number().over(newest) == 1, "test").otherwise("train"))
            .select("batch_key", "seq", "role", "n_records", "arrival_seq"))


def split_keys(keys: DataFrame, fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    """Draw round(fraction * n) whole batches for training, in a seeded order.

    The oldest key always trains, first; the newest never does.  The others
    are ranked by the MD5 of 'seed:key' and the first ones train.  Returns
    batch_key, role, train_seq.
    """
    n = keys.count()
    n_train = min(max(int(math.floor(fraction * n + 0.5)), 1 if n > 0 else 0), max(n - 1, 0))
    ends = Window.orderBy("batch_key")
    ranked = (keys.select("batch_key")
              .withColumn("_pos", F.row_number().over(ends))
              .withColumn("_draw", F.md5(F.concat(F.lit(f"{seed}:"), F.col("batch_key")))))
    first_rank = F.when(F.col("_pos") == 1, F.lit(0)).when(F.col("_pos") == n, F.lit(2)).otherwise(F.lit(1))
    order = Window.orderBy(first_rank, "_draw", "batch_key")
    drawn = ranked.withColumn("_seq", F.row_number().over(order))
    train = F.col("_seq") <= n_train
    return drawn.select("batch_key", F.when(train, "train").otherwise("test").alias("role"),
                        F.when(train, F.col("_seq")).cast("int").alias("train_seq"))


def split_batches(spark: SparkSession, data_dir: str, fraction: float = TRAIN_FRACTION,
                  seed: int = SPLIT_SEED) -> DataFrame:
    """70% of whole batches for training in a drawn order; the rest for testing."""
    _, recs = _labelled(spark, data_dir)
    return split_keys(recs.select("batch_key").distinct(), fraction, seed)


def exclude_batches(spark: SparkSession, data_dir: str, first: str = EXCLUDE_FIRST,
                    last: str = EXCLUDE_LAST) -> DataFrame:
    """Records outside the run of batches [first, last] (keys compared as text)."""
    _, recs = _labelled(spark, data_dir)
    return recs.where(~F.col("batch_key").between(first, last)).select("record_id", "batch_key")


def preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` records (smallest ids) of each batch."""
    _, recs = _labelled(spark, data_dir)
    w = Window.partitionBy("batch_key").orderBy("record_id")
    return (recs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= F.lit(n))
            .select("batch_key", "record_id", "label", "text"))


def validate_labelled_records(spark: SparkSession, data_dir: str,
                              quarantine_dir: str | None = None, report_dir: str | None = None) -> DataFrame:
    """Each record's label check: the integer class id when valid, else a reason.

    Records that fail are written with their reason to a quarantine table, and
    the number of records per reason to a report table.
    """
    inp, recs = _labelled(spark, data_dir)
    checked = recs.select("record_id", label_id("label", inp.n_classes).alias("label_id"),
                          label_reason("label", inp.n_classes).alias("reason"))
    target = quarantine_dir or work_dir(spark, "quarantine")
    (recs.withColumn("reason", label_reason("label", inp.n_classes))
     .where(F.col("reason") != REASON_OK).write.mode("append").parquet(target))
    reason_counts(checked).write.parquet(report_dir or work_dir(spark, "label_reasons"))
    return checked


def reason_counts(checked: DataFrame) -> DataFrame:
    """How many records each validation reason has."""
    return checked.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def decode_record_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's valid class id and its class name (nulls when invalid)."""
    inp, recs = _labelled(spark, data_dir)
    ids = label_id("label", inp.n_classes)
    return recs.select("record_id", ids.alias("label_id"), decode_labels(ids, inp.names).alias("name"))


def write_time_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       begin: str = SPAN_BEGIN, end: str = SPAN_END) -> DataFrame:
    """Route records into one folder per batch (calendar batches included); count per batch."""
    _, recs = _labelled(spark, data_dir)
    target = out_dir or work_dir(spark, "write_time_batches")
    delimited.write_delimited(recs, target, "labelled", partition_by="batch_key", order_by="record_id")
    calendar = pp.batch_calendar(spark, tm.utc(begin), tm.utc(end)).select("batch_key")
    keys = [r["batch_key"] for r in calendar.collect()]
    delimited.touch_empty_partitions(spark, target, "batch_key", keys)
    counts = recs.groupBy("batch_key").agg(F.count(F.lit(1)).alias("n_records"))
    all_keys = calendar.unionByName(recs.select("batch_key")).distinct()
    return (all_keys.join(counts, "batch_key", "left")
            .select("batch_key", F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records")))


def write_delimited(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each record's delimited encoding; the records are written one file per batch key."""
    _, recs = _labelled(spark, data_dir)
    target = out_dir or work_dir(spark, "write_delimited")
    delimited.write_delimited(recs, target, "labelled", partition_by="batch_key", order_by="record_id")
    return recs.select("record_id", delimited.encode_record(delimited.LAYOUTS["labelled"]).alias("line"))


def _pair_structs(n_classes: int):
    return F.array(*[F.struct(F.lit(a).alias("class_a"), F.lit(b).alias("class_b"))
                     for a, b in class_pairs(n_classes)])


def expand_class_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class pair: valid records it trains on and how many are positive (lower class)."""
    inp = Inputs(spark, data_dir)
    k = inp.n_classes
    counts = inp.labelled_valid().agg(F.array(*[
        F.sum(F.when(F.col("label_id") == c, 1).otherwise(0)).cast("long") for c in range(k)]).alias("c"))
    rows = counts.select("c", F.explode(_pair_structs(k)).alias("p"))
    ca, cb = F.get(F.col("c"), F.col("p.class_a")), F.get(F.col("c"), F.col("p.class_b"))
    return rows.select("p.class_a", "p.class_b", (ca + cb).alias("n_rows"), ca.alias("n_pos"))


def binarize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid record and each pair holding its label: y = 1.0 if the label is the lower class."""
    inp = Inputs(spark, data_dir)
    valid = inp.labelled_valid()
    pairs = F.filter(_pair_structs(inp.n_classes),
                     lambda p: (p["class_a"] == F.col("label_id")) | (p["class_b"] == F.col("label_id")))
    rows = valid.select("record_id", "label_id", F.explode(pairs).alias("p"))
    return rows.select("record_id", "p.class_a", "p.class_b",
                       F.when(F.col("label_id") == F.col("p.class_a"), 1.0).otherwise(0.0).alias("y"))


# DuckDB SQL over the same tables (registered as views under their names), used by
# the tests as an independent statement of what the jobs above return.

_VALID_LABEL_SQL = ("CASE WHEN regexp_full_match(trim(label), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
                    "AND TRY_CAST(trim(label) AS DOUBLE) IN (0, 1, 2, 3, 4, 5) "
                    "THEN CAST(TRY_CAST(trim(label) AS DOUBLE) AS INTEGER) END")

BATCH_COUNTS_SQL = "SELECT batch_key, count(*) AS n FROM labelled_batches GROUP BY batch_key"

RECORDS_OUTSIDE_EXCLUDED_RUN_SQL = f"""
SELECT record_id, batch_key FROM labelled_batches
WHERE NOT (batch_key BETWEEN '{EXCLUDE_FIRST}' AND '{EXCLUDE_LAST}')
"""

BATCH_PREVIEW_SQL = """
SELECT batch_key, record_id, label, text FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_key ORDER BY record_id) AS rn FROM labelled_batches)
WHERE rn <= 10
"""

BATCH_ORDER_SQL = """
WITH b AS (SELECT batch_key, count(*) AS n_records, min(file_time) AS file_time
           FROM labelled_batches GROUP BY batch_key)
SELECT batch_key,
       CAST(row_number() OVER (ORDER BY batch_key) AS INTEGER) AS seq,
       CASE WHEN batch_key = (SELECT max(batch_key) FROM b) THEN 'test' ELSE 'train' END AS role,
       n_records,
       CAST(row_number() OVER (ORDER BY file_time, batch_key) AS INTEGER) AS arrival_seq
FROM b
"""

DECODED_LABELS_SQL = f"""
SELECT record_id, l.label_id, c.name FROM (
  SELECT record_id, {_VALID_LABEL_SQL} AS label_id FROM labelled_batches) l
LEFT JOIN topic_classes c ON c.label = l.label_id
"""

LABEL_CHECKS_SQL = f"""
SELECT record_id, {_VALID_LABEL_SQL} AS label_id,
  CASE WHEN label IS NULL OR trim(label) = '' THEN 'missing'
       WHEN NOT regexp_full_match(trim(label), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'not_a_number'
       WHEN {_VALID_LABEL_SQL} IS NULL THEN 'unknown_class'
       ELSE 'ok' END AS reason
FROM labelled_batches
"""

PAIR_TRAINING_COUNTS_SQL = f"""
WITH pairs AS (SELECT a.label AS class_a, b.label AS class_b FROM topic_classes a, topic_classes b
               WHERE a.label < b.label),
     v AS (SELECT {_VALID_LABEL_SQL} AS y FROM labelled_batches)
SELECT class_a, class_b,
       count(y) FILTER (WHERE y = class_a OR y = class_b) AS n_rows,
       count(y) FILTER (WHERE y = class_a) AS n_pos
FROM pairs LEFT JOIN v ON v.y = pairs.class_a OR v.y = pairs.class_b
GROUP BY class_a, class_b
"""

PAIR_TARGETS_SQL = f"""
WITH pairs AS (SELECT a.label AS class_a, b.label AS class_b FROM topic_classes a, topic_classes b
               WHERE a.label < b.label),
     v AS (SELECT record_id, {_VALID_LABEL_SQL} AS y FROM labelled_batches)
SELECT record_id, class_a, class_b, CASE WHEN y = class_a THEN 1.0 ELSE 0.0 END AS y
FROM v JOIN pairs ON v.y = pairs.class_a OR v.y = pairs.class_b
"""
