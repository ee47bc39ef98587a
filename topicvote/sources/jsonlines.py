"""Collected posts as JSON lines, one folder per account.

Each line is one JSON object with the keys ``id``, ``text``, ``created_at`` and
``in_reply_to_status_id`` (JSON null for nulls) plus ``payload``: the rest of
the fetched object, embedded as an object when it is one, else the string as
it was.  Collection appends to an account's folder; filtered sets overwrite
only the folders of the accounts they hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POST_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("in_reply_to_status_id", T.LongType()),
])

#: Holds the line if it could not be read in full as ``POST_SCHEMA``.
_FAULTY = "_faulty"

_KEEP_NULLS = {"ignoreNullFields": "false"}


def post_line(status_id="status_id", text="text", created_at="created_at",
              reply="in_reply_to_status_id", payload="payload") -> Column:
    """One post as a JSON object on one line (control characters are escaped)."""
    base = [F.col(status_id).alias("id"), F.col(text).alias("text"),
            F.col(created_at).alias("created_at"), F.col(reply).alias("in_reply_to_status_id")]
    parsed = F.try_parse_json(F.col(payload))
    is_object = F.trim(F.col(payload)).startswith("{") & parsed.isNotNull()
    as_object = F.to_json(F.struct(*base, parsed.alias("payload")), _KEEP_NULLS)
    as_text = F.to_json(F.struct(*base, F.col(payload).alias("payload")), _KEEP_NULLS)
    return F.when(is_object, as_object).otherwise(as_text)


def write_posts_json(posts: DataFrame, path: str, mode: str = "append") -> None:
    """Write posts as JSON lines under ``<path>/account=<name>/``.

    ``append`` keeps earlier lines; ``overwrite`` replaces the folders of the
    accounts present in ``posts`` and leaves the others alone.
    """
    # Small accounts get one file; one with a large share of the posts is split over several tasks.
    lines = (posts.select("account", post_line().alias("value")).hint("rebalance", "account")
             .sortWithinPartitions("account"))
    writer = lines.write.partitionBy("account")
    if mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.text(path)


def read_posts_json(spark: SparkSession, path: str) -> DataFrame:
    """One row per line: account (from the folder), the four post fields, raw, ok.

    ``ok`` is false when the line is not a JSON object; its fields are then null.
    Other keys are ignored.  A number where text is expected reads as its text.
    """
    raw = spark.read.schema("value string, account string").text(path)   # a name such as 007 stays text
    schema = T.StructType([*POST_SCHEMA.fields, T.StructField(_FAULTY, T.StringType())])
    parsed = F.from_json("value", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _FAULTY})
    rows = raw.select("account", F.col("value").alias("raw"), parsed.alias("p"))
    # Most lines are read without a fault and so are whole objects.  Only the others are parsed again:
    # the fault may be a value of another type.
    faultless = F.col("p").isNotNull() & F.col(f"p.{_FAULTY}").isNull() & F.col("raw").endswith("}")
    # The strict parser refuses objects that repeat a key; reading the keys does not.
    whole = faultless | F.try_parse_json("raw").isNotNull() | (
        F.from_json("raw", "map<string,string>").isNotNull() & F.col("raw").rlike(r"\}\s*$"))
    ok = F.coalesce(F.col("raw").rlike(r"^\s*\{") & whole, F.lit(False))
    out = rows.select("account", "raw", ok.alias("ok"), "p")

    def field(name: str) -> Column:
        return F.when(F.col("ok"), F.col(f"p.{name}"))

    return out.select("account", field("id").alias("status_id"), field("text").alias("text"),
                      field("created_at").alias("created_at"),
                      field("in_reply_to_status_id").alias("in_reply_to_status_id"),
                      "raw", "ok")
