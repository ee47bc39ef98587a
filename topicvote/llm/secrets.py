"""Credentials in texts, told from examples by how many owners share them.

Patterns find candidates.  A key that a provider's manual prints is copied by
many owners, while a live one belongs to one or a few.  So each candidate's
hash is counted over the whole collection by distinct repository and owner:
widely shared ones are examples, the others are live-looking credentials.

Everything here is built from SQL functions and runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicvote.llm.tables import keep

#: Kinds with their patterns, the group that holds the secret, and its fewest
#: characters.  Matches of a kind do not overlap; a match that is too short is
#: dropped, with the text it covers.
BASE = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Kinds that count only where they are live-looking and no base match covers them whole.
FURTHER = (
    ("private", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]{40,}", 0, 40),
    ("signed", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 32),
    ("prefixed", r"(?:gh[pousr]_|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{16,}", 0, 20),
)
KINDS = [kind for kind, *_ in BASE + FURTHER]
#: Owners from which on a candidate is a widely copied example.
EXAMPLE_OWNERS = 5
#: Different characters a live credential has at least.
LIVE_CHARACTERS = 6


def matches(text: Column, kind: str, pattern: str, group: int, fewest: int) -> Column:
    """Spans of one kind: ``start``, ``kind`` (its place in KINDS), ``end`` and the ``secret``'s hash and variety."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secrets = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    gaps = F.split(text, pattern, -1)
    ends = F.aggregate(  # where each match ends: the gaps and matches up to it
        F.arrays_zip(gaps.alias("gap"), found.alias("match")), F.array().cast("array<int>"),
        lambda done, pair: F.when(pair["match"].isNull(), done).otherwise(F.concat(done, F.array(
            F.coalesce(F.element_at(F.concat(F.array(F.lit(0)), done), -1), F.lit(0))
            + F.length(pair["gap"]) + F.length(pair["match"])))))
    spans = F.transform(F.arrays_zip(ends.alias("end"), found.alias("match"), secrets.alias("secret")), lambda m: F.struct(
        (m["end"] - F.length(m["match"])).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"),
        F.length(m["secret"]).alias("length"), F.xxhash64(m["secret"]).alias("hash"),
        F.size(F.array_distinct(F.split(m["secret"], ""))).alias("variety")))
    spans = F.filter(spans, lambda s: s["length"] >= fewest)
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


SPANS = "array<struct<start:int,kind:int,end:int,length:int,hash:bigint,variety:int>>"


def scan(docs: DataFrame, owner: Column, repository: Column, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs``' columns (without the text unless ``keep_text``) with ``secrets``.

    ``secrets`` lists spans by start and kind: ``start`` and ``end`` (exclusive,
    in code points), ``kind``, ``owners`` and ``repositories`` that share the
    secret, and whether it is ``live``.  All base matches stay in the list;
    further kinds only if live and not wholly inside a base match, which may end
    at a key's first characters.  A null text has none.
    A null owner or repository counts as one of its own kind.  Repeated rows are
    kept, each with its spans.  Other columns may have any name that does not
    begin with ``secret_``; a column ``secrets`` is replaced.
    """
    columns = [c for c in docs.columns if c != "secrets" and (keep_text or c != text_col)]
    text = F.coalesce(text_col, F.lit(""))
    base = F.concat(*(matches(text, *kind) for kind in BASE))
    further = F.concat(*(matches(text, *kind) for kind in FURTHER))
    spans = F.concat(F.col("secret_base"), F.filter("secret_further", lambda f: ~F.exists(
        "secret_base", lambda b: (b["start"] <= f["start"]) & (f["end"] <= b["end"]))))
    found = keep(docs.select(*columns, F.xxhash64(owner).alias("secret_owner"),
                             F.xxhash64(repository).alias("secret_repository"), base.alias("secret_base"),
                             further.alias("secret_further"))
                 .select(*columns, "secret_owner", "secret_repository",
                         F.monotonically_increasing_id().alias("secret_row"), spans.alias("secret_spans")), "secrets")

    candidates = found.where(F.size("secret_spans") > 0).select(
        "secret_row", "secret_owner", "secret_repository", F.explode("secret_spans").alias("span"))
    shared = (candidates.select(F.col("span.hash").alias("hash"), "secret_owner", "secret_repository").distinct()
              .groupBy("hash", "secret_owner").agg(F.count("*").alias("repositories"))
              .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    live = (F.col("owners") < EXAMPLE_OWNERS) & (F.col("span.variety") >= LIVE_CHARACTERS)
    judged = (candidates.join(shared, F.col("span.hash") == F.col("hash")).withColumn("live", live)
              .where((F.col("span.kind") < len(BASE)) | F.col("live"))
              .groupBy("secret_row").agg(F.sort_array(F.collect_list(F.struct(
                  F.col("span.start").alias("start"), F.col("span.kind").alias("kind"), F.col("span.end").alias("end"),
                  "owners", "repositories", "live"))).alias("secrets")))
    nothing = F.array().cast("array<struct<start:int,kind:int,end:int,owners:bigint,repositories:bigint,live:boolean>>")
    named = F.transform(F.coalesce("secrets", nothing), lambda s: s.withField(
        "kind", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)))
    # Only documents with candidates are moved to meet their spans.
    some = found.where(F.size("secret_spans") > 0).join(judged, "secret_row", "left")
    none = found.where(F.size("secret_spans") == 0).withColumn("secrets", nothing)
    return some.select(*columns, named.alias("secrets")).unionByName(none.select(*columns, named.alias("secrets")))


def redact(text: Column | str, secrets: Column | str, mark: str = "[secret]") -> Column:
    """The text with every live secret replaced by ``mark``; overlapping ones by a single mark."""
    text = F.col(text) if isinstance(text, str) else text
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    parts = F.aggregate(
        F.filter(secrets, lambda s: s["live"]), start,
        lambda so_far, s: F.when(s["end"] <= so_far["at"], so_far).otherwise(F.struct(
            F.when(s["start"] < so_far["at"], so_far["done"]).otherwise(F.concat(
                so_far["done"], F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"]), F.lit(mark))).alias("done"),
            s["end"].alias("at"))))
    rest = F.concat(parts["done"], F.substring(text, parts["at"] + 1, F.length(text)))
    return F.when(F.exists(secrets, lambda s: s["live"]), rest).otherwise(text)
