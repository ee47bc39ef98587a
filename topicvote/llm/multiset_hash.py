"""Document fingerprints that add up.

A text is the multiset of its paragraphs, cut further at sentence ends and
after ``PIECE`` characters so that a small edit touches few pieces.  Each piece
is hashed to a vector of 64 odd numbers from -15 to 15, and a text's
fingerprint is their exact sum, in 64 bits.  So the order of paragraphs does not
matter, and a piece is inserted or deleted by adding or subtracting its vector.
Sums with many common pieces point the same way, which measures likeness.

Everything here is built from SQL functions and runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE, LANES = 60, 64
#: Text that one bucket of neighbouring documents holds, about.
BUCKET_BYTES = 32 << 20
#: Bucket bounds that are searched one after the other.
BOUNDS = 256


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of each text as 64 numbers; a null or empty text has only zeros."""
    text = F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit(""))
    pieces = F.regexp_extract_all(text, F.lit(rf"[^.!?\n]{{1,{PIECE}}}[.!?]*|[.!?]+"), F.lit(0))
    # Each of four hashes of a piece gives sixteen numbers of four bits.
    hashes = F.transform(F.sequence(F.lit(0), F.lit(LANES // 16 - 1)),
                         lambda k: F.transform(pieces, lambda piece: F.xxhash64(k, piece)))

    def lane(values: Column, shift: Column) -> Column:
        total = F.aggregate(values, F.lit(0).cast("long"), lambda s, h: s + F.call_function("shiftright", h, shift)
                            .bitwiseAND(F.lit(15)))
        return 2 * total - 15 * F.size(values).cast("long")

    shifts = F.array(*(F.lit(4 * j) for j in range(16)))
    return F.flatten(F.transform(hashes, lambda values: F.transform(shifts, lambda shift: lane(values, shift))))


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """The fingerprint after inserting (``sign`` 1) or deleting (-1) the paragraphs behind ``right``."""
    return F.zip_with(left, right, lambda a, b: a + sign * b)


def likeness(left: Column, right: Column) -> Column:
    """From 0 (nothing in common) to 1 (equal): twice the common part over the sum of both."""
    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, v: s + v)

    both = dot(left, left) + dot(right, right)
    return F.when(both == 0, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(
        F.lit(1.0), 2 * dot(left, right) / F.when(both != 0, both))))


def as_text(vector: Column) -> Column:
    """A fingerprint as 1,024 hexadecimal digits, 16 (two's complement) for each number."""
    return F.lower(F.array_join(F.transform(vector, lambda v: F.lpad(F.hex(v), 16, "0")), ""))


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, Window]:
    """Documents in buckets of neighbouring ids, each bucket ended by a copy of the next one's first.

    Returns the columns ``id``, ``text`` and ``is_copy``, and the window in which
    ``lead`` finds the next document.  After the last document comes the first.
    Null ids come first; equal ids are ordered by their texts' hash.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.coalesce(F.col(id_col), F.lit(-(1 << 63))).alias("place"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = max(usual, size // BUCKET_BYTES)
    cuts = F.array(*(F.lit(i / wanted) for i in range(1, wanted))) if wanted > 1 else F.array(F.lit(0.5))
    bounds = rows.agg(F.percentile_approx("place", cuts, F.lit(max(10_000, 10 * wanted)))).first()[0]
    bounds = sorted(set(bounds or [0]))

    def not_above(values: list[int]) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, values)).cast("array<long>"), lambda b: b <= F.col("place")))

    steps = [bounds[i:i + BOUNDS] for i in range(0, len(bounds), BOUNDS)]
    bucket = not_above(steps[0])
    for i, step in enumerate(steps[1:], 1):
        bucket = F.when(F.col("place") < step[0], bucket).otherwise(i * BOUNDS + not_above(step))
    rows = rows.withColumn("bucket", bucket)

    # One row per bucket: its first document's place goes to the bucket before it.
    order = Window.orderBy("bucket")
    firsts = (rows.groupBy("bucket").agg(F.min("place").alias("place"))
              .select("place", F.coalesce(F.lag("bucket").over(order), F.max("bucket").over(
                  order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("bucket")))
    copies = rows.drop("bucket").join(F.broadcast(firsts), "place").select(rows.columns)
    both = rows.withColumn("is_copy", F.lit(False)).unionByName(copies.withColumn("is_copy", F.lit(True)))
    if wanted > usual:
        both = both.repartition(wanted, "bucket")       # or tasks would hold more and more buckets
    return both, Window.partitionBy("bucket").orderBy("is_copy", "place", F.xxhash64("text"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's fingerprint, that of an edited text, and their likeness.

    The edit replaces the last quarter of a text's characters by as many from
    the start of the next document (all of them if it is shorter).  A single
    document is its own next one; an empty table gives an empty result.
    """
    rows, window = with_next(docs, id_col, text_col)
    rows = rows.withColumn("next_text", F.lead("text").over(window)).withColumn("vector", fingerprint("text"))
    rows = rows.withColumn("next_vector", F.lead("vector").over(window)).where(~F.col("is_copy"))
    n = F.length("text")
    cut = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    rows = rows.select("id", "vector", "next_vector", n.cast("long").alias("n_chars"), edited.alias("edited"))
    rows = rows.withColumn("edited_vector", fingerprint("edited"))
    return rows.select(F.col("id").alias(id_col), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       as_text(F.col("vector")).alias("fingerprint"),
                       as_text(F.col("edited_vector")).alias("edited_fingerprint"),
                       likeness(F.col("vector"), F.col("edited_vector")).alias("near_edited"),
                       likeness(F.col("vector"), F.col("next_vector")).alias("near_next"))
