"""Word-vector sets as lookup tables.

A set maps a word to a fixed-width float vector.  Lookups join token
occurrences to this table; whether that join broadcasts the table is decided
from its measured size (see ``Vocabulary``), never assumed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest vocabulary, in bytes of vector payload, that lookups broadcast.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024


def load_word_vectors(word_vectors: DataFrame, vector_set: str = "lower",
                      lowercase: bool = False) -> DataFrame:
    """One row per lookup key: word, vector, dim.

    Without ``lowercase`` the keys are the set's words as stored.  With it the
    key is the Unicode lower case of the word; where several entries collide,
    the one already in lower case wins, else the smallest word in code point
    order.  Vectors are unchanged.
    """
    # A word appears at most once per set, so no de-duplication (and no shuffle) is needed.
    rows = word_vectors.where(F.col("vector_set") == vector_set).select("word", "vector")
    if lowercase:
        key = F.lower("word")
        rank = F.struct(F.when(F.col("word") == key, 0).otherwise(1).alias("cased"), F.col("word"))
        rows = (rows.withColumn("key", key).withColumn("rank", rank)
                .groupBy("key").agg(F.min_by(F.col("vector"), F.col("rank")).alias("vector"))
                .withColumnRenamed("key", "word"))
    return rows.select("word", "vector", F.size("vector").alias("dim"))


def read_vector_text(spark: SparkSession, path: str) -> DataFrame:
    """Word vectors from text files, one per vector set: vector_set, word, vector.

    The first line of a file holds its number of entries and their width (two
    or more); each other line a word and its numbers, all separated by single
    spaces.  Raises ``ValueError`` if a file doesn't hold what its first line says.
    """
    parts = F.split("value", " ")
    name = F.regexp_replace("_metadata.file_name", r"\.[^.]*$", "")
    lines = spark.read.text(path).select(name.alias("vector_set"), parts.alias("parts"),
                                         (F.size(parts) == 2).alias("is_head"))
    entry = ~F.col("is_head")
    width = F.size("parts") - 1
    head = F.max(F.when(F.col("is_head"), F.col("parts")))
    files = lines.groupBy("vector_set").agg(
        F.count_if("is_head").alias("heads"), F.get(head, F.lit(0)).try_cast("long").alias("stated"),
        F.get(head, F.lit(1)).try_cast("int").alias("width"), F.count_if(entry).alias("entries"),
        F.min(F.when(entry, width)).alias("narrowest"), F.max(F.when(entry, width)).alias("widest"))
    right = ((F.col("heads") == 1) & (F.col("stated") == F.col("entries"))
             & F.coalesce((F.col("narrowest") == F.col("width")) & (F.col("widest") == F.col("width")),
                          F.col("entries") == 0))
    wrong = files.where(~F.coalesce(right, F.lit(False))).first()
    if wrong is not None:
        raise ValueError(f"word vectors that differ from their file's first line: {wrong.asDict()}")
    return lines.where(entry).select("vector_set", F.get("parts", F.lit(0)).alias("word"),
                                     F.slice("parts", 2, width).cast("array<float>").alias("vector"))


@dataclass
class Vocabulary:
    """A word-vector lookup table with its measured width and size.

    ``dim`` and ``n_words`` come from one small aggregate over the dimension
    table; ``broadcastable`` says whether its payload fits the broadcast limit.
    """

    table: DataFrame
    dim: int
    n_words: int
    limit_bytes: int = BROADCAST_LIMIT_BYTES

    @classmethod
    def of(cls, vectors: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> "Vocabulary":
        stats = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("dim")).first()
        return cls(vectors.select("word", "vector"), int(stats["dim"] or 0), int(stats["n"]), limit_bytes)

    @property
    def payload_bytes(self) -> int:
        # Words are short; the vectors dominate, and the projected ones hold doubles.
        return self.n_words * (self.dim * 8 + 48)

    @property
    def broadcastable(self) -> bool:
        return self.payload_bytes <= self.limit_bytes

    def lookup_side(self) -> DataFrame:
        """The table as the build side of a token join: broadcast only when it fits."""
        return F.broadcast(self.table) if self.broadcastable else self.table
