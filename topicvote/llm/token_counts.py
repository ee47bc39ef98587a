"""Token counts of documents, behind a cache of content digests.

Counting tokens costs far more than hashing a text.  The cache keeps one row
per digest of a text and per digest of the tokenizer file, so a changed
tokenizer never meets old counts.  Only texts that the cache lacks are encoded,
each distinct one once, and their counts are appended.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHE = "tokenizer string, digest binary, n_tokens long"


@lru_cache(maxsize=2)
def _counter(path: str):
    """A function from texts to token counts, by the library that reads ``path``."""
    if path.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    import os

    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def tokenizer_version(path: str) -> str:
    """The SHA-256 of a tokenizer file."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    Texts are normalised only by reading a null as the empty text: tokenizers
    tell apart case, spacing and Unicode forms.  Repeated rows stay.  The cache
    is a Parquet folder that this function creates and only ever appends to;
    two runs that add the same text at the same time do no harm.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer_path)
    text = F.coalesce(text_col, F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    spark.createDataFrame([], CACHE).write.mode("ignore").parquet(cache_path)

    def cached():
        rows = spark.read.schema(CACHE).parquet(cache_path).where(F.col("tokenizer") == version)
        return rows.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    @F.arrow_udf("long")
    def counted(texts):
        import pyarrow as pa

        return pa.array(_counter(tokenizer_path)(texts.to_pylist()), pa.int64())

    # Copies of a text meet within each task before anything is shuffled.
    distinct = keyed.groupBy("digest").agg(F.first("text").alias("text"))
    misses = distinct.join(cached(), "digest", "left_anti")
    (misses.select(F.lit(version).alias("tokenizer"), "digest", counted("text").alias("n_tokens"))
     .write.mode("append").parquet(cache_path))
    sizes = keyed.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(cached(), "digest").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
