"""From text to feature vectors: token lookup and mean word vectors.

A record's features are the mean of the vectors of its *known* token
occurrences (repeats count each time; unknown tokens do not count in the
divisor), or zeros when no token is known.

Plan shape: clean the text in place, ``posexplode`` the tokens, join the
occurrences to the lookup table (broadcast when its measured size allows,
otherwise a shuffle join whose hot tokens adaptive execution splits), then
sum the vectors per record.  All occurrences of a record come out of one input
row, so the partial aggregate already yields one row per record before the
shuffle; only ``width + 1`` numbers per record cross the network.

Scoring uses the same plan with a *projected* vocabulary: since a pair's
margin is linear in the mean vector, the margin of a record is the mean of its
known tokens' margins.  Projecting the (small) vocabulary through the model
once turns scoring into a 15-wide mean instead of a 50-wide one followed by
fifteen dot products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicvote.functions.text import clean_text
from topicvote.sources.vectors import Vocabulary

#: Largest projected vocabulary, in bytes, that every Python worker holds whole.
WORKER_LIMIT_BYTES = 64 * 1024 * 1024


def token_occurrences(records: DataFrame, id_col: str = "record_id",
                      text_col: str = "text") -> DataFrame:
    """One row per token occurrence: id, pos (0-based), word; the empty token included.

    The token list is never empty, so the outer form changes no row; it keeps
    the optimizer from inferring a filter that would run the cleaning twice.
    """
    return records.select(id_col, F.posexplode_outer(clean_text(text_col)).alias("pos", "word"))


def lookup_token_vectors(records: DataFrame, vocab: Vocabulary, id_col: str = "record_id",
                         text_col: str = "text") -> DataFrame:
    """One row per known token occurrence: id, pos, word, vector.

    The empty token never matches, so records without known tokens give no row.
    """
    occ = token_occurrences(records, id_col, text_col).where(F.col("word") != "")
    return occ.join(vocab.lookup_side(), "word", "inner").select(id_col, "pos", "word", "vector")


def _component_sums(dim: int) -> list[Column]:
    # Written as SQL text: one call per component instead of several keeps
    # plan construction cheap, which matters for per-micro-batch plans.
    return [F.expr(f"sum(CAST(vector[{i}] AS DOUBLE)) AS _s{i}") for i in range(dim)]


def embedding_sums(records: DataFrame, vocab: Vocabulary, id_col: str = "record_id",
                   text_col: str = "text") -> DataFrame:
    """Per record with a known token: n_known and the component sums _s0.._s{dim-1}."""
    known = lookup_token_vectors(records, vocab, id_col, text_col)
    return known.groupBy(id_col).agg(F.count(F.lit(1)).cast("int").alias("n_known"),
                                     *_component_sums(vocab.dim))


def mean_vector(n_known: Column, dim: int) -> Column:
    """The mean vector from the sum columns (n_known in column ``_n``), zeros when nothing is known."""
    parts = ", ".join(f"_s{i} / _n" for i in range(dim))
    return F.expr(f"CASE WHEN _n > 0 THEN array({parts}) ELSE array_repeat(0D, {dim}) END")


def with_features(records: DataFrame, vocab: Vocabulary, id_col: str = "record_id",
                  text_col: str = "text", out_col: str = "features") -> DataFrame:
    """The records with ``out_col`` (mean vector, array<double>) and ``n_known`` (int).

    ``id_col`` must identify records uniquely.  Every record is kept.
    """
    sums = embedding_sums(records, vocab, id_col, text_col)
    joined = records.join(sums, id_col, "left").withColumn("_n", F.coalesce(F.col("n_known"), F.lit(0)))
    out = joined.withColumn(out_col, mean_vector(F.col("_n"), vocab.dim)).withColumn("n_known", F.col("_n"))
    return out.drop("_n", *[f"_s{i}" for i in range(vocab.dim)])


def grouped_features(records: DataFrame, vocab: Vocabulary, keys: list[str],
                     id_col: str = "record_id", text_col: str = "text",
                     out_col: str = "features") -> DataFrame:
    """One row per record: id, ``keys``, ``out_col`` and ``n_known``, without a join back.

    For callers that need only small per-record columns (a label, a batch
    key): every token occurrence is left-joined to the vocabulary and the
    record's small columns ride along as group keys, so the plan has a single
    shuffle.  Records without a known token keep a row with zeros.
    """
    occ = records.select(id_col, *keys, F.posexplode_outer(clean_text(text_col)).alias("pos", "word"))
    joined = occ.join(vocab.lookup_side(), "word", "left")
    grouped = joined.groupBy(id_col, *keys).agg(F.count("vector").cast("int").alias("_n"),
                                                *_component_sums(vocab.dim))
    return grouped.select(id_col, *keys, mean_vector(F.col("_n"), vocab.dim).alias(out_col),
                          F.col("_n").alias("n_known"))


def mean_embedding(records: DataFrame, vocab: Vocabulary, id_col: str = "record_id",
                   text_col: str = "text") -> DataFrame:
    """One row per record: id, features, n_known."""
    return grouped_features(records, vocab, [], id_col, text_col)


def project_vocabulary(vocab: Vocabulary, weights: np.ndarray) -> Vocabulary:
    """The vocabulary with each vector replaced by its margins under ``weights``.

    ``weights`` has one row per pair (or per pair and model); the projection
    is one matrix product per Arrow batch of the vocabulary table.
    """
    w = np.asarray(weights, dtype=np.float64)
    dim = vocab.dim
    schema = T.StructType([T.StructField("word", T.StringType()),
                           T.StructField("vector", T.ArrayType(T.DoubleType()))])

    def project(batches):
        for batch in batches:
            col = batch.column("vector")
            flat = np.asarray(col.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
            x = flat.reshape(batch.num_rows, dim)
            m = x @ w.T
            values = pa.array(m.reshape(-1), type=pa.float64())
            offsets = pa.array(np.arange(0, m.size + 1, w.shape[0], dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), pa.ListArray.from_arrays(offsets, values)], ["word", "vector"])

    table = vocab.table.select("word", "vector").mapInArrow(project, schema)
    return Vocabulary(table, int(w.shape[0]), vocab.n_words, vocab.limit_bytes)


def means_in_place(records: DataFrame, vocab: Vocabulary, text_col: str = "text",
                   out_col: str = "features") -> DataFrame:
    """The records with ``out_col`` and ``n_known``, computed where they lie: one scan, no shuffle.

    Every worker gets the whole vocabulary, so this is for those within
    ``WORKER_LIMIT_BYTES``.  The text is cleaned in the JVM; a worker looks up
    all tokens of an Arrow batch at once.
    """
    table = vocab.table.where("word <> ''").toArrow()
    vectors = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    shared = records.sparkSession.sparkContext.broadcast(
        (table.column("word").combine_chunks(), vectors.astype(np.float64).reshape(-1, vocab.dim)))

    @F.arrow_udf("struct<mean:array<double>,n_known:int>")
    def looked_up(tokens):
        words, vectors = shared.value
        n, dim = len(tokens), vectors.shape[1]
        lengths = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
        at = pc.index_in(tokens.flatten(), value_set=words)
        known = at.is_valid().to_numpy(zero_copy_only=False)
        n_known = np.bincount(np.repeat(np.arange(n), lengths)[known], minlength=n)
        some, means = n_known > 0, np.zeros((n, dim))
        if some.any():
            starts = np.cumsum(n_known[some]) - n_known[some]
            sums = np.add.reduceat(vectors[at.drop_null().to_numpy()], starts, axis=0)
            means[some] = sums / n_known[some, None]
        lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * dim), pa.array(means.ravel()))
        return pa.StructArray.from_arrays([lists, pa.array(n_known.astype(np.int32))], ["mean", "n_known"])

    # Marked nondeterministic so that a filter on the result cannot move below it and run it twice.
    found = records.withColumn("_found", looked_up.asNondeterministic()(clean_text(text_col)))
    return (found.withColumn(out_col, F.col("_found.mean")).withColumn("n_known", F.col("_found.n_known"))
            .drop("_found"))


def small_features(records: DataFrame, vocab: Vocabulary, keys: list[str], id_col: str = "record_id",
                   text_col: str = "text", out_col: str = "features",
                   worker_limit_bytes: int = WORKER_LIMIT_BYTES) -> DataFrame:
    """One row per record with id, ``keys``, ``out_col`` and ``n_known``: the cheapest plan that fits.

    A vocabulary within ``worker_limit_bytes`` is looked up where the records
    lie; a larger one is joined to their tokens (then ids must be unique).
    """
    if vocab.payload_bytes > worker_limit_bytes:
        return grouped_features(records, vocab, keys, id_col, text_col, out_col)
    # The text gets its own name: a key may be the text column too.
    rows = records.select(id_col, *keys, F.col(text_col).alias("_text"))
    return means_in_place(rows, vocab, "_text", out_col).select(id_col, *keys, out_col, "n_known")


def with_margins(records: DataFrame, vocab: Vocabulary, weights: np.ndarray,
                 id_col: str = "record_id", text_col: str = "text",
                 worker_limit_bytes: int = WORKER_LIMIT_BYTES) -> DataFrame:
    """The records with ``margins`` (one per weight row) and ``n_known``.

    Records without a known token get zero margins.  A projected vocabulary
    over ``worker_limit_bytes`` is joined to the tokens instead of being sent
    to the workers.
    """
    projected = project_vocabulary(vocab, weights)
    if projected.payload_bytes <= worker_limit_bytes:
        return means_in_place(records, projected, text_col, out_col="margins")
    return with_features(records, projected, id_col, text_col, out_col="margins")
