"""Scoring one featurised table under many models in a single pass.

Learning curves and version comparisons need the accuracy of the same rows
under several weight sets.  Instead of one job per model, an Arrow function
multiplies each batch of feature rows by all weight matrices at once and
emits per-partition counts, which a small aggregate adds up.  The weight sets
travel in the function's closure (model-sized); rows never leave their
partition except as counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicvote.operators.scoring import PairModel

COUNTS_SCHEMA = T.StructType([
    T.StructField("model_index", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("n_correct", T.LongType()),
])


def winners_matrix(x: np.ndarray, weights: np.ndarray, pairs: list[tuple[int, int]],
                   n_classes: int) -> np.ndarray:
    """Boolean (rows, classes): class c is among the winners of row i."""
    margins = x @ weights.T
    votes = np.zeros((x.shape[0], n_classes), dtype=np.int64)
    for p, (a, b) in enumerate(pairs):
        positive = margins[:, p] > 0
        votes[:, a] += positive
        votes[:, b] += ~positive
    top = votes.max(axis=1, keepdims=True)
    return (votes == top) & (top > 0)


def features_matrix(column: pa.ChunkedArray | pa.Array, dim: int) -> np.ndarray:
    """A list<double> Arrow column as a dense (rows, dim) float64 matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return np.asarray(flat, dtype=np.float64).reshape(len(column), dim)


def margins_by_model(features: str, model_index: Column, weights: list[np.ndarray]) -> Column:
    """array<double> of every pair's margin for rows that each name their own model by its place in ``weights``."""
    stacked = np.stack(weights)

    @F.arrow_udf("array<double>")
    def found(rows, index):
        x, which = features_matrix(rows, stacked.shape[2]), index.to_numpy(zero_copy_only=False)
        out = np.zeros((len(x), stacked.shape[1]))
        for k in np.unique(which):
            out[which == k] = x[which == k] @ stacked[k].T
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * out.shape[1]), pa.array(out.ravel()))

    # Marked nondeterministic so that a filter on the result cannot move below it and run it twice.
    return found.asNondeterministic()(features, model_index)


def accuracy_under_models(rows: DataFrame, models: list[PairModel],
                          label_col: str = "label_id", features_col: str = "features") -> DataFrame:
    """Per model index: n and n_correct (true class among the winners) over ``rows``."""
    if not models:
        raise ValueError("no models to score")
    dim = models[0].dim
    pairs = models[0].pairs
    n_classes = models[0].n_classes
    stacked = np.stack([m.weights for m in models])

    def count(batches):
        n = np.zeros(len(stacked), dtype=np.int64)
        hits = np.zeros(len(stacked), dtype=np.int64)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = features_matrix(batch.column(features_col), dim)
            y = batch.column(label_col).to_numpy(zero_copy_only=False).astype(np.int64)
            for k, w in enumerate(stacked):
                win = winners_matrix(x, w, pairs, n_classes)
                hits[k] += int(win[np.arange(len(y)), y].sum())
                n[k] += len(y)
        yield pa.RecordBatch.from_pydict({
            "model_index": pa.array(np.arange(len(stacked), dtype=np.int32)),
            "n": pa.array(n), "n_correct": pa.array(hits)})

    partial = rows.select(F.col(label_col).cast("int").alias(label_col),
                          F.col(features_col)).mapInArrow(count, COUNTS_SCHEMA)
    return (partial.groupBy("model_index")
            .agg(F.sum("n").alias("n"), F.sum("n_correct").alias("n_correct")))
