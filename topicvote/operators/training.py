"""Online training of all one-vs-one pair models on one batch of labelled rows.

Each pair (a, b) is a binary logistic model without intercept, trained on the
batch's rows of classes a and b (y = 1 for a, the lower id) by full-batch
gradient descent from its current weights, with the defaults of Spark MLlib's
streaming logistic regression::

    for t = 1..iterations:                 t restarts with every batch
        eta = step / sqrt(t)
        g   = (1/n) * sum_i (sigmoid(w . x_i) - y_i) * x_i
        w'  = w * (1 - eta * reg) - eta * g
        stop with w' if t >= 2 and |w' - w| < tol * max(|w'|, 1)

A pair without rows keeps its weights; a pair that sees one class only still
trains.  Pairs stop independently.

Two execution paths give the same result:

* **bounded batch** -- when the batch's features are within ``local_max_bytes``
  (a measured bound), its rows are gathered into one Arrow task and all
  iterations run there: one Spark job per batch;
* **large batch** -- otherwise each iteration is one distributed pass: every
  partition computes partial gradient sums for all pairs at once (one matrix
  product per packed block of rows, never copying a row per pair), and only
  these pairs x dim sums reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicvote.operators.multiscore import accuracy_under_models, features_matrix, winners_matrix
from topicvote.operators.scoring import PairModel

#: Largest batch, in bytes of features (rows x width x 8), trained inside a
#: single task.  A worker holds it twice for a moment.
LOCAL_MAX_BYTES = 64 << 20
#: Partial gradients that are added up on the driver; more are first added up in tasks.
MOST_PARTS = 256


@dataclass(frozen=True)
class SGDSettings:
    """Step size, iterations, L2 strength and convergence tolerance (MLlib defaults)."""

    step: float = 0.1
    iterations: int = 50
    reg: float = 0.0
    tol: float = 0.001


@dataclass
class TrainResult:
    weights: np.ndarray   # (pairs, dim)
    n_rows: np.ndarray    # rows per pair
    steps: np.ndarray     # iterations run per pair


def _sigmoid(m: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-m))


def by_label(x: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows in ascending order of their labels, as ``gradient_sums`` takes them."""
    order = np.argsort(labels, kind="stable")
    return x[order], labels[order]


def gradient_sums(x: np.ndarray, labels: np.ndarray, weights: np.ndarray, pairs: list[tuple[int, int]],
                  active: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Per pair: sum over its rows of (sigmoid(w.x) - y) x, and its row count; zeros for pairs not ``active``.

    ``labels`` ascend, so the rows of a class lie together and meet only the pairs that it is in.
    """
    sums, n_rows = np.zeros((len(pairs), x.shape[1])), np.zeros(len(pairs))
    for label in sorted({c for pair in pairs for c in pair}):
        start, end = np.searchsorted(labels, [label, label + 1])
        held = [p for p, pair in enumerate(pairs) if label in pair and (active is None or active[p])]
        if end > start and held:
            rows, y = x[start:end], np.array([pairs[p][0] == label for p in held], dtype=np.float64)
            sums[held] += (_sigmoid(rows @ weights[held].T) - y).T @ rows
            n_rows[held] += end - start
    return sums, n_rows


def descend(grad_fn, w0: np.ndarray, n_rows: np.ndarray, settings: SGDSettings) -> TrainResult:
    """Run the iterations given a function from weights and active mask to gradient sums."""
    w = np.array(w0, dtype=np.float64, copy=True)
    steps = np.zeros(len(w), dtype=np.int64)
    active = n_rows > 0
    for t in range(1, settings.iterations + 1):
        if not active.any():
            break
        g = grad_fn(w, active)
        eta = settings.step / np.sqrt(t)
        n = np.where(n_rows > 0, n_rows, 1.0).reshape(-1, 1)
        w_new = w * (1.0 - eta * settings.reg) - eta * (g / n)
        diff = np.linalg.norm(w_new - w, axis=1)
        scale = np.maximum(np.linalg.norm(w_new, axis=1), 1.0)
        steps[active] = t
        w[active] = w_new[active]
        if t >= 2:
            active = active & ~(diff < settings.tol * scale)
    return TrainResult(w, n_rows.astype(np.int64), steps)


def train_arrays(x: np.ndarray, labels: np.ndarray, w0: np.ndarray,
                 pairs: list[tuple[int, int]], settings: SGDSettings = SGDSettings()) -> TrainResult:
    """The update on in-memory arrays (the bounded-batch path; tests compare against it)."""
    n_rows = np.array([np.isin(labels, pair).sum() for pair in pairs])
    x, labels = by_label(x, labels)

    def grad(w, active):
        return gradient_sums(x, labels, w, pairs, active)[0]

    return descend(grad, w0, n_rows, settings)


_RESULT_SCHEMA = T.StructType([
    T.StructField("p", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("n_rows", T.LongType()),
    T.StructField("steps", T.IntegerType()),
])

def _arrays(batches, dim: int, label_col: str, features_col: str):
    for batch in batches:
        if batch.num_rows == 0:
            continue
        x = features_matrix(batch.column(features_col), dim)
        y = batch.column(label_col).to_numpy(zero_copy_only=False).astype(np.int64)
        yield x, y


def _list_array(m: np.ndarray) -> pa.ListArray:
    offsets = pa.array(np.arange(0, m.size + 1, max(m.shape[1], 1), dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(m.reshape(-1), type=pa.float64()))


def _train_in_one_task(rows: DataFrame, w0: np.ndarray, pairs, settings: SGDSettings,
                       label_col: str, features_col: str) -> TrainResult:
    dim = w0.shape[1]

    def run(batches):
        parts = list(_arrays(batches, dim, label_col, features_col))
        x = np.vstack([p[0] for p in parts]) if parts else np.zeros((0, dim))
        y = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0, dtype=np.int64)
        res = train_arrays(x, y, w0, pairs, settings)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(pairs), dtype=np.int32)), _list_array(res.weights),
             pa.array(res.n_rows), pa.array(res.steps.astype(np.int32))],
            schema=pa.schema([("p", pa.int32()), ("weights", pa.list_(pa.float64())),
                              ("n_rows", pa.int64()), ("steps", pa.int32())]))

    out = rows.select(label_col, features_col).coalesce(1).mapInArrow(run, _RESULT_SCHEMA).collect()
    out = sorted(out, key=lambda r: r["p"])
    return TrainResult(np.array([r["weights"] for r in out], dtype=np.float64),
                       np.array([r["n_rows"] for r in out], dtype=np.int64),
                       np.array([r["steps"] for r in out], dtype=np.int64))


def _packed(batches, dim: int, label_col: str, features_col: str):
    """Each Arrow batch as one row: its labels, ascending, and features as bytes."""
    for x, y in (by_label(*part) for part in _arrays(batches, dim, label_col, features_col)):
        yield pa.RecordBatch.from_pydict({"y": pa.array([y.tobytes()], pa.binary()), "x": pa.array([x.tobytes()], pa.binary())})


def _train_distributed(rows: DataFrame, w0: np.ndarray, pairs, settings: SGDSettings,
                       label_col: str, features_col: str) -> TrainResult:
    dim, width = w0.shape[1], len(pairs)
    # Packed once, so that an iteration neither plans a query nor converts a row.
    blocks = (rows.select(label_col, features_col)
              .mapInArrow(lambda batches: _packed(batches, dim, label_col, features_col), "y binary, x binary")
              .rdd.map(lambda r: (bytes(r["y"]), bytes(r["x"]))).persist(StorageLevel.MEMORY_AND_DISK))

    def sums(w, active=None):
        """Gradient sums and rows of every pair: one small array per partition, added up in tasks, then here."""
        def partial(part):
            total = np.zeros((width, dim + 1))
            for y, x in part:
                g, n = gradient_sums(np.frombuffer(x).reshape(-1, dim), np.frombuffer(y, "i8"), w, pairs, active)
                total += np.column_stack([g, n])
            yield total

        parts = blocks.mapPartitions(partial)
        if parts.getNumPartitions() > MOST_PARTS:
            return parts.treeReduce(np.add)
        return np.sum(parts.collect(), axis=0)

    try:
        n_rows = sums(np.array(w0, dtype=np.float64))[:, dim]
        return descend(lambda w, active: sums(w.copy(), active.copy())[:, :dim], w0, n_rows, settings)
    finally:
        blocks.unpersist()


def train_pairwise(rows: DataFrame, w0: np.ndarray, pairs: list[tuple[int, int]],
                   settings: SGDSettings = SGDSettings(), label_col: str = "label_id",
                   features_col: str = "features", n_rows: int | None = None,
                   local_max_bytes: int = LOCAL_MAX_BYTES) -> TrainResult:
    """One update of every pair on ``rows`` (label_col int, features_col array<double>).

    ``n_rows`` may be passed when already known; otherwise it is counted.
    """
    n = rows.count() if n_rows is None else n_rows
    if n == 0:
        return TrainResult(np.array(w0, dtype=np.float64, copy=True),
                           np.zeros(len(pairs), dtype=np.int64), np.zeros(len(pairs), dtype=np.int64))
    if n * w0.shape[1] * 8 <= local_max_bytes:
        return _train_in_one_task(rows, w0, pairs, settings, label_col, features_col)
    return _train_distributed(rows, w0, pairs, settings, label_col, features_col)


def train_in_turn(rows: DataFrame, group_col: str, groups: list[int], w0: np.ndarray, pairs: list[tuple[int, int]],
                  settings: SGDSettings = SGDSettings(), n_rows: int | None = None, label_col: str = "label_id",
                  features_col: str = "features", local_max_bytes: int = LOCAL_MAX_BYTES) -> list[np.ndarray]:
    """One update per group of ``rows``, each from the weights of the one before; the weights after each.

    Groups within ``local_max_bytes`` together are trained in one task.
    """
    n, dim = rows.count() if n_rows is None else n_rows, w0.shape[1]
    if len(groups) == 1 or n * dim * 8 > local_max_bytes:
        out = []
        for group in groups:
            w0 = train_pairwise(rows.where(F.col(group_col) == group), w0, pairs, settings, label_col, features_col,
                                n if len(groups) == 1 else None, local_max_bytes).weights
            out.append(w0)
        return out

    def run(batches):
        parts = [(*next(_arrays([b], dim, label_col, features_col)), b.column(group_col).to_numpy(zero_copy_only=False))
                 for b in batches if b.num_rows]
        x, y, which = (np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros((0, dim)), *[np.zeros(0, int)] * 2)
        w = w0
        for i, group in enumerate(groups):
            w = train_arrays(x[which == group], y[which == group], w, pairs, settings).weights
            yield pa.RecordBatch.from_pydict({"i": pa.array([i], pa.int32()), "weights": pa.array([w.ravel().tolist()])})

    found = rows.select(label_col, features_col, group_col).coalesce(1).mapInArrow(run, "i int, weights array<double>").collect()
    return [np.array(r["weights"]).reshape(-1, dim) for r in sorted(found, key=lambda r: r["i"])]


def score_and_train(rows: DataFrame, weights: list[np.ndarray], pairs: list[tuple[int, int]], n_classes: int,
                    settings: list[SGDSettings], n_rows: int, label_col: str = "label_id",
                    features_col: str = "features", local_max_bytes: int = LOCAL_MAX_BYTES) -> list[tuple[int, np.ndarray]]:
    """For each setting, the rows that its own weights get right, and these weights after one update.

    A bounded batch is scored and trained under all settings in one task.
    """
    dim = weights[0].shape[1]
    if n_rows * dim * 8 > local_max_bytes:
        models = [PairModel(pairs, w, None, n_classes) for w in weights]
        hits = {r["model_index"]: r["n_correct"] for r in accuracy_under_models(rows, models, label_col, features_col).collect()}
        return [(hits[i], _train_distributed(rows, w, pairs, s, label_col, features_col).weights)
                for i, (w, s) in enumerate(zip(weights, settings))]

    def run(batches):
        parts = list(_arrays(batches, dim, label_col, features_col))
        x = np.vstack([p[0] for p in parts]) if parts else np.zeros((0, dim))
        y = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0, dtype=np.int64)
        for i, (w, setting) in enumerate(zip(weights, settings)):
            right = int(winners_matrix(x, w, pairs, n_classes)[np.arange(len(y)), y].sum())
            trained = train_arrays(x, y, w, pairs, setting).weights
            yield pa.RecordBatch.from_pydict({"i": pa.array([i], pa.int32()), "right": pa.array([right]),
                                              "weights": pa.array([trained.ravel().tolist()])})

    found = (rows.select(label_col, features_col).coalesce(1)
             .mapInArrow(run, "i int, right long, weights array<double>").orderBy("i").collect())
    return [(r["right"], np.array(r["weights"]).reshape(-1, dim)) for r in found]
