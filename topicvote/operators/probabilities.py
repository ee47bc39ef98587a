"""Class probabilities from the pair models.

A pair's margin becomes a probability by a logistic curve fitted to labelled
records.  The probabilities of all pairs are then joined into one for each
class: those that contradict the pairs least, by squared error.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicvote.operators.multiscore import features_matrix

#: Steps of the fit at most, and the gain per record at which it ends.
STEPS, ENOUGH = 100, 1e-14
#: Pair probabilities stay this far from 0 and 1, so that the classes' equations have one solution.
FARTHEST = 1e-12


def _logistic(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -700, 700)))


def fit_curves(rows: DataFrame, pairs: list[tuple[int, int]]) -> np.ndarray:
    """Slope and offset of each pair's curve (two columns), by Newton's method.

    ``rows`` has ``label_id`` and ``margins`` and is read once per step; only a
    few sums per pair leave the tasks.  The target of a record is not quite 0
    or 1, the less so the fewer records its class has.  A pair whose margin
    never varies has slope 0, and one without records the curve 0.5.
    """
    a, b = np.array(pairs).T

    def sums(function, names):
        def added(batches):
            total = np.zeros((len(pairs), len(names)))
            for batch in batches:
                labels = batch.column("label_id").to_numpy()[:, None]
                margins = features_matrix(batch.column("margins"), len(pairs))
                total += np.stack([v.sum(axis=0) for v in function(margins, labels == a, labels == b)], axis=1)
            yield pa.RecordBatch.from_pydict({"p": np.arange(len(pairs), dtype="i4"),
                                              **{n: total[:, i] for i, n in enumerate(names)}})

        schema = ", ".join(["p int", *(f"{n} double" for n in names)])
        found = rows.select("label_id", "margins").mapInArrow(added, schema).groupBy("p").agg(*(F.sum(n) for n in names))
        found = [list(r)[1:] for r in sorted(found.collect())]
        return np.array(found).T if found else np.zeros((len(names), len(pairs)))

    n_a, n_b, total = sums(lambda m, is_a, is_b: (is_a, is_b, np.where(is_a | is_b, m, 0)), ["n_a", "n_b", "total"])
    n = np.maximum(n_a + n_b, 1)
    mean = total / n
    squares, = sums(lambda m, is_a, is_b: (np.where(is_a | is_b, np.square(m - mean), 0),), ["squares"])
    spread = np.sqrt(squares / n)
    flat = spread <= 1e-12 * np.abs(mean)
    spread = np.where(flat, 1.0, spread)
    high, low = (n_a + 1) / (n_a + 2), 1 / (n_b + 2)

    def slopes(curve):
        def at(m, is_a, is_b):
            x = np.where(flat, 0.0, (m - mean) / spread)
            value = curve[0] * x + curve[1]
            target, some, p = np.where(is_a, high, low), is_a | is_b, _logistic(value)
            loss = np.logaddexp(0, value) - target * value
            return (np.where(some, v, 0) for v in (
                loss, (p - target) * x, p - target, p * (1 - p) * x * x, p * (1 - p) * x, p * (1 - p)))
        return sums(at, ["loss", "g0", "g1", "h00", "h01", "h11"])

    curve = np.stack([np.zeros(len(pairs)), np.zeros(len(pairs))])
    loss, *known = slopes(curve)
    size = np.ones(len(pairs))
    for _ in range(STEPS):
        g0, g1, h00, h01, h11 = known
        h00, h11 = h00 + 1e-12 + flat, h11 + 1e-12
        det = h00 * h11 - h01 ** 2
        step = np.stack([(h11 * g0 - h01 * g1) / det, (h00 * g1 - h01 * g0) / det])
        gain = (step[0] * g0 + step[1] * g1) / n
        if (gain <= ENOUGH).all():
            break
        tried = curve - size * step
        new_loss, *new = slopes(tried)
        better = new_loss <= loss + 1e-12 * n
        curve, loss = np.where(better, tried, curve), np.where(better, new_loss, loss)
        known = [np.where(better, x, y) for x, y in zip(new, known)]
        size = np.where(better, 1.0, size / 2)
    slope = np.where(flat, 0.0, curve[0] / spread)
    return np.stack([slope, np.where(flat, curve[1], curve[1] - curve[0] * mean / spread)], axis=1)


def class_probabilities(margins: np.ndarray, curves: np.ndarray, pairs: list[tuple[int, int]], n_classes: int) -> np.ndarray:
    """Each row's class probabilities: of all p with sum 1, those with the least sum of (r_ba p_a - r_ab p_b)^2."""
    r = np.clip(_logistic(margins * curves[:, 0] + curves[:, 1]), FARTHEST, 1 - FARTHEST)
    equations = np.zeros((len(margins), n_classes + 1, n_classes + 1))
    for i, (a, b) in enumerate(pairs):
        equations[:, a, a] += (1 - r[:, i]) ** 2
        equations[:, b, b] += r[:, i] ** 2
        equations[:, a, b] = equations[:, b, a] = -r[:, i] * (1 - r[:, i])
    equations[:, :n_classes, n_classes] = equations[:, n_classes, :n_classes] = 1
    wanted = np.zeros((len(margins), n_classes + 1, 1))
    wanted[:, n_classes] = 1
    # No solution has negative entries; what is below zero is rounding.
    p = np.maximum(np.linalg.solve(equations, wanted)[:, :n_classes, 0], 0)
    return p / p.sum(axis=1, keepdims=True)


def probabilities(margins: str, curves: np.ndarray, pairs: list[tuple[int, int]], n_classes: int) -> Column:
    """``class_probabilities`` as a column, by class id."""
    @F.arrow_udf("array<double>")
    def joined(rows):
        p = class_probabilities(features_matrix(rows, len(pairs)), curves, pairs, n_classes)
        return pa.array(list(p), pa.list_(pa.float64()))

    return joined.asNondeterministic()(margins)     # so that no filter moves below it and runs it twice
