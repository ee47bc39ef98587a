"""Pairwise training: known weights, both execution paths, early stopping."""

import numpy as np
import pytest

from topicvote.operators.scoring import class_pairs
from topicvote.operators.training import SGDSettings, by_label, gradient_sums, train_arrays, train_pairwise


def test_one_pair_matches_published_defaults():
    x = np.array([[1.0, 0.0], [0.0, 1.0]])
    y = np.array([0, 1])
    pairs = [(0, 1)]
    one = train_arrays(x, y, np.zeros((1, 2)), pairs, SGDSettings(iterations=1))
    assert np.allclose(one.weights, [[0.025, -0.025]])
    two = train_arrays(x, y, np.zeros((1, 2)), pairs, SGDSettings(iterations=2))
    assert np.allclose(two.weights, [[0.042456710169, -0.042456710169]])
    full = train_arrays(x, y, np.zeros((1, 2)), pairs)
    assert np.allclose(full.weights, [[0.295383461996, -0.295383461996]])
    again = train_arrays(x, y, full.weights, pairs)
    assert np.allclose(again.weights, [[0.548078554138, -0.548078554138]])
    first_row = train_arrays(x[:1], y[:1], np.zeros((1, 2)), pairs, SGDSettings(iterations=1))
    assert np.allclose(first_row.weights, [[0.05, 0.0]])


def _brute_force(x, y, w0, pairs, s=SGDSettings()):
    """One pair at a time, row by row: the definition, written plainly."""
    out, steps = np.array(w0, dtype=float), []
    for p, (a, b) in enumerate(pairs):
        rows = [(xi, 1.0 if yi == a else 0.0) for xi, yi in zip(x, y) if yi in (a, b)]
        w = out[p].copy()
        run = 0
        for t in range(1, s.iterations + 1):
            if not rows:
                break
            g = sum((1 / (1 + np.exp(-w @ xi)) - yi) * xi for xi, yi in rows) / len(rows)
            new = w - s.step / np.sqrt(t) * g
            run = t
            done = t >= 2 and np.linalg.norm(new - w) < s.tol * max(np.linalg.norm(new), 1)
            w = new
            if done:
                break
        out[p] = w
        steps.append(run)
    return out, steps


@pytest.mark.parametrize("local_max_bytes", [10 ** 9, 0])
def test_both_paths_match_brute_force(spark, local_max_bytes):
    rng = np.random.default_rng(11)
    n, dim = 120, 5
    x = rng.normal(size=(n, dim))
    y = rng.choice([0, 1, 2, 3, 5], size=n)  # class 4 has no rows: its pairs see one class only
    w0 = rng.normal(scale=0.1, size=(15, dim))
    pairs = class_pairs(6)
    df = spark.createDataFrame([(int(c), [float(v) for v in row]) for c, row in zip(y, x)],
                               "label_id int, features array<double>").repartition(3)
    res = train_pairwise(df, w0, pairs, local_max_bytes=local_max_bytes)
    want, steps = _brute_force(x, y, w0, pairs)
    assert np.allclose(res.weights, want, atol=1e-12)
    assert list(res.steps) == steps


def test_early_stop_is_per_pair():
    x = np.array([[1e-4, 0.0], [0.0, 1e-4], [1.0, 1.0], [2.0, -1.0]])
    y = np.array([0, 1, 2, 3])
    res = train_arrays(x, y, np.zeros((6, 2)), class_pairs(4))
    assert res.steps[0] == 2          # pair (0, 1): tiny features stop at once
    assert res.steps.max() > 2


def test_an_iteration_on_a_large_batch_is_one_stage(spark):
    # Made-up records: 50 iterations at most, over three partitions.
    rows = spark.createDataFrame([(i % 2, [float(i % 2), 1.0]) for i in range(60)], "label_id int, features array<double>")
    spark.sparkContext.setJobGroup("large-batch", "training")
    try:
        steps = train_pairwise(rows.repartition(3), np.zeros((1, 2)), [(0, 1)], n_rows=60, local_max_bytes=0).steps.max()
    finally:
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("large-batch")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert steps > 2 and len(jobs) <= steps + 3


def test_gradients_come_from_the_rows_of_active_pairs():
    rng = np.random.default_rng(5)
    pairs = class_pairs(4)
    x, labels = by_label(rng.normal(size=(60, 3)), rng.integers(0, 6, 60))
    w, active = rng.normal(size=(len(pairs), 3)), np.arange(len(pairs)) % 2 == 0
    sums, n_rows = gradient_sums(x, labels, w, pairs, active)
    for p, (a, b) in enumerate(pairs):
        own = x[np.isin(labels, (a, b))] if active[p] else x[:0]
        y = labels[np.isin(labels, (a, b))] == a if active[p] else labels[:0]
        np.testing.assert_allclose(sums[p], (1 / (1 + np.exp(-own @ w[p])) - y) @ own, atol=1e-12)
        assert n_rows[p] == len(own)
