"""Search and whitening of vectors against brute force."""

import numpy as np
import pytest

from topicvote.llm import inner_products, whitening


def _expected(rows, k):
    """Every product of every chosen row, the long way."""
    out = {}
    for i, (own, vector, chosen) in enumerate(rows):
        if chosen:
            scores = [(-sum(a * b for a, b in zip(vector, other)), j if other_id is None else other_id, other_id)
                      for j, (other_id, other, _) in enumerate(rows) if j != i]
            out.setdefault(own, []).append([(rank, vec, -s) for rank, (s, _, vec) in enumerate(sorted(scores)[:k], 1)])
    return {q: sorted(found) for q, found in out.items()}


def _found(frame):
    out = {}
    for r in frame.orderBy("query_id", "rank", "vec_id").collect():
        out.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    return {q: [rows] for q, rows in out.items()}


@pytest.mark.parametrize("kind", ["unit", "lengths", "copies", "large"])
def test_products_equal_brute_force(spark, monkeypatch, kind):
    """Made-up vectors: alike and very different lengths, near copies, ties, and products over 2^53."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(2000, 8)) * 100
    if kind == "lengths":
        x *= rng.lognormal(0, 2, (2000, 1))
    if kind == "copies":
        x[500:1500] = x[7] + (rng.random((1000, 8)) < 0.1)
    if kind == "large":
        x *= 2e6
    rows = [(i, [int(v) for v in row], i % 50 == 0) for i, row in enumerate(x)]
    rows[60] = (60, [0] * 8, True)
    monkeypatch.setattr(inner_products, "QUERY_BYTES", 1024)
    monkeypatch.setattr(inner_products, "FIRST_BYTES", 4096)
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>, picked boolean").repartition(5)
    assert _found(inner_products.largest_products(frame, frame.picked, 5)) == _expected(rows, 5)


def test_odd_vectors(spark):
    rows = [(0, [3, 4], "x"), (1, None, "x"), (2, [1, None], "x"), (3, [1], "x"), (4, [], "x"), (5, [1, 1], "x"),
            (6, [10 ** 10, 0], "x"), (None, [2, 2], None)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>, score string")
    found = inner_products.largest_products(frame, frame.vec_id % 5 == 0, 5)
    assert _found(found) == {0: [[(1, None, 14), (2, 5, 7)]], 5: [[(1, 0, 7), (2, None, 4)]]}
    assert inner_products.largest_products(frame.limit(0), frame.vec_id == 0, 5).count() == 0
    assert inner_products.largest_products(frame, frame.vec_id == 99, 5).count() == 0


def test_repeated_rows_are_rows_of_their_own(spark):
    frame = spark.createDataFrame([(0, [1, 0]), (0, [1, 0]), (1, [0, 1])], "vec_id long, vector array<long>")
    found = inner_products.largest_products(frame, frame.vec_id == 0, 5).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 0, 1), (0, 1, 0, 1), (0, 2, 1, 0), (0, 2, 1, 0)]


def _covariance(rows):
    centred = np.array(rows, float) - np.mean(rows, axis=0)
    return centred, centred.T @ centred / len(rows)


@pytest.mark.parametrize("spectrum", ["flat", "falling", "equal"])
def test_whitening_equals_a_dense_decomposition(spark, spectrum):
    """Made-up vectors far from the origin: like variances, steeply falling ones, and ties at the edge."""
    rng = np.random.default_rng(4)
    scale = {"flat": np.linspace(1.2, 0.8, 24), "falling": 0.6 ** np.arange(24), "equal": np.ones(24)}[spectrum]
    x = np.floor(rng.normal(size=(3000, 24)) * scale * 1000).astype(int)
    if spectrum == "equal":
        x = np.vstack([np.eye(24, dtype=int), -np.eye(24, dtype=int)]) * 1000
    x += 1_000_000
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, vector array<long>")
    rows = sorted(whitening.whiten(frame.repartition(3), 6).collect(), key=lambda r: r["vec_id"])
    centred, cov = _covariance(x)
    values, axes = (a[..., ::-1][..., :6] for a in np.linalg.eigh(cov))
    found = np.array([r["whitened"] for r in rows])
    assert [r["vec_id"] for r in rows] == list(range(len(x)))
    assert [r["deviation"] for r in rows] == [sum(int(v) ** 2 for v in d) for d in len(x) * x - x.sum(axis=0)]
    np.testing.assert_allclose(rows[0]["explained"], values / np.trace(cov), rtol=1e-9)
    np.testing.assert_allclose(found.T @ found / len(x), np.eye(6), atol=1e-9)
    assert rows[0]["identity_error"] < 1e-9
    if spectrum != "equal":      # else any directions will do
        expected = centred @ axes / np.sqrt(values)
        expected *= np.sign((expected * found).sum(axis=0))
        np.testing.assert_allclose(found, expected, atol=1e-7)


def test_whitening_of_odd_vectors(spark):
    rows = [(0, [1, 5]), (1, None), (2, [1, None]), (3, [7]), (None, [3, 5]), (0, [1, 5])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = whitening.whiten(frame, 5).orderBy("vec_id").collect()
    assert [(r["vec_id"], r["n"], r["deviation"]) for r in found] == [(None, 3, 16), (0, 3, 4), (0, 3, 4)]
    assert np.allclose(np.abs([r["whitened"][0] for r in found]), [2 ** 0.5, 0.5 ** 0.5, 0.5 ** 0.5])
    assert [r["whitened"] for r in whitening.whiten(frame.where("vec_id = 0"), 5).collect()] == [[], []]
    assert whitening.whiten(frame.limit(0), 5).count() == 0
