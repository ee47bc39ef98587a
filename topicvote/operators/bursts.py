"""Bursts: runs of batches in which a word is about twice as common as usual.

Each batch is normal or in a burst.  A burst doubles the share of posts that
hold the word, and turning to it costs something; the cheapest sequence of
states explains the counts best.  A word's whole series is one short row, and
an Arrow batch of words is solved at once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BURSTS = "word string, first int, last int, n_posts long, weight double"


def _steps(cost, entry: float):
    """For each batch and word, whether the cheapest sequence is in a burst; on a tie the one with fewer such batches."""
    n, words = cost.shape[1:]
    best = np.zeros((2, words)), np.zeros((2, words), int)     # cost and burst batches of sequences ending normal, burst
    came = np.zeros((2, n, words), bool)                        # whether the state before was a burst
    for t in range(n):
        costs, lengths = best
        if t == 0:
            costs = np.stack([costs[0], np.full(words, np.inf)])
        new_costs, new_lengths = np.empty_like(costs), np.empty_like(lengths)
        for state in (0, 1):
            stay_normal = costs[0] + (entry if state else 0.0)
            from_burst = (costs[1] < stay_normal) | (costs[1] == stay_normal) & (lengths[1] < lengths[0])
            came[state, t] = from_burst
            new_costs[state] = np.where(from_burst, costs[1], stay_normal) + cost[state, t]
            new_lengths[state] = np.where(from_burst, lengths[1], lengths[0]) + state
        best = new_costs, new_lengths
    costs, lengths = best
    state = ((costs[1] < costs[0]) | (costs[1] == costs[0]) & (lengths[1] < lengths[0])).astype(int)
    out = np.zeros((n, words), bool)
    for t in range(n - 1, -1, -1):
        out[t] = state == 1
        state = came[state, t, np.arange(words)].astype(int)
    return out


def find_bursts(series: DataFrame, posts: list[int]) -> DataFrame:
    """Each word's bursts: first and last batch, posts with the word, and what the burst explains.

    ``series`` has ``word`` and ``counts``, structs of a ``batch`` number and
    the ``n`` posts there that hold the word; ``posts`` are all posts of each batch.
    """
    total, n = np.array(posts, float)[:, None], len(posts)

    def found(batches):
        for batch in batches:
            lists = batch.column("counts")
            rows = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
            held = np.zeros((n, batch.num_rows))
            flat = lists.flatten()
            held[flat.field("batch").to_numpy(), rows] = flat.field("n").to_numpy()
            share = held.sum(axis=0) / total.sum()
            some = np.flatnonzero(share < 0.5)
            held, share, words = held[:, some], share[some], batch.column("word").take(pa.array(some))
            cost = np.stack([-(held * np.log(q) + (total - held) * np.log1p(-q)) for q in (share, 2 * share)])
            burst = _steps(cost, math.log(n))
            edges = np.diff(np.pad(burst, ((1, 1), (0, 0))).astype("i1"), axis=0)
            word, first = np.nonzero(edges.T == 1)
            _, after = np.nonzero(edges.T == -1)
            sums = [np.vstack([np.zeros(len(some)), np.cumsum(v, axis=0)]) for v in (held, cost[0] - cost[1])]
            n_posts, weight = (s[after, word] - s[first, word] for s in sums)
            yield pa.RecordBatch.from_pydict({
                "word": words.take(pa.array(word)), "first": first.astype("i4"), "last": (after - 1).astype("i4"),
                "n_posts": np.rint(n_posts).astype("i8"), "weight": weight})

    return series.select("word", "counts").mapInArrow(found, BURSTS)
