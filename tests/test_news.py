"""Bursts against every possible path, mentions and subtotals against plain counts."""

import math
import re
from collections import Counter, defaultdict
from itertools import groupby, product

import numpy as np
import pytest

from topicvote.functions.text import clean_text
from topicvote.operators.bursts import find_bursts
from topicvote.plans import scoring_jobs
from topicvote.plans.inputs import Inputs
from topicvote.session import keep


def _cheapest(held, posts):
    """The best of all sequences of normal and burst batches, as rows of first, last, posts and weight."""
    p, n = sum(held) / sum(posts), len(posts)
    if p >= 0.5:
        return []
    cost = [[-(r * math.log(q) + (d - r) * math.log(1 - q)) for r, d in zip(held, posts)] for q in (p, 2 * p)]

    def total(path):
        turns = sum(s and not before for before, s in zip((0, *path), path))
        return round(sum(cost[s][t] for t, s in enumerate(path)) + turns * math.log(n), 9), sum(path)

    best = min(product((0, 1), repeat=n), key=total)
    runs = [[t for t, _ in run] for s, run in groupby(enumerate(best), key=lambda e: e[1]) if s]
    return [(run[0], run[-1], sum(held[t] for t in run), round(sum(cost[0][t] - cost[1][t] for t in run), 6)) for run in runs]


def test_bursts_equal_the_cheapest_of_all_paths(spark):
    # Made-up counts of 60 words over 9 batches, two of them empty.
    rng = np.random.default_rng(9)
    posts = [40, 0, 60, 55, 30, 0, 70, 20, 50]
    words = {f"w{i}": [int(rng.binomial(d, rng.choice([0.02, 0.05, 0.4, 0.9], p=[0.5, 0.2, 0.2, 0.1]))) for d in posts]
             for i in range(60)}
    words = {w: held for w, held in words.items() if sum(held)}
    series = spark.createDataFrame([(w, [(t, n) for t, n in enumerate(held) if n]) for w, held in words.items()],
                                   "word string, counts array<struct<batch:int,n:long>>")
    found = defaultdict(list)
    for r in find_bursts(series.repartition(3), posts).orderBy("word", "first").collect():
        found[r["word"]].append((r["first"], r["last"], r["n_posts"], round(r["weight"], 6)))
    expected = {w: rows for w, held in words.items() if (rows := _cheapest(held, posts))}
    assert len(expected) > 10 and dict(found) == expected


@pytest.fixture(scope="module")
def first_lines(spark, odd):
    rows = Inputs(spark, odd).table("feed_posts").select("status_id", "fetched_at", "account", "text").collect()
    posts = {}
    for r in sorted(rows, key=lambda r: r["fetched_at"]):
        posts.setdefault(r["status_id"], r)
    return list(posts.values())


def test_every_subtotal_equals_its_own_count(spark, odd):
    records = {r["record_id"]: r["account"] for r in Inputs(spark, odd).table("labelled_batches").collect()}
    expected = defaultdict(lambda: [0, 0])
    weeks = {"20250302": range(302, 309), "20250309": range(309, 316), "20250316": range(316, 323), "20250323": range(323, 330)}
    for r in scoring_jobs.evaluate_records(spark, odd).collect():
        week = next((w for w, days in weeks.items() if int(r["batch_key"][4:8]) in days), "20250330")
        for time in ((None, None), (week, None), (week, r["batch_key"])):
            for account in (None, records[r["record_id"]]):
                for actual in (None, r["actual"]):
                    cell = expected[(*time, account, actual)]
                    cell[0] += 1
                    cell[1] += r["correct"]
    found = {tuple(r)[:4]: list(r)[4:] for r in scoring_jobs.accuracy_breakdown(spark, odd).collect()}
    assert found == {key: [n, hit, hit / n] for key, (n, hit) in expected.items()}


def _phrases(posts, least, longest):
    """Every phrase of every post counted, then those that one more token leaves as frequent left out.

    None of ``longest`` tokens may be frequent, so that no longer one can be.
    """
    held = Counter()
    for label, tokens in posts:
        held.update((label, p) for p in {tuple(tokens[i:j]) for i in range(len(tokens))
                                         for j in range(i + 2, min(i + longest, len(tokens)) + 1)})
    total = Counter()
    for (_, phrase), n in held.items():
        total[phrase] += n
    often = {key: n for key, n in held.items() if n >= least}
    assert max(len(p) for _, p in often) < longest
    covered = {(label, part) for (label, p), n in often.items() for part in (p[1:], p[:-1]) if often.get((label, part)) == n}
    return {(label, " ".join(p)): (n, n / total[p]) for (label, p), n in often.items() if (label, p) not in covered}
