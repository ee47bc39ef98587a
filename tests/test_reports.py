"""Ranks over tasks, vectors from text files, learned vectors and reports on errors."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from topicvote.operators.embeddings import count_meetings, learn_vectors
from topicvote.operators.ranking import rank_within
from topicvote.plans import scoring_jobs
from topicvote.sources.vectors import read_vector_text


def test_ranks_have_no_gaps_across_tasks_and_ties(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") < 2500, "hot").alias("kind"), F.lit(0).alias("size"))
    ranked = rank_within(rows, "kind", [F.desc("size"), F.asc("id")])
    assert ranked.where(F.col("rank") != F.when(F.col("kind") == "hot", F.col("id") + 1)
                        .otherwise(F.col("id") - 2499)).count() == 0
    assert ranked.count() == 3000


def test_vector_files_are_read_exactly_and_checked(spark, tmp_path):
    (tmp_path / "small.txt").write_text('3 2\n"a 0.1 -2\n007 1e-3 3\n# 5 6\n', encoding="utf-8")
    rows = {r["word"]: (r["vector_set"], r["vector"]) for r in read_vector_text(spark, str(tmp_path)).collect()}
    assert rows['"a'] == ("small", pytest.approx([0.1, -2.0])) and set(rows) == {'"a', "007", "#"}
    for name, text in (("short", "3 2\na 1 2\n"), ("narrow", "1 3\na 1 2\n"), ("headless", "a 1 2\n")):
        os.makedirs(tmp_path / name)
        (tmp_path / name / "set.txt").write_text(text, encoding="utf-8")
        with pytest.raises(ValueError):
            read_vector_text(spark, str(tmp_path / name))


def test_words_with_like_contexts_get_like_vectors(spark):
    texts = [(f"{pet} eats food at home today".split(),) for pet in ("cat", "dog")] * 10
    texts += [(f"{thing} costs money on every market".split(),) for thing in ("gold", "oil")] * 10 + [(["rare"],)]
    found = {r["word"]: r["vector"] for r in learn_vectors(spark.createDataFrame(texts, "tokens array<string>")).collect()}

    def likeness(a, b):
        return sum(x * y for x, y in zip(found[a], found[b])) / 50

    assert "rare" not in found and all(len(v) == 50 for v in found.values())
    assert likeness("cat", "dog") > 0.9 > 0.5 > likeness("cat", "gold")


def test_words_that_meet_are_counted_once_for_both(spark):
    texts = ["b a b c a", "", "a", "c b a a d e", "e d"]
    expected = Counter()
    for words in map(str.split, texts):
        expected.update(tuple(sorted((a, b))) for i, a in enumerate(words) for b in words[i + 1:i + 3] if a != b)
    table = spark.createDataFrame([(t.split(),) for t in texts * 3], "tokens array<string>").repartition(4)
    found = count_meetings(table, "tokens", 2).collect()
    assert {(r["word"], r["near"]): r["met"] for r in found} == {pair: 3 * n for pair, n in expected.items()}
    assert len(found) == len(expected)


def test_error_reports_agree_with_the_evaluation(spark, tiny):
    evaluated = scoring_jobs.evaluate_records(spark, tiny)
    errors = scoring_jobs.confident_errors(spark, tiny).collect()
    assert sorted(r["record_id"] for r in errors) == sorted(
        r["record_id"] for r in evaluated.where("correct = 0").select("record_id").collect())
    for r in errors:
        assert r["actual"] not in r["predicted"]
        better = [o for o in errors if o["actual"] == r["actual"] and o["margin"] > r["margin"]]
        assert len(better) < r["rank"]
    pairs = scoring_jobs.pair_model_accuracy(spark, tiny).collect()
    assert len(pairs) == 15
    assert sum(r["n_a"] + r["n_b"] for r in pairs) == 5 * evaluated.count()
    assert all(r["hit_a"] <= r["n_a"] and r["hit_b"] <= r["n_b"] for r in pairs)
