"""Features, scoring, votes and metrics on small hand-built inputs."""

import numpy as np
import pytest
from topicvote.operators.features import mean_embedding, with_margins
from topicvote.operators.scoring import PairModel, class_pairs, classify, evaluate, score, winners
from topicvote.sources.vectors import Vocabulary, load_word_vectors

NAMES = ["Politics", "Finance", "Sports", "Sci&Tech", "Entertainment", "Crime"]


def _vocab(spark, rows, limit=None):
    df = spark.createDataFrame(rows, "word string, vector array<float>")
    return Vocabulary.of(df) if limit is None else Vocabulary.of(df, limit_bytes=limit)


@pytest.mark.parametrize("limit", [None, 0])
def test_mean_embedding_counts_known_only(spark, limit):
    vocab = _vocab(spark, [("up", [1.0, 0.0]), ("down", [0.0, 2.0])], limit)
    assert vocab.broadcastable == (limit is None)
    recs = spark.createDataFrame(
        [(1, "up down"), (2, "up up up down"), (3, "up unknown"), (4, "unknown"), (5, None), (6, "UP!")],
        "record_id long, text string")
    got = {r["record_id"]: (list(r["features"]), r["n_known"])
           for r in mean_embedding(recs, vocab).collect()}
    assert got == {1: ([0.5, 1.0], 2), 2: ([0.75, 0.5], 4), 3: ([1.0, 0.0], 1),
                   4: ([0.0, 0.0], 0), 5: ([0.0, 0.0], 0), 6: ([1.0, 0.0], 1)}


def test_lowercased_vectors_prefer_lower_entry(spark):
    rows = [("Apple", "cased", [1.0]), ("apple", "cased", [2.0]), ("Zed", "cased", [3.0]),
            ("ZED", "cased", [4.0]), ("x", "lower", [5.0])]
    df = spark.createDataFrame(rows, "word string, vector_set string, vector array<float>")
    got = {r["word"]: list(r["vector"]) for r in load_word_vectors(df, "cased", True).collect()}
    assert got == {"apple": [2.0], "zed": [4.0]}


def _model(weights):
    return PairModel(class_pairs(6), np.asarray(weights, dtype=float), 1, 6, NAMES)


def test_margins_through_projected_vocabulary_match_dot_products(spark):
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(20)]
    vecs = rng.normal(size=(20, 4)).astype(np.float32)
    vocab = _vocab(spark, [(w, [float(x) for x in v]) for w, v in zip(words, vecs)])
    weights = rng.normal(size=(15, 4))
    texts = [" ".join(rng.choice(words, size=5)) + " nothing" for _ in range(30)]
    recs = spark.createDataFrame(list(enumerate(texts)), "record_id long, text string")
    got = {r["record_id"]: np.array(r["margins"]) for r in with_margins(recs, vocab, weights).collect()}
    index = {w: i for i, w in enumerate(words)}
    for rid, t in enumerate(texts):
        x = np.mean([vecs[index[w]].astype(float) for w in t.split() if w in index], axis=0)
        assert np.allclose(got[rid], weights @ x, atol=1e-9)


VOTE_CASES = [([5, 4, 3, 2, 1, 0], [0]), ([4, 4, 4, 2, 1, 0], [0, 1, 2]),
              ([0, 1, 2, 3, 4, 5], [5]), ([0, 0, 0, 0, 0, 0], [])]


@pytest.mark.parametrize("votes,expected", VOTE_CASES)
def test_winners(spark, votes, expected):
    df = spark.createDataFrame([(votes,)], "votes array<int>")
    assert df.select(winners(df["votes"], 6)).first()[0] == expected


def test_zero_margins_vote_for_higher_class(spark):
    df = spark.createDataFrame([(1, [0.0] * 15)], "record_id long, margins array<double>")
    row = classify(df, _model(np.zeros((15, 2)))).first()
    assert list(row["votes"]) == [0, 1, 2, 3, 4, 5]
    assert row["predicted"] == ["Crime"]


def test_votes_total_pairs_and_accuracy_counts_ties(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=15)], int(rng.integers(0, 6))) for i in range(200)]
    df = spark.createDataFrame(rows, "record_id long, margins array<double>, label_id int")
    ev = evaluate(df, _model(np.zeros((15, 2)))).collect()
    assert all(sum(r["votes"]) == 15 for r in ev)
    assert all(r["correct"] == int(r["label_id"] in r["winners"]) for r in ev)


def test_score_keeps_every_row(spark):
    df = spark.createDataFrame([(i, [0.1 * i - 1.0] * 15) for i in range(20)], "record_id long, margins array<double>")
    assert score(df, _model(np.zeros((15, 2)))).count() == 20


def test_grouped_features_equal_joined_features(spark):
    from topicvote.operators.features import grouped_features, with_features
    vocab = _vocab(spark, [("up", [1.0, 0.0]), ("down", [0.0, 2.0])])
    recs = spark.createDataFrame(
        [(1, "up down", 0), (2, "up up up down", 1), (3, "nothing known", 2), (4, None, 3)],
        "record_id long, text string, label_id int")
    a = {r["record_id"]: (r["label_id"], list(r["features"]), r["n_known"])
         for r in grouped_features(recs, vocab, ["label_id"]).collect()}
    b = {r["record_id"]: (r["label_id"], list(r["features"]), r["n_known"])
         for r in with_features(recs, vocab).collect()}
    assert a == b and len(a) == 4


def test_model_frame_round_trips_exactly(spark):
    rng = np.random.default_rng(9)
    w = rng.normal(size=(15, 50)) * 10.0 ** rng.integers(-12, 6, size=(15, 50))
    model = _model(w)
    back = {(r["class_a"], r["class_b"]): r["weights"] for r in model.to_frame(spark).collect()}
    assert all(back[p] == list(w[i]) for i, p in enumerate(model.pairs))
