"""Calibrated probabilities, label checks and tuning against plain computations."""

import numpy as np
import pytest

from topicvote.operators.probabilities import class_probabilities, fit_curves
from topicvote.operators.scoring import class_pairs
from topicvote.operators.training import SGDSettings, score_and_train, train_arrays
from topicvote.plans import scoring_jobs, training_jobs
from topicvote.plans.inputs import Inputs

PAIRS = class_pairs(3)


def test_curves_are_the_likeliest(spark):
    # Made-up margins: one pair that separates its classes well, one that never varies, one badly scaled.
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 3, 500)
    margins = np.stack([rng.normal(size=500) * 3 - 4 * (labels == 1), np.full(500, 0.1), 1e6 + rng.normal(size=500)], axis=1)
    margins[labels == 1, 2] -= 1
    rows = spark.createDataFrame([(int(c), m) for c, m in zip(labels, margins.tolist())], "label_id int, margins array<double>")
    curves = fit_curves(rows.repartition(3), PAIRS)
    assert curves[1, 0] == 0
    for (a, b), m, (slope, offset) in zip(PAIRS, margins.T, curves):
        n_a, n_b = (labels == a).sum(), (labels == b).sum()
        some = (labels == a) | (labels == b)
        target = np.where(labels == a, (n_a + 1) / (n_a + 2), 1 / (n_b + 2))[some]
        off = 1 / (1 + np.exp(-(slope * m[some] + offset))) - target
        centred = m[some] - m[some].mean()
        assert abs(off.mean()) < 1e-6 and abs((off * centred).mean()) < 1e-6      # no slope of the likelihood left
    nothing = fit_curves(rows.limit(0), PAIRS)
    assert np.allclose(nothing, 0)


def test_class_probabilities_contradict_pairs_least():
    rng = np.random.default_rng(6)
    curves = np.array([[1.0, 0.0]] * 3)
    margins = np.vstack([rng.normal(size=(30, 3)) * 3, [[40, -40, 0], [0, 0, 0]]])
    found = class_probabilities(margins, curves, PAIRS, 3)

    def error(p, r):
        return sum(((1 - r[i]) * p[..., a] - r[i] * p[..., b]) ** 2 for i, (a, b) in enumerate(PAIRS))

    steps = np.linspace(0, 1, 101)
    grid = np.array([(x, y, 1 - x - y) for x in steps for y in steps if x + y <= 1 + 1e-12])
    for m, p in zip(margins, found):
        r = 1 / (1 + np.exp(-m))
        assert (p >= 0).all() and abs(p.sum() - 1) < 1e-12 and error(p, r) <= error(grid, r).min() + 1e-12


def test_every_record_gets_probabilities(spark, odd, tmp_path):
    rows = scoring_jobs.classify_with_probabilities(spark, odd, str(tmp_path / "report")).collect()
    assert len(rows) == Inputs(spark, odd).table("unlabelled_posts").count()
    assert all(abs(sum(r["probabilities"]) - 1) < 1e-9 and r["top_probability"] == max(r["probabilities"]) for r in rows)
    report = spark.read.parquet(str(tmp_path / "report")).first()
    assert report["n"] > 0 and report["log_loss"] > 0 and 0 <= report["calibration_error"] <= 1


@pytest.mark.parametrize("most", [0, 1 << 20])
def test_score_and_train_in_one_task_and_distributed(spark, most):
    rng = np.random.default_rng(7)
    x, y = rng.normal(size=(60, 4)), rng.integers(0, 3, 60)
    rows = spark.createDataFrame([(int(c), v) for c, v in zip(y, x.tolist())], "label_id int, features array<double>")
    settings = [SGDSettings(), SGDSettings(step=1.0, reg=0.1, iterations=4)]
    start = [np.zeros((3, 4)), rng.normal(size=(3, 4))]
    found = score_and_train(rows, start, PAIRS, 3, settings, 60, local_max_bytes=most)
    for w, setting, (right, trained) in zip(start, settings, found):
        votes = np.zeros((60, 3), int)
        for p, (a, b) in enumerate(PAIRS):
            votes[np.arange(60), np.where(x @ w[p] > 0, a, b)] += 1
        assert right == (votes[np.arange(60), y] == votes.max(axis=1)).sum()
        np.testing.assert_allclose(trained, train_arrays(x, y, w, PAIRS, setting).weights, atol=1e-12)


def test_suspects_are_those_that_the_other_half_gets_wrong(spark, tiny, tmp_path):
    found = {r["model"]: r for r in training_jobs.retrain_without_suspect_labels(
        spark, tiny, str(tmp_path / "suspects"), str(tmp_path / "store")).collect()}
    suspects = spark.read.parquet(str(tmp_path / "suspects")).collect()
    assert found["all"]["n_train"] - found["clean"]["n_train"] == len(suspects) > 0
    assert found["all"]["n"] == found["clean"]["n"] > 0
    assert all(r["actual"] not in r["predicted"] for r in suspects)
    curve = training_jobs.learning_curve_time_order(spark, tiny).orderBy("step").collect()[-1]
    assert (found["all"]["n"], found["all"]["n_correct"]) == (curve["n"], curve["n_correct"])


def test_tuning_chooses_the_best_setting(spark, tiny, tmp_path):
    rows = training_jobs.tune_online_training(spark, tiny, str(tmp_path / "store")).collect()
    best = max(rows, key=lambda r: (r["n_correct"], -r["step_size"], -r["reg_param"]))
    assert len(rows) == 9 and [r for r in rows if r["chosen"]] == [best] and best["holdout_accuracy"] is not None
    curve = training_jobs.learning_curve_time_order(spark, tiny).orderBy("step").collect()[-1]
    if (best["step_size"], best["reg_param"]) == (0.1, 0.0):
        assert best["holdout_accuracy"] == curve["accuracy"]
