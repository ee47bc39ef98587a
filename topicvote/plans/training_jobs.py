"""Jobs that train the pair models batch by batch and measure them.

The featurised, valid labelled records are computed once per job and written
to the checkpoint folder partitioned by ``batch_key``.  That cuts the lineage
(a lost executor recomputes from the written table, not from the raw text)
and lets every training step read only its own batch through partition
pruning.  Training then folds ``train_pairwise`` over the batches in order;
the models after chosen steps are kept on the driver (they are model-sized)
and scored together in one pass over the test rows.
"""

from __future__ import annotations

from copy import copy

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicvote.functions.labels import label_id
from topicvote.operators import metrics
from topicvote.operators.features import small_features
from topicvote.operators.multiscore import accuracy_under_models
from topicvote.operators.scoring import PairModel, evaluate, margins
from topicvote.operators.training import SGDSettings, TrainResult, score_and_train, train_pairwise
from topicvote.plans.batch_jobs import SPLIT_SEED, TRAIN_FRACTION, split_keys
from topicvote.plans.feed_jobs import build_labelled_batches
from topicvote.plans.file_jobs import read_batch_folders
from topicvote.plans.inputs import Inputs
from topicvote.plans.model_jobs import train_embeddings
from topicvote.session import work_dir
from topicvote.sources import tables as tb
from topicvote.sources.model_store import ModelStore
from topicvote.sources.vectors import Vocabulary, load_word_vectors

#: The whole span that retraining takes its labelled posts from.
RETRAIN_BEGIN, RETRAIN_END = "2025-03-02 00:00:00", "2025-03-29 23:59:59"
#: The batch ``train_pairwise`` updates on by default.
DEFAULT_BATCH = "20250302_00"


class LabelledFeatures:
    """Valid labelled records with features, materialised once and partitioned by batch."""

    def __init__(self, inp: Inputs, records: DataFrame | None = None, vocab: Vocabulary | None = None):
        self.inp = inp
        spark = inp.spark
        vocab = vocab or inp.vocab()
        feats = small_features(inp.labelled_valid() if records is None else records, vocab,
                               ["batch_key", "label_id"])
        self.path = work_dir(spark, "labelled_features")
        feats.hint("rebalance", "batch_key").write.partitionBy("batch_key").parquet(self.path)
        self.table = spark.read.parquet(self.path)
        self.dim = vocab.dim
        self.counts = self._count()

    def _count(self) -> dict[str, int]:
        rows = self.table.groupBy("batch_key").agg(F.count(F.lit(1)).alias("n")).collect()
        return {r["batch_key"]: int(r["n"]) for r in rows}

    def replaced(self, table: DataFrame) -> "LabelledFeatures":
        """The same with other rows, such as some of these."""
        other = copy(self)
        other.table = table
        other.counts = other._count()
        return other

    def batch(self, key: str) -> DataFrame:
        return self.table.where(F.col("batch_key") == key)

    def batches(self, keys: list[str]) -> DataFrame:
        return self.table.where(F.col("batch_key").isin(keys))


def all_keys(inp: Inputs) -> list[str]:
    """Every batch key of the labelled table, ascending (a small, bounded list)."""
    rows = inp.table(tb.LABELLED_BATCHES).select("batch_key").distinct().collect()
    return sorted(r["batch_key"] for r in rows)


def train_in_order(lf: LabelledFeatures, keys: list[str], w0: np.ndarray, pairs,
                   settings: SGDSettings = SGDSettings()) -> list[TrainResult]:
    """Fold one update per batch over ``keys``; the result after every batch."""
    out, w = [], w0
    for key in keys:
        res = train_pairwise(lf.batch(key), w, pairs, settings, n_rows=lf.counts.get(key, 0))
        out.append(res)
        w = res.weights
    return out


def _zero_model(inp: Inputs, dim: int) -> PairModel:
    return PairModel.zeros(inp.n_classes, dim, inp.names)


def _accuracy_rows(lf: LabelledFeatures, test: DataFrame, models: list[PairModel]) -> dict[int, tuple]:
    counts = accuracy_under_models(test, models).collect()
    return {r["model_index"]: (int(r["n"]), int(r["n_correct"])) for r in counts}


def _acc(n: int, hit: int):
    return hit / n if n else None


def train_pairwise_batch(spark: SparkSession, data_dir: str, batch_key: str = DEFAULT_BATCH) -> DataFrame:
    """One update of all pair models on one batch, from the saved (warm-start) weights."""
    inp = Inputs(spark, data_dir)
    start = inp.model()
    rows = small_features(inp.labelled_valid().where(F.col("batch_key") == batch_key), inp.vocab(),
                          ["label_id"])
    res = train_pairwise(rows.select("label_id", "features"), start.weights, start.pairs)
    data = [(a, b, [float(v) for v in w], int(n), int(s))
            for (a, b), w, n, s in zip(start.pairs, res.weights, res.n_rows, res.steps)]
    return spark.createDataFrame(
        data, "class_a int, class_b int, weights array<double>, n_rows bigint, steps int")


def learning_curve_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train in time order from zeros; re-score the newest batch after batches 3, 5, 7, ... and the last."""
    inp = Inputs(spark, data_dir)
    keys = all_keys(inp)
    holdout, train = keys[-1], keys[:-1]
    lf = LabelledFeatures(inp)
    zero = _zero_model(inp, lf.dim)
    results = train_in_order(lf, train, zero.weights, zero.pairs)
    last = len(train)
    points = [i for i in range(1, last + 1) if (i >= 3 and i % 2 == 1) or i == last]
    models = [zero.with_weights(results[i - 1].weights) for i in points]
    acc = _accuracy_rows(lf, lf.batch(holdout), models) if models else {}
    data = []
    for k, i in enumerate(points):
        n, hit = acc.get(k, (0, 0))
        data.append((i, train[i - 1], n, hit, _acc(n, hit)))
    return spark.createDataFrame(
        data, "step int, batch_key string, n bigint, n_correct bigint, accuracy double")


def _split(inp: Inputs, fraction: float, seed: int) -> tuple[list[str], list[str], list[tuple]]:
    keys_df = inp.table(tb.LABELLED_BATCHES).select("batch_key").distinct()
    rows = split_keys(keys_df, fraction, seed).collect()
    train = [r["batch_key"] for r in sorted((r for r in rows if r["role"] == "train"),
                                            key=lambda r: r["train_seq"])]
    test = sorted(r["batch_key"] for r in rows if r["role"] == "test")
    return train, test, [(r["batch_key"], r["role"], r["train_seq"]) for r in rows]


def choose_test_batch(test_keys: list[str], seed: int) -> str:
    """The seeded choice of one test batch."""
    import hashlib
    return min(test_keys, key=lambda k: hashlib.md5(f"{seed}:test:{k}".encode()).hexdigest())


def learning_curve_random(spark: SparkSession, data_dir: str, fraction: float = TRAIN_FRACTION,
                          seed: int = SPLIT_SEED) -> DataFrame:
    """Train on drawn batches in drawn order; score one test batch after every third step."""
    inp = Inputs(spark, data_dir)
    train, test, _ = _split(inp, fraction, seed)
    target = choose_test_batch(test, seed)
    lf = LabelledFeatures(inp)
    zero = _zero_model(inp, lf.dim)
    results = train_in_order(lf, train, zero.weights, zero.pairs)
    points = [i for i in range(1, len(train) + 1) if i % 3 == 0]
    models = [zero.with_weights(results[i - 1].weights) for i in points]
    acc = _accuracy_rows(lf, lf.batch(target), models) if models else {}
    data = []
    for i, key in enumerate(train, 1):
        if i in points:
            n, hit = acc.get(points.index(i), (0, 0))
            data.append((i, key, target, True, n, hit, _acc(n, hit)))
        else:
            data.append((i, key, target, False, None, None, None))
    return spark.createDataFrame(
        data, "step int, batch_key string, test_batch_key string, scored boolean, "
              "n bigint, n_correct bigint, accuracy double")


def holdout_report(spark: SparkSession, data_dir: str, fraction: float = TRAIN_FRACTION,
                   seed: int = SPLIT_SEED) -> DataFrame:
    """Train on all drawn batches, then the accuracy of every test batch (newest included)."""
    inp = Inputs(spark, data_dir)
    train, test, split_rows = _split(inp, fraction, seed)
    lf = LabelledFeatures(inp)
    zero = _zero_model(inp, lf.dim)
    results = train_in_order(lf, train, zero.weights, zero.pairs)
    final = zero.with_weights(results[-1].weights if results else zero.weights)
    evaluated = evaluate(lf.batches(test).withColumn("margins", margins(F.col("features"), final)), final)
    per_batch = {r["batch_key"]: (int(r["n"]), int(r["n_correct"]))
                 for r in metrics.accuracy(evaluated, ["batch_key"]).collect()}
    data = []
    for key, role, seq in sorted(split_rows):
        if role == "test":
            n, hit = per_batch.get(key, (0, 0))
            data.append((key, role, None, n, hit, _acc(n, hit)))
        else:
            data.append((key, role, seq, None, None, None))
    return spark.createDataFrame(
        data, "batch_key string, role string, train_seq int, n bigint, n_correct bigint, accuracy double")


def _trained_before_holdout(inp: Inputs) -> tuple[LabelledFeatures, PairModel, list[str]]:
    keys = all_keys(inp)
    lf = LabelledFeatures(inp)
    zero = _zero_model(inp, lf.dim)
    results = train_in_order(lf, keys[:-1], zero.weights, zero.pairs)
    return lf, zero.with_weights(results[-1].weights if results else zero.weights), keys


def train_and_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train in time order on all but the newest batch; confusion matrix on the newest."""
    inp = Inputs(spark, data_dir)
    lf, model, keys = _trained_before_holdout(inp)
    rows = lf.batch(keys[-1]).withColumn("margins", margins(F.col("features"), model))
    return metrics.confusion_matrix(evaluate(rows, model), inp.names)


def training_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on training data: the time-order model scored on the oldest batch it trained on."""
    inp = Inputs(spark, data_dir)
    lf, model, keys = _trained_before_holdout(inp)
    rows = lf.batch(keys[0]).withColumn("margins", margins(F.col("features"), model))
    return metrics.accuracy(evaluate(rows, model))


def retrain_from_feed(spark: SparkSession, data_dir: str, begin: str = RETRAIN_BEGIN, end: str = RETRAIN_END,
                      out_dir: str | None = None, store_dir: str | None = None) -> DataFrame:
    """Retrain from the collected feed and compare with the saved model on the newest batch.

    Writes the feed's labelled posts as batch files below ``out_dir``, trains on
    these files from zero weights in time order, and saves the result as the next
    complete version of the store at ``store_dir``.
    """
    inp = Inputs(spark, data_dir)
    target = out_dir or work_dir(spark, "retrain")
    build_labelled_batches(spark, data_dir, target, begin, end)
    files = read_batch_folders(spark, f"{target}/batches", "labelled", keep_line_breaks=True)
    records = files.select("*", F.monotonically_increasing_id().alias("record_id"),
                           label_id("label", inp.n_classes).alias("label_id")).where("label_id IS NOT NULL")
    lf = LabelledFeatures(inp, records)
    keys = sorted(lf.counts)
    zero = _zero_model(inp, lf.dim)
    results = train_in_order(lf, keys[:-1], zero.weights, zero.pairs)
    retrained = zero.with_weights(results[-1].weights if results else zero.weights)
    store = ModelStore(spark, store_dir or work_dir(spark, "model_store"),
                       base=inp.table(tb.PAIR_WEIGHTS), n_classes=inp.n_classes)
    store.save(retrained.to_frame(spark), store.next_version(), batch_key=keys[-2] if results else None)
    acc = _accuracy_rows(lf, lf.batch(keys[-1]), [retrained, inp.model()]) if keys else {}
    data = [(name, keys[-1], *acc[i], _acc(*acc[i])) for i, name in enumerate(("retrained", "saved")) if i in acc]
    return spark.createDataFrame(data, "model string, batch_key string, n bigint, n_correct bigint, accuracy double")


def train_from_text_alone(spark: SparkSession, data_dir: str, vectors_dir: str | None = None,
                          store_dir: str | None = None) -> DataFrame:
    """Learn word vectors from the feed, train all pair models on them and test on the newest batch.

    Needs no ready-made vectors.  The learned ones are written in the layout of
    ``word_vectors`` to ``vectors_dir``, the final weights as a complete version
    to the store at ``store_dir``.
    """
    inp = Inputs(spark, data_dir)
    target = vectors_dir or work_dir(spark, "learned_vectors")
    (train_embeddings(spark, data_dir).select("word", F.lit("learned").alias("vector_set"), "vector")
     .write.parquet(target))
    vocab = Vocabulary.of(load_word_vectors(spark.read.parquet(target), "learned"))
    keys = all_keys(inp)
    lf = LabelledFeatures(inp, vocab=vocab)
    zero = _zero_model(inp, lf.dim)
    results = train_in_order(lf, keys[:-1], zero.weights, zero.pairs)
    model = zero.with_weights(results[-1].weights if results else zero.weights)
    store = ModelStore(spark, store_dir or work_dir(spark, "model_store"), n_classes=inp.n_classes)
    store.save(model.to_frame(spark), store.next_version(), batch_key=keys[-2] if results else None)
    tested = lf.batch(keys[-1]).withColumn("margins", margins(F.col("features"), model))
    counts = evaluate(tested, model).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("n_known") == 0).alias("n_zero"),
        F.coalesce(F.sum("correct"), F.lit(0)).cast("long").alias("n_correct"))
    return counts.select(F.lit(keys[-1]).alias("batch_key"), "*",
                         F.try_divide(F.col("n_correct"), F.col("n")).alias("accuracy"))


def _store(inp: Inputs, store_dir: str | None) -> ModelStore:
    return ModelStore(inp.spark, store_dir or work_dir(inp.spark, "model_store"), base=inp.table(tb.PAIR_WEIGHTS),
                      n_classes=inp.n_classes)


def retrain_without_suspect_labels(spark: SparkSession, data_dir: str, suspects_dir: str | None = None,
                                   store_dir: str | None = None) -> DataFrame:
    """Train with and without the records whose text speaks against their label; compare on the newest batch.

    Every other batch trains one model, the rest another, and each judges the
    records that it has not seen: those it puts in other classes are suspect.
    They are written to ``suspects_dir``, and the weights trained without them
    become the next version of the store at ``store_dir``.
    """
    inp = Inputs(spark, data_dir)
    keys = all_keys(inp)
    lf, train = LabelledFeatures(inp), keys[:-1]
    zero = _zero_model(inp, lf.dim)

    def trained(rows: LabelledFeatures, batches: list[str]) -> PairModel:
        results = train_in_order(rows, batches, zero.weights, zero.pairs)
        return zero.with_weights(results[-1].weights if results else zero.weights)

    halves = train[::2], train[1::2]
    judges = [trained(lf, half) for half in halves]
    parts = [evaluate(lf.batches(half).withColumn("margins", margins(F.col("features"), judge)), judge)
             for half, judge in zip(halves, reversed(judges))]
    path = work_dir(spark, "judged_labels")
    (parts[0].unionByName(parts[1]).select("record_id", "label_id", "features", "actual", "predicted", "correct", "batch_key")
     .write.partitionBy("batch_key").parquet(path))
    judged = spark.read.schema("record_id long, label_id int, features array<double>, actual string, "
                               "predicted array<string>, correct int, batch_key string").parquet(path)
    (judged.where("correct = 0").select("record_id", "batch_key", "actual", "predicted")
     .write.parquet(suspects_dir or work_dir(spark, "suspect_labels")))
    clean = lf.replaced(judged.where("correct = 1"))
    models = [trained(lf, train), trained(clean, train)]
    store = _store(inp, store_dir)
    store.save(models[1].to_frame(spark), store.next_version(), batch_key=train[-1] if train else None)
    acc = _accuracy_rows(lf, lf.batch(keys[-1]), models)
    n_train = [sum(rows.counts.get(k, 0) for k in train) for rows in (lf, clean)]
    data = [(name, n_train[i], *acc.get(i, (0, 0)), _acc(*acc.get(i, (0, 0)))) for i, name in enumerate(("all", "clean"))]
    return spark.createDataFrame(data, "model string, n_train bigint, n bigint, n_correct bigint, accuracy double")


#: Step sizes and regularisation strengths that tuning compares.
STEP_SIZES, REG_PARAMS = (0.1, 1.0, 10.0), (0.0, 0.01, 0.1)


def tune_online_training(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Compare settings of online training by scoring each batch before learning from it.

    The best one is tested on the newest batch, which none has seen, and its
    weights become the next version of the store at ``store_dir``.
    """
    inp = Inputs(spark, data_dir)
    keys, lf = all_keys(inp), LabelledFeatures(inp)
    zero = _zero_model(inp, lf.dim)
    settings = [SGDSettings(step=step, reg=reg) for step in STEP_SIZES for reg in REG_PARAMS]
    weights, right = [zero.weights] * len(settings), [0] * len(settings)
    for key in keys[:-1]:
        if lf.counts.get(key):
            found = score_and_train(lf.batch(key), weights, zero.pairs, inp.n_classes, settings, lf.counts[key])
            right = [total + hits for total, (hits, _) in zip(right, found)]
            weights = [w for _, w in found]
    best = max(range(len(settings)), key=lambda i: (right[i], -i))      # settings are in order of preference
    model = zero.with_weights(weights[best])
    store = _store(inp, store_dir)
    store.save(model.to_frame(spark), store.next_version(), batch_key=keys[-2] if len(keys) > 1 else None)
    tested = _acc(*_accuracy_rows(lf, lf.batch(keys[-1]), [model]).get(0, (0, 0)))
    n = sum(lf.counts.get(k, 0) for k in keys[:-1])
    data = [(s.step, s.reg, n, right[i], _acc(n, right[i]), i == best, tested if i == best else None)
            for i, s in enumerate(settings)]
    return spark.createDataFrame(data, "step_size double, reg_param double, n bigint, n_correct bigint, accuracy double, "
                                       "chosen boolean, holdout_accuracy double")
