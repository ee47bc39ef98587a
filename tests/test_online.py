"""The online app on watched folders of delimited files, stopped and started again."""

import os
import time

from pyspark.sql import functions as F

from topicvote.operators.scoring import PairModel
from topicvote.plans.inputs import Inputs
from topicvote.sources.model_store import ModelStore
from topicvote.sources.vectors import Vocabulary
from topicvote.streaming import live, online

NAMES = ["Sports", "Politics"]


def _drop(folder, name, records, age):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as out:
        out.writelines("`".join(f"|{field}|" for field in record) + "\n" for record in records)
    os.utime(path, (time.time() - age,) * 2)


def _run_app(spark, tmp_path, together):
    """Check the app on a few files, taken one by one or ``together``.  All posts and signals are made up for the test."""
    folders = {name: str(tmp_path / "watched" / name) for name in online.ROLES}
    for folder in folders.values():
        os.makedirs(folder)
    out = {name: str(tmp_path / name) for name in ("predictions", "report", "status", "export", "quarantine", "test_scores")}
    checkpoint, root = str(tmp_path / "checkpoint"), str(tmp_path / "models")
    words = spark.createDataFrame([("goal", [1.0, 0.0]), ("vote", [0.0, 1.0])], "word string, vector array<float>")
    ModelStore(spark, root, n_classes=2).save(PairModel.zeros(2, 2).to_frame(spark), 1)

    def run():
        context = online.OnlineContext(spark, Vocabulary.of(words), NAMES, ModelStore(spark, root, n_classes=2))
        handler = online.online_handler(context, checkpoint, *out.values())
        files = online.watch_folders(spark, str(tmp_path / "watched"), 100 if together else 1)
        online.run_until_done(files, handler, checkpoint)

    # Without weights every post goes to the second topic; one label is no topic.
    _drop(folders["labelled"], "20240101_00.txt", [("Goal!", "0", "20240101_01", "a"), ("a goal", "0", "20240101_02", "a"),
                                                   ("Vote", "1", "20240101_02", "b"), ("vote", "x", "20240101_02", "b")], 90)
    if not together:
        run()
    _drop(folders["labelled"], "20240101_12.txt", [("goal", "0", "20240101_13", "a"), ("vote", "1", "20240101_14", "b")], 10)
    _drop(folders["test"], "20240101_12.txt", [("goal", "0", "20240101_13", "a"), ("goal", "1", "20240101_13", "a")], 40)
    _drop(folders["unlabelled"], "20240101_12.txt", [("goal goal vote", "c"), ("the vote", "")], 30)
    signals = os.path.join(folders["control"], "signals.txt")
    with open(signals, "w", encoding="utf-8") as out_file:
        out_file.write("please save\nnothing\n")
    os.utime(signals, (time.time() - 20,) * 2)
    run()
    run()                                                     # nothing new: changes nothing
    if together:
        assert os.path.exists(f"{checkpoint}/commits/0") and not os.path.exists(f"{checkpoint}/commits/1")
        for name in ("0", ".0.crc"):                          # the micro-batch is run again: changes nothing
            os.remove(f"{checkpoint}/commits/{name}")
        run()

    report = online.read_outputs(spark, out["report"]).orderBy("batch_id", "place")
    assert [tuple(r) for r in report.select("batch_key", "model_version", "n", "n_correct").collect()] == [
        ("20240101_00", 1, 3, 1), ("20240101_12", 2, 2, 2)]
    predictions = online.read_outputs(spark, out["predictions"])
    assert {r["text"]: (r["account"], list(r["predicted"]), r["model_version"]) for r in predictions.collect()} == {
        "goal goal vote": ("c", ["Sports"], 2), "the vote": (None, ["Politics"], 2)}
    tested = online.read_outputs(spark, f"{out['test_scores']}/accuracy").first()
    assert (tested["n"], tested["n_correct"], tested["model_version"]) == (2, 1, 2)
    assert ModelStore(spark, root, n_classes=2).own_versions() == [1, 2, 3]
    status = online.read_outputs(spark, out["status"])
    assert sorted(r["saved"] for r in status.collect()) == [False, True]
    assert online.read_outputs(spark, out["export"]).select(F.max("version")).first()[0] == 2
    assert online.read_outputs(spark, out["quarantine"]).count() == 1


def test_watched_folders_score_train_export_and_restart(spark, tmp_path):
    _run_app(spark, tmp_path, together=False)


def test_files_taken_together_each_have_their_turn(spark, tmp_path):
    _run_app(spark, tmp_path, together=True)


def test_models_of_many_signals_are_exported_together(spark, tmp_path):
    """All signals are made up for the test."""
    words = spark.createDataFrame([("goal", [1.0, 0.0])], "word string, vector array<float>")
    store = ModelStore(spark, str(tmp_path / "models"), n_classes=2)
    store.save(PairModel.zeros(2, 2).to_frame(spark), 1)
    context = online.OnlineContext(spark, Vocabulary.of(words), NAMES, store)
    handle = online.control_handler(context, str(tmp_path / "status"), str(tmp_path / "export"))
    jobs = []
    for batch_id, ids in enumerate(([0], [1, 2], range(3, 43), [2])):                   # the last one is a replay
        signals = spark.createDataFrame([(i, "save" if i % 2 == 0 else "saved") for i in ids], "signal_id long, value string")
        spark.sparkContext.setJobGroup(f"signals {batch_id}", "signals")
        handle(signals, batch_id)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"signals {batch_id}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[2] <= jobs[1]
    exported = spark.read.parquet(str(tmp_path / "export"))
    assert sorted(map(tuple, exported.select("signal_id", "version", "class_a", "class_b", "weights").collect())) == [
        (i, 1, 0, 1, [0.0, 0.0]) for i in range(0, 43, 2)]


def test_each_post_is_classified_once_from_its_first_line(spark, tiny, tmp_path):
    """Refetched lines, later in the same micro-batch or after a restart, change nothing."""
    def fetch(name, *lines):
        rows = spark.createDataFrame(lines, "status_id long, account string, fetched_at int, text string")
        rows.withColumn("fetched_at", F.timestamp_seconds("fetched_at")).write.parquet(str(tmp_path / "feed" / name))

    def run():
        schema = "status_id long, account string, fetched_at timestamp, text string"
        lines = spark.readStream.schema(schema).parquet(str(tmp_path / "feed" / "*"))
        live.classify_new_posts(Inputs(spark, tiny), lines, str(tmp_path / "out"), str(tmp_path / "checkpoint"))

    fetch("1", (1, "a", 20, "later"), (1, "a", 10, "caf\u00e9"), (2, "b", 10, None))
    run()
    fetch("2", (1, "a", 30, "much later"), (2, "b", 5, "now with text"), (3, "b", 30, "new"))
    run()
    rows = online.read_outputs(spark, str(tmp_path / "out")).collect()
    assert sorted((r["status_id"], r["text"] or "") for r in rows) == [(1, "caf?"), (2, ""), (3, "new")]
    assert all(r["predicted"] for r in rows)
