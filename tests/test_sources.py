"""Readers and writers: delimited round trips, JSON lines, the model store."""

import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicvote.session import work_dir
from topicvote.sources import jsonlines
from topicvote.sources.model_store import ModelStore, complete_versions, latest_complete_model

# Made-up records for the test: a doubled pipe, line breaks, a backtick, an empty text.
RECORDS = [
    (1, "20240101_00", "Council passes budget", "0", "20240101_11", "civic_desk"),
    (2, "20240101_00", "Chips get smaller || Weekly notes", "3", "20240101_03", "lab_desk"),
    (3, "20240101_12", "Final score:\n\n#derby", "2", "20240101_09", "sport_desk"),
    (4, "20240101_12", "Traders` day ends flat", "1", "20240101_10", "money_desk"),
    (5, "20240101_12", None, " 2", "20240101_10", "money_desk"),
    (6, "20240101_12", "crlf\r\nline |pipe|", "3.0", "20240101_10", "money_desk"),
]
SCHEMA = "record_id long, batch_key string, text string, label string, hour_key string, account string"


@pytest.fixture
def small_partitions(spark):
    """Split shuffle partitions at a few kilobytes, as a cluster does at hundreds of megabytes."""
    conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32768", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _files(path, key):
    return [f for f in glob.glob(f"{path}/{key}/part-*") if not f.endswith(".crc")]


def test_json_lines_of_other_types_or_with_faults(spark, tmp_path):
    # Made-up lines: values of other types leave an object whole, a fault in the line does not.
    want = {'{"id":"x","text":"a"}': (True, None, "a"), '{"id":1,"text":1.5}': (True, 1, "1.5"),
            '{"id":2,"text":{"k":[1]}}': (True, 2, '{"k":[1]}'), "{'id':3}": (True, 3, None), "{}": (True, None, None),
            '{"_faulty":"x","id":4}': (True, 4, None), '{"id":5} left over': (True, 5, None),
            '{"id":6,"more":[1,}': (False, None, None), '{"id":7,"text":"a}': (False, None, None)}
    (tmp_path / "account=a").mkdir()
    (tmp_path / "account=a" / "part-0.txt").write_text("\n".join(want) + "\n")
    rows = jsonlines.read_posts_json(spark, str(tmp_path))
    assert {r["raw"]: (r["ok"], r["status_id"], r["text"]) for r in rows.collect()} == want
    # The parser of fields has already told which lines are faultless: the strict one only sees the rest.
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.find("isnull(p#") < plan.find("parseJson")


def test_json_lines_round_trip_and_broken_lines(spark):
    rows = [(1, "a", "Sun Mar 02 11:59:59 +0000 2025", "quote \" and \n newline", None, '{"lang":"en"}'),
            (2, "a", None, None, 7, "not an object"),
            (3, "b", "x", "emoji 😀", None, None)]
    df = spark.createDataFrame(rows, "status_id long, account string, created_at string, text string, "
                                     "in_reply_to_status_id long, payload string")
    path = work_dir(spark, "test_json")
    jsonlines.write_posts_json(df, path, mode="append")
    # A made-up broken line, as a damaged store would hold.
    with open(os.path.join(path, "account=b", "part-99999-broken.txt"), "w") as out:
        out.write("not json{\n")
    back = jsonlines.read_posts_json(spark, path)
    good = sorted((r["status_id"], r["account"], r["created_at"], r["text"], r["in_reply_to_status_id"])
                  for r in back.where("ok").collect())
    assert good == sorted((r[0], r[1], r[2], r[3], r[4]) for r in rows)
    bad = back.where(~F.col("ok")).collect()
    assert len(bad) == 1 and bad[0]["raw"] == "not json{" and bad[0]["status_id"] is None
    lines = {r["value"] for r in spark.read.text(path).collect()}
    assert any('"payload":{"lang":"en"}' in line for line in lines)
    assert any('"payload":"not an object"' in line for line in lines)


def _weights(spark, rows):
    return spark.createDataFrame(rows, "version long, class_a int, class_b int, weights array<double>")


def test_complete_versions_ignore_torn_and_repeats(spark):
    pairs = [(a, b) for a in range(6) for b in range(a + 1, 6)]
    rows = [(1, a, b, [1.0]) for a, b in pairs] + [(1, 0, 1, [1.0])]
    rows += [(2, a, b, [2.0]) for a, b in pairs[:8]]
    df = _weights(spark, rows)
    assert sorted({r["version"] for r in complete_versions(df).collect()}) == [1]
    assert latest_complete_model(df).count() == 15
    with pytest.raises(ValueError):
        latest_complete_model(df, version=2)


def test_store_saves_whole_versions_after_base(spark):
    pairs = [(a, b) for a in range(6) for b in range(a + 1, 6)]
    base = _weights(spark, [(5, a, b, [float(a), float(b)]) for a, b in pairs]
                    + [(6, 0, 1, [9.0, 9.0])])
    store = ModelStore(spark, work_dir(spark, "test_store"), base=base)
    assert store.next_version() == 7
    model = store.latest()
    assert store.save(model, store.next_version()) == 7
    assert store.own_versions() == [7]
    again = store.latest()
    assert again.first()["version"] == 7
    assert np.allclose([r["weights"] for r in again.orderBy("class_a", "class_b").collect()],
                       [[float(a), float(b)] for a, b in pairs])
    with pytest.raises(FileExistsError):
        store.save(model, 7)


def test_a_version_saved_twice_at_once_has_one_winner(spark, monkeypatch):
    pairs = [(a, b) for a in range(6) for b in range(a + 1, 6)]
    path = work_dir(spark, "test_race")
    first, second = ModelStore(spark, path), ModelStore(spark, path)
    model = {v: _weights(spark, [(1, a, b, [v]) for a, b in pairs]) for v in (1.0, 2.0)}
    first.save(model[1.0], 1)
    monkeypatch.setattr(second, "_exists", lambda p: False)      # it looked before the first one committed
    with pytest.raises(FileExistsError):
        second.save(model[2.0], 1)
    assert {r["weights"][0] for r in first.read().collect()} == {1.0}
    assert not glob.glob(f"{path}/**/_staging*", recursive=True)
