"""Whole jobs on the odd tables (nulls, repeats, dirty labels): laws and brute-force checks."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicvote.plans import (author_jobs, batch_jobs, feed_jobs, scoring_jobs,
                             training_jobs)
from topicvote.plans.inputs import Inputs
from topicvote.sources import tables as tb


def test_classify_keeps_every_record_and_votes_total_15(spark, odd):
    votes = scoring_jobs.tally_votes(spark, odd).collect()
    assert len(votes) == Inputs(spark, odd).table(tb.UNLABELLED_POSTS).count()
    assert all(sum(r["votes"]) == 15 for r in votes)
    zero = scoring_jobs.classify_posts(spark, odd).where("n_known = 0").collect()
    assert all(r["predicted"] == ["Crime"] for r in zero)


def test_accuracy_agrees_with_confusion_diagonal(spark, odd):
    acc = scoring_jobs.accuracy_per_batch(spark, odd).agg(F.sum("n_correct")).first()[0]
    cm = scoring_jobs.confusion_matrix(spark, odd).where("actual = predicted").agg(F.sum("n")).first()[0]
    assert acc == cm


def test_author_profile_matches_counts(spark, odd):
    counts = {(r["author"], r["label"]): r["n"] for r in author_jobs.author_topic_counts(spark, odd).collect()}
    top = {r["author"]: r for r in author_jobs.author_top_topic(spark, odd).collect()}
    for r in author_jobs.author_topic_profile(spark, odd).collect():
        assert list(r["counts"]) == [counts[(r["author"], c)] for c in range(6)]
        assert r["top_label"] == top[r["author"]]["label"]
        assert sum(r["counts"]) >= r["n_posts"] == top[r["author"]]["n_posts"]


def test_week_counts_agree(spark, odd):
    kept = feed_jobs.filter_week_posts(spark, odd).count()
    activity = feed_jobs.account_activity(spark, odd)
    assert activity.agg(F.sum("n")).first()[0] == kept
    assert activity.count() == Inputs(spark, odd).table(tb.ACCOUNT_TOPICS).count()


def test_calendar_and_time_batches(spark, odd):
    cal = batch_jobs.batch_calendar(spark, odd)
    assert cal.count() == 56
    assert batch_jobs.batch_calendar(spark, odd, end="2025-03-08 23:59:59").count() == 14
    written = batch_jobs.write_time_batches(spark, odd)
    assert written.agg(F.sum("n_records")).first()[0] == Inputs(spark, odd).table(tb.LABELLED_BATCHES).count()


def test_split_laws(spark, odd):
    rows = batch_jobs.split_batches(spark, odd).collect()
    keys = sorted(r["batch_key"] for r in rows)
    train = sorted((r for r in rows if r["role"] == "train"), key=lambda r: r["train_seq"])
    assert [r["train_seq"] for r in train] == list(range(1, len(train) + 1))
    assert len(train) == int(np.floor(0.7 * len(keys) + 0.5))
    assert train[0]["batch_key"] == keys[0]
    assert keys[-1] not in {r["batch_key"] for r in train}
    again = batch_jobs.split_batches(spark, odd).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_learning_curve_schedule(spark, tiny):
    rows = training_jobs.learning_curve_time_order(spark, tiny).collect()
    n_train = len(training_jobs.all_keys(Inputs(spark, tiny))) - 1
    steps = [r["step"] for r in rows]
    assert steps == [i for i in range(1, n_train + 1) if (i >= 3 and i % 2 == 1) or i == n_train]
    assert all(0 <= r["n_correct"] <= r["n"] for r in rows)


def test_versions_are_compared_post_by_post(spark, odd):
    """Each side equals classifying with that version alone."""
    from topicvote.operators.scoring import score, winner_names
    inp = Inputs(spark, odd)
    rows = {r["record_id"]: r for r in scoring_jobs.compare_model_versions(spark, odd, 4, 5).collect()}
    for version, side in ((4, "predicted_a"), (5, "predicted_b")):
        model = inp.model(version)
        scored = score(inp.with_margins(inp.table("unlabelled_posts"), model, keys=[]), model)
        want = {r["record_id"]: r["names"] for r in
                scored.select("record_id", winner_names(F.col("votes"), inp.names).alias("names")).collect()}
        assert {k: r[side] for k, r in rows.items()} == want
    assert all(r["same"] == (r["predicted_a"] == r["predicted_b"]) for r in rows.values())


def test_labelled_batches_hold_the_week_of_listed_accounts(spark, odd):
    got = feed_jobs.build_labelled_batches(spark, odd)
    week = feed_jobs.filter_week_posts(spark, odd)
    assert got.count() == week.count() > 0
    topics = {r["account"]: str(r["label"]) for r in Inputs(spark, odd).table("account_topics").collect()}
    rows = got.collect()
    assert all(str(r["label"]) == topics[r["account"]] for r in rows)
    assert all(r["batch_key"][:9] == r["hour_key"][:9] and int(r["hour_key"][9:]) // 12 * 12 == int(r["batch_key"][9:])
               for r in rows)


def test_exported_text_keeps_its_spaces(spark, odd, tmp_path):
    rows = scoring_jobs.export_predictions(spark, odd, str(tmp_path / "out")).where("text like ' %' or text like '% '")
    written = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
               .csv(str(tmp_path / "out")))
    want = [r["text"] for r in rows.collect() if not set(r["text"]) & set("\r\n")]
    texts = {r["text"] for r in written.collect()}
    assert all(t in texts for t in want)


def test_workers_get_the_package_in_any_folder(tiny, tmp_path):
    """A session started elsewhere, with the package on the driver's path only."""
    import subprocess
    import sys
    import topicvote
    root = os.path.dirname(os.path.dirname(os.path.abspath(topicvote.__file__)))
    code = f"""import sys
sys.path.insert(0, {root!r})
from topicvote.session import build_session
from topicvote.plans import training_jobs, scoring_jobs
spark = build_session("local[2]", shuffle_partitions=2)
print("rows", training_jobs.train_pairwise_batch(spark, {tiny!r}).count(),
      scoring_jobs.accuracy_by_model_version(spark, {tiny!r}).count())
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH" and not k.startswith(("SPARK", "PYSPARK"))}
    out = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "rows 15 5" in out.stdout, out.stderr[-2000:]


def test_two_phase_top_n_is_exact_with_a_hot_account(spark):
    from topicvote.operators.prepare import newest_per_account
    rng = np.random.default_rng(5)
    accounts = np.where(rng.random(3000) < 0.4, "hot", rng.choice(["a", "b", "c"], size=3000))
    ids = rng.permutation(10 ** 6)[:3000]
    df = spark.createDataFrame([(str(a), int(i)) for a, i in zip(accounts, ids)], "account string, status_id long")
    got = {(r["account"], r["rn"]): r["status_id"] for r in newest_per_account(df, 50, buckets=8).collect()}
    want = {}
    for acc in set(accounts):
        for rank, sid in enumerate(sorted((int(i) for a, i in zip(accounts, ids) if a == acc), reverse=True)[:50], 1):
            want[(acc, rank)] = sid
    assert got == want


def test_capped_history_brute_force(spark, odd):
    import datetime as dt
    import pandas as pd
    feed = pd.read_parquet(f"{odd}/feed_posts.parquet")
    accounts = pd.read_parquet(f"{odd}/account_topics.parquet").set_index("account")
    feed = feed.sort_values("fetched_at").drop_duplicates("status_id", keep="first")

    def parse(s):
        try:
            return dt.datetime.strptime(s[4:], "%b %d %H:%M:%S %z %Y") if isinstance(s, str) and len(s) == 30 else None
        except ValueError:
            return None

    before = dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc)
    want = set()
    feed["ts"] = feed["created_at"].map(parse)
    keep = feed[feed["ts"].notna() & feed["in_reply_to_status_id"].isna() & feed["account"].isin(accounts.index)]
    keep = keep[keep["ts"].map(lambda t: t < before)]
    for acc, grp in keep.groupby("account"):
        ids = sorted(grp["status_id"], reverse=True)[: int(accounts.loc[acc, "history_cap"])]
        want |= {(acc, int(i), r) for r, i in enumerate(ids, 1)}
    got = {(r["account"], r["status_id"], r["rn"]) for r in feed_jobs.capped_history(spark, odd).collect()}
    assert got == want


def test_account_topic_agreement(spark, odd):
    rows = author_jobs.account_topic_agreement(spark, odd).collect()
    inp = Inputs(spark, odd)
    assert len(rows) == inp.table(tb.ACCOUNT_TOPICS).count()
    listed = {r["account"] for r in rows}
    posts = (inp.table(tb.FEED_POSTS).where(F.col("account").isin(list(listed)))
             .dropDuplicates(["status_id"]).count())
    assert sum(r["n_posts"] for r in rows) <= posts
    assert all(0 <= r["n_agree"] <= r["n_posts"] for r in rows)
    assert all((r["share"] is None) == (r["n_posts"] == 0) for r in rows)


def _plain_clean(text):
    """The cleaning rules written plainly in Python, one step at a time."""
    import re
    import string
    t = (text or "").lower()
    t = re.sub(r"http[^ \t\n\r\f\v]*", "", t)
    t = t.replace("via", " ").replace("$", "dollar")
    t = re.sub(r"<[^<>]*>", "", t)
    for entity, char in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]:
        t = t.replace(entity, char)
    t = "".join(c for c in t if c not in string.punctuation)
    tokens = ["".join(c for c in tok if c.isalnum()) for tok in t.split(" ") if not tok.isdigit()]
    return [tok for tok in tokens if tok] or [""]


def test_clean_text_brute_force_on_feed(spark, odd):
    from topicvote.functions.text import clean_text
    rows = (spark.read.parquet(f"{odd}/feed_posts.parquet")
            .select("text", clean_text("text").alias("tokens")).collect())
    assert rows and all(list(r["tokens"]) == _plain_clean(r["text"]) for r in rows)
