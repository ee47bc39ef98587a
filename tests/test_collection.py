"""One collection round: which posts it keeps, what it stores, and what its result costs."""

import pytest

from topicvote.plans import feed_jobs
from topicvote.sources import jsonlines

T = "2025-03-02 10:00:0"
# Made-up lines: a post fetched twice with another text, one without an id, one without a text, an unfetched one.
LINES = [(i, "a", f"old {i}", None, "{}", f"{T}1") for i in range(1, 6)] + [
    (6, "a", "first text", None, "{}", f"{T}1"), (6, "a", "edited text", None, "{}", f"{T}2"),
    (7, "a", None, 3, None, f"{T}1"), (8, "A", "another account", None, "plain", f"{T}1"),
    (None, "b", "no id", None, "{}", f"{T}1"), (9, "b", "with id", None, "{}", f"{T}1"), (10, "b", "lost", None, "{}", None)]


@pytest.fixture
def feed(spark, tmp_path) -> str:
    rows = spark.createDataFrame(LINES, "status_id long, account string, text string, in_reply_to_status_id long, "
                                        "payload string, fetched string")
    rows.selectExpr("status_id", "account", "'x' AS created_at", "text", "in_reply_to_status_id", "payload",
                    "CAST(fetched AS timestamp) AS fetched_at").write.parquet(f"{tmp_path}/feed_posts.parquet")
    spark.createDataFrame([("a", 1)], "account string, label int").write.parquet(f"{tmp_path}/account_topics.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("most_broadcast", [1, 1000])
def test_newest_posts_are_kept_once(spark, feed, monkeypatch, most_broadcast):
    monkeypatch.setattr(feed_jobs, "MAX_BROADCAST_IDS", most_broadcast)
    store = f"{feed}/store"
    for _ in range(2):
        found = feed_jobs.collect_latest_posts(spark, feed, n=2, out_dir=store)
    # A post that has no time of fetching keeps nothing but its id.
    want = {("a", 7, 1, None), ("a", 6, 2, "first text"), ("A", 8, 1, "another account"), ("b", 9, 1, "with id"),
            ("b", None, 2, "no id"), (None, 10, 1, None)}
    rows = [tuple(r) for r in found.select("account", "status_id", "rank", "text").collect()]
    assert len(rows) == len(want) and set(rows) == want
    assert jsonlines.read_posts_json(spark, store).where("ok").count() == 2 * len(want)    # a round appends


def test_result_is_not_computed_again_after_storing(spark, feed):
    found = feed_jobs.collect_latest_posts(spark, feed, n=2)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert not any("feed_posts" in f for f in found.inputFiles())
