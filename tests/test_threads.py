"""Conversations and previous posts against a plain walk over small tables."""

import datetime as dt

import numpy as np

from topicvote.plans.thread_jobs import previous_posts, thread_roots


def test_roots_of_chains_branches_and_loops(spark):
    parents = {i: i - 1 for i in range(1, 40)} | {0: None, 50: 999, 60: 61, 61: 62, 62: 60, 63: 60, 64: 63, 70: 70, 80: 5}
    rows = {r["status_id"]: (r["root_id"], r["depth"]) for r in thread_roots(
        spark.createDataFrame(list(parents.items()), "status_id long, parent long")).collect()}

    def walked(post):
        for depth in range(len(parents)):
            if parents[post] not in parents:
                return post, depth
            post = parents[post]
        return None, None

    assert rows == {post: walked(post) for post in parents}


def test_previous_posts_equal_a_nested_loop(spark):
    # Made-up posts: one busy account, hours with several posts, and ties in time.
    rng = np.random.default_rng(2)
    start = dt.datetime(2025, 3, 2)
    posts = [(int(i), "busy" if i % 3 else f"a{i % 4}", start + dt.timedelta(minutes=int(rng.integers(3000)) // 7 * 7))
             for i in rng.permutation(400)]
    asked = [(account, f"{start + dt.timedelta(hours=h):%Y%m%d_%H}") for account in ("busy", "a0", "a3", "none")
             for h in range(-1, 60, 4)]
    frame = spark.createDataFrame(posts, "status_id long, account string, ts timestamp").selectExpr(
        "*", "date_format(ts, 'yyyyMMdd_HH') AS hour_key")
    found = previous_posts(spark.createDataFrame(asked * 2, "account string, hour_key string"), frame).collect()
    expected = {(account, hour, max(((t, i) for i, a, t in posts if a == account and f"{t:%Y%m%d_%H}" < hour),
                                    default=(None, None))[1]) for account, hour in asked}
    assert len(found) == len(asked) and set(map(tuple, found)) == expected
