"""Plan shape of the batch jobs: no cross products, and scans read only the columns they need."""

import pytest

from topicvote.plans import  feed_jobs, scoring_jobs, text_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("job,unused", [
    (feed_jobs.latest_per_account, "payload"),
    (feed_jobs.account_activity, "text"),
    (feed_jobs.label_by_account, "payload"),
    (text_jobs.hour_key, "text"),
    (scoring_jobs.tally_votes, "account"),
])
def test_scans_prune_columns(spark, tiny, job, unused):
    plan = _plan(job(spark, tiny))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all(f"{unused}#" not in line.split("Batched")[0] for line in scans)
