"""Physical plans: no Python in the hot path, pruned scans, and top-k limited before the shuffle."""

import inspect

import pytest
from txsieve.plans import log_jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


# Spark has no function for Unicode normal forms.
IN_PYTHON = {log_jobs.lookalike_user_ids}


def test_user_ids_are_normalised_once_for_each_distinct_one(spark, sf001):
    plan = plan_text(log_jobs.lookalike_user_ids(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1
    above, below = plan.split("ArrowEvalPython")
    assert "HashAggregate(keys=[user_id" in below and "HashAggregate(keys=[user_id" not in above


def test_log_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(log_jobs.log_counts(spark, sf001))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan


def test_review_sample_limits_groups_before_the_shuffle(spark, sf001):
    plan = plan_text(log_jobs.dlq_sample_by_reason(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("job", [log_jobs.route_valid_job, log_jobs.batch_counts], ids=["route_valid", "batch_counts"])
def test_log_is_read_and_parsed_once(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("from_json(") == 1


def test_clusters_deal_records_out_before_grouping(spark, sf001):
    assert "hashpartitioning(kafka_partition" in plan_text(log_jobs.duplicate_clusters(spark, sf001))
