"""Whole-table checks of the log jobs against row-by-row Python versions and checking SQL run in DuckDB."""

import math
import os
from collections import Counter, defaultdict

import duckdb
import pytest

import brute
from txsieve.plans import draft_jobs, log_jobs


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("table", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job,kwargs",
    [
        (log_jobs.route_valid_job, dict()),
        (log_jobs.mark_duplicates_across_batches, dict(scope="log")),
        (log_jobs.mark_duplicates_valid_only, dict(rank_valid_only=True)),
        (log_jobs.mark_late_batch_clock, dict(clock="batch_end")),
        (log_jobs.rule_malformed_payload, dict(malformed=True)),
    ],
)
def test_classification_variants_match_row_by_row(spark, request, table, job, kwargs):
    folder = request.getfixturevalue(table)
    expected = brute.classify_log(os.path.join(folder, "tx_log.parquet"), **kwargs)
    rows = job(spark, folder).collect()
    if job is log_jobs.route_valid_job:
        expected = {k: v for k, v in expected.items() if v["is_valid"]}
    got = {(r.kafka_partition, r.kafka_offset): r for r in rows}
    assert set(got) == set(expected)
    for key, e in expected.items():
        g = got[key]
        for field in ("user_id", "amount", "timestamp", "source", "raw_json", "error_reason", "is_valid"):
            assert _same(e[field], getattr(g, field)), (key, field, e[field], getattr(g, field))
        assert (e["event_time"] is None) == (g.event_time is None)


def test_replay_readback_equals_classification(spark, sf001):
    expected = brute.classify_log(os.path.join(sf001, "tx_log.parquet"))
    rows = log_jobs.classify_log(spark, sf001).collect()
    assert len(rows) == len(expected)
    assert Counter(r.error_reason for r in rows) == Counter(e["error_reason"] for e in expected.values())


def test_routes_cover_every_record_once(spark, sf001):
    valid = log_jobs.route_valid_job(spark, sf001)
    dlq = log_jobs.route_dlq_job(spark, sf001)
    total = spark.read.parquet(os.path.join(sf001, "tx_log.parquet")).count()
    assert valid.count() + dlq.count() == total
    assert valid.join(dlq, ["kafka_partition", "kafka_offset"]).count() == 0
    assert dlq.filter("error_reason is null").count() == 0


def test_totals_agree_with_each_other(spark, sf001):
    minute = {r.window_start: (r.trx_count, r.total_amount) for r in log_jobs.minute_totals(spark, sf001).collect()}
    partial = defaultdict(lambda: [0, 0.0])
    for r in log_jobs.tumbling_totals(spark, sf001).collect():
        partial[r.window_start][0] += r.trx_count
        partial[r.window_start][1] += r.total_amount
    assert {k: tuple(v) for k, v in partial.items()} == minute
    last = {}
    for r in log_jobs.window_running_totals(spark, sf001).collect():
        if r.window_start not in last or r.batch_id > last[r.window_start][0]:
            last[r.window_start] = (r.batch_id, r.running_count, r.running_amount)
    assert {k: (v[1], v[2]) for k, v in last.items()} == minute
    grand = sorted(log_jobs.grand_running_total(spark, sf001).collect(), key=lambda r: r.batch_id)
    assert grand[-1].running_amount == sum(v[1] for v in minute.values())
    counts = log_jobs.batch_counts(spark, sf001).collect()
    assert all(r.total_count == r.valid_count + r.invalid_count for r in counts)
    assert all(r.balanced for r in log_jobs.log_reconcile(spark, sf001).collect())


def test_window_report_is_ordered_display_text(spark, sf001):
    rows = log_jobs.window_report(spark, sf001).collect()
    starts = [r.window_start_text for r in rows]
    assert starts == sorted(starts)
    assert all(len(s) == 19 for s in starts)
    assert all("," in r.amount_text or len(r.amount_text) <= 3 for r in rows)


def test_watermark_clock_follows_earlier_batches(spark, sf001):
    rows = log_jobs.mark_late_by_watermark(spark, sf001).collect()
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r.batch_id, set()).add(r.watermark)
    marks = [next(iter(v)) for _, v in sorted(by_batch.items())]
    assert all(len(v) == 1 for v in by_batch.values())
    seen = [m for m in marks if m is not None]
    assert seen == sorted(seen)


def _duck(folder, tables=("tx_log", "tx_drafts", "offset_commits")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _normal(v):
    if hasattr(v, "timestamp") and callable(v.timestamp):
        return round(v.replace(tzinfo=None).timestamp() if v.tzinfo is None else v.timestamp(), 3)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


SQL_CHECKS = [
    (log_jobs.log_counts, log_jobs.LOG_COUNTS_SQL),
    (log_jobs.offset_gaps, log_jobs.OFFSET_GAPS_SQL),
    (log_jobs.out_of_order_timestamps, log_jobs.OUT_OF_ORDER_TIMESTAMPS_SQL),
    (log_jobs.partition_skew, log_jobs.PARTITION_SKEW_SQL),
    (log_jobs.retry_duplicates, log_jobs.RETRY_DUPLICATES_SQL),
    (log_jobs.consumer_lag, log_jobs.CONSUMER_LAG_SQL),
    (draft_jobs.rule_missing_user_id, draft_jobs.RULE_MISSING_USER_ID_SQL),
    (draft_jobs.rule_missing_amount, draft_jobs.RULE_MISSING_AMOUNT_SQL),
    (draft_jobs.rule_missing_timestamp, draft_jobs.RULE_MISSING_TIMESTAMP_SQL),
    (draft_jobs.rule_amount_range, draft_jobs.RULE_AMOUNT_RANGE_SQL),
    (draft_jobs.rule_allowed_source, draft_jobs.RULE_ALLOWED_SOURCE_SQL),
    (draft_jobs.rule_timestamp_format, draft_jobs.RULE_TIMESTAMP_FORMAT_SQL),
]


@pytest.mark.parametrize("table", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CHECKS, ids=[j.__name__ for j, _ in SQL_CHECKS])
def test_matches_checking_sql(spark, request, table, job, sql):
    folder = request.getfixturevalue(table)
    got = Counter(tuple(_normal(v) for v in r) for r in job(spark, folder).collect())
    want = Counter(tuple(_normal(v) for v in r) for r in _duck(folder).execute(sql).fetchall())
    assert got == want
