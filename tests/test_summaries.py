"""Summaries of the log against plain Python over the same records."""

import datetime as dt
import json
import os
from collections import defaultdict

import pytest

import brute
from txsieve.constants import PAYLOAD_FIELDS
from txsieve.plans import log_jobs

MINUTE, HOUR, DAY = 60, 3600, 86400


@pytest.fixture(scope="module")
def records(sf001):
    return list(brute.classify_log(os.path.join(sf001, "tx_log.parquet")).values())


@pytest.fixture(scope="module")
def accepted(records):
    return [r for r in records if r["is_valid"]]


def start(t, seconds):
    """Start of the stretch of time that holds ``t``, as the session's UTC time."""
    return dt.datetime.fromtimestamp(t.timestamp() // seconds * seconds, dt.timezone.utc).replace(tzinfo=None)


def grouped(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return groups


def plain(t):
    return t.replace(tzinfo=None)


def total(rows):
    return sum(r["amount"] for r in rows)


def users(rows):
    return len({r["user_id"] for r in rows})


def age(r):
    return (r["kafka_timestamp"] - r["event_time"]).total_seconds()


def check(frame, keys, want):
    """``frame`` has one row for each key of ``want``, with its values in the other columns."""
    rows = frame.collect()
    values = [c for c in frame.columns if c not in keys]
    got = {tuple(r[k] for k in keys): [r[v] for v in values] for r in rows}
    assert len(got) == len(rows) and want and got.keys() == want.keys()
    for key, expected in want.items():  # sums of fractions may differ in the last digits
        assert got[key] == [pytest.approx(x, rel=1e-9) if isinstance(x, float) else x for x in expected], key


def test_sliding_windows_copy_no_users(spark, sf001):
    plan = log_jobs.sliding_window_totals(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "lag(" in plan and "distinct user_id" not in plan


def test_sliding_windows(spark, sf001, accepted):
    groups = defaultdict(list)
    for r in accepted:
        for back in range(5):
            first = start(r["event_time"], MINUTE) - dt.timedelta(minutes=back)
            groups[first, first + dt.timedelta(minutes=5)].append(r)
    want = {k: (len(v), total(v), users(v)) for k, v in groups.items()}
    check(log_jobs.sliding_window_totals(spark, sf001), ["window_start", "window_end"], want)


def test_rollup_has_every_level(spark, sf001, accepted):
    want = {("all", None, None): accepted}
    want |= {("hour", h, None): v for h, v in grouped(accepted, lambda r: start(r["event_time"], HOUR)).items()}
    want |= {("source", *k): v for k, v in grouped(accepted, lambda r: (start(r["event_time"], HOUR), r["source"])).items()}
    want = {k: (len(v), total(v)) for k, v in want.items()}
    check(log_jobs.source_hour_rollup(spark, sf001), ["level", "hour_start", "source"], want)


def test_rejects_by_hour_and_verdicts_by_day(spark, sf001, records):
    hours = grouped(records, lambda r: start(r["kafka_timestamp"], HOUR))
    want = {(h, reason): (len(v), len(v) / len(rows)) for h, rows in hours.items()
            for reason, v in grouped(rows, lambda r: r["error_reason"]).items() if reason}
    check(log_jobs.reject_reason_hourly(spark, sf001), ["hour_start", "error_reason"], want)
    days = grouped(records, lambda r: start(r["kafka_timestamp"], DAY).date())
    known = lambda rows: sum(r["amount"] for r in rows if r["amount"] is not None and r["amount"] == r["amount"])
    want = {(d, reason): (len(v), known(v), len(v) / len(rows)) for d, rows in days.items()
            for reason, v in grouped(rows, lambda r: r["error_reason"]).items()}
    check(log_jobs.daily_verdict_summary(spark, sf001), ["day", "error_reason"], want)


def test_users(spark, sf001, accepted):
    own = grouped(accepted, lambda r: r["user_id"])
    spans = {u: [plain(r["event_time"]) for r in v] for u, v in own.items()}
    want = {(u,): (len(v), total(v), min(spans[u]), max(spans[u])) for u, v in own.items()}
    check(log_jobs.user_accepted_totals(spark, sf001), ["user_id"], want)
    best = sorted(own, key=lambda u: (-total(own[u]), -len(own[u]), u))[:10]
    got = [tuple(r) for r in log_jobs.top_users_by_amount(spark, sf001).orderBy("rank").collect()]
    assert got == [(i, u, len(own[u]), pytest.approx(total(own[u]))) for i, u in enumerate(best, 1)]


def test_accepted_by_source_and_hour(spark, sf001, accepted):
    want = {k: (len(v), total(v)) for k, v in grouped(accepted, lambda r: (start(r["event_time"], MINUTE), r["source"])).items()}
    check(log_jobs.window_totals_by_source(spark, sf001), ["window_start", "source"], want)
    want = {(h,): (len(v), users(v)) for h, v in grouped(accepted, lambda r: start(r["event_time"], HOUR)).items()}
    check(log_jobs.distinct_users_per_hour(spark, sf001), ["hour_start"], want)


def test_lateness_and_lag(spark, sf001, records):
    late = grouped((r for r in records if r["error_reason"] == "LATE_EVENT"), lambda r: start(r["kafka_timestamp"], HOUR))
    ages = {h: list(map(age, v)) for h, v in late.items()}
    want = {(h,): (len(v), min(v), max(v), sum(v) / len(v)) for h, v in ages.items()}
    check(log_jobs.late_backlog_report(spark, sf001), ["hour_start"], want)
    timed = grouped((r for r in records if r["event_time"]), lambda r: start(r["kafka_timestamp"], MINUTE))
    lags = {m: list(map(age, v)) for m, v in timed.items()}
    want = {(m,): (len(v), min(v), max(v), sum(v) / len(v), sum(x < 0 for x in v)) for m, v in lags.items()}
    check(log_jobs.arrival_lag_stats(spark, sf001), ["minute_start"], want)


def test_repeated_transactions(spark, sf001, records):
    keyed = (r for r in records if r["user_id"] is not None and r["timestamp"] is not None)
    want = {}
    for key, v in grouped(keyed, lambda r: (r["user_id"], r["timestamp"])).items():
        amounts, times = {r["amount"] for r in v} - {None}, [plain(r["kafka_timestamp"]) for r in v]
        if len(v) > 1 and all(x == x for x in amounts):
            span = (min(amounts), max(amounts)) if amounts else (None, None)
            want[key] = (len(v), len(amounts), *span, min(times), max(times), len({r["batch_id"] for r in v}))
    clusters = log_jobs.duplicate_clusters(spark, sf001)
    check(clusters.where("max_amount is null or not isnan(max_amount)"), ["user_id", "timestamp"], want)


def test_fields_outside_the_schema(spark, sf001, records):
    seen = defaultdict(list)
    for r in records:
        if brute.parse_payload(r["raw_json"])[4]:
            for name in json.loads(r["raw_json"]).keys() - set(PAYLOAD_FIELDS):
                seen[name,].append(plain(r["kafka_timestamp"]))
    check(log_jobs.unknown_field_counts(spark, sf001), ["field_name"], {k: (len(v), min(v)) for k, v in seen.items()})


def test_flags_of_duplicates(spark, sf001, records):
    first = {}
    order = lambda r: (r["kafka_timestamp"], r["kafka_partition"], r["kafka_offset"])
    for r in sorted(records, key=order):
        first.setdefault((r["batch_id"], r["user_id"], r["timestamp"]), order(r))
    want = {order(r)[1:]: first[r["batch_id"], r["user_id"], r["timestamp"]] != order(r) for r in records}
    rows = log_jobs.mark_duplicates(spark, sf001).select("kafka_partition", "kafka_offset", "is_duplicate").collect()
    assert any(want.values()) and {tuple(r[:2]): r[2] for r in rows} == want


def test_audit_lines(spark, sf001, records):
    cut = lambda text, width: text[:width] if text else "NULL"
    want = {}
    for r in records:
        if r["amount"] is None or r["amount"] == r["amount"]:
            amount = "NULL" if r["amount"] is None else f"{round(r['amount']):,}"
            valid = r["is_valid"]
            texts = (cut(r["user_id"], 12), amount, cut(r["source"], 10), str(valid), (r["error_reason"] or "-")[:25])
            want[r["kafka_partition"], r["kafka_offset"]] = (r["batch_id"], "✅" if valid else "❌", *texts)
    rows = log_jobs.audit_report(spark, sf001).collect()
    got = {(r.kafka_partition, r.kafka_offset): (r.batch_id, *tuple(r)[3:]) for r in rows}
    assert len(got) == len(records) and {k: got[k] for k in want} == want
