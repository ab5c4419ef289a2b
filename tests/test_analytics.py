"""Sketch bounds, per-user analytics and upload checks against exact row-by-row versions."""

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from txsieve.plans import log_jobs


@pytest.fixture(scope="module")
def accepted(sf01):
    rows = brute.classify_log(os.path.join(sf01, "tx_log.parquet"))
    return [r for r in rows.values() if r["is_valid"]]


def minute(t):
    return t.replace(second=0, microsecond=0, tzinfo=None)


def hour(t):
    return t.replace(minute=0, second=0, microsecond=0, tzinfo=None)


def test_distinct_user_estimates_within_bounds(spark, sf01, accepted):
    exact = defaultdict(set)
    for r in accepted:
        exact[minute(r["event_time"])].add(r["user_id"])
    got = {r.window_start: r.users_estimate for r in log_jobs.approx_distinct_users_per_window(spark, sf01).collect()}
    assert set(got) == set(exact)
    for w, users in exact.items():
        n = len(users)
        if n <= 10:
            assert got[w] == n
        else:
            assert abs(got[w] - n) <= 0.05 * n


def test_hourly_quantiles_within_rank_bounds(spark, sf01, accepted):
    amounts = defaultdict(list)
    for r in accepted:
        amounts[hour(r["event_time"])].append(r["amount"])
    got = {r.hour_start: r for r in log_jobs.approx_amount_quantiles_hourly(spark, sf01).collect()}
    for h, xs in amounts.items():
        xs.sort()
        n = len(xs)
        assert got[h].trx_count == n
        for q, v in ((0.5, got[h].p50), (0.9, got[h].p90), (0.99, got[h].p99)):
            lo, hi = math.floor((q - 0.01) * n), math.ceil((q + 0.01) * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and any(lo <= k <= hi for k in ranks)


def test_heavy_hitters_within_bounds(spark, sf01):
    keys = [k for k in pq.read_table(os.path.join(sf01, "tx_log.parquet"), columns=["key"]).column("key").to_pylist() if k]
    n = len(keys)
    counts = Counter(k.decode("utf-8", "replace") for k in keys)
    got = {r.key_text: r.est_count for r in log_jobs.heavy_hitter_users(spark, sf01).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * n


def test_user_running_totals_exact(spark, sf01, accepted):
    by_user = defaultdict(list)
    for r in accepted:
        by_user[r["user_id"]].append(r)
    want = {}
    for rows in by_user.values():
        rows.sort(key=lambda r: (r["event_time"], r["kafka_timestamp"], r["kafka_partition"], r["kafka_offset"]))
        total = 0.0
        for i, r in enumerate(rows, 1):
            total += r["amount"]
            want[(r["kafka_partition"], r["kafka_offset"])] = (i, total)
    got = {(r.kafka_partition, r.kafka_offset): (r.seq, r.running_amount) for r in log_jobs.user_running_totals(spark, sf01).collect()}
    assert got.keys() == want.keys()
    # Blocked scans add in a different order than one sequential sum; fractions differ in the last bits.
    for k, (seq, total) in want.items():
        assert got[k][0] == seq and math.isclose(got[k][1], total, rel_tol=1e-12)


def test_user_sessions_exact(spark, sf01, accepted):
    gap = 600
    by_user = defaultdict(list)
    for r in accepted:
        by_user[r["user_id"]].append(r)
    want = set()
    for u, rows in by_user.items():
        rows.sort(key=lambda r: r["event_time"])
        start = prev = rows[0]["event_time"]
        n, amt = 0, 0.0
        for r in rows:
            t = r["event_time"]
            if (t - prev).total_seconds() > gap:
                want.add((u, start.timestamp(), prev.timestamp() + gap, n, amt))
                start, n, amt = t, 0, 0.0
            n += 1
            amt += r["amount"]
            prev = t
        want.add((u, start.timestamp(), prev.timestamp() + gap, n, amt))
    got = {
        (r.user_id, r.session_start.replace(tzinfo=brute.UTC).timestamp(), r.session_end.replace(tzinfo=brute.UTC).timestamp(), r.trx_count, r.total_amount)
        for r in log_jobs.user_sessions(spark, sf01).collect()
    }
    rounded = lambda rows: {(u, s, e, n, round(a, 4)) for u, s, e, n, a in rows}
    assert rounded(got) == rounded(want)


def test_user_amount_outliers_exact(spark, sf01, accepted):
    by_user = defaultdict(list)
    for r in accepted:
        by_user[r["user_id"]].append(r)

    def lower_median(xs):
        xs = sorted(xs)
        return xs[math.ceil(len(xs) / 2) - 1]

    want = set()
    for u, rows in by_user.items():
        if len(rows) < 20:
            continue
        m = lower_median([r["amount"] for r in rows])
        mad = lower_median([abs(r["amount"] - m) for r in rows])
        for r in rows:
            if r["amount"] > m + 5 * mad and r["amount"] > m:
                want.add((r["kafka_partition"], r["kafka_offset"], m, mad))
    got = {(r.kafka_partition, r.kafka_offset, r.user_median, r.user_mad) for r in log_jobs.user_amount_outliers(spark, sf01).collect()}
    assert got == want


def test_dlq_sample_counts_and_reproducibility(spark, sf01):
    a = log_jobs.dlq_sample_by_reason(spark, sf01, k=7, seed=3)
    b = log_jobs.dlq_sample_by_reason(spark, sf01, k=7, seed=3)
    keys_a = {(r.kafka_partition, r.kafka_offset) for r in a.collect()}
    assert keys_a == {(r.kafka_partition, r.kafka_offset) for r in b.collect()}
    per = Counter(r.error_reason for r in a.collect())
    totals = Counter(r.error_reason for r in log_jobs.route_dlq_job(spark, sf01).collect())
    assert per == Counter({k: min(7, v) for k, v in totals.items()})


def test_timestamp_shapes_cover_format_rejects(spark, sf01):
    shapes = log_jobs.dlq_timestamp_shapes(spark, sf01).collect()
    rejects = log_jobs.route_dlq_job(spark, sf01).filter("error_reason = 'INVALID_TIMESTAMP_FORMAT'").count()
    assert sum(r.records for r in shapes) == rejects
    assert all(set(r.shape) <= set("9aTtZz-:/. +") | set(r.example) for r in shapes)


def landed_rows(folder):
    return pq.read_table(os.path.join(folder, "landed_lines.parquet")).to_pylist()
