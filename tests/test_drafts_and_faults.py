"""Draft validation, lateness and seeded fault injection."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from txsieve.operators import inject
from txsieve.plans import draft_jobs
from txsieve.plans.draft_jobs import validate_drafts

UTC = dt.timezone.utc
DRAFT_SCHEMA = "draft_id long, user_id string, amount double, timestamp string, source string, created_at timestamp"
CREATED = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=UTC)


def drafts(spark, rows):
    full = [(i, *r, CREATED) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, DRAFT_SCHEMA)


def test_validate_first_failure_order(spark):
    rows = [
        ("U1", 100.0, "2026-03-02T11:59:00Z", "web"),
        (None, None, None, "x"),
        ("U1", None, "bad", "x"),
        ("U1", 5.0, "   ", "x"),
        ("U1", 5.0, "bad", "x"),
        ("U1", float("nan"), "2026-03-02T11:59:00Z", "x"),
        ("U1", 5.0, "2026-03-02T11:59:00Z", "x"),
        ("U1", 5.0, "2026-03-02T11:59:00Z", None),
        ("\t", 5.0, "2026-03-02T11:59:00Z", "pos"),
    ]
    got = [r.error_reason for r in validate_drafts(drafts(spark, rows)).orderBy("draft_id").collect()]
    assert got == [
        None,
        "MISSING_USER_ID",
        "MISSING_AMOUNT",
        "MISSING_TIMESTAMP",
        "INVALID_TIMESTAMP_FORMAT",
        "INVALID_AMOUNT_RANGE",
        "INVALID_SOURCE",
        None,
        None,
    ]
    strict = validate_drafts(drafts(spark, rows), reject_null_source=True).orderBy("draft_id").collect()
    assert strict[7].error_reason == "INVALID_SOURCE"


def test_rules_never_null_on_odd_rows(spark, odd):
    for job in [
        draft_jobs.rule_missing_user_id,
        draft_jobs.rule_missing_amount,
        draft_jobs.rule_missing_timestamp,
        draft_jobs.rule_timestamp_format,
        draft_jobs.rule_amount_range,
        draft_jobs.rule_allowed_source,
    ]:
        assert job(spark, odd).filter(F.col("failed").isNull()).count() == 0


def test_mark_late_against_creation_time(spark, sf01):
    rows = draft_jobs.mark_late(spark, sf01).collect()
    raw = {r.draft_id: r for r in spark.read.parquet(f"{sf01}/tx_drafts.parquet").collect()}
    for r in rows:
        created = raw[r.draft_id].created_at
        want = r.event_time is not None and r.event_time < created - dt.timedelta(minutes=3)
        assert r.is_late == want
        if r.error_reason == "LATE_EVENT":
            assert r.is_late


@pytest.mark.parametrize(
    "name,check",
    [
        ("negative_amount", lambda r: r.amount == int(r.amount) and -100_000 <= r.amount <= -1),
        ("large_amount", lambda r: r.amount == int(r.amount) and 10_000_001 <= r.amount <= 999_999_999),
        ("bad_source", lambda r: r.source in ("atm", "telegram-bot", "unknown", "api-v1")),
    ],
)
def test_injected_values_in_range(spark, sf01, name, check):
    out = getattr(inject, name)(spark.read.parquet(f"{sf01}/tx_drafts.parquet"), 0.2, 11).filter("injected").collect()
    assert out and all(check(r) for r in out)


def test_injection_ignores_partitioning(spark, sf01):
    d = spark.read.parquet(f"{sf01}/tx_drafts.parquet")
    a = {r.draft_id: r.amount for r in inject.negative_amount(d, 0.3, 5).collect()}
    b = {r.draft_id: r.amount for r in inject.negative_amount(d.repartition(7, "user_id"), 0.3, 5).collect()}
    assert a.keys() == b.keys()
    assert all((math.isnan(a[k]) and math.isnan(b[k])) or a[k] == b[k] for k in a if a[k] is not None)


def test_injected_faults_get_their_verdicts(spark, sf01):
    d = spark.read.parquet(f"{sf01}/tx_drafts.parquet")
    clean = validate_drafts(d).filter("is_valid").select(*d.columns)
    checks = [
        (inject.negative_amount, "INVALID_AMOUNT_RANGE"),
        (inject.large_amount, "INVALID_AMOUNT_RANGE"),
        (inject.bad_source, "INVALID_SOURCE"),
    ]
    for injector, code in checks:
        got = validate_drafts(injector(clean, 0.5, 3)).filter("injected").select("error_reason").distinct().collect()
        assert [r.error_reason for r in got] == [code]
    ts = validate_drafts(inject.bad_timestamp(clean, 0.5, 3)).filter("injected")
    assert {r.error_reason for r in ts.select("error_reason").distinct().collect()} <= {
        "MISSING_TIMESTAMP",
        "INVALID_TIMESTAMP_FORMAT",
    }
    from txsieve.operators.lateness import mark_late

    late = mark_late(validate_drafts(inject.late(clean, 0.5, 3)), F.col("created_at")).filter("injected")
    reasons = {r.error_reason for r in late.select("error_reason").distinct().collect()}
    assert reasons <= {"LATE_EVENT", None}
    moved = late.filter("error_reason is null").count()
    assert moved == late.filter(F.col("event_time") >= F.col("created_at") - F.expr("interval 3 minutes")).count()


def test_duplicates_add_one_copy_per_selected_draft(spark, sf01):
    d = spark.read.parquet(f"{sf01}/tx_drafts.parquet")
    out = inject.duplicates(d, 0.3, 2)
    originals = out.filter("copy = 0").count()
    assert originals == d.count()
    assert out.filter("copy = 1").count() > 0
    bumps = out.groupBy("draft_id").agg((F.max("amount") - F.min("amount")).alias("b"), F.count("*").alias("n"))
    # A NaN amount stays NaN after the bump, so only numeric pairs are checked.
    assert bumps.filter("n = 2 and not isnan(b) and (b < 1 or b > 100 or b != floor(b))").count() == 0


def test_keyed_publish_keys_and_values(spark, odd):
    rows = draft_jobs.keyed_publish(spark, odd).collect()
    src = {r.draft_id: r for r in spark.read.parquet(f"{odd}/tx_drafts.parquet").collect()}
    import json

    for r in rows:
        s = src[r.draft_id]
        if s.user_id is None or s.user_id == "":
            assert r.key is None
        else:
            assert bytes(r.key).decode() == s.user_id
        obj = json.loads(bytes(r.value).decode())
        for f in ("user_id", "timestamp", "source"):
            assert obj.get(f) == getattr(s, f)
        if s.amount is None:
            assert "amount" not in obj
        elif math.isnan(s.amount):
            assert math.isnan(float(obj["amount"]))
        else:
            assert obj["amount"] == s.amount
