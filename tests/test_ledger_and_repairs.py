"""The ledger, repaired records, lookalike ids and user profiles, against row-by-row Python."""

import datetime as dt
import json
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

import brute
from txsieve.operators.lookalikes import plain_id
from txsieve.plans import ledger, log_jobs

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def judged(sf01):
    return brute.classify_log(os.path.join(sf01, "tx_log.parquet"))


@pytest.fixture(scope="module")
def accepted(judged):
    return [r for r in judged.values() if r["is_valid"]]


def repaired(row):
    """Amount, time text and source of a rejected record after repairs."""
    amount, text, source = row["amount"], row["timestamp"], row["source"]
    try:
        sent = json.loads(row["raw_json"] or "null")
    except ValueError:
        sent = None
    if amount is None and isinstance(sent, dict) and isinstance(sent.get("amount"), str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", sent["amount"].strip()):
        amount = float(sent["amount"])
    if source is not None and source.strip().lower() in ("mobile", "web", "pos"):
        source = source.strip().lower()
    parts = re.fullmatch(r"(.{19})(\.[0-9]+)?([Zz]|([+-])([0-9]{2}):([0-5][0-9]))", (text or "").strip())
    if brute.parse_time(text) is None and parts and brute.parse_time(parts[1] + "Z"):
        minutes = int(parts[5]) * 60 + int(parts[6]) if parts[4] else 0
        if minutes <= 18 * 60:
            at = brute.parse_time(parts[1] + "Z") - dt.timedelta(minutes=minutes) * (-1 if parts[4] == "-" else 1)
            text = at.strftime("%Y-%m-%dT%H:%M:%SZ")
    return amount, text, source


def test_repaired_records_are_judged_again(spark, sf01, judged, accepted):
    known = {(r["user_id"], r["event_time"]) for r in accepted}
    want = {}
    rejected = [r for r in judged.values() if not r["is_valid"]]
    for r in sorted(rejected, key=lambda r: (r["kafka_timestamp"], r["kafka_partition"], r["kafka_offset"])):
        amount, text, source = repaired(r)
        at = brute.parse_time(text)
        reason = brute.field_reason(r["user_id"], amount, text, source, at)
        if reason is None and at < r["kafka_timestamp"] - dt.timedelta(minutes=3):
            reason = "LATE_EVENT"
        if reason is None and (r["user_id"], at) in known:
            reason = "DUPLICATE_EVENT"
        if reason is None:
            known.add((r["user_id"], at))
        want[r["kafka_partition"], r["kafka_offset"]] = (r["user_id"], repr(amount), text, source, r["error_reason"], reason, reason is None)
    rows = log_jobs.dlq_reprocess(spark, sf01).collect()
    got = {(r.kafka_partition, r.kafka_offset): (r.user_id, repr(r.amount), r.timestamp, r.source, r.first_reason, r.error_reason, r.is_valid) for r in rows}
    assert got == want and len(rows) == len(got)
    assert sum(r.is_valid for r in rows) > 0


def test_lookalike_ids(spark, sf01, accepted):
    assert plain_id("　Ｕ１​ ") == "u1" and plain_id("​") == ""
    spellings, totals = defaultdict(Counter), Counter()
    for r in accepted:
        text = "".join(c for c in unicodedata.normalize("NFKC", r["user_id"]) if unicodedata.category(c) != "Cf").strip().lower()
        spellings[text][r["user_id"]] += 1
        totals[text] += r["amount"]
    want = {}
    for text, own in spellings.items():
        main = min(own, key=lambda u: (-own[u], u.encode()))
        if len(own) > 1:
            want[text] = (main, len(own), own.total(), totals[text], own.total() - own[main])
    got = {r[0]: tuple(r)[1:] for r in log_jobs.lookalike_user_ids(spark, sf01).collect()}
    assert got == {text: (*own[:3], pytest.approx(own[3]), own[4]) for text, own in want.items()} and want


def test_profiles_have_exact_medians(spark, sf01, accepted):
    amounts = defaultdict(list)
    for r in accepted:
        amounts[r["user_id"], r["source"]].append(r["amount"])
    median = lambda values: sorted(values)[(len(values) - 1) // 2]
    want = {key: (len(x), median(x), median([abs(a - median(x)) for a in x])) for key, x in amounts.items()}
    assert {(r[0], r[1]): tuple(r)[2:] for r in log_jobs.user_channel_profile(spark, sf01).collect()} == want


def test_lateness_by_the_time_seen_in_earlier_batches(spark, sf01):
    records = brute.classify_log(os.path.join(sf01, "tx_log.parquet"), clock="none").values()
    passed = defaultdict(list)
    for r in records:
        if brute.field_reason(r["user_id"], r["amount"], r["timestamp"], r["source"], r["event_time"]) is None:
            passed[r["batch_id"]].append(r["event_time"])
    marks, greatest = {}, None
    for batch in sorted({r["batch_id"] for r in records}):
        marks[batch] = greatest and greatest - dt.timedelta(minutes=3)
        greatest = max([t for t in (greatest, *passed[batch]) if t], default=None)
    want = {}
    for r in records:
        mark, reason = marks[r["batch_id"]], r["error_reason"]
        late = reason in (None, "DUPLICATE_EVENT") and mark is not None and r["event_time"] < mark
        want[r["kafka_partition"], r["kafka_offset"]] = (mark, "LATE_EVENT" if late else reason)
    rows = log_jobs.mark_late_by_watermark(spark, sf01).collect()
    assert {(r.kafka_partition, r.kafka_offset): (r.watermark and r.watermark.astimezone(UTC), r.error_reason) for r in rows} == want
