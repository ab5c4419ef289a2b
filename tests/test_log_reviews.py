"""Backlog after a stop, changed rules, payload schemas and the raw archive, against row-by-row Python."""

import datetime as dt
import json
import math
import os
from collections import defaultdict

import pytest

import brute
from txsieve.operators.backlog import Triggers, restart_backlog
from txsieve.operators.schema_versions import payload_schemas
from txsieve.plans import log_jobs
from txsieve.session import new_run_dir
from txsieve.sources.archive import archive_records, read_archive
from txsieve.sources.tables import read_log, read_relay_log

UTC = dt.timezone.utc
STOP, RESTART = (dt.datetime(2026, 3, 2, hour, tzinfo=UTC) for hour in (12, 13))


def order(r):
    return r["kafka_timestamp"], r["kafka_partition"], r["kafka_offset"]


def worked_off(records, stop, restart, capacity=200):
    """Trigger after trigger: what is read, left, waited and lost."""
    waiting, out = sorted(records, key=order), {}
    time = dt.datetime.fromtimestamp(waiting[0]["kafka_timestamp"].timestamp() // 10 * 10, UTC)
    done = arrived = 0
    while done < len(waiting):
        time += dt.timedelta(seconds=10)
        if stop <= time < restart:
            continue
        while arrived < len(waiting) and waiting[arrived]["kafka_timestamp"] < time:
            arrived += 1
        read = waiting[done : min(arrived, done + capacity)]
        done += len(read)
        if read:
            lost = [r["amount"] for r in read if r["is_valid"] and r["event_time"] < time - dt.timedelta(minutes=3)]
            wait = (time - read[0]["kafka_timestamp"]).total_seconds()
            out[time] = (len(read), arrived - done, wait, len(lost), pytest.approx(sum(lost)))
    return out


def by_trigger(frame):
    rows = frame.collect()
    got = {r.trigger_time.astimezone(UTC): tuple(r)[1:] for r in rows}
    assert len(got) == len(rows)
    return got


def test_backlog_after_a_stop(spark, sf01):
    records = brute.classify_log(os.path.join(sf01, "tx_log.parquet")).values()
    assert by_trigger(log_jobs.restart_backlog(spark, sf01)) == worked_off(records, STOP, RESTART)


@pytest.mark.parametrize("capacity", [1, 7, 1000])
def test_backlog_with_other_stops_and_capacities(spark, capacity):
    start = dt.datetime(2026, 3, 2, 11, 59, 50, tzinfo=UTC)
    names = ["kafka_timestamp", "kafka_partition", "kafka_offset", "event_time", "amount", "is_valid"]
    times = [start + dt.timedelta(seconds=s) for s in [0] * 9 + [10, 10, 15, 19, 20, 500, 501, 501, 900]]
    rows = [dict(zip(names, (t, 0, i, t - dt.timedelta(seconds=90 * (i % 3)), float(i), i % 4 > 0))) for i, t in enumerate(times)]
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], "kafka_timestamp timestamp, kafka_partition int, kafka_offset long, event_time timestamp, amount double, is_valid boolean")
    stop, restart = start + dt.timedelta(seconds=13), start + dt.timedelta(seconds=47)
    assert by_trigger(restart_backlog(frame, Triggers(stop, restart, capacity=capacity))) == worked_off(rows, stop, restart, capacity)


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_change_of_rules(spark, request, tables):
    folder = request.getfixturevalue(tables)
    today = brute.classify_log(os.path.join(folder, "tx_log.parquet"))
    seen, groups = set(), defaultdict(list)
    for r in sorted(today.values(), key=order):
        reason = brute.field_reason(*[r[c] for c in ("user_id", "amount", "timestamp", "source", "event_time")], reject_null_source=True)
        key = r["user_id"], r["timestamp"]
        if reason is None and key in seen:
            reason = "DUPLICATE_EVENT"
        if reason is None and r["event_time"] < r["kafka_timestamp"] - dt.timedelta(minutes=3):
            reason = "LATE_EVENT"
        seen.add(key)
        groups[r["error_reason"], reason].append(r)
    want = {}
    for pair, own in groups.items():
        amounts = [r["amount"] for r in own if r["amount"] is not None and not math.isnan(r["amount"])]
        want[pair] = len(own), len({r["user_id"] for r in own} - {None}), pytest.approx(sum(amounts))
    got = log_jobs.rule_change_impact(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r)[:2]: tuple(r)[2:] for r in got} == want


def schema_text(raw):
    """The fields of a payload as text; None unless it is a JSON object."""
    try:
        value = json.loads(raw)
    except (TypeError, ValueError):
        return None
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}
    return ",".join(f"{k}:{kinds[type(value[k])]}" for k in sorted(value, key=str.encode)) if isinstance(value, dict) else None


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_schemas_are_numbered_by_first_appearance(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = {}
    for r in sorted(brute.classify_log(os.path.join(folder, "tx_log.parquet")).values(), key=order):
        if (text := schema_text(r["raw_json"])) is not None:
            found.setdefault(text, []).append(r["kafka_timestamp"])
    needed = {"amount:number", "source:string", "timestamp:string", "user_id:string"}
    want = {t: (v, len(own), own[0], own[-1], needed <= set(t.split(","))) for v, (t, own) in enumerate(found.items(), 1)}
    rows = log_jobs.payload_schema_versions(spark, folder).collect()
    got = {r.schema: (r.version, r.records, r.first_seen.astimezone(UTC), r.last_seen.astimezone(UTC), r.complete) for r in rows}
    assert len(rows) == len(got) and got == want


def test_archive_keeps_each_record_once_and_unchanged(spark, sf001):
    path = f"{new_run_dir(spark, 'test_archive')}/records"
    log, relayed = read_log(spark, sf001), read_relay_log(spark, sf001)
    for part in (relayed.where("partition = 0"), log.where("offset % 3 = 1"), log.where("false"), log.union(log), relayed, log):
        archive_records(part, path)
    archived = read_archive(spark, path)
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(archived.where("topic = 'transactions'").drop("append_time")) == rows(log)
    assert rows(archived.where("topic <> 'transactions'")) == rows(relayed)


def test_archive_summary(spark, sf001):
    groups = defaultdict(list)
    for name in ("tx_log", "relay_log"):
        for r in brute.load(os.path.join(sf001, f"{name}.parquet")):
            groups[r["topic"], r["partition"], brute.as_utc(r["timestamp"]).replace(minute=0, second=0, microsecond=0)].append(r)
    want = {}
    for key, own in groups.items():
        offsets, values = [r["offset"] for r in own], [r["value"] for r in own]
        want[key] = len(own), values.count(None), min(offsets), max(offsets), sum(len(v or b"") for v in values)
    rows = log_jobs.topic_archive(spark, sf001).collect()
    assert len(rows) == len(want) and {(r.topic, r.partition, r.hour_start.astimezone(UTC)): tuple(r)[3:] for r in rows} == want
