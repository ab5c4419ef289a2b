"""Row-by-row Python versions of the classification, used to check the Spark jobs on small tables.

These read the same Parquet rows with pyarrow and apply the verdict rules one
record at a time, independently of the Spark expressions.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc
TS_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][Zz]")


def load(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def decode(b):
    return None if b is None else b.decode("utf-8", "replace")


def parse_payload(raw):
    """(user_id, amount, timestamp, source, is_object) by the payload rules."""
    if raw is None:
        return None, None, None, None, False
    try:
        obj = json.loads(raw)
    except ValueError:
        return None, None, None, None, False
    if not isinstance(obj, dict):
        return None, None, None, None, False

    def text(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (int, float)):
            return str(v)
        if isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"))

    amt = obj.get("amount")
    amount = float(amt) if isinstance(amt, (int, float)) and not isinstance(amt, bool) else None
    return text(obj.get("user_id")), amount, text(obj.get("timestamp")), text(obj.get("source")), True


def parse_time(ts):
    if ts is None or len(ts) != 20 or not TS_RE.fullmatch(ts):
        return None
    try:
        return dt.datetime.strptime(ts.upper(), "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=UTC)
    except ValueError:
        return None


def as_utc(t):
    return t if t.tzinfo else t.replace(tzinfo=UTC)


def field_reason(user_id, amount, ts, source, event_time, reject_null_source=False):
    if user_id is None or user_id.strip(" ") == "":
        return "MISSING_USER_ID"
    if amount is None:
        return "MISSING_AMOUNT"
    if ts is None or ts.strip(" ") == "":
        return "MISSING_TIMESTAMP"
    if event_time is None:
        return "INVALID_TIMESTAMP_FORMAT"
    if math.isnan(amount) or amount < 1 or amount > 10_000_000:
        return "INVALID_AMOUNT_RANGE"
    if (source is None and reject_null_source) or (source is not None and source not in ("mobile", "web", "pos")):
        return "INVALID_SOURCE"
    return None


def classify_log(path: str, scope: str = "batch", clock: str = "broker", rank_valid_only=False, malformed=False):
    """Classified records keyed by (partition, offset)."""
    rows = []
    for r in load(path):
        raw = decode(r["value"])
        uid, amount, ts, source, is_obj = parse_payload(raw)
        et = parse_time(ts)
        kts = as_utc(r["timestamp"])
        batch = math.floor(kts.timestamp() // 10)
        reason = "MALFORMED_PAYLOAD" if malformed and not is_obj else field_reason(uid, amount, ts, source, et)
        if reason is None and clock != "none":
            ref = kts if clock == "broker" else dt.datetime.fromtimestamp(10 * (batch + 1), UTC)
            if et < ref - dt.timedelta(seconds=180):
                reason = "LATE_EVENT"
        rows.append(dict(user_id=uid, amount=amount, timestamp=ts, source=source, kafka_timestamp=kts,
                         kafka_offset=r["offset"], kafka_partition=r["partition"], raw_json=raw, event_time=et,
                         error_reason=reason, batch_id=batch))
    groups = defaultdict(list)
    for row in rows:
        if rank_valid_only and row["error_reason"] is not None:
            continue
        key = (row["batch_id"] if scope == "batch" else None, row["user_id"], row["timestamp"])
        groups[key].append(row)
    for members in groups.values():
        members.sort(key=lambda x: (x["kafka_timestamp"], x["kafka_partition"], x["kafka_offset"]))
        for later in members[1:]:
            if later["error_reason"] is None:
                later["error_reason"] = "DUPLICATE_EVENT"
    out = {}
    for row in rows:
        row["is_valid"] = row["error_reason"] is None
        out[(row["kafka_partition"], row["kafka_offset"])] = row
    return out


def late_corrections(path: str):
    """Per minute of a relayed log: count and amount finally accepted, then of acceptances taken back."""
    first, final = {}, classify_log(path, scope="log")
    totals = defaultdict(lambda: [0, 0.0, 0, 0.0])
    for r in sorted(load(path), key=lambda r: (r["append_time"], r["partition"], r["offset"])):
        row = final[r["partition"], r["offset"]]
        key, order = (row["user_id"], row["timestamp"]), (row["kafka_timestamp"], r["partition"], r["offset"])
        earliest = key not in first or order < first[key][0]
        if earliest and key in first and first[key][1] is not None:
            back = first[key][1]
            totals[back["event_time"].replace(second=0)][2] += 1
            totals[back["event_time"].replace(second=0)][3] += back["amount"]
        if earliest:
            passed = row["error_reason"] in (None, "DUPLICATE_EVENT")
            first[key] = order, row if passed else None
        if row["error_reason"] is None:
            totals[row["event_time"].replace(second=0)][0] += 1
            totals[row["event_time"].replace(second=0)][1] += row["amount"]
    return dict(totals)
