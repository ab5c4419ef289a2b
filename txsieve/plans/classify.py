"""The transaction pipeline as DataFrame transforms: decode, parse, validate, tag, route.

``classify`` is the preset used by every log job: it turns broker records into
classified records with a verdict. Options select the supported variants
(clock, duplicate scope, ranking of rejected rows, the stricter source rule, a
malformed-payload rule). All steps are row-local projections except duplicate
tagging, which needs one shuffle on the group key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsieve.constants import BATCH_SECONDS, CLASSIFIED_COLUMNS, LATE_TOLERANCE_SECONDS, PAYLOAD_FIELDS
from txsieve.functions.payload import (
    batch_of,
    parse_event_time,
    parse_once,
    parse_transaction,
    utf8_text,
)
from txsieve.operators.duplicates import mark_duplicates
from txsieve.operators.lateness import mark_late, mark_late_by_watermark
from txsieve.operators.rules import transaction_rules, validate


@dataclass(frozen=True)
class ClassifyOptions:
    """Variants of the classification.

    clock: ``"broker"`` (each record's broker time), ``"batch_end"`` (end of its
        micro-batch), ``"watermark"`` (greatest event time of earlier batches) or
        ``"none"`` (no lateness check).
    dedup_scope: ``"batch"`` (copies count within a micro-batch) or ``"log"``.
    rank_valid_only: only still-valid rows take part in duplicate ranking.
    reject_null_source: a missing source is rejected.
    malformed_rule: payloads that are not JSON objects get ``MALFORMED_PAYLOAD`` first.
    """

    clock: str = "broker"
    dedup_scope: str = "batch"
    rank_valid_only: bool = False
    reject_null_source: bool = False
    malformed_rule: bool = False
    batch_seconds: int = BATCH_SECONDS
    tolerance_seconds: int = LATE_TOLERANCE_SECONDS


def decode_envelope(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Broker records to text payloads with broker time, offset and partition; of other columns, only those to ``keep``."""
    return log.select(
        utf8_text("value").alias("raw_json"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("offset").cast("long").alias("kafka_offset"),
        F.col("partition").cast("int").alias("kafka_partition"),
        *keep,
    )


def parse_payload(decoded: DataFrame, raw: str = "raw_json", with_malformed: bool = False) -> DataFrame:
    """Add the four payload fields parsed from ``raw``; no row is dropped.

    With ``with_malformed`` a ``malformed`` flag marks texts that are not one
    complete JSON object (NULL and empty included).
    """
    staged = decoded.select("*", parse_once(parse_transaction(raw)).alias("_payload"))
    cols = [F.col("_payload").getField(f).alias(f) for f in PAYLOAD_FIELDS]
    if with_malformed:
        cols.append(F.col("_payload").isNull().alias("malformed"))
    return staged.select(*cols, *decoded.columns)


def with_event_time(df: DataFrame, text: str = "timestamp") -> DataFrame:
    return df.withColumn("event_time", parse_event_time(text))


def batch_end(batch: Column, seconds: int) -> Column:
    return F.timestamp_seconds((batch + 1) * seconds)


def classify_payloads(parsed: DataFrame, opts: ClassifyOptions = ClassifyOptions(), flag_all: bool = False) -> DataFrame:
    """Validate, tag late and duplicate rows of parsed payloads that carry broker lineage."""
    df = with_event_time(parsed).withColumn("batch_id", batch_of("kafka_timestamp", opts.batch_seconds))
    df = validate(df, transaction_rules(opts.reject_null_source, opts.malformed_rule))
    if opts.clock == "broker":
        df = mark_late(df, F.col("kafka_timestamp"), opts.tolerance_seconds)
    elif opts.clock == "batch_end":
        df = mark_late(df, batch_end(F.col("batch_id"), opts.batch_seconds), opts.tolerance_seconds)
    elif opts.clock == "watermark":
        df = mark_late_by_watermark(df, "batch_id", tolerance_seconds=opts.tolerance_seconds)
    elif opts.clock != "none":
        raise ValueError(f"unknown clock {opts.clock!r}")
    scope = ("batch_id",) if opts.dedup_scope == "batch" else ()
    return mark_duplicates(df, scope=scope, rank_valid_only=opts.rank_valid_only, flag_all=flag_all)


def classify(log: DataFrame, opts: ClassifyOptions = ClassifyOptions(), extra: tuple[str, ...] = ()) -> DataFrame:
    """Broker log records to classified records (the 11 columns), plus ``batch_id`` and ``extra``."""
    parsed = parse_payload(decode_envelope(log), with_malformed=opts.malformed_rule)
    return classify_payloads(parsed, opts, flag_all="is_duplicate" in extra).select(*CLASSIFIED_COLUMNS, "batch_id", *extra)


def route_valid(classified: DataFrame) -> DataFrame:
    """Accepted records, for the valid output."""
    return classified.filter(F.col("is_valid"))


def route_dlq(classified: DataFrame) -> DataFrame:
    """Rejected records with reason and raw payload, for the dead-letter output; the exact complement."""
    return classified.filter(~F.col("is_valid"))
