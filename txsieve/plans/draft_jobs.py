"""Jobs over structured drafts (transactions before publishing): rules, validation,
lateness, fault injection and keyed publishing. Each is a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.functions.payload import parse_event_time
from txsieve.operators import inject, rules
from txsieve.operators.lateness import mark_late as mark_late_rows
from txsieve.sources.publish import keyed_messages
from txsieve.sources.tables import read_drafts


def _drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_drafts(spark, data_dir)


def _rule(spark: SparkSession, data_dir: str, rule: rules.Rule, needs_time: bool = False) -> DataFrame:
    d = _drafts(spark, data_dir)
    if needs_time:
        d = d.withColumn("event_time", parse_event_time("timestamp"))
    return rules.apply_rule(d, rule, ["draft_id"])


def rule_missing_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule(spark, data_dir, rules.rule_missing_user_id())


def rule_missing_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule(spark, data_dir, rules.rule_missing_amount())


def rule_missing_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule(spark, data_dir, rules.rule_missing_timestamp())


def rule_timestamp_format(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule(spark, data_dir, rules.rule_timestamp_format(), needs_time=True)


def rule_amount_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule(spark, data_dir, rules.rule_amount_range())


def rule_allowed_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule(spark, data_dir, rules.rule_allowed_source())


def validate_drafts(drafts: DataFrame, reject_null_source: bool = False) -> DataFrame:
    """Drafts with ``event_time``, ``error_reason`` (first failing rule) and ``is_valid``."""
    d = drafts.withColumn("event_time", parse_event_time("timestamp"))
    return rules.validate(d, rules.transaction_rules(reject_null_source=reject_null_source))


def validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_drafts(_drafts(spark, data_dir)).select("draft_id", "event_time", "error_reason", "is_valid")


def validate_reject_null_source(spark: SparkSession, data_dir: str) -> DataFrame:
    v = validate_drafts(_drafts(spark, data_dir), reject_null_source=True)
    return v.select("draft_id", "event_time", "error_reason", "is_valid")


def mark_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated drafts with lateness judged against each draft's creation time."""
    v = mark_late_rows(validate_drafts(_drafts(spark, data_dir)), F.col("created_at"))
    return v.select("draft_id", "event_time", "is_late", "error_reason", "is_valid")


def keyed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drafts as keyed JSON messages ready for the input topic."""
    return keyed_messages(_drafts(spark, data_dir))


INJECTED = ["draft_id", "user_id", "amount", "timestamp", "source", "created_at", "injected"]


def inject_negative_amount(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    return inject.negative_amount(_drafts(spark, data_dir), fraction, seed).select(*INJECTED)


def inject_large_amount(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    return inject.large_amount(_drafts(spark, data_dir), fraction, seed).select(*INJECTED)


def inject_bad_timestamp(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    return inject.bad_timestamp(_drafts(spark, data_dir), fraction, seed).select(*INJECTED)


def inject_bad_source(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    return inject.bad_source(_drafts(spark, data_dir), fraction, seed).select(*INJECTED)


def inject_late(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    return inject.late(_drafts(spark, data_dir), fraction, seed).select(*INJECTED)


def inject_duplicates(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    out = inject.duplicates(_drafts(spark, data_dir), fraction, seed)
    return out.select("draft_id", "copy", "user_id", "amount", "timestamp", "source", "created_at")


# --- checking SQL (DuckDB dialect) over the same tables ----------------------

RULE_MISSING_USER_ID_SQL = """
SELECT draft_id, (user_id IS NULL OR trim(user_id, ' ') = '') AS failed FROM tx_drafts
"""

RULE_MISSING_AMOUNT_SQL = """
SELECT draft_id, amount IS NULL AS failed FROM tx_drafts
"""

RULE_MISSING_TIMESTAMP_SQL = """
SELECT draft_id, ("timestamp" IS NULL OR trim("timestamp", ' ') = '') AS failed FROM tx_drafts
"""

RULE_AMOUNT_RANGE_SQL = """
SELECT draft_id, coalesce(amount IS NOT NULL AND (isnan(amount) OR amount < 1 OR amount > 10000000), false) AS failed
FROM tx_drafts
"""

RULE_ALLOWED_SOURCE_SQL = """
SELECT draft_id, coalesce(source IS NOT NULL AND source NOT IN ('mobile', 'web', 'pos'), false) AS failed
FROM tx_drafts
"""

RULE_TIMESTAMP_FORMAT_SQL = """
SELECT draft_id,
       NOT coalesce(length("timestamp") = 20
                    AND regexp_full_match("timestamp",
                        '[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][Zz]')
                    AND try_strptime(upper("timestamp"), '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL, false) AS failed
FROM tx_drafts
"""
