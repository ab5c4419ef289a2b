"""Repairs of rejected transactions whose fault is only a matter of form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsieve.constants import ALLOWED_SOURCES, DUPLICATE_EVENT
from txsieve.functions.payload import parse_event_time, parse_transaction, utc_text
from txsieve.operators.duplicates import mark_duplicates
from txsieve.operators.lateness import mark_late, reject_still_valid
from txsieve.operators.rules import transaction_rules, validate

DIGITS = r"(?U)^\s*(-?[0-9]+(?:\.[0-9]+)?)\s*$"
# Date and time, a fraction, and Z or an offset.
TIME = r"(?U)^\s*([0-9-]{10}[Tt][0-9:]{8})(?:\.[0-9]+)?(?:[Zz]|([+-])(0[0-9]|1[0-8]):([0-5][0-9]))\s*$"
OUTER_SPACE = r"(?U)^\s+|\s+$"


def repaired_amount(raw: Column) -> Column:
    """The number that the payload has as a text of digits, else NULL."""
    return F.nullif(F.regexp_extract(F.get_json_object(raw, "$.amount"), DIGITS, 1), F.lit("")).cast("double")


def repaired_source(source: Column) -> Column:
    """The source, in lower case and without outer white space if it is then an allowed one."""
    plain = F.lower(F.regexp_replace(source, OUTER_SPACE, ""))
    return F.when(plain.isin(list(ALLOWED_SOURCES)), plain).otherwise(source)


def repaired_time(text: Column) -> Column:
    """The time text, in the strict layout if only a fraction, an offset or outer white space keeps it from that."""
    part = lambda i: F.regexp_extract(text, TIME, i)
    minutes = F.when(part(2) == "", 0).otherwise(part(3).cast("int") * 60 + part(4).cast("int"))
    instant = parse_event_time(F.concat(part(1), F.lit("Z")))
    utc = F.timestamp_seconds(F.unix_seconds(instant) - F.when(part(2) == "-", -60).otherwise(60) * minutes)
    strict = F.concat(F.translate(utc_text(utc), " ", "T"), F.lit("Z"))
    readable = parse_event_time(text).isNull() & text.rlike(TIME) & (minutes <= 18 * 60)
    return F.when(readable, F.coalesce(strict, text)).otherwise(text)


def judge_repaired(rejected: DataFrame, accepted: DataFrame) -> DataFrame:
    """Repair the ``rejected`` records and judge them again; ``first_reason`` keeps their former reason.

    A copy has the same user and instant as an accepted record, or as an earlier repaired one that passes all
    other rules.
    """
    # A payload that isn't one whole object has no fields, and stays so.
    missing = F.col("amount").isNull() & parse_transaction("raw_json").isNotNull()
    amount = F.when(missing, repaired_amount(F.col("raw_json"))).otherwise(F.col("amount"))
    rows = rejected.withColumnRenamed("error_reason", "first_reason").withColumns(
        {"amount": amount, "source": repaired_source(F.col("source")), "timestamp": repaired_time(F.col("timestamp"))}
    )
    rows = validate(rows.withColumn("event_time", parse_event_time("timestamp")), transaction_rules())
    rows = mark_late(rows, F.col("kafka_timestamp")).drop("is_late")
    known = accepted.select("user_id", "event_time").distinct().withColumn("known", F.lit(True))
    rows = rows.join(known, ["user_id", "event_time"], "left").withColumn("known", F.coalesce("known", F.lit(False)))
    rows = reject_still_valid(rows, "known", DUPLICATE_EVENT).drop("known")
    return mark_duplicates(rows, keys=("user_id", "event_time"), scope=(), rank_valid_only=True).drop("is_duplicate")
