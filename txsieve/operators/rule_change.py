"""What a change of the rules would do to verdicts on the existing log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txsieve.constants import BATCH_SECONDS, DUPLICATE_EVENT, LATE_EVENT, LATE_TOLERANCE_SECONDS, MISSING_USER_ID
from txsieve.functions.payload import batch_of
from txsieve.operators.duplicates import LOG_ORDER
from txsieve.operators.lateness import late_flag
from txsieve.operators.rules import first_failure, transaction_rules


def both_verdicts(parsed: DataFrame) -> DataFrame:
    """Each record's ``current_reason`` and its ``documented_reason``; NULL means accepted.

    As documented, a missing source is invalid, a copy counts as one anywhere in the log, and copies are
    named before late records. ``parsed`` has the payload fields, ``event_time`` and broker lineage.
    """
    rows = parsed.select(
        "*",
        batch_of("kafka_timestamp", BATCH_SECONDS).alias("batch_id"),
        first_failure(transaction_rules()).alias("error_reason"),
        first_failure(transaction_rules(reject_null_source=True)).alias("strict_reason"),
        late_flag(F.col("event_time"), F.col("kafka_timestamp"), LATE_TOLERANCE_SECONDS).alias("late"),
    )
    # Copies of a record without a readable user or time are rejected for that, so each such record stands alone.
    hopeless = F.col("event_time").isNull() | (F.coalesce("error_reason", F.lit("")) == MISSING_USER_ID)
    place = F.struct(*LOG_ORDER)
    rows = rows.withColumns({"place": place, "alone": F.when(hopeless, place)})
    # Both windows share one shuffle, as the second only divides the groups of the first.
    key = ["user_id", "timestamp", "alone"]
    rows = rows.withColumn("copy_in_log", F.col("place") > F.min("place").over(Window.partitionBy(*key)))
    rows = rows.withColumn("copy_in_batch", F.col("place") > F.min("place").over(Window.partitionBy(*key, "batch_id")))
    late = F.when(F.col("late"), LATE_EVENT)
    current = F.coalesce("error_reason", late, F.when(F.col("copy_in_batch"), DUPLICATE_EVENT))
    documented = F.coalesce("strict_reason", F.when(F.col("copy_in_log"), DUPLICATE_EVENT), late)
    return rows.select(*LOG_ORDER, "user_id", "amount", current.alias("current_reason"), documented.alias("documented_reason"))


def rule_change_impact(verdicts: DataFrame) -> DataFrame:
    """Records, users and money per pair of verdicts, unchanged ones included."""
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    return verdicts.groupBy("current_reason", "documented_reason").agg(
        F.count("*").alias("records"),
        F.count_distinct("user_id").alias("users"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_amount"),
    )
