"""Operator-facing text forms of classified records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Status marks shown for accepted and rejected records.
ACCEPTED_MARK = "✅"
REJECTED_MARK = "❌"


def _cut_or_null(c: str, width: int) -> Column:
    text = F.col(c)
    return F.when(text.isNull() | (text == ""), F.lit("NULL")).otherwise(F.substring(text, 1, width))


def audit_lines(classified: DataFrame) -> DataFrame:
    """One audit line per record: status, user (12 chars), amount with separators, source (10),
    validity and reason (25 chars); missing values show NULL and no reason shows '-'."""
    amount = F.when(F.col("amount").isNull(), F.lit("NULL")).otherwise(F.format_number(F.bround("amount", 0), 0))
    return classified.select(
        "batch_id",
        "kafka_partition",
        "kafka_offset",
        F.when(F.col("is_valid"), F.lit(ACCEPTED_MARK)).otherwise(F.lit(REJECTED_MARK)).alias("status"),
        _cut_or_null("user_id", 12).alias("user_text"),
        amount.alias("amount_text"),
        _cut_or_null("source", 10).alias("source_text"),
        F.when(F.col("is_valid"), F.lit("True")).otherwise(F.lit("False")).alias("valid_text"),
        F.coalesce(F.substring("error_reason", 1, 25), F.lit("-")).alias("reason_text"),
    )
