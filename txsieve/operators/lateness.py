"""Lateness verdicts layered onto rows that are still valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsieve.constants import LATE_EVENT, LATE_TOLERANCE_SECONDS
from txsieve.operators.running import prefix_max_before


def _interval(seconds: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def late_flag(event_time: Column, clock: Column, tolerance_seconds: int = LATE_TOLERANCE_SECONDS) -> Column:
    """True when the event time is strictly before ``clock`` minus the tolerance.

    Exactly the tolerance old is on time, future times are on time, and a NULL
    event time gives false.
    """
    return F.coalesce(event_time < clock - _interval(tolerance_seconds), F.lit(False))


def reject_still_valid(df: DataFrame, flag: str, code: str) -> DataFrame:
    """Give ``code`` to rows with ``flag`` set that no earlier rule rejected."""
    hit = F.col(flag) & F.col("is_valid")
    return df.withColumn("error_reason", F.when(hit, F.lit(code)).otherwise(F.col("error_reason"))).withColumn(
        "is_valid", F.col("is_valid") & ~F.col(flag)
    )


def mark_late(
    df: DataFrame,
    clock: Column | None = None,
    tolerance_seconds: int = LATE_TOLERANCE_SECONDS,
    event_time: str = "event_time",
) -> DataFrame:
    """Add ``is_late`` and turn still-valid late rows into ``LATE_EVENT``.

    ``clock`` is any timestamp column: a record's broker time, the end of its
    batch, or a fixed instant. It defaults to the processing time, as a live
    job would use.
    """
    clock = F.current_timestamp() if clock is None else clock
    out = df.withColumn("is_late", late_flag(F.col(event_time), clock, tolerance_seconds))
    return reject_still_valid(out, "is_late", LATE_EVENT)


def mark_late_by_watermark(
    df: DataFrame,
    batch: str = "batch_id",
    event_time: str = "event_time",
    eligible: str = "is_valid",
    tolerance_seconds: int = LATE_TOLERANCE_SECONDS,
) -> DataFrame:
    """Reject rows trailing the greatest event time of earlier batches by more than the tolerance.

    The watermark of batch b is the greatest ``event_time`` among ``eligible``
    rows of batches before b, minus the tolerance; it never decreases and is
    NULL before any eligible row. Batch maxima are reduced to one row per batch
    before the ordered scan, so no record-level data goes through one task.
    """
    seen = F.max(F.when(F.col(eligible), F.col(event_time)))
    maxima = df.groupBy(batch).agg(seen.alias("_batch_max"))
    marks = prefix_max_before(maxima, batch, "_batch_max", "_seen_max").select(
        batch, (F.col("_seen_max") - _interval(tolerance_seconds)).alias("watermark")
    )
    out = df.join(marks, batch, "left")
    flag = F.coalesce(F.col("watermark").isNotNull() & (F.col(event_time) < F.col("watermark")), F.lit(False))
    return reject_still_valid(out.withColumn("is_late", flag), "is_late", LATE_EVENT)
