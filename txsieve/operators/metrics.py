"""Counts, event-time windows, running totals and report formatting over classified records.

Every aggregate here is a grouped aggregation, which Spark computes partially
on the map side before its shuffle, so a hot key costs one partial row per
task. Ordered running totals go through the blocked scans of ``running``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txsieve.constants import WINDOW_DURATION
from txsieve.functions.payload import utc_text
from txsieve.operators.running import prefix_sum


def accepted(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("is_valid"))


def _utc_floor(c: str, seconds: int) -> F.Column:
    """Start of the UTC interval of ``seconds`` holding the instant, whatever the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(c)) / seconds) * seconds)


def hour_of(c: str) -> F.Column:
    return _utc_floor(c, 3600)


def minute_of(c: str) -> F.Column:
    return _utc_floor(c, 60)


def utc_day(c: str) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(c)) / 86400).cast("int"))


def batch_counts(classified: DataFrame) -> DataFrame:
    """Total, valid and invalid records per micro-batch, in one aggregate."""
    return classified.groupBy("batch_id").agg(
        F.count("*").alias("total_count"),
        F.count_if(F.col("is_valid")).alias("valid_count"),
        F.count_if(~F.col("is_valid")).alias("invalid_count"),
    )


def _window_totals(df: DataFrame, by: list, duration: str = WINDOW_DURATION, slide: str | None = None) -> DataFrame:
    win = F.window("event_time", duration, slide) if slide else F.window("event_time", duration)
    return df.groupBy(*by, win.alias("win")).agg(
        F.count("*").alias("trx_count"), F.sum("amount").alias("total_amount")
    )


def tumbling_totals(classified: DataFrame) -> DataFrame:
    """Per micro-batch partials: count and amount of accepted records per one-minute window."""
    t = _window_totals(accepted(classified), ["batch_id"])
    return t.select(
        "batch_id",
        F.col("win.start").alias("window_start"),
        F.col("win.end").alias("window_end"),
        "trx_count",
        "total_amount",
    )


def minute_totals_from_partials(partials: DataFrame) -> DataFrame:
    """Whole-log one-minute totals as the sum of per-batch partials."""
    return partials.groupBy("window_start", "window_end").agg(
        F.sum("trx_count").cast("long").alias("trx_count"), F.sum("total_amount").alias("total_amount")
    )


def minute_totals(classified: DataFrame) -> DataFrame:
    """Count and amount of accepted records per one-minute event-time window over the whole log."""
    t = _window_totals(accepted(classified), [])
    return t.select(
        F.col("win.start").alias("window_start"), F.col("win.end").alias("window_end"), "trx_count", "total_amount"
    )


def window_running_totals(partials: DataFrame) -> DataFrame:
    """Each window's count and amount accumulated over micro-batches, from stored partials.

    A window only receives partials from the batches around its own minute, so
    partitioning by window keeps every group small.
    """
    w = Window.partitionBy("window_start").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return partials.select(
        "window_start",
        "batch_id",
        F.sum("trx_count").over(w).cast("long").alias("running_count"),
        F.sum("total_amount").over(w).alias("running_amount"),
    )


def grand_running_total(partials: DataFrame) -> DataFrame:
    """Per batch with accepted records: its amount and the total over all batches so far."""
    per_batch = partials.groupBy("batch_id").agg(F.sum("total_amount").alias("batch_amount"))
    return prefix_sum(per_batch, "batch_id", {"batch_amount": "running_amount"}).select(
        "batch_id", "batch_amount", "running_amount"
    )


def window_report(totals: DataFrame) -> DataFrame:
    """Display form of window totals, ordered by window start.

    Bounds to the second in UTC; numbers with comma
    thousands separators; amounts rounded half to even to a whole number.
    """
    return totals.orderBy("window_start").select(
        utc_text("window_start").alias("window_start_text"),
        utc_text("window_end").alias("window_end_text"),
        F.format_number(F.col("trx_count"), 0).alias("count_text"),
        F.format_number(F.bround("total_amount", 0), 0).alias("amount_text"),
    )


def sliding_window_totals(classified: DataFrame, duration: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Count, amount and exact distinct users over overlapping event-time windows.

    ``duration`` is a whole number of slides. Each user's records are summed up by slide first. A user counts in
    the windows that hold this slide, but not the user's slide ``before`` it. So only sums per slide are copied
    into windows, not users.
    """
    sums = accepted(classified).groupBy(F.window("event_time", slide).start.alias("at"), "user_id").agg(
        F.count("*").alias("trx_count"), F.sum("amount").alias("total_amount")
    )
    before = F.lag("at").over(Window.partitionBy("user_id").orderBy("at"))
    recent = F.when(F.col("before") > F.col("at") - F.expr(f"INTERVAL {duration}"), F.col("before"))
    steps = sums.withColumn("before", before).groupBy("at", recent.alias("before")).agg(
        F.sum("trx_count").alias("trx_count"), F.sum("total_amount").alias("total_amount"), F.count("user_id").alias("users")
    )
    new = F.col("before").isNull() | (F.col("before") < F.col("win.start"))
    return (
        steps.withColumn("win", F.window("at", duration, slide))
        .groupBy("win")
        .agg(
            F.sum("trx_count").alias("trx_count"),
            F.sum("total_amount").alias("total_amount"),
            F.sum(F.when(new, F.col("users")).otherwise(0)).alias("distinct_users"),
        )
        .select(
            F.col("win.start").alias("window_start"),
            F.col("win.end").alias("window_end"),
            "trx_count",
            "total_amount",
            "distinct_users",
        )
    )


def source_hour_rollup(classified: DataFrame) -> DataFrame:
    """Accepted count and amount by hour and source, with hourly subtotals and a grand total."""
    g = (
        accepted(classified)
        .withColumn("hour_start", hour_of("event_time"))
        .rollup("hour_start", "source")
        .agg(F.count("*").alias("trx_count"), F.sum("amount").alias("total_amount"), F.grouping_id().alias("_gid"))
    )
    level = F.when(F.col("_gid") == 0, "source").when(F.col("_gid") == 1, "hour").otherwise("all")
    return g.select(level.alias("level"), "hour_start", "source", "trx_count", "total_amount")


def reject_reason_hourly(classified: DataFrame) -> DataFrame:
    """Rejected records per broker hour and reason, with their share of the hour's records."""
    per = classified.groupBy(hour_of("kafka_timestamp").alias("hour_start"), "error_reason").agg(
        F.count("*").alias("n")
    )
    hour = Window.partitionBy("hour_start")
    return per.select(
        "hour_start", "error_reason", F.col("n").alias("reject_count"), (F.col("n") / F.sum("n").over(hour)).alias("share")
    ).filter(F.col("error_reason").isNotNull())


def user_accepted_totals(classified: DataFrame) -> DataFrame:
    """Per user id exactly as sent: accepted count, amount and event-time span."""
    return (
        accepted(classified)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("trx_count"),
            F.sum("amount").alias("total_amount"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )


def top_users_by_amount(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the largest accepted amount; ties by count, then user id."""
    order = [F.col("total_amount").desc(), F.col("trx_count").desc(), F.col("user_id").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user_id", "trx_count", "total_amount"
    )


def window_totals_by_source(classified: DataFrame) -> DataFrame:
    """One-minute totals of accepted records per source channel (NULL source is a group)."""
    t = _window_totals(accepted(classified), ["source"])
    return t.select(F.col("win.start").alias("window_start"), "source", "trx_count", "total_amount")


def daily_verdict_summary(classified: DataFrame) -> DataFrame:
    """Per broker day and verdict: records, amount (non-NULL, non-NaN) and share of the day."""
    amt = F.when(~F.isnan("amount"), F.col("amount"))
    per = classified.groupBy(utc_day("kafka_timestamp").alias("day"), "error_reason").agg(
        F.count("*").alias("records"), F.coalesce(F.sum(amt), F.lit(0.0)).alias("amount_sum")
    )
    day = Window.partitionBy("day")
    return per.withColumn("share_of_day", F.col("records") / F.sum("records").over(day))


def late_backlog_report(classified: DataFrame) -> DataFrame:
    """Per broker hour, how many still-valid records were late and how old they were."""
    age = (F.unix_micros("kafka_timestamp") - F.unix_micros("event_time")) / F.lit(1e6)
    return (
        classified.filter(F.col("error_reason") == "LATE_EVENT")
        .groupBy(hour_of("kafka_timestamp").alias("hour_start"))
        .agg(
            F.count("*").alias("late_count"),
            F.min(age).alias("min_age_s"),
            F.max(age).alias("max_age_s"),
            F.avg(age).alias("avg_age_s"),
        )
    )


def distinct_users_per_hour(classified: DataFrame) -> DataFrame:
    """Exact distinct users with accepted records per event-time hour."""
    return (
        accepted(classified)
        .groupBy(hour_of("event_time").alias("hour_start"))
        .agg(F.count("*").alias("trx_count"), F.count_distinct("user_id").alias("distinct_users"))
    )


def approx_distinct_users_per_window(classified: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Distinct users per one-minute window from a theta sketch.

    The sketch keeps up to 2^``lg_entries`` hashes per window: counts below that
    are exact, larger ones have a relative standard error near 2^(-lg/2).
    """
    return (
        accepted(classified)
        .groupBy(F.window("event_time", WINDOW_DURATION).alias("win"))
        .agg(F.count("*").alias("trx_count"), F.theta_sketch_agg("user_id", lg_entries).alias("_sk"))
        .select(
            F.col("win.start").alias("window_start"),
            "trx_count",
            F.theta_sketch_estimate("_sk").cast("double").alias("users_estimate"),
        )
    )


def approx_amount_quantiles_hourly(classified: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of accepted amounts per event-time hour.

    ``percentile_approx`` returns observed values with rank error at most n / ``accuracy``.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        accepted(classified)
        .groupBy(hour_of("event_time").alias("hour_start"))
        .agg(F.count("*").alias("trx_count"), q.alias("_q"))
        .select("hour_start", "trx_count", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )
