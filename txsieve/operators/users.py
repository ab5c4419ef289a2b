"""Per-user views of accepted transactions: running totals, sessions, outliers, an anomaly model,
and a reproducible review sample of rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txsieve.operators.metrics import accepted
from txsieve.operators.running import running_sums
from txsieve.session import new_run_dir

# Order of a user's records: event time, then arrival (broker time, partition, offset).
USER_ORDER = ["event_time", "kafka_timestamp", "kafka_partition", "kafka_offset"]

#: Width of a block of amounts that one task counts up.
MEDIAN_BLOCK = 100_000


def user_running_totals(classified: DataFrame) -> DataFrame:
    """Position and running accepted amount of each user's records in event-time order.

    Each user's sequence is cut into event-time hours, so a user sending a large
    share of the log is scanned by many tasks.
    """
    acc = accepted(classified).select("user_id", "amount", *USER_ORDER)
    hour = F.floor(F.unix_seconds("event_time") / 3600).cast("long")
    out = running_sums(acc, ["user_id"], hour, USER_ORDER, {"running_amount": F.col("amount")}, count_as="seq")
    return out.select("kafka_partition", "kafka_offset", "user_id", "event_time", "seq", "running_amount")


def user_sessions(classified: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Activity sessions per user: a new session starts after more than ``gap_minutes`` of silence.

    Records of one stretch of ``gap_minutes`` always share a session, so each user's stretches are summed
    up first, within the tasks that read them. What is then put in order has a few rows an hour for each
    user, however many records one sends.
    """
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes), F.lit(0))
    stretch = F.floor(F.unix_seconds("event_time") / (60 * gap_minutes))
    sums = [F.sum("trx_count").alias("trx_count"), F.sum("total_amount").alias("total_amount")]
    stretches = (
        accepted(classified)
        .groupBy("user_id", stretch.alias("stretch"))
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            F.count("*").alias("trx_count"),
            F.sum("amount").alias("total_amount"),
        )
    )
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    starts = F.coalesce(F.col("first") > F.lag("last").over(in_order) + gap, F.lit(True))
    numbered = stretches.withColumn("starts", starts).withColumn("session", F.sum(F.col("starts").cast("int")).over(in_order))
    sessions = numbered.groupBy("user_id", "session").agg(F.min("first").alias("session_start"), F.max("last").alias("last"), *sums)
    return sessions.select("user_id", "session_start", (F.col("last") + gap).alias("session_end"), "trx_count", "total_amount")


def _lower_medians(counts: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Exact median of ``value`` per ``keys``, at position ceil(n/2), from the ``records`` that have each value.

    Values are counted up in blocks, so a user with very many different ones is spread over tasks.
    """
    block = F.floor(F.col(value) / MEDIAN_BLOCK)
    upto = running_sums(counts, keys, block, [value], {"upto": F.col("records")})
    total = counts.groupBy(*keys).agg(F.sum("records").alias("total"))
    return upto.join(total, keys).where("2 * upto >= total").groupBy(*keys).agg(F.min(value).alias(out))


def usual_amounts(records: DataFrame, keys: list[str], least: int = 1) -> DataFrame:
    """Per ``keys`` (never NULL) with ``least`` records or more: their count ``n``, and ``median`` and ``mad`` of ``amount``.

    The records are read once. How many have each amount is stored, and all else comes from that small table.
    """
    spark, folder = records.sparkSession, new_run_dir(records.sparkSession, "usual_amounts")
    records.groupBy(*keys, "amount").agg(F.count("*").alias("records")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    sizes = counts.groupBy(*keys).agg(F.sum("records").alias("n")).where(F.col("n") >= least)
    medians = _lower_medians(counts.join(sizes, keys, "left_semi"), keys, "amount", "median").join(sizes, keys)
    medians.write.parquet(f"{folder}/medians")
    medians = spark.read.parquet(f"{folder}/medians")
    apart = counts.join(medians, keys).withColumn("apart", F.abs(F.col("amount") - F.col("median")))
    apart = apart.groupBy(*keys, "apart").agg(F.sum("records").alias("records"))
    return medians.join(_lower_medians(apart, keys, "apart", "mad"), keys)


def user_amount_outliers(classified: DataFrame, min_records: int = 20, k: float = 5.0) -> DataFrame:
    """Accepted records far above their user's usual amount, by median and median absolute deviation.

    Only users with at least ``min_records`` accepted records are judged; a
    record is flagged when amount > median + k * MAD and amount > median.
    """
    acc = accepted(classified).select("kafka_partition", "kafka_offset", "user_id", "amount")
    usual = usual_amounts(acc, ["user_id"], min_records).withColumnsRenamed({"median": "user_median", "mad": "user_mad"})
    far = (F.col("amount") > F.col("user_median") + k * F.col("user_mad")) & (F.col("amount") > F.col("user_median"))
    return acc.join(usual, "user_id").filter(far).select("kafka_partition", "kafka_offset", "user_id", "amount", "user_median", "user_mad")


def user_channel_profile(classified: DataFrame) -> DataFrame:
    """Count, median and median absolute deviation of accepted amounts per user and source, NULL being a source too."""
    # No accepted record has an empty source.
    records = accepted(classified).select("user_id", F.coalesce("source", F.lit("")).alias("source"), "amount")
    profile = usual_amounts(records, ["user_id", "source"])
    source = F.nullif(F.col("source"), F.lit("")).alias("source")
    return profile.select("user_id", source, F.col("n").alias("trx_count"), F.col("median").alias("median_amount"), F.col("mad").alias("amount_mad"))


def _moments(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Count, mean and population spread of ``_x`` per ``keys`` from summed moments."""
    g = df.groupBy(*keys).agg(F.sum("_n").alias("n"), F.sum("_sx").alias("sx"), F.sum("_sxx").alias("sxx"))
    mean = F.col("sx") / F.col("n")
    var = F.greatest(F.col("sxx") / F.col("n") - mean * mean, F.lit(0.0))
    return g.select(*keys, F.col("n").alias(f"{prefix}n"), mean.alias(f"{prefix}m"), F.sqrt(var).alias(f"{prefix}s"))


def amount_anomaly_model(classified: DataFrame, prior_weight: float = 5.0, threshold: float = 3.5) -> DataFrame:
    """Score each accepted transaction against a model of its user's behaviour on its channel.

    The model is the mean and spread of log10(amount) per (user, source),
    shrunk towards the channel's overall mean and spread with ``prior_weight``
    pseudo-records, so users with little history lean on the channel's norm.
    The score is the z-value of the record's log amount; records at or above
    ``threshold`` are flagged. The user's share of records in the record's
    hour of day is reported as well.

    All profiles come from one aggregate of summed moments per (user, source,
    hour of day), which is small next to the records; the records are read
    once more to be scored.
    """
    acc = accepted(classified).withColumn("_x", F.log10("amount")).withColumn("_hour", F.pmod(F.floor(F.unix_seconds("event_time") / 3600), F.lit(24)).cast("int"))
    cells = acc.groupBy("user_id", "source", "_hour").agg(
        F.count("*").alias("_n"), F.sum("_x").alias("_sx"), F.sum(F.col("_x") * F.col("_x")).alias("_sxx")
    )
    user = _moments(cells, ["user_id", "source"], "_u")
    chan = _moments(cells, ["source"], "_c").withColumnRenamed("source", "_csrc")
    hours = cells.groupBy("user_id", "_hour").agg(F.sum("_n").alias("_nh"))
    per_user = cells.groupBy("user_id").agg(F.sum("_n").alias("_nu"))
    model = user.join(chan, F.col("source").eqNullSafe(F.col("_csrc")))
    w = F.col("_un") / (F.col("_un") + F.lit(prior_weight))
    model = model.select(
        F.col("user_id").alias("_muser"),
        F.col("source").alias("_msrc"),
        F.col("_un").alias("history"),
        (w * F.col("_um") + (1 - w) * F.col("_cm")).alias("expected_log_amount"),
        F.greatest(F.sqrt(w * F.col("_us") ** 2 + (1 - w) * F.col("_cs") ** 2), F.lit(0.05)).alias("log_spread"),
    )
    same = (F.col("user_id") == F.col("_muser")) & F.col("source").eqNullSafe(F.col("_msrc"))
    scored = acc.join(model, same).drop("_muser", "_msrc")
    scored = scored.join(hours, ["user_id", "_hour"]).join(per_user, "user_id")
    score = (F.col("_x") - F.col("expected_log_amount")) / F.col("log_spread")
    return scored.select(
        "kafka_partition",
        "kafka_offset",
        "user_id",
        "source",
        "amount",
        "history",
        "expected_log_amount",
        "log_spread",
        (F.col("_nh") / F.col("_nu")).alias("hour_share"),
        score.alias("anomaly_score"),
        (score >= threshold).alias("is_anomaly"),
    )


def dlq_sample_by_reason(classified: DataFrame, k: int = 20, seed: int = 0) -> DataFrame:
    """Up to ``k`` rejected records per error reason, chosen by a seeded hash of partition and offset.

    The filter on ``row_number`` lets Spark keep only the top ``k`` per reason
    inside each task before the shuffle, so a reason holding most of the log
    moves at most ``k`` rows per task.
    """
    h = F.xxhash64(F.lit(seed), "kafka_partition", "kafka_offset")
    w = Window.partitionBy("error_reason").orderBy(h, "kafka_partition", "kafka_offset")
    rejected = classified.filter(~F.col("is_valid"))
    return rejected.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")
