"""How a job that reads a limited number of records per trigger works off the backlog of a stop.

Reading is a queue with a fixed capacity per trigger. While records wait, every trigger reads its full share, so
a record's trigger follows from how many were waiting when it arrived. That number comes from running
sums and maxima over counts per trigger; no trigger has to be simulated after the other.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsieve.constants import BATCH_SECONDS, LATE_TOLERANCE_SECONDS, MAX_RECORDS_PER_TRIGGER
from txsieve.operators.duplicates import LOG_ORDER
from txsieve.operators.lateness import late_flag
from txsieve.operators.running import numeric_block, previous_max, running_sums


@dataclass(frozen=True)
class Triggers:
    """Triggers at every multiple of ``seconds`` since the epoch, but for those from ``stop`` until before ``restart``.

    Each has a number; the first after the stop follows the last before it.
    """

    stop: dt.datetime
    restart: dt.datetime
    seconds: int = BATCH_SECONDS
    capacity: int = MAX_RECORDS_PER_TRIGGER

    @property
    def first_missing(self) -> int:
        return -int(-self.stop.timestamp() // self.seconds)

    @property
    def missing(self) -> int:
        return max(0, -int(-self.restart.timestamp() // self.seconds) - self.first_missing)

    def first_after(self, time: str) -> Column:
        """Number of the first trigger later than ``time``."""
        tick = F.floor(F.unix_micros(time) / F.lit(self.seconds * 1_000_000)) + 1
        return F.when(tick < self.first_missing, tick).otherwise(F.greatest(tick - self.missing, F.lit(self.first_missing)))

    def time_of(self, number: Column) -> Column:
        tick = F.when(number < self.first_missing, number).otherwise(number + self.missing)
        return F.timestamp_seconds(tick * self.seconds)


def waiting_before(arrivals: DataFrame, capacity: int) -> DataFrame:
    """Per trigger with new records (``trigger``, ``arrived``): how many older ones still wait, as ``ahead``."""
    upto = running_sums(arrivals, [], numeric_block("trigger"), ["trigger"], {"upto": F.col("arrived")})
    # All arrivals until then, less what could have been read by then: the queue was last empty where this is smallest.
    spare = F.col("trigger") * capacity - (F.col("upto") - F.col("arrived"))
    upto = previous_max(upto.withColumn("spare", spare), [], numeric_block("trigger"), ["trigger"], "spare", "most_spare")
    ahead = F.greatest(F.coalesce(F.col("most_spare") - F.col("spare"), F.lit(0)), F.lit(0))
    return upto.select("trigger", ahead.alias("ahead"))


def restart_backlog(records: DataFrame, triggers: Triggers, tolerance_seconds: int = LATE_TOLERANCE_SECONDS) -> DataFrame:
    """Per trigger that reads something: what it reads and leaves, and which good records it finds too late.

    ``records`` are classified; they are read several times, so store them first.
    """
    records = records.select(*LOG_ORDER, "event_time", "amount", "is_valid", triggers.first_after("kafka_timestamp").alias("trigger"))
    arrivals = records.groupBy("trigger").agg(F.count("*").alias("arrived"))
    second = F.unix_seconds("kafka_timestamp")
    placed = running_sums(records, ["trigger"], second, LOG_ORDER, {}, count_as="place").join(waiting_before(arrivals, triggers.capacity), "trigger")
    read_at = F.col("trigger") + F.floor((F.col("ahead") + F.col("place") - 1) / triggers.capacity)
    placed = placed.withColumn("trigger", read_at)
    lost = F.col("is_valid") & late_flag(F.col("event_time"), triggers.time_of(F.col("trigger")), tolerance_seconds)
    read = placed.groupBy("trigger").agg(
        F.count("*").alias("read_count"),
        F.min("kafka_timestamp").alias("oldest"),
        F.count_if(lost).alias("lost_count"),
        F.coalesce(F.sum(F.when(lost, F.col("amount"))), F.lit(0.0)).alias("lost_amount"),
    )
    # A trigger with new records always reads some.
    change = F.coalesce("arrived", F.lit(0)) - F.col("read_count")
    read = running_sums(read.join(arrivals, "trigger", "left"), [], numeric_block("trigger"), ["trigger"], {"backlog": change})
    time = triggers.time_of(F.col("trigger"))
    waited = (F.unix_micros(time) - F.unix_micros("oldest")) / 1_000_000
    return read.select(time.alias("trigger_time"), "read_count", "backlog", waited.alias("max_wait_s"), "lost_count", "lost_amount")
