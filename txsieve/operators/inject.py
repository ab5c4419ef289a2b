"""Seeded fault injection for load-testing a pipeline or corrupting a table on purpose.

Every draw is a hash of (seed, stream name, row id), so the same seed gives the
same rows and values however the table is partitioned; no ``rand()`` is used.
Each injector returns the table with an ``injected`` flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsieve.constants import BAD_SOURCES, NOT_A_TIMESTAMP
from txsieve.functions.payload import parse_event_time, utc_text

# Resolution of the selection draw: a row is picked when its draw < fraction * SCALE.
SCALE = 1 << 30


def draw(seed: int, stream: str, row_id: str, modulus: int) -> Column:
    """A deterministic integer in [0, modulus) from the seed, a stream name and the row id."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(stream), F.col(row_id)), F.lit(modulus))


def selected(seed: int, stream: str, fraction: float, row_id: str = "draft_id") -> Column:
    return draw(seed, stream, row_id, SCALE) < F.lit(int(round(fraction * SCALE)))


def uniform_int(seed: int, stream: str, low: int, high: int, row_id: str = "draft_id") -> Column:
    """A whole number in [low, high], drawn per row."""
    return (F.lit(low) + draw(seed, stream, row_id, high - low + 1)).cast("long")


def _replace(df: DataFrame, pick: Column, column: str, value: Column) -> DataFrame:
    out = df.withColumn("injected", pick)
    return out.withColumn(column, F.when(F.col("injected"), value).otherwise(F.col(column)))


def negative_amount(df: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Replace the amount of selected rows with a whole number in -100,000..-1."""
    value = uniform_int(seed, "negative_value", -100_000, -1).cast("double")
    return _replace(df, selected(seed, "negative", fraction), "amount", value)


def large_amount(df: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Replace the amount of selected rows with a whole number in 10,000,001..999,999,999."""
    value = uniform_int(seed, "large_value", 10_000_001, 999_999_999).cast("double")
    return _replace(df, selected(seed, "large", fraction), "amount", value)


def bad_timestamp(df: DataFrame, fraction: float = 0.1, seed: int = 7, clock: str = "created_at") -> DataFrame:
    """Replace the time text of selected rows with one of five bad forms.

    The forms are the same instant as dd-MM-yyyy HH:mm:ss, the literal
    'not-a-timestamp', the instant as yyyy/MM/dd HH:mm:ss, its epoch seconds,
    and the empty string. Rows whose text does not parse use ``clock``'s instant.
    """
    instant = F.coalesce(parse_event_time("timestamp"), F.col(clock))
    forms = F.array(
        F.regexp_replace(utc_text(instant), r"^(\d+)-(\d+)-(\d+)", "$3-$2-$1"),
        F.lit(NOT_A_TIMESTAMP),
        F.translate(utc_text(instant), "-", "/"),
        F.unix_seconds(instant).cast("string"),
        F.lit(""),
    )
    value = F.element_at(forms, (draw(seed, "bad_ts_form", "draft_id", 5) + 1).cast("int"))
    return _replace(df, selected(seed, "bad_ts", fraction), "timestamp", value)


def bad_source(df: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Replace the source of selected rows with one of the unknown channels."""
    choices = F.array(*[F.lit(s) for s in BAD_SOURCES])
    value = F.element_at(choices, (draw(seed, "bad_source_pick", "draft_id", len(BAD_SOURCES)) + 1).cast("int"))
    return _replace(df, selected(seed, "bad_source", fraction), "source", value)


def late(df: DataFrame, fraction: float = 0.1, seed: int = 7, minutes: tuple[int, int] = (4, 10)) -> DataFrame:
    """Move the time text of selected rows back by a whole number of minutes, in the same layout.

    Only rows whose text parses can be selected. The original 'T' and 'Z'
    letters keep their case.
    """
    t = parse_event_time("timestamp")
    back = uniform_int(seed, "late_minutes", minutes[0], minutes[1])
    moved = F.timestamp_seconds(F.unix_seconds(t) - back * 60)
    text = F.concat(
        F.substring(utc_text(moved), 1, 10),
        F.substring("timestamp", 11, 1),
        F.substring(utc_text(moved), 12, 8),
        F.substring("timestamp", 20, 1),
    )
    pick = t.isNotNull() & selected(seed, "late", fraction)
    return _replace(df, pick, "timestamp", text)


def duplicates(df: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Every row once with copy 0, plus a copy 1 of selected rows with a non-NULL amount,
    same user, time text, source and creation time, and an amount 1..100 higher."""
    pick = selected(seed, "duplicate", fraction) & F.col("amount").isNotNull()
    copies = F.when(pick, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    out = df.withColumn("copy", F.explode(copies))
    bump = uniform_int(seed, "duplicate_bump", 1, 100).cast("double")
    return out.withColumn("amount", F.when(F.col("copy") == 1, F.col("amount") + bump).otherwise(F.col("amount")))
