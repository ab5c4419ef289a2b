"""Duplicate verdicts: a row is a duplicate when an earlier row of its group exists.

Verdicts need one window over the log. Copies share user and time text, so a group is small unless one
of these is missing or unreadable; its rows are then rejected anyway, and each is dealt out on its own.

Where every row needs its flag, hot groups included, the earliest row of each group is found with a grouped ``min`` of the ordering
struct. Spark pre-aggregates it on the map side, so a hot group (one user, or
every unparseable payload of a batch sharing NULL keys) costs one partial row
per task instead of landing whole in one task as a window would. The result
is joined back on the group key; AQE splits a skewed join partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txsieve.constants import DUPLICATE_EVENT, MISSING_USER_ID
from txsieve.operators.lateness import reject_still_valid

# Arrival order of the log: broker time, then partition, then offset.
LOG_ORDER = ("kafka_timestamp", "kafka_partition", "kafka_offset")


def flag_later_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str] = LOG_ORDER,
    eligible: Column | None = None,
    out: str = "is_duplicate",
) -> DataFrame:
    """Add ``out``: true when a row of the same ``group`` comes earlier in ``order``.

    Group keys compare NULL-safely, so NULLs group together. With ``eligible``
    only those rows rank: an ineligible row is never flagged and never makes
    another row a duplicate.
    """
    group = list(group)
    ordering = F.struct(*[F.col(c) for c in order])
    ranked = df if eligible is None else df.filter(eligible)
    aliases = [f"_g{i}" for i in range(len(group))]
    firsts = ranked.groupBy(*[F.col(g).alias(a) for g, a in zip(group, aliases)]).agg(
        F.min(ordering).alias("_first")
    )
    cond = [df[g].eqNullSafe(firsts[a]) for g, a in zip(group, aliases)]
    joined = df.join(firsts, cond, "left")
    later = F.coalesce(ordering > F.col("_first"), F.lit(False))
    if eligible is not None:
        later = later & F.coalesce(eligible, F.lit(False))
    return joined.withColumn(out, later).drop(*aliases, "_first")


def flag_verdict_rows(df: DataFrame, group: Sequence[str], order: Sequence[str], eligible: Column | None, out: str) -> DataFrame:
    """As :func:`flag_later_rows` for rows that may still be accepted, in one pass; others may stay unflagged.

    ``df`` has ``event_time`` and ``error_reason`` of validated rows, and ``group`` holds user and time text.
    """
    ordering = F.struct(*order)
    hopeless = F.col("event_time").isNull() | F.coalesce(F.col("error_reason") == MISSING_USER_ID, F.lit(False))
    alone = F.when(hopeless, ordering)
    ranked = ordering if eligible is None else F.when(eligible, ordering)
    first = F.min(ranked).over(Window.partitionBy(*group, alone))
    later = F.coalesce(ordering > first, F.lit(False))
    return df.withColumn(out, later if eligible is None else later & F.coalesce(eligible, F.lit(False)))


def mark_duplicates(
    df: DataFrame,
    keys: Sequence[str] = ("user_id", "timestamp"),
    scope: Sequence[str] = ("batch_id",),
    order: Sequence[str] = LOG_ORDER,
    rank_valid_only: bool = False,
    flag_all: bool = False,
) -> DataFrame:
    """Add ``is_duplicate`` and turn still-valid duplicates into ``DUPLICATE_EVENT``.

    ``scope`` bounds where a copy counts (a micro-batch by default; empty for
    the whole log). By default rejected rows rank too, so a rejected first copy
    makes a later good one a duplicate; ``rank_valid_only`` ranks only rows
    still valid. ``flag_all`` also flags rows that are rejected for a missing user or time.
    """
    eligible = F.col("is_valid") if rank_valid_only else None
    flag = flag_later_rows if flag_all else flag_verdict_rows
    flagged = flag(df, [*scope, *keys], order, eligible, "is_duplicate")
    return reject_still_valid(flagged, "is_duplicate", DUPLICATE_EVENT)
