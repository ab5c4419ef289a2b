"""Ordered running aggregates that do not funnel a hot key through one task.

A window partitioned by a hot key (or not partitioned at all) sends all of its
rows to one task. These helpers cut each key's ordered sequence into blocks:
every (key, block) is scanned in parallel, the small table of block totals is
scanned per key, and the two are joined back. Blocks are a column the caller
derives from the order (an hour of event time, a range of offsets, ...).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default width of a block of numeric order values (batch ids, offsets).
BLOCK_SIZE = 4096


def numeric_block(order: str, block_size: int = BLOCK_SIZE) -> Column:
    return F.floor(F.col(order) / F.lit(block_size)).cast("long")


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    values: dict[str, Column],
    count_as: str | None = None,
) -> DataFrame:
    """Inclusive running sums of ``values`` (output name -> column) per ``keys`` in ``order``.

    ``block`` must be non-decreasing along ``order`` within a key. With
    ``count_as`` the 1-based position is added as well.
    """
    keys = list(keys)
    vals = dict(values)
    if count_as:
        vals[count_as] = F.lit(1).cast("long")
    b = df.withColumn("_block", block)
    inner = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for name, c in vals.items():
        b = b.withColumn(f"_v_{name}", c)
    b = b.select("*", *[F.sum(f"_v_{n}").over(inner).alias(f"_in_{n}") for n in vals])
    totals = b.groupBy(*keys, "_block").agg(*[F.sum(f"_v_{n}").alias(f"_tot_{n}") for n in vals])
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *keys, "_block", *[F.coalesce(F.sum(f"_tot_{n}").over(before), F.lit(0)).alias(f"_pre_{n}") for n in vals]
    )
    out = b.join(totals, [*keys, "_block"], "left")
    for n in vals:
        out = out.withColumn(n, F.col(f"_in_{n}") + F.col(f"_pre_{n}"))
    helpers = ["_block"] + [f"_{p}_{n}" for n in vals for p in ("v", "in", "pre")]
    return out.drop(*helpers)


def previous_max(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    value: str,
    out: str,
) -> DataFrame:
    """Greatest ``value`` over earlier rows of the same ``keys`` in ``order`` (NULL when none).

    ``block`` must be non-decreasing along ``order`` within a key.
    """
    keys = list(keys)
    b = df.withColumn("_block", block)
    inner = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in", F.max(value).over(inner))
    totals = b.groupBy(*keys, "_block").agg(F.max(value).alias("_tot"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "_block", F.max("_tot").over(before).alias("_pre"))
    joined = b.join(totals, [*keys, "_block"], "left")
    return joined.withColumn(out, F.greatest("_in", "_pre")).drop("_block", "_in", "_pre", "_tot")


def prefix_max_before(df: DataFrame, order: str, value: str, out: str, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Greatest ``value`` over rows with a strictly smaller numeric ``order`` (one row per order value)."""
    return previous_max(df, [], numeric_block(order, block_size), [order], value, out)


def prefix_sum(df: DataFrame, order: str, values: dict[str, str], block_size: int = BLOCK_SIZE) -> DataFrame:
    """Inclusive running sums (input -> output name) over a numeric ``order`` (one row per order value)."""
    return running_sums(df, [], numeric_block(order, block_size), [order], {d: F.col(s) for s, d in values.items()})
