"""Prefix scans (running totals, running maxima) without gathering the input into one task.

A plain ``Window.orderBy(...)`` with no partition moves every row to a single
task.  These helpers scan in two levels instead: rows are cut into contiguous
blocks of the order, each block is scanned by its own task, and only one
summary row per block is scanned globally to give each block its starting value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, order: list[str], sums: dict[str, str], block: Column) -> DataFrame:
    """Add, for each ``out: value`` in ``sums``, ``out`` = sum of ``value`` over rows up to and including this one.

    ``block`` must be non-decreasing along ``order`` (for example the day of a time column).
    """
    df = df.withColumn("_block", block)
    per_block = df.groupBy("_block").agg(*[F.sum(v).alias(f"_b_{o}") for o, v in sums.items()])
    # One row per block: the global scan over block summaries is tiny by construction.
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        "_block", *[F.coalesce(F.sum(f"_b_{o}").over(before), F.lit(0)).alias(f"_s_{o}") for o in sums])
    within = Window.partitionBy("_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = df.join(F.broadcast(offsets), "_block")
    for o, v in sums.items():
        out = out.withColumn(o, F.col(f"_s_{o}") + F.sum(v).over(within))
    return out.drop("_block", *[f"_s_{o}" for o in sums])


def running_max_before(df: DataFrame, order: list[str], value: str, block: Column, out: str,
                       within: list[str] | None = None) -> DataFrame:
    """Add ``out`` = greatest ``value`` among rows strictly before this one in ``order`` (null for the first).

    With ``within`` only rows equal in those columns are looked at.
    """
    keys = within or []
    df = df.withColumn("_block", block)
    per_block = df.groupBy(*keys, "_block").agg(F.max(value).alias("_block_value"))
    # One row per block: the scan over block summaries is tiny by construction.
    earlier_blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(*keys, "_block", F.max("_block_value").over(earlier_blocks).alias("_block_start"))
    before = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(F.broadcast(offsets), [*keys, "_block"])
        .withColumn(out, F.greatest(F.col("_block_start"), F.max(value).over(before)))
        .drop("_block", "_block_start")
    )
