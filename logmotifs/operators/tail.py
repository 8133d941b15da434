"""The console tail: per-pattern summaries of hits stored since the last poll.

A poll at ``now`` with cursor c selects hits with ``id > c`` and ``time > now - horizon``
(both strict, no upper bound on time) and reports per pattern the summed
occurrence and the largest id.  The next cursor is that largest id, or c when
nothing was selected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _since(now: dt.datetime, horizon_s: int):
    return F.lit(now) - F.make_dt_interval(secs=F.lit(horizon_s))


def tail_delta(hits: DataFrame, cursor: int, now: dt.datetime, horizon_s: int) -> DataFrame:
    """``pattern, occurrences, max_id`` over the hits selected by one poll; filters reach the scan."""
    selected = hits.where((F.col("id") > F.lit(cursor)) & (F.col("time") > _since(now, horizon_s)))
    return selected.groupBy("pattern").agg(
        F.sum("occurrence").cast("bigint").alias("occurrences"), F.max("id").alias("max_id")
    )


def next_cursor(delta: DataFrame, cursor: int) -> DataFrame:
    """One row: the largest max_id of a poll's summary, or the old cursor if it is empty."""
    return delta.agg(F.greatest(F.coalesce(F.max("max_id"), F.lit(cursor)), F.lit(cursor)).cast("bigint").alias("cursor"))


def tail_polls(hits: DataFrame, polls: list[dt.datetime], horizon_s: int, start_cursor: int = -1) -> DataFrame:
    """Run polls at the increasing times ``polls`` over the hit table, carrying the cursor between them.

    Returns ``poll, pattern, occurrences, max_id`` (poll is 1-based).  The cursor
    chain is computed in closed form in one pass over the table: with
    ``recent(t) = number of polls whose horizon start lies before t``, a hit is a
    candidate for polls 1..recent(t); ``m_i``, the largest id recent at poll i, is a
    suffix maximum over ``recent``; the cursor after poll i is
    ``max(start, m_1, ..., m_i)`` because a poll selects something exactly when
    ``m_i`` exceeds the cursor, and then its largest selected id is ``m_i``.  Each hit
    is reported in the first poll where it is recent and above the cursor.  Only
    one number per poll reaches the driver.
    """
    polls = sorted(polls)
    n = len(polls)
    if n == 0:
        raise ValueError("at least one poll time is needed")
    starts = F.array(*[_since(p, horizon_s) for p in polls])
    recent = F.size(F.filter(starts, lambda s: s < F.col("time")))
    wanted = (F.col("id") > F.lit(start_cursor)) & (F.col("time") > _since(polls[0], horizon_s))  # reaches the scan
    keyed = hits.where(wanted).withColumn("_recent", recent)
    per_recent = {r["_recent"]: r["m"] for r in
                  keyed.where(F.col("_recent") > 0).groupBy("_recent").agg(F.max("id").alias("m")).collect()}
    cursors = [start_cursor]
    suffix = [None] * (n + 2)
    for i in range(n, 0, -1):
        vals = [v for v in (per_recent.get(i), suffix[i + 1]) if v is not None]
        suffix[i] = max(vals) if vals else None
    for i in range(1, n + 1):
        m = suffix[i]
        cursors.append(max(cursors[-1], m) if m is not None else cursors[-1])
    before = F.array(*[F.lit(c).cast("bigint") for c in cursors[:-1]])
    idx = F.sequence(F.lit(1), F.greatest(F.col("_recent"), F.lit(1)))
    eligible = F.filter(idx, lambda i: (i <= F.col("_recent")) & (F.element_at(before, i) < F.col("id")))
    assigned = keyed.withColumn("poll", F.array_min(eligible)).where(F.col("poll").isNotNull())
    return assigned.groupBy(F.col("poll").cast("int").alias("poll"), "pattern").agg(
        F.sum("occurrence").cast("bigint").alias("occurrences"), F.max("id").alias("max_id")
    )
