"""Dashboard and console jobs over the stored hit table: rollups, minute series and the tail."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmotifs.operators import rollup as ru
from logmotifs.operators import tail
from logmotifs.params import DEFAULTS
from logmotifs.sources import pattern_tables
from logmotifs.sources.database import hits_since
from logmotifs.sources.tables import read_pattern_hits
from logmotifs.storage import cut_lineage, kept_folder, new_folder


def rollup_hits(spark: SparkSession, tables_dir: str, rollup_ms: int = DEFAULTS.rollup_window_ms,
                target: str | None = None) -> DataFrame:
    """Per pattern and bucket of payload time, summed occurrence and earliest time of the stored hits.

    With ``target`` the rollup table is written there first, replacing the span of these
    hits from an earlier run of the same input, and the rows are returned as stored.
    """
    hits = read_pattern_hits(spark, tables_dir)
    rows = ru.rollup(hits, rollup_ms)
    if target is None:
        return rows
    rows = cut_lineage(rows)
    start, end = rows.agg(F.min("window_start"), F.max("window_start") + F.make_dt_interval(secs=F.lit(rollup_ms / 1000))).first()
    if start is not None:
        pattern_tables.replace_rollup_span(rows, target, start, end)
    return rows


def rollup_per_second(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Per-pattern, per-second sums of the stored hits, written to the rollup table of these hits."""
    return rollup_hits(spark, tables_dir, 1000, target or kept_folder(spark, "rollup-1s", tables_dir))


def rollup_per_100ms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The finer rollup setting: per-pattern sums over 100-millisecond buckets."""
    return rollup_hits(spark, tables_dir, 100)


def dashboard_minute_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-pattern hits per minute, served from the per-second rollup table rather than raw hits."""
    target = new_folder(spark, "rollup-1s")
    rollup_hits(spark, tables_dir, 1000, target)
    return ru.minute_series(pattern_tables.read_rollup(spark, target)).select("minute", "pattern", "occurrences")


def latest_hit_time(spark: SparkSession, tables_dir: str) -> dt.datetime:
    """The newest payload time in the hit table: a poll made right after the last hit was stored."""
    return read_pattern_hits(spark, tables_dir).agg(F.max("time")).first()[0]


def tail_delta(spark: SparkSession, tables_dir: str, cursor: int = -1, now: dt.datetime | None = None,
               horizon_s: int = DEFAULTS.tail_horizon_s, database: pattern_tables.Database | None = None) -> DataFrame:
    """Per pattern, the hits stored since ``cursor`` and within the horizon before ``now``.

    With a database the hits come from there, only those above the cursor, and ``now`` is the current time by default.
    """
    if database:
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        hits = hits_since(spark, database, pattern_tables.HIT_TABLE, cursor, tasks)
        return tail.tail_delta(hits, cursor, now or dt.datetime.now(dt.timezone.utc), horizon_s)
    now = now or latest_hit_time(spark, tables_dir)
    return tail.tail_delta(read_pattern_hits(spark, tables_dir), cursor, now, horizon_s)


def next_cursor(spark: SparkSession, tables_dir: str, cursor: int = -1, now: dt.datetime | None = None,
                horizon_s: int = DEFAULTS.tail_horizon_s) -> DataFrame:
    """The cursor for the next poll: the largest id this poll selected, else the old cursor."""
    return tail.next_cursor(tail_delta(spark, tables_dir, cursor, now, horizon_s), cursor)


def default_polls(last: dt.datetime, polls: int = 30, every_s: int = 60) -> list[dt.datetime]:
    """``polls`` poll times ``every_s`` apart, the last at ``last``."""
    return [last - dt.timedelta(seconds=every_s * (polls - i)) for i in range(1, polls + 1)]


def tail_new_hits(spark: SparkSession, tables_dir: str, polls: list[dt.datetime] | None = None,
                  horizon_s: int = DEFAULTS.tail_horizon_s) -> DataFrame:
    """The console tail over a series of polls, each reporting the hits since the previous poll."""
    polls = polls or default_polls(latest_hit_time(spark, tables_dir))
    return tail.tail_polls(read_pattern_hits(spark, tables_dir), polls, horizon_s).select(
        "poll", "pattern", "occurrences", "max_id")


ROLLUP_PER_SECOND_SQL = """
SELECT make_timestamp(epoch_us(time) // 1000000 * 1000000) AS window_start, min(time) AS time, pattern,
       CAST(sum(occurrence) AS BIGINT) AS occurrence
FROM pattern_hits GROUP BY ALL
"""

ROLLUP_PER_100MS_SQL = """
SELECT make_timestamp(epoch_us(time) // 100000 * 100000) AS window_start, min(time) AS time, pattern,
       CAST(sum(occurrence) AS BIGINT) AS occurrence
FROM pattern_hits GROUP BY ALL
"""

DASHBOARD_MINUTE_SERIES_SQL = """
SELECT date_trunc('minute', time) AS minute, pattern, CAST(sum(occurrence) AS BIGINT) AS occurrences
FROM pattern_hits GROUP BY ALL
"""

TAIL_DELTA_SQL = """
SELECT pattern, CAST(sum(occurrence) AS BIGINT) AS occurrences, max(id) AS max_id
FROM pattern_hits, (SELECT max(time) AS now FROM pattern_hits) p
WHERE id > -1 AND time > p.now - INTERVAL 5 MINUTE
GROUP BY pattern
"""

NEXT_CURSOR_SQL = f"SELECT CAST(coalesce(max(max_id), -1) AS BIGINT) AS cursor FROM ({TAIL_DELTA_SQL})"

# The poll loop itself, run naively: each poll's cursor comes from the one before.
TAIL_NEW_HITS_SQL = """
WITH RECURSIVE
polls AS (
  SELECT i AS poll, (SELECT max(time) FROM pattern_hits) - (30 - i) * INTERVAL 1 MINUTE AS now FROM range(1, 31) t(i)),
cur(poll, cursor) AS (
  SELECT 0, CAST(-1 AS BIGINT)
  UNION ALL
  SELECT p.poll, greatest(c.cursor, coalesce(
    (SELECT max(id) FROM pattern_hits h WHERE h.id > c.cursor AND h.time > p.now - INTERVAL 5 MINUTE), c.cursor))
  FROM cur c JOIN polls p ON p.poll = c.poll + 1)
SELECT CAST(p.poll AS INTEGER) AS poll, h.pattern, CAST(sum(h.occurrence) AS BIGINT) AS occurrences, max(h.id) AS max_id
FROM polls p JOIN cur c ON c.poll = p.poll - 1
JOIN pattern_hits h ON h.id > c.cursor AND h.time > p.now - INTERVAL 5 MINUTE
GROUP BY ALL
"""
