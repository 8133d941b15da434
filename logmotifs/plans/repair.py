"""Repair a past span of time after an outage: mine and match its messages again, and replace what was stored of it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmotifs.operators import decode as dec
from logmotifs.operators import dictionary as dic
from logmotifs.operators import matching, mining
from logmotifs.operators.rollup import rollup
from logmotifs.params import DEFAULTS, Params
from logmotifs.plans.matching import BACKFILL_ROLLUP_SQL
from logmotifs.plans.mining import TOP_PATTERNS_SQL
from logmotifs.sources import database as db
from logmotifs.sources import pattern_tables as tables
from logmotifs.sources.tables import MESSAGE_KEY, read_log_records, read_ranked_patterns
from logmotifs.sources.topic import read_kafka_span
from logmotifs.storage import cut_lineage, new_folder

START = dt.datetime(2026, 3, 2, 8, 30, tzinfo=dt.timezone.utc)
END = dt.datetime(2026, 3, 2, 9, 30, tzinfo=dt.timezone.utc)


def _sql_time(time: dt.datetime) -> str:
    return f"TIMESTAMP '{time.astimezone(dt.timezone.utc):%Y-%m-%d %H:%M:%S}'"


def reprocess_hour(spark: SparkSession, tables_dir: str, start: dt.datetime = START, end: dt.datetime = END,
                   root: str | None = None, params: Params = DEFAULTS, kafka_servers: str | None = None,
                   database: tables.Database | None = None, late_s: int = 3600) -> DataFrame:
    """The per-second counts of the messages made from ``start`` up to ``end``, after both stored tables are repaired.

    First the rankings of the windows within the span are replaced by newly mined ones. Then the span's messages are
    matched with the dictionary that the repaired rankings give at their time, and the span's counts are replaced.
    Everything stored outside the span stays as it is, and running again changes nothing.

    The tables are in the database, or in folders under ``root``. A new root starts with a copy of the table
    ``ranked_patterns``. With ``kafka_servers`` the messages come from the topic, where those that arrived more than
    ``late_s`` after the span may be missed; a stored topic gives all.
    """
    if any(time.timestamp() % params.mine_window_s for time in (start, end)) or start >= end:
        raise ValueError("the span must begin and end with a mining window")
    records = read_kafka_span(spark, kafka_servers, start, end, late_s) if kafka_servers else read_log_records(spark, tables_dir)
    span = records.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    messages = cut_lineage(dec.decoded_messages(span).select(*MESSAGE_KEY, "event_time", "time", "log", "ok"))
    lines = mining.with_window_end(messages.where("log IS NOT NULL"), params.mine_window_s).select(*MESSAGE_KEY, "window_end", "log")
    frequent = mining.frequent_patterns_by_runs(lines, MESSAGE_KEY, params.min_occurrence, params.max_tokens)
    best = cut_lineage(mining.top_patterns(mining.scored_patterns(frequent), params.top_k).select(*tables.RANKED_TYPES))
    root = root or new_folder(spark, "repair")
    ranked = _repaired_rankings(best, tables_dir, root, start, end, database)
    dictionaries = dic.dictionary_by_time(ranked.where(F.col("time") < F.lit(end)), params.dictionary_rows)
    hits = matching.match_as_of(messages.where("ok"), dictionaries).withColumn("occurrence", F.lit(1))
    counts = cut_lineage(rollup(hits, params.rollup_window_ms, bucket_on="event_time"))
    if database:
        within = f"window_start >= {_sql_time(start)} AND window_start < {_sql_time(end)}"
        db.replace_rows(counts, database, tables.ROLLUP_TABLE, within, tables.ROLLUP_BATCH_SIZE)
    else:
        tables.replace_rollup_span(counts, f"{root}/{tables.ROLLUP_TABLE}", start, end)
    return counts


def _repaired_rankings(best: DataFrame, tables_dir: str, root: str, start: dt.datetime, end: dt.datetime,
                       database: tables.Database | None) -> DataFrame:
    spark = best.sparkSession
    if database:
        within = f"time > {_sql_time(start)} AND time <= {_sql_time(end)}"
        db.replace_rows(best, database, tables.RANKED_TABLE, within, tables.RANKED_BATCH_SIZE)
        return tables.read_jdbc(spark, database.url, tables.RANKED_TABLE, database.properties)
    path = f"{root}/{tables.RANKED_TABLE}"
    if not tables.path_exists(spark, path):
        tables.store_ranked_by_day(read_ranked_patterns(spark, tables_dir), path)
    tables.replace_ranked_span(best, path, start, end)
    return tables.read_ranked_by_day(spark, path)


_IN_SPAN = "time > TIMESTAMP '2026-03-02 08:30:00' AND time <= TIMESTAMP '2026-03-02 09:30:00'"

REPROCESS_HOUR_SQL = f"""
WITH stored AS MATERIALIZED (SELECT time, pattern, occurrence, score FROM ranked_patterns),
mined AS MATERIALIZED (SELECT time, pattern, occurrence, score FROM ({TOP_PATTERNS_SQL}) WHERE {_IN_SPAN}),
repaired AS (SELECT * FROM stored WHERE NOT ({_IN_SPAN}) UNION ALL SELECT * FROM mined)
SELECT * FROM ({BACKFILL_ROLLUP_SQL.replace("ranked_patterns", "repaired")})
WHERE window_start >= TIMESTAMP '2026-03-02 08:30:00' AND window_start < TIMESTAMP '2026-03-02 09:30:00'
"""
