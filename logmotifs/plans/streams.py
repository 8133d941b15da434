"""Streaming jobs run to the end of their input, returning the tables they wrote.

Each job reads the stored tables as a stream (the file source stands in for the
topic), keeps its progress and outputs in a new folder under the shared
checkpoint directory, and is exact regardless of how the input is cut into
micro-batches.
"""

from __future__ import annotations

import time as _time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmotifs.operators.decode import first_arrivals
from logmotifs.params import DEFAULTS, Params
from logmotifs.plans.ingest import published_envelopes
from logmotifs.sources.pattern_tables import Database
from logmotifs.sources.tables import ARRIVAL_ORDER, read_log_records, table_path
from logmotifs.storage import new_folder
from logmotifs.streaming.matcher import StreamingMatcher, start_matcher
from logmotifs.streaming.miner import StreamingMiner, start_miner
from logmotifs.streaming.producer import start_producer
from logmotifs.streaming.source import hit_stream, raw_line_stream, topic_stream
from logmotifs.streaming.state import State, with_lateness
from logmotifs.streaming.tail import start_tail


def run_miner(spark: SparkSession, source: str, root: str | None = None, params: Params = DEFAULTS,
              max_files_per_trigger: int | None = None, finish: bool = True) -> StreamingMiner:
    root = root or new_folder(spark, "miner")
    miner, query = start_miner(spark, topic_stream(spark, source, max_files_per_trigger=max_files_per_trigger),
                               root, params)
    query.awaitTermination()
    if finish:
        miner.finish()
    return miner


def run_matcher(spark: SparkSession, source: str, ranked_path: str, root: str | None = None,
                params: Params = DEFAULTS, max_files_per_trigger: int | None = None,
                finish: bool = True) -> StreamingMatcher:
    root = root or new_folder(spark, "matcher")
    matcher, query = start_matcher(spark, topic_stream(spark, source, max_files_per_trigger=max_files_per_trigger),
                                   root, ranked_path, params)
    query.awaitTermination()
    if finish:
        matcher.finish()
    return matcher


def recognize_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming miner over the topic: each window's top phrases once the window has closed."""
    return run_miner(spark, table_path(tables_dir, "log_records")).ranked()


def match_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming matcher over the topic against the stored ranked patterns: the hit table with ids."""
    return run_matcher(spark, table_path(tables_dir, "log_records"), table_path(tables_dir, "ranked_patterns")).hits()


def match_rollup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matcher's per-second rollup, appended as seconds close."""
    return run_matcher(spark, table_path(tables_dir, "log_records"),
                       table_path(tables_dir, "ranked_patterns")).rollup()


def stream_late_rows(spark: SparkSession, tables_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """The messages the streaming miner drops as late, with their window end and the watermark they met."""
    # Only the key, record time and arrival position matter; the message bodies never leave the scan.
    records = read_log_records(spark, tables_dir, with_position=True).select(
        "topic", "partition", "offset", F.col("timestamp").alias("event_time"), *ARRIVAL_ORDER)
    flagged = with_lateness(first_arrivals(records), State(), params.mine_window_s, params.mine_delay_s)
    return flagged.where("late").select("topic", "partition", "offset", "event_time", "window_end", "watermark")


def stream_tail_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-pattern running totals of the hit table read as a stream, built from per-batch deltas."""
    tail, query = start_tail(spark, hit_stream(spark, table_path(tables_dir, "pattern_hits")),
                             new_folder(spark, "tail"))
    query.awaitTermination()
    return tail.totals()


def ingest_log_stream(spark: SparkSession, tables_dir: str, ingest_time: float | None = None) -> DataFrame:
    """Streaming producer over arriving log files; returns the published messages read back."""
    stamp = _time.time() if ingest_time is None else ingest_time
    producer, query = start_producer(spark, raw_line_stream(spark, table_path(tables_dir, "raw_lines")),
                                     new_folder(spark, "producer"), stamp)
    query.awaitTermination()
    return published_envelopes(spark, producer.topic_folder())


def start_feedback(spark: SparkSession, source: str, root: str, params: Params = DEFAULTS, max_files_per_trigger: int | None = None,
                   processing_time: str = "10 seconds", kafka_servers: str | None = None, database: Database | None = None):
    """Start miner and matcher side by side on a topic, as two queries that share nothing but the ranked patterns.

    With a database, rankings, hits and counts also go there, and the matcher reads the rankings from there.

    Every batch of the matcher takes the dictionary from the batches that the miner has stored as a whole by then.
    Returns ``(miner, its query), (matcher, its query)``; the matcher can as well run in another application.
    """
    def records() -> DataFrame:
        return topic_stream(spark, source, kafka_servers, max_files_per_trigger=max_files_per_trigger)

    miner, mining = start_miner(spark, records(), f"{root}/miner", params, False, processing_time, database)
    matcher, matching = start_matcher(spark, records(), f"{root}/matcher", miner.store.path("ranked"), params, False, processing_time,
                                      None if database else lambda: miner.newest_ranked(params.dictionary_rows), database)
    return (miner, mining), (matcher, matching)


STREAM_TAIL_TOTALS_SQL = """
SELECT pattern, CAST(sum(occurrence) AS BIGINT) AS occurrences, max(id) AS max_id FROM pattern_hits GROUP BY pattern
"""


def late_rows_sql(log_records: str = "log_records") -> str:
    """DuckDB statement of the late rule over a relation with a file row number ``row_no`` (arrival order)."""
    return f"""
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY row_no) AS k
                 FROM {log_records}) WHERE k = 1),
scanned AS (
  SELECT topic, "partition", "offset", "timestamp" AS event_time,
         make_timestamp((epoch_us("timestamp") // 60000000 + 1) * 60000000) AS window_end,
         max("timestamp") OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND
           AS watermark
  FROM firsts)
SELECT * FROM scanned WHERE window_end <= watermark
"""
