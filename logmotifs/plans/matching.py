"""Batch matching jobs: seed dictionary, archived files, as-of backfill, rollup backfill and the mine-then-match loop."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmotifs.functions.time import bucket_end, bucket_start, seconds
from logmotifs.functions.text import strip_whitespace
from logmotifs.operators import decode as dec
from logmotifs.operators import dictionary as dic
from logmotifs.operators import matching, mining
from logmotifs.operators.rollup import rollup
from logmotifs.params import DEFAULTS
from logmotifs.plans.dictionary import DICTIONARY_BY_TIME_SQL
from logmotifs.plans.messages import DECODED_MESSAGES_SQL, decoded
from logmotifs.plans.mining import TOP_PATTERNS_SQL, top_patterns
from logmotifs.sources import pattern_tables
from logmotifs.sources.tables import read_ranked_patterns, read_raw_lines, read_seed_patterns
from logmotifs.storage import cut_lineage, kept_folder, new_folder

HIT_COLUMNS = ["topic", "partition", "offset", "event_time", "time", "pattern", "occurrence"]


def usable_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dec.usable(decoded(spark, tables_dir)).select("topic", "partition", "offset", "event_time", "time", "log")


def _hits(matched: DataFrame) -> DataFrame:
    return matched.withColumn("occurrence", F.lit(1).cast("bigint")).select(*HIT_COLUMNS)


def match_with_dictionary(messages: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Hits of usable messages against a static dictionary: ``topic, partition, offset, time, pattern, occurrence``."""
    matched = matching.match(messages, dictionary)
    return _hits(matched).drop("event_time")


def match_seed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of every usable message against the seed dictionary table."""
    return match_with_dictionary(usable_messages(spark, tables_dir), read_seed_patterns(spark, tables_dir))


def match_seed_csv(spark: SparkSession, tables_dir: str, csv_path: str) -> DataFrame:
    """Hits of every usable message against a seed dictionary kept as a headerless CSV file."""
    return match_with_dictionary(usable_messages(spark, tables_dir), pattern_tables.read_csv_dictionary(spark, csv_path))


def match_archived_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archived file and seed pattern, the number of stripped lines containing the pattern.

    The hot file (a tenth of all lines) is no problem: counts are pre-summed in every
    task before the shuffle on (file, pattern).
    """
    lines = read_raw_lines(spark, tables_dir).select("object_key", strip_whitespace(F.col("line")).alias("log"))
    hits = matching.match(lines, read_seed_patterns(spark, tables_dir))
    return hits.groupBy("object_key", "pattern").agg(F.count(F.lit(1)).alias("lines"))


def match_as_of_ranked(messages: DataFrame, ranked: DataFrame, rows: int) -> DataFrame:
    """Hits of each message against the dictionary current at its record time."""
    dictionaries = dic.dictionary_by_time(ranked, rows)
    return _hits(matching.match_as_of(messages, dictionaries))


def match_as_of(spark: SparkSession, tables_dir: str, top_k: int = DEFAULTS.top_k) -> DataFrame:
    """Backfill: every usable message matched against exactly the dictionary current at its record time."""
    messages = cut_lineage(usable_messages(spark, tables_dir))
    return match_as_of_ranked(messages, read_ranked_patterns(spark, tables_dir), 2 * top_k)


def backfill_rollup(spark: SparkSession, tables_dir: str, top_k: int = DEFAULTS.top_k,
                    rollup_ms: int = DEFAULTS.rollup_window_ms, target: str | None = None,
                    start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Per-second dashboard rollup rebuilt from the topic, bucketed on record time; nothing dropped as late.

    The span from ``start`` up to ``end``, by default all of the topic's, is written to
    the rollup table ``target``: its earlier rows there are replaced, also in seconds
    that no longer have hits, and all other rows stay.  Returns the span as stored.
    """
    messages = usable_messages(spark, tables_dir)
    if start is not None:
        messages = messages.where(F.col("event_time") >= F.lit(start))
    if end is not None:
        messages = messages.where(F.col("event_time") < F.lit(end))
    messages = cut_lineage(messages)
    window = bucket_start(F.col("event_time"), rollup_ms * 1000)
    first, last = messages.agg(F.min(window), F.max(window) + F.make_dt_interval(secs=F.lit(rollup_ms / 1000))).first()
    target = target or kept_folder(spark, "rollup", tables_dir)
    hits = match_as_of_ranked(messages, read_ranked_patterns(spark, tables_dir), 2 * top_k)
    rows = cut_lineage(rollup(hits, rollup_ms, bucket_on="event_time"))
    start, end = start or first, end or last
    if start is not None and end is not None:
        pattern_tables.replace_rollup_span(rows, target, start, end)
    return rows


def mine_and_match_loop(spark: SparkSession, tables_dir: str, ranked_target: str | None = None,
                        min_occurrence: int = DEFAULTS.min_occurrence, top_k: int = DEFAULTS.top_k,
                        window_s: int = DEFAULTS.mine_window_s) -> DataFrame:
    """Mine the topic's top phrases, store them, and match every message against the stored table as of its time.

    The matcher sees the miner only through the ranked-pattern table written here:
    a message at t sees the newest 2 * top_k mined rows with time <= t, so messages of
    the first window, before any window has closed, get no hits.
    """
    target = ranked_target or new_folder(spark, "ranked-patterns")
    top_patterns(spark, tables_dir, min_occurrence=min_occurrence, top_k=top_k, window_s=window_s, target=target)
    stored = pattern_tables.read_ranked(spark, target)
    # Among one window's rows, rank ascending is the same order as score descending, pattern ascending.
    return match_as_of_ranked(cut_lineage(usable_messages(spark, tables_dir)), stored, 2 * top_k)


def traffic_composition(spark: SparkSession, tables_dir: str, top_k: int = DEFAULTS.top_k,
                        window_s: int = DEFAULTS.mine_window_s) -> DataFrame:
    """What the traffic of each window consists of: every usable message counts once, under its best-scored pattern.

    ``window_end, pattern, messages``; messages that hold no pattern of the dictionary current at their record time
    count under a null pattern.
    """
    window = bucket_end(F.col("event_time"), seconds(window_s)).alias("window_end")
    messages = cut_lineage(usable_messages(spark, tables_dir).select("event_time", "log"))
    dictionaries = dic.dictionary_by_time(read_ranked_patterns(spark, tables_dir), 2 * top_k, scored=True)
    count = F.count(F.lit(1))
    labelled = matching.label_as_of(messages, dictionaries).groupBy(window, F.col("label").alias("pattern")).agg(count.alias("messages"))
    others = messages.groupBy(window).agg(count.alias("messages")).unionByName(labelled.select("window_end", (-F.col("messages")).alias("messages")))
    rest = others.groupBy("window_end").agg(F.sum("messages").alias("messages")).where("messages > 0")
    return labelled.unionByName(rest.select("window_end", F.lit(None).cast("string").alias("pattern"), "messages"))


_USABLE_SQL = f"SELECT topic, \"partition\", \"offset\", event_time, time, log FROM ({DECODED_MESSAGES_SQL}) WHERE ok"

MATCH_STATIC_DICTIONARY_SQL = f"""
SELECT m.topic, m."partition", m."offset", m.time, d.pattern, CAST(1 AS BIGINT) AS occurrence
FROM ({_USABLE_SQL}) m JOIN (SELECT DISTINCT pattern FROM seed_patterns WHERE pattern IS NOT NULL) d
  ON contains(m.log, d.pattern)
"""

_STRIP_CHARS_SQL = (
    "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32)"
    " || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196)"
    " || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)"
    " || chr(8239) || chr(8287) || chr(12288)"
)

MATCH_ARCHIVED_LINES_SQL = f"""
WITH lines AS (SELECT object_key, trim(line, {_STRIP_CHARS_SQL}) AS log FROM raw_lines)
SELECT object_key, d.pattern, count(*) AS lines
FROM lines JOIN (SELECT DISTINCT pattern FROM seed_patterns WHERE pattern IS NOT NULL) d ON contains(lines.log, d.pattern)
GROUP BY ALL
"""


def _as_of_sql(dictionary_by_time_sql: str) -> str:
    return f"""
WITH msgs AS ({_USABLE_SQL}),
times AS (SELECT DISTINCT t FROM ({dictionary_by_time_sql})),
placed AS (SELECT msgs.*, (SELECT max(t) FROM times WHERE t <= msgs.event_time) AS t FROM msgs)
SELECT a.topic, a."partition", a."offset", a.event_time, a.time, d.pattern, CAST(1 AS BIGINT) AS occurrence
FROM placed a JOIN ({dictionary_by_time_sql}) d ON a.t = d.t
WHERE contains(a.log, d.pattern)
"""


MATCH_AS_OF_SQL = _as_of_sql(DICTIONARY_BY_TIME_SQL)

BACKFILL_ROLLUP_SQL = f"""
SELECT make_timestamp(epoch_us(event_time) // 1000000 * 1000000) AS window_start, min(time) AS time, pattern,
       count(*) AS occurrence
FROM ({MATCH_AS_OF_SQL}) GROUP BY ALL
"""

_MINED_BY_TIME_SQL = f"""
WITH mined AS ({TOP_PATTERNS_SQL}),
times AS (SELECT DISTINCT time AS t FROM mined),
newest AS (
  SELECT times.t, r.pattern, row_number() OVER (PARTITION BY times.t ORDER BY r.time DESC, r.rank) AS rn
  FROM times JOIN mined r ON r.time <= times.t)
SELECT DISTINCT t, pattern FROM newest WHERE rn <= 40
"""

MINE_AND_MATCH_LOOP_SQL = _as_of_sql(_MINED_BY_TIME_SQL)


def dictionary_coverage(spark: SparkSession, tables_dir: str, top_k: int = DEFAULTS.top_k,
                        window_s: int = DEFAULTS.mine_window_s) -> DataFrame:
    """Per window of record time: usable messages, those with at least one hit as of their time, and the share.

    A falling share means the traffic has moved away from the phrases the miner last
    ranked, which is the signal to look at the newest windows' top phrases.
    """
    msgs = cut_lineage(usable_messages(spark, tables_dir))
    hits = match_as_of_ranked(msgs, read_ranked_patterns(spark, tables_dir), 2 * top_k)
    matched = hits.select("topic", "partition", "offset", "event_time").distinct()
    per_window = mining.with_window_end(msgs, window_s).groupBy("window_end").agg(
        F.count(F.lit(1)).alias("messages"))
    hit_window = mining.with_window_end(matched, window_s).groupBy("window_end").agg(
        F.count(F.lit(1)).alias("matched"))
    return per_window.join(hit_window, "window_end", "left").select(
        "window_end",
        "messages",
        F.coalesce(F.col("matched"), F.lit(0)).cast("bigint").alias("matched"),
        (F.coalesce(F.col("matched"), F.lit(0)) / F.col("messages")).cast("double").alias("coverage"),
    )


DICTIONARY_COVERAGE_SQL = f"""
WITH msgs AS ({_USABLE_SQL}),
hits AS (SELECT DISTINCT topic, "partition", "offset", event_time FROM ({MATCH_AS_OF_SQL})),
m AS (SELECT make_timestamp((epoch_us(event_time) // 60000000 + 1) * 60000000) AS window_end, count(*) AS messages
      FROM msgs GROUP BY ALL),
h AS (SELECT make_timestamp((epoch_us(event_time) // 60000000 + 1) * 60000000) AS window_end, count(*) AS matched
      FROM hits GROUP BY ALL)
SELECT m.window_end, m.messages, CAST(coalesce(h.matched, 0) AS BIGINT) AS matched,
       coalesce(h.matched, 0) / m.messages AS coverage
FROM m LEFT JOIN h USING (window_end)
"""

TRAFFIC_COMPOSITION_SQL = f"""
WITH messages AS MATERIALIZED (SELECT row_number() OVER () AS id, event_time, log FROM ({_USABLE_SQL})),
times AS (SELECT DISTINCT time FROM ranked_patterns),
sections AS (SELECT time AS valid_from, lead(time) OVER (ORDER BY time) AS valid_to FROM times),
entries AS (
  SELECT s.valid_from, s.valid_to, r.pattern, max(r.score) AS score
  FROM sections s, LATERAL (
    SELECT pattern, score FROM ranked_patterns p WHERE p.time <= s.valid_from ORDER BY p.time DESC, p.score DESC, p.pattern LIMIT 40) r
  GROUP BY ALL),
hits AS (
  SELECT m.id, e.pattern, row_number() OVER (PARTITION BY m.id ORDER BY e.score DESC, e.pattern) AS place
  FROM messages m JOIN entries e ON m.event_time >= e.valid_from AND (e.valid_to IS NULL OR m.event_time < e.valid_to)
    AND contains(m.log, e.pattern))
SELECT make_timestamp((epoch_us(event_time) // 60000000 + 1) * 60000000) AS window_end, h.pattern, count(*) AS messages
FROM messages m LEFT JOIN (SELECT * FROM hits WHERE place = 1) h USING (id) GROUP BY ALL
"""
