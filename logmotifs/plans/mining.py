"""Batch mining jobs over the topic: tokens, phrases, window counts, frequent and top phrases.

All of them read the distinct, decoded messages; any message with a log (even one
without a usable payload time) is mined, because mining runs on record time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmotifs.operators import mining
from logmotifs.params import DEFAULTS
from logmotifs.plans.messages import DECODED_MESSAGES_SQL, decoded
from logmotifs.sources import pattern_tables
from logmotifs.sources.tables import MESSAGE_KEY
from logmotifs.storage import cut_lineage, new_folder


def mined_lines(spark: SparkSession, tables_dir: str, window_s: int = DEFAULTS.mine_window_s) -> DataFrame:
    lines = decoded(spark, tables_dir).where(F.col("log").isNotNull())
    return mining.with_window_end(lines, window_s)


def stored_lines(spark: SparkSession, tables_dir: str, window_s: int) -> DataFrame:
    """The lines to mine, decoded once and stored for plans that read them more than once."""
    return cut_lineage(mined_lines(spark, tables_dir, window_s).select(*MESSAGE_KEY, "window_end", "log"))


def token_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable line's tokens with their 1-based positions."""
    return mining.token_positions(mined_lines(spark, tables_dir), MESSAGE_KEY)


def phrase_occurrences(spark: SparkSession, tables_dir: str, max_tokens: int = DEFAULTS.max_tokens) -> DataFrame:
    """Every phrase of one to ``max_tokens`` tokens at every position, cut verbatim from its line."""
    return mining.phrase_occurrences(mined_lines(spark, tables_dir), MESSAGE_KEY, max_tokens)


def phrase_counts(spark: SparkSession, tables_dir: str, window_s: int = DEFAULTS.mine_window_s,
                  max_tokens: int = DEFAULTS.max_tokens) -> DataFrame:
    """Occurrences of every phrase per window, no threshold."""
    counts = mining.phrase_counts(mined_lines(spark, tables_dir, window_s), max_tokens)
    return counts.select("window_end", "pattern", "num_tokens", "occurrence")


def frequent_patterns(spark: SparkSession, tables_dir: str, min_occurrence: int = DEFAULTS.min_occurrence,
                      window_s: int = DEFAULTS.mine_window_s, max_tokens: int = DEFAULTS.max_tokens) -> DataFrame:
    """Phrases with at least ``min_occurrence`` occurrences in their window.

    Built from runs of frequent tokens: the same rows as counting every phrase,
    without building or shuffling the phrases that hold a rare token.
    """
    lines = stored_lines(spark, tables_dir, window_s)
    return mining.frequent_patterns_by_runs(lines, MESSAGE_KEY, min_occurrence, max_tokens).select(
        "window_end", "pattern", "num_tokens", "occurrence")


def frequent_patterns_pruned(spark: SparkSession, tables_dir: str, min_occurrence: int = DEFAULTS.min_occurrence,
                             window_s: int = DEFAULTS.mine_window_s,
                             max_tokens: int = DEFAULTS.max_tokens) -> DataFrame:
    """The same frequent phrases found level by level, growing only frequent prefixes."""
    lines = stored_lines(spark, tables_dir, window_s)
    return mining.frequent_patterns_levelwise(lines, MESSAGE_KEY, min_occurrence, max_tokens).select(
        "window_end", "pattern", "num_tokens", "occurrence")


def score_patterns(spark: SparkSession, tables_dir: str, min_occurrence: int = DEFAULTS.min_occurrence,
                   window_s: int = DEFAULTS.mine_window_s, max_tokens: int = DEFAULTS.max_tokens) -> DataFrame:
    """Frequent phrases with score = occurrence * 2^num_tokens."""
    return mining.scored_patterns(frequent_patterns(spark, tables_dir, min_occurrence, window_s, max_tokens))


def top_patterns(spark: SparkSession, tables_dir: str, min_occurrence: int = DEFAULTS.min_occurrence,
                 top_k: int = DEFAULTS.top_k, window_s: int = DEFAULTS.mine_window_s,
                 max_tokens: int = DEFAULTS.max_tokens, target: str | None = None) -> DataFrame:
    """The best ``top_k`` phrases of each window, labelled with the window's end (the miner's backfill).

    The rows are appended to the ranked-pattern table ``target``, by default a new one, and returned as stored there.
    """
    target = target or new_folder(spark, "ranked-patterns")
    ranked = mining.top_patterns(score_patterns(spark, tables_dir, min_occurrence, window_s, max_tokens), top_k)
    return pattern_tables.append_ranked(ranked, target)


def window_counts(spark: SparkSession, tables_dir: str, min_occurrence: int = DEFAULTS.min_occurrence,
                  window_s: int = DEFAULTS.mine_window_s, max_tokens: int = DEFAULTS.max_tokens) -> DataFrame:
    """Progress figures per window: messages, lines with a log, and distinct frequent phrases."""
    msgs = cut_lineage(mining.with_window_end(decoded(spark, tables_dir), window_s).select(*MESSAGE_KEY, "window_end", "log"))
    per_window = msgs.groupBy("window_end").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("log").alias("lines"),
    )
    lines = msgs.where(F.col("log").isNotNull())
    frequent = (
        mining.frequent_patterns_by_runs(lines, MESSAGE_KEY, min_occurrence, max_tokens)
        .groupBy("window_end")
        .agg(F.count(F.lit(1)).alias("frequent_patterns"))
    )
    return per_window.join(frequent, "window_end", "left").select(
        "window_end",
        "messages",
        "lines",
        F.coalesce(F.col("frequent_patterns"), F.lit(0)).cast("bigint").alias("frequent_patterns"),
    )


# Phrase explosion in DuckDB: pieces keep their leading spaces so a phrase is cut verbatim.
_PHRASES_SQL = f"""
WITH m AS (
  SELECT topic, "partition", "offset", event_time,
         make_timestamp((epoch_us(event_time) // __W__ + 1) * __W__) AS window_end,
         regexp_extract_all(log, ' *[^ ]+') AS p
  FROM ({DECODED_MESSAGES_SQL}) WHERE log IS NOT NULL
),
starts AS (SELECT *, unnest(range(1, len(p) + 1)) AS pos FROM m),
spans AS (SELECT *, unnest(range(1, least(__MAX_TOKENS__, len(p) - pos + 1) + 1)) AS num_tokens FROM starts)
SELECT topic, "partition", "offset", window_end, pos, num_tokens,
       ltrim(array_to_string(p[pos : pos + num_tokens - 1], ''), ' ') AS pattern
FROM spans
"""


def _phrases_sql(window_us: int = 60_000_000, max_tokens: int = 10) -> str:
    return _PHRASES_SQL.replace("__W__", str(window_us)).replace("__MAX_TOKENS__", str(max_tokens))


TOKEN_POSITIONS_SQL = f"""
WITH m AS (
  SELECT topic, "partition", "offset", regexp_extract_all(log, ' *[^ ]+') AS p
  FROM ({DECODED_MESSAGES_SQL}) WHERE log IS NOT NULL
),
starts AS (SELECT *, unnest(range(1, len(p) + 1)) AS pos FROM m)
SELECT topic, "partition", "offset", CAST(pos AS INTEGER) AS pos, ltrim(p[pos], ' ') AS token FROM starts
"""

PHRASE_OCCURRENCES_SQL = f"""
SELECT topic, "partition", "offset", CAST(pos AS INTEGER) AS pos, CAST(num_tokens AS INTEGER) AS num_tokens, pattern
FROM ({_phrases_sql()})
"""

PHRASE_COUNTS_SQL = f"""
SELECT window_end, pattern, CAST(num_tokens AS INTEGER) AS num_tokens, count(*) AS occurrence
FROM ({_phrases_sql()}) GROUP BY ALL
"""

FREQUENT_PATTERNS_SQL = f"SELECT * FROM ({PHRASE_COUNTS_SQL}) WHERE occurrence >= 300"

SCORE_PATTERNS_SQL = f"""
SELECT window_end, pattern, num_tokens, occurrence, occurrence * pow(2, num_tokens) AS score
FROM ({FREQUENT_PATTERNS_SQL})
"""

TOP_PATTERNS_SQL = f"""
SELECT time, pattern, occurrence, score, rank FROM (
  SELECT window_end AS time, pattern, occurrence, score,
         CAST(row_number() OVER (PARTITION BY window_end ORDER BY score DESC, pattern) AS INTEGER) AS rank
  FROM ({SCORE_PATTERNS_SQL}))
WHERE rank <= 20
"""

WINDOW_COUNTS_SQL = f"""
WITH m AS (
  SELECT make_timestamp((epoch_us(event_time) // 60000000 + 1) * 60000000) AS window_end, log
  FROM ({DECODED_MESSAGES_SQL})
),
f AS (SELECT window_end, count(*) AS n FROM ({FREQUENT_PATTERNS_SQL}) GROUP BY ALL)
SELECT m.window_end, count(*) AS messages, count(log) AS lines, CAST(coalesce(any_value(f.n), 0) AS BIGINT) AS frequent_patterns
FROM m LEFT JOIN f ON m.window_end = f.window_end GROUP BY m.window_end
"""


def pattern_lifetimes(spark: SparkSession, tables_dir: str, min_occurrence: int = DEFAULTS.min_occurrence,
                      top_k: int = DEFAULTS.top_k, window_s: int = DEFAULTS.mine_window_s) -> DataFrame:
    """For every phrase that reached a window's top K: first and last such window, how many, and its best rank.

    New entries point at messages that only started to recur; long-lived ones are
    the steady background a dashboard can fold away.
    """
    ranked = top_patterns(spark, tables_dir, min_occurrence=min_occurrence, top_k=top_k, window_s=window_s)
    return ranked.groupBy("pattern").agg(
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
        F.count(F.lit(1)).alias("windows"),
        F.min("rank").alias("best_rank"),
        F.sum("occurrence").cast("bigint").alias("occurrences"),
    )


PATTERN_LIFETIMES_SQL = f"""
SELECT pattern, min(time) AS first_seen, max(time) AS last_seen, count(*) AS windows, min(rank) AS best_rank,
       CAST(sum(occurrence) AS BIGINT) AS occurrences
FROM ({TOP_PATTERNS_SQL}) GROUP BY pattern
"""
