"""Jobs for operators who watch the patterns: bursts, silences, and phrases the hand-kept dictionary misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmotifs.functions.text import contains_literal
from logmotifs.operators import mining
from logmotifs.operators.matching import distinct_patterns
from logmotifs.params import DEFAULTS
from logmotifs.plans.ingest import normalize_log_lines
from logmotifs.sources.tables import read_pattern_hits, read_seed_patterns
from logmotifs.storage import broadcast_if_small, cut_lineage

BASELINE_MINUTES = 5


def pattern_rate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pattern and minute, its hits, their mean over the five minutes before, and the ratio of the two.

    A pattern that falls silent keeps giving rows with 0 until those five minutes are empty. Each minute's sum is sent
    to the minutes that look back on it, so no pattern's history is gathered in one task.
    """
    hits = read_pattern_hits(spark, tables_dir)
    newest = hits.agg(F.date_trunc("minute", F.max("time"))).first()[0]
    sums = hits.groupBy(F.date_trunc("minute", "time").alias("at"), "pattern").agg(F.sum("occurrence").alias("n"))
    spread = sums.select("at", "pattern", "n", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_MINUTES))).alias("later"))
    minute = F.col("at") + F.make_dt_interval(mins="later")
    rates = spread.groupBy(minute.alias("minute"), "pattern").agg(
        F.sum(F.when(F.col("later") == 0, F.col("n")).otherwise(0)).cast("bigint").alias("occurrences"),
        (F.sum(F.when(F.col("later") > 0, F.col("n")).otherwise(0)) / BASELINE_MINUTES).alias("baseline"),
    )
    return rates.where(F.col("minute") <= F.lit(newest)).withColumn("change", F.try_divide("occurrences", "baseline"))


PATTERN_RATE_CHANGES_SQL = """
WITH sums AS (SELECT date_trunc('minute', time) AS since, pattern, sum(occurrence) AS n FROM pattern_hits GROUP BY ALL),
minutes AS (SELECT DISTINCT since + k * INTERVAL 1 MINUTE AS minute, pattern FROM sums, range(6) t(k)),
rates AS (
  SELECT m.minute, m.pattern, CAST(coalesce(sum(n) FILTER (s.since = m.minute), 0) AS BIGINT) AS occurrences,
         coalesce(sum(n) FILTER (s.since < m.minute), 0) / 5 AS baseline
  FROM minutes m JOIN sums s ON s.pattern = m.pattern AND s.since BETWEEN m.minute - INTERVAL 5 MINUTE AND m.minute
  GROUP BY ALL)
SELECT *, occurrences / nullif(baseline, 0) AS change FROM rates
WHERE minute <= (SELECT max(time) FROM pattern_hits)
"""


def suggest_seed_patterns(spark: SparkSession, tables_dir: str, min_occurrence: int = DEFAULTS.min_occurrence,
                          top_k: int = DEFAULTS.top_k, max_tokens: int = DEFAULTS.max_tokens) -> DataFrame:
    """The best phrases of archived lines that hold no seed pattern, as candidates for the hand-kept dictionary."""
    lines = normalize_log_lines(spark, tables_dir)
    seeds = cut_lineage(distinct_patterns(read_seed_patterns(spark, tables_dir)).where("pattern != ''"))
    missed = lines.join(broadcast_if_small(seeds), contains_literal(F.col("log"), F.col("pattern")), "left_anti")
    archive = cut_lineage(missed.withColumn("window_end", F.timestamp_seconds(F.lit(0))))  # all lines are one window
    frequent = mining.frequent_patterns_by_runs(archive, ["object_key", "line_no"], min_occurrence, max_tokens)
    return mining.top_patterns(mining.scored_patterns(frequent), top_k).select("rank", "pattern", "occurrence", "score")
