"""Batch jobs over the ranked-pattern table: the matcher's dictionary, now and through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logmotifs.operators import dictionary as dic
from logmotifs.params import DEFAULTS
from logmotifs.sources.tables import read_ranked_patterns


def active_dictionary(spark: SparkSession, tables_dir: str, top_k: int = DEFAULTS.top_k) -> DataFrame:
    """Distinct patterns among the newest 2 * top_k rows of the ranked-pattern table."""
    return dic.active_dictionary(read_ranked_patterns(spark, tables_dir), 2 * top_k)


def dictionary_by_window(spark: SparkSession, tables_dir: str, top_k: int = DEFAULTS.top_k) -> DataFrame:
    """For every ranking time, the dictionary current from then until the next ranking time."""
    return dic.dictionary_by_time(read_ranked_patterns(spark, tables_dir), 2 * top_k)


ACTIVE_DICTIONARY_SQL = """
SELECT DISTINCT pattern FROM (
  SELECT pattern FROM ranked_patterns ORDER BY time DESC, score DESC, pattern LIMIT 40)
"""

# The dictionary of every ranking time T, built naively from all rows with time <= T.
DICTIONARY_BY_TIME_SQL = """
WITH times AS (SELECT DISTINCT time AS t FROM ranked_patterns),
newest AS (
  SELECT times.t, r.pattern,
         row_number() OVER (PARTITION BY times.t ORDER BY r.time DESC, r.score DESC, r.pattern) AS rn
  FROM times JOIN ranked_patterns r ON r.time <= times.t)
SELECT DISTINCT t, pattern FROM newest WHERE rn <= 40
"""

DICTIONARY_BY_WINDOW_SQL = f"""
WITH times AS (SELECT t, lead(t) OVER (ORDER BY t) AS next_t FROM (SELECT DISTINCT time AS t FROM ranked_patterns))
SELECT d.t AS valid_from, times.next_t AS valid_to, d.pattern
FROM ({DICTIONARY_BY_TIME_SQL}) d JOIN times USING (t)
"""
