"""Jobs for finding out what went wrong: what a release changed, and the history of whatever an error names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmotifs.operators import mining
from logmotifs.params import DEFAULTS
from logmotifs.plans.messages import DECODED_MESSAGES_SQL, decoded
from logmotifs.plans.mining import PHRASE_OCCURRENCES_SQL
from logmotifs.sources.tables import MESSAGE_KEY
from logmotifs.storage import broadcast_if_small, cut_lineage

RELEASE = dt.datetime(2026, 3, 2, 9, 0, tzinfo=dt.timezone.utc)
ERROR = "ERROR"
# Names of containers, chunks, hosts, addresses and the like; they also hold a digit and something else.
NAME = "[A-Za-z0-9_.-]{6,}"


def compare_releases(spark: SparkSession, tables_dir: str, release: dt.datetime = RELEASE,
                     min_occurrence: int = DEFAULTS.min_occurrence, max_tokens: int = DEFAULTS.max_tokens) -> DataFrame:
    """Phrases of the traffic before and after a release: ``pattern, before, after, change``.

    change compares the occurrences per message of both periods; it is null for phrases that only the second one has.
    """
    logs = decoded(spark, tables_dir).where("log IS NOT NULL")
    lines = cut_lineage(logs.select(*MESSAGE_KEY, "log", F.coalesce(F.col("event_time") >= F.lit(release), F.lit(True)).alias("later")))
    first, second = lines.agg(F.count_if(~F.col("later")), F.count_if("later")).first()
    counts = mining.frequent_patterns_in_two_periods(lines, MESSAGE_KEY, min_occurrence, max_tokens)
    rate = lambda name, messages: F.try_divide(F.col(name), F.lit(messages))
    return counts.withColumn("change", F.try_divide(F.coalesce(rate("after", second), F.lit(0.0)), rate("before", first)))


def trace_failures(spark: SparkSession, tables_dir: str, recurring: int = DEFAULTS.min_occurrence) -> DataFrame:
    """All messages about everything that an error names: ``identifier, event_time, topic, partition, offset, log``.

    Names that ``recurring`` or more messages hold are ordinary text. They are counted before anything is joined, so no
    name brings more messages than that together.
    """
    messages = cut_lineage(decoded(spark, tables_dir).where("log IS NOT NULL").select(*MESSAGE_KEY, "event_time", "log"))
    found = F.array_distinct(F.regexp_extract_all("log", F.lit(NAME), F.lit(0)))
    telling = F.filter(found, lambda name: name.rlike("[0-9]") & name.rlike("[^0-9]"))
    named = messages.select(*MESSAGE_KEY, F.col("log").contains(ERROR).alias("error"), F.explode(telling).alias("identifier"))
    counts = named.groupBy("identifier").agg(F.count(F.lit(1)).alias("n"), F.max("error").alias("failed"))
    failed = cut_lineage(counts.where((F.col("n") >= 2) & (F.col("n") < recurring) & F.col("failed")).select("identifier"))
    history = named.drop("error").join(broadcast_if_small(failed), "identifier", "left_semi")
    return history.join(messages, MESSAGE_KEY).select("identifier", "event_time", *MESSAGE_KEY, "log")


COMPARE_RELEASES_SQL = f"""
WITH logs AS (
  SELECT topic, "partition", "offset", event_time >= TIMESTAMP '2026-03-02 09:00:00' AS later
  FROM ({DECODED_MESSAGES_SQL}) WHERE log IS NOT NULL),
messages AS (SELECT count(*) FILTER (NOT later) AS first, count(*) FILTER (later) AS second FROM logs),
counts AS (
  SELECT pattern, count(*) FILTER (NOT later) AS before, count(*) FILTER (later) AS after
  FROM ({PHRASE_OCCURRENCES_SQL}) JOIN logs USING (topic, "partition", "offset") GROUP BY pattern HAVING count(*) >= 300)
SELECT pattern, before, after, CASE WHEN before = 0 THEN NULL WHEN after = 0 THEN 0 ELSE (after / second) / (before / first) END AS change
FROM counts, messages
"""

TRACE_FAILURES_SQL = f"""
WITH messages AS MATERIALIZED (
  SELECT topic, "partition", "offset", event_time, log FROM ({DECODED_MESSAGES_SQL}) WHERE log IS NOT NULL),
named AS (
  SELECT *, unnest(list_distinct(regexp_extract_all(log, '[A-Za-z0-9_.-]+'))) AS identifier FROM messages),
telling AS (
  SELECT *, count(*) OVER (PARTITION BY identifier) AS n, bool_or(contains(log, 'ERROR')) OVER (PARTITION BY identifier) AS failed
  FROM named WHERE length(identifier) >= 6 AND regexp_matches(identifier, '[0-9]') AND regexp_matches(identifier, '[^0-9]'))
SELECT identifier, event_time, topic, "partition", "offset", log FROM telling WHERE failed AND n BETWEEN 2 AND 299
"""
