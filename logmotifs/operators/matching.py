"""Literal substring matching of log lines against a dictionary of patterns.

A line and a pattern give one hit when the pattern occurs anywhere in the line,
case-sensitive and ignoring token boundaries, however often it occurs.  The empty
pattern occurs in every line.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmotifs.functions.text import contains_literal
from logmotifs.functions.time import bucket_start, seconds
from logmotifs.operators.scan import running_max_before
from logmotifs.storage import broadcast_if_small, cut_lineage

# Bytes of patterns that are sent to every executor at a time.
PART_BYTES = 4 << 20
# Characters in a row that lead from a line to the patterns it may hold, and patterns from which that pays off.
GRAM = 5
INDEXED_FROM = 1_000


def distinct_patterns(dictionary: DataFrame) -> DataFrame:
    """Distinct non-null patterns exactly as stored: no trimming, case folding or normalisation."""
    return dictionary.select("pattern").where(F.col("pattern").isNotNull()).distinct()


def match_bounded(lines: DataFrame, patterns: DataFrame) -> DataFrame:
    """Hits of lines against a dictionary known to be small: broadcast it and test every pattern per line."""
    return lines.join(F.broadcast(patterns), contains_literal(F.col("log"), F.col("pattern")))


def _grams(text: Column) -> Column:
    """Hashes of the distinct runs of ``GRAM`` characters in a text of at least that length."""
    starts = F.sequence(F.lit(1), F.length(text) - GRAM + 1)
    return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.substring(text, i, F.lit(GRAM)))))


def rarest_grams(lines: DataFrame, patterns: DataFrame) -> DataFrame:
    """``gram, pattern``: of each pattern's runs of characters the one that the fewest lines hold."""
    held = cut_lineage(patterns.select("pattern", F.explode(_grams(F.col("pattern"))).alias("gram")))
    asked = broadcast_if_small(cut_lineage(held.select("gram").distinct()))
    counts = _line_grams(lines.select("log")).join(asked, "gram", "left_semi").groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct(F.coalesce("n", F.lit(0)), "gram")
    return held.join(counts, "gram", "left").groupBy("pattern").agg(F.min_by("gram", order).alias("gram"))


def _line_grams(lines: DataFrame) -> DataFrame:
    return lines.where(F.length("log") >= GRAM).select("*", F.explode(_grams(F.col("log"))).alias("gram"))


def match(lines: DataFrame, dictionary: DataFrame, part_bytes: int = PART_BYTES, indexed_from: int = INDEXED_FROM) -> DataFrame:
    """Hits of ``lines`` (with a ``log`` column) against a dictionary of any size.

    The dictionary is matched in parts of about ``part_bytes``, by pattern hash, so no
    executor ever holds more of it.  An ordinary dictionary is one part.

    A line is tested with every pattern of a small dictionary.  From ``indexed_from``
    patterns on, it is tested only with those whose rarest run of characters it holds,
    and with the few that are too short to have one.
    """
    patterns = distinct_patterns(dictionary)
    count, size = patterns.agg(F.count(F.lit(1)), F.sum(F.octet_length("pattern") + F.lit(16))).first()
    parts = max(1, math.ceil((size or 0) / part_bytes))
    part = F.pmod(F.xxhash64("pattern"), F.lit(parts))
    short, long = patterns, None
    if count >= indexed_from:
        short = patterns.where(F.length("pattern") < GRAM)
        long = cut_lineage(rarest_grams(lines, patterns.where(F.length("pattern") >= GRAM)))
    out = None
    for number in range(parts):
        found = match_bounded(lines, short.where(part == number))
        if long is not None:
            met = _line_grams(lines).join(F.broadcast(long.where(part == number)), "gram")
            found = found.unionByName(met.where(contains_literal(F.col("log"), F.col("pattern"))).drop("gram"))
        out = found if out is None else out.unionByName(found)
    return out


def with_current_dictionary(messages: DataFrame, dictionaries: DataFrame, entry: Column, bucket_s: int = 60) -> DataFrame:
    """Each message with ``entries``: the dictionary current at its record time, as an ordered array of ``entry``.

    ``dictionaries`` holds ``valid_from, valid_to, pattern``: the dictionary that is
    current from valid_from until valid_to (exclusive; null = still current).  A
    message at event_time t sees the entries with valid_from <= t < valid_to; one that
    sees none is left out.

    Every time bucket that holds messages gets the dictionaries current in it: the one
    from before its start, found by a running maximum over bucket starts and ranking
    times together, and those that begin within it.  A dictionary is one row with its
    patterns in an array, so the table follows the number of busy buckets and ranking
    times, however far apart they are.  ``messages`` are read twice.
    """
    us = seconds(bucket_s)
    current = F.coalesce(F.col("valid_from") < F.col("valid_to"), F.lit(True))
    valid = dictionaries.where(current & F.col("pattern").isNotNull())
    lists = cut_lineage(valid.groupBy("valid_from", "valid_to").agg(F.sort_array(F.collect_set(entry)).alias("entries")))
    busy = messages.select(bucket_start(F.col("event_time"), us).alias("at")).distinct().where(F.col("at").isNotNull())
    begins = lists.select(F.col("valid_from").alias("at"), F.col("valid_from").alias("begin"), F.lit(0).alias("busy"))
    marks = begins.unionByName(busy.select("at", F.lit(None).cast("timestamp").alias("begin"), F.lit(1).alias("busy")))
    placed = running_max_before(marks, ["at", "busy"], "begin", F.to_date("at"), "before").where(F.col("busy") == 1)
    first = placed.select(F.col("at").alias("bucket"), F.col("before").alias("valid_from"))
    within = lists.select(bucket_start(F.col("valid_from"), us).alias("bucket"), "valid_from").join(busy.select(F.col("at").alias("bucket")), "bucket", "left_semi")
    known = first.unionByName(within).distinct().join(lists, "valid_from")
    seen = (F.col("valid_from") <= F.col("event_time")) & F.coalesce(F.col("event_time") < F.col("valid_to"), F.lit(True))
    joined = messages.withColumn("bucket", bucket_start(F.col("event_time"), us)).join(known, "bucket").where(seen)
    return joined.select(*messages.columns, "entries")


def match_as_of(messages: DataFrame, dictionaries: DataFrame, bucket_s: int = 60) -> DataFrame:
    """Match each message against the dictionary current at its record time."""
    joined = with_current_dictionary(messages, dictionaries, F.col("pattern"), bucket_s)
    found = F.filter("entries", lambda pattern: contains_literal(F.col("log"), pattern))
    return joined.select(*messages.columns, F.explode(found).alias("pattern"))


def label_as_of(messages: DataFrame, dictionaries: DataFrame, bucket_s: int = 60) -> DataFrame:
    """Label each message with the best-scored pattern it contains of the dictionary current at its record time.

    ``dictionaries`` also holds ``score``; of equal scores the first pattern counts.  Messages without any are left out.
    """
    entry = F.struct((-F.col("score")).alias("order"), "pattern")
    joined = with_current_dictionary(messages, dictionaries, entry, bucket_s)
    found = F.filter("entries", lambda x: contains_literal(F.col("log"), x["pattern"]))
    return joined.select(*messages.columns, F.get(found, F.lit(0))["pattern"].alias("label")).where(F.col("label").isNotNull())
