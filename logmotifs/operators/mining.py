"""Frequent phrase mining per time window.

A token is a maximal run of characters other than U+0020; a phrase is 1 to
``max_tokens`` consecutive tokens cut verbatim from its line, inner spacing kept.
Counts are of positions (overlaps count), per epoch-aligned window of record time.

Three equivalent plans are offered:

* one pass: bring what follows each token together by window and token, then cut and
  count every phrase there, keep those at or above the threshold (also the only plan
  for counts without a threshold);
* by runs: count single tokens first and cut phrases only inside runs of frequent
  tokens, so phrases holding a rare token are never built or shuffled;
* level-wise: count single tokens, then grow only occurrences whose prefix is
  frequent, one token per level (Apriori).  Every occurrence of a phrase is an
  occurrence of its prefix, so pruning never changes the answer; it shrinks the
  shuffled data when most phrases are rare.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmotifs.functions.text import phrase, pieces, token_of
from logmotifs.functions.time import bucket_end, seconds
from logmotifs.params import DEFAULTS
from logmotifs.storage import VALUE_BYTES, broadcast_if_small, cut_lineage

# Bytes of lines whose phrases one task counts at a time; the phrases take about a hundred times as much.
PART_BYTES = 2 << 20
# Parts of the lines whose counts of phrases one task adds up.
PARTS_ADDED = 4


def _parts(lines: DataFrame, part_bytes: int) -> int:
    """Partitions to deal the lines' phrases into, so that a task's share stays the same however many lines there are."""
    size = lines.agg(F.sum(F.octet_length("log") + F.lit(VALUE_BYTES))).first()[0]
    return max(1, math.ceil((size or 0) / part_bytes))


def with_window_end(lines: DataFrame, window_s: int = DEFAULTS.mine_window_s, ts: str = "event_time") -> DataFrame:
    return lines.withColumn("window_end", bucket_end(F.col(ts), seconds(window_s)))


def token_positions(lines: DataFrame, keys: list[str]) -> DataFrame:
    """One row per token of each line: ``keys + [pos, token]``, pos 1-based.  Null or blank lines give nothing."""
    exploded = lines.select(*keys, F.posexplode(pieces(F.col("log"))).alias("pos0", "piece"))
    return exploded.select(*keys, (F.col("pos0") + 1).cast("int").alias("pos"), token_of(F.col("piece")).alias("token"))


def phrase_occurrences(lines: DataFrame, keys: list[str], max_tokens: int = DEFAULTS.max_tokens) -> DataFrame:
    """Every phrase of 1..max_tokens tokens at every start position: ``keys + [pos, num_tokens, pattern]``."""
    with_pieces = lines.select(*keys, pieces(F.col("log")).alias("pieces"))
    starts = with_pieces.select(*keys, "pieces", F.posexplode("pieces").alias("pos0", "piece"))
    longest = F.least(F.lit(max_tokens), F.size("pieces") - F.col("pos0"))
    spans = starts.select(
        *keys,
        "pieces",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        F.explode(F.sequence(F.lit(1), longest)).alias("num_tokens"),
    )
    return spans.select(
        *keys,
        "pos",
        F.col("num_tokens").cast("int").alias("num_tokens"),
        phrase(F.col("pieces"), F.col("pos"), F.col("num_tokens")).alias("pattern"),
    )


def phrase_counts(lines: DataFrame, max_tokens: int = DEFAULTS.max_tokens, part_bytes: int = PART_BYTES) -> DataFrame:
    """Occurrences of every phrase per window: ``window_end, pattern, num_tokens, occurrence``.

    ``lines`` needs ``window_end`` and ``log`` and is read twice.  Most phrases are rare,
    so counting them before the shuffle would fill the memory and save little.  Instead
    the longest phrase from each token is sent to the task for its window and first
    token, where all shorter ones from there are cut from it and counted.
    """
    split = lines.select("window_end", pieces(F.col("log")).alias("pieces"))
    starts = split.select("window_end", F.inline(F.transform("pieces", lambda piece, i: F.struct(
        F.hash(token_of(piece)).alias("_first"),
        phrase(F.col("pieces"), i + 1, F.lit(max_tokens)).alias("_longest"),
        F.least(F.lit(max_tokens), F.size("pieces") - i).alias("_tokens")))))
    dealt = starts.repartition(_parts(lines, part_bytes), "window_end", "_first")
    cut = dealt.select("window_end", "_first", "_longest", F.explode(F.sequence(F.lit(1), F.col("_tokens"))).alias("num_tokens"))
    longest, length = F.col("_longest"), F.col("num_tokens")
    spaced = phrase(pieces(longest), F.lit(1), length)
    pattern = F.when(longest.contains("  "), spaced).otherwise(F.call_function("substring_index", longest, F.lit(" "), length))
    counts = cut.select("window_end", "_first", "num_tokens", pattern.alias("pattern")).groupBy(
        "window_end", "_first", "num_tokens", "pattern").agg(F.count(F.lit(1)).alias("occurrence"))
    return counts.select("window_end", "pattern", "num_tokens", "occurrence")


def frequent_patterns(lines: DataFrame, min_occurrence: int = DEFAULTS.min_occurrence,
                      max_tokens: int = DEFAULTS.max_tokens) -> DataFrame:
    """One-pass mining: all phrases with at least ``min_occurrence`` occurrences in their window."""
    return phrase_counts(lines, max_tokens).where(F.col("occurrence") >= min_occurrence)


def _tokens(lines: DataFrame, keys: list[str]) -> DataFrame:
    tokens = lines.select(*keys, "window_end", F.posexplode(pieces(F.col("log"))).alias("pos0", "piece"))
    return tokens.withColumn("token", token_of(F.col("piece")))


def _adding_tasks(lines: DataFrame, parts: int) -> int | None:
    """Tasks to add up the counts of phrases in, or None if the usual number of tasks is enough."""
    tasks = math.ceil(parts / PARTS_ADDED)
    return tasks if tasks > int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def _dealt(lines: DataFrame, keys: list[str], parts: int) -> DataFrame:
    """Lines dealt into ``parts``, with ``_part``, the same number for all lines of a task.

    Many lines are dealt window by window, so that a part holds lines of few windows, which have much in common.  A window
    gets as many parts as its lines need, and a line's key decides which of them it goes to.
    """
    if not _adding_tasks(lines, parts):
        return lines.repartition(parts, *keys).withColumn("_part", F.lit(0))  # nothing is counted by part
    sizes = lines.groupBy(F.col("window_end").alias("_window")).agg(F.sum(F.octet_length("log") + F.lit(VALUE_BYTES)).alias("_size"))
    before = Window.orderBy("_window").rowsBetween(Window.unboundedPreceding, -1)
    windows = broadcast_if_small(cut_lineage(sizes.withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0)))))
    share = F.pmod(F.xxhash64(*keys), F.lit(1 << 20)) / F.lit(1 << 20)
    part = F.least(F.floor((F.col("_start") + share * F.col("_size")) / F.lit(PART_BYTES)), F.lit(parts - 1)).cast("int")
    placed = lines.join(windows, F.col("window_end").eqNullSafe(F.col("_window"))).withColumn("_part", part)
    return placed.drop("_window", "_size", "_start").repartitionById(parts, "_part")


def _frequent_token_runs(lines: DataFrame, keys: list[str], min_occurrence: int, parts: int,
                         carried: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Frequent single tokens per window, and the lines' frequent-token positions as sorted run arrays.

    Positions are chosen by a hash of window and token, which is small enough to send to every task.  A rare token that
    shares a hash does no harm, as the phrases that hold it are counted like all others.  Lines are dealt into ``parts``
    by key first, so a line's positions are already together.

    Lines that differ only in rare tokens, such as ids and numbers, have the same run.  If there are many lines, equal
    runs in a part are given once; ``lines`` tells how many lines have it and ``_part`` which part it is in.  Lines with
    different values of the keys in ``carried`` stay apart.
    """
    singles = cut_lineage(
        _tokens(lines, []).groupBy("window_end", "token").agg(F.count(F.lit(1)).alias("occurrence"))
        .where(F.col("occurrence") >= min_occurrence))
    name = F.xxhash64("window_end", "token").alias("_name")
    keep = broadcast_if_small(singles.select(name))
    kept = _tokens(_dealt(lines, keys, parts), [*keys, "_part"]).withColumn("_name", name).join(keep, "_name", "left_semi")
    runs = kept.groupBy(*keys, "_part", "window_end").agg(F.sort_array(F.collect_list(F.struct("pos0", "piece"))).alias("run"))
    if not _adding_tasks(lines, parts):
        return singles, runs.withColumn("lines", F.lit(1))
    return singles, runs.groupBy("_part", "window_end", *carried, "run").agg(F.count(F.lit(1)).alias("lines"))


def _starts(runs: DataFrame, longest: int, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per run entry: ``window_end, next``, the entry and up to ``longest - 1`` that follow it.

    A row carries only what a phrase from there can hold, so a very long line costs no more per token than a short one.
    """
    following = F.transform("run", lambda _, i: F.slice("run", i + 1, longest))
    return runs.select("window_end", *carried, F.explode(following).alias("next"))


def _is_phrase(length: Column) -> Column:
    """The first ``length`` entries of ``next`` exist and stand side by side in their line."""
    last = F.get(F.col("next"), length - 1)
    return last["pos0"] - F.col("next")[0]["pos0"] == length - 1


def _run_phrase(length: Column) -> Column:
    """The verbatim phrase of the first ``length`` entries of ``next``."""
    return F.ltrim(F.array_join(F.slice(F.col("next")["piece"], F.lit(1), length), ""))


def _count(phrases: DataFrame, by: list[str], parts: int, **counts: Column) -> DataFrame:
    """Aggregate counts of phrases whose lines lie in ``parts``.

    If Spark would give a task too many phrases, they are counted within each part, and these counts are added up in more
    tasks the more parts there are.  The memory of a task then does not grow with the lines.
    """
    tasks = _adding_tasks(phrases, parts)
    named = [count.alias(name) for name, count in counts.items()]
    if not tasks:
        return phrases.groupBy(*by).agg(*named)
    counted = phrases.groupBy("_part", *by).agg(*named).repartition(tasks, *by)
    return counted.groupBy(*by).agg(*(F.sum(name).alias(name) for name in counts))


def _phrases_of_frequent_tokens(lines: DataFrame, keys: list[str], min_occurrence: int, max_tokens: int, parts: int,
                                carried: tuple[str, ...] = ()) -> DataFrame:
    """Phrases of frequent tokens where they occur: ``_part, lines, window_end, num_tokens, pattern`` and the keys in ``carried``.

    A row stands for an occurrence in each of ``lines`` equal lines.
    """
    _, runs = _frequent_token_runs(lines, keys, min_occurrence, parts, carried)
    carried = ("_part", "lines", *carried)
    spans = _starts(runs, max_tokens, carried).select(
        "window_end", *carried, "next", F.explode(F.sequence(F.lit(1), F.size("next"))).alias("num_tokens"))
    return spans.where(_is_phrase(F.col("num_tokens"))).select(
        "window_end",
        *carried,
        F.col("num_tokens").cast("int").alias("num_tokens"),
        _run_phrase(F.col("num_tokens")).alias("pattern"),
    )


def frequent_patterns_in_two_periods(lines: DataFrame, keys: list[str], min_occurrence: int = DEFAULTS.min_occurrence,
                                     max_tokens: int = DEFAULTS.max_tokens) -> DataFrame:
    """``pattern, before, after``: phrases that are frequent in all lines together, counted in two periods.

    ``lines`` holds ``later``, whether a line belongs to the second period, besides its keys and ``log``.
    """
    whole = lines.withColumn("window_end", F.timestamp_seconds(F.lit(0)))  # both periods are one window
    parts = _parts(whole, PART_BYTES)
    phrases = _phrases_of_frequent_tokens(whole, [*keys, "later"], min_occurrence, max_tokens, parts, ("later",))
    counted = lambda period: F.sum(F.when(period, F.col("lines")).otherwise(0))
    counts = _count(phrases, ["pattern"], parts, before=counted(~F.col("later")), after=counted(F.col("later")))
    return counts.where(F.col("before") + F.col("after") >= min_occurrence)


def frequent_patterns_by_runs(lines: DataFrame, keys: list[str], min_occurrence: int = DEFAULTS.min_occurrence,
                              max_tokens: int = DEFAULTS.max_tokens) -> DataFrame:
    """Frequent phrases built only from runs of frequent tokens; same rows as ``frequent_patterns``.

    Every occurrence of a phrase holds, at its own position, an occurrence of each of
    its tokens, so a phrase is never more frequent than its rarest token.  Single
    tokens are counted first; only positions of frequent tokens are kept (a semi
    join) and regrouped per line (``keys`` identify a line, so a group is one line);
    phrases are then cut only inside runs of consecutive kept positions, once for
    equal runs of a part.  Phrases with
    an id, number or address in them are never built or shuffled, which is most of
    what a one-pass count would send through the shuffle.  ``lines`` are read twice.
    """
    parts = _parts(lines, PART_BYTES)
    phrases = _phrases_of_frequent_tokens(lines, keys, min_occurrence, max_tokens, parts)
    counts = _count(phrases, ["window_end", "pattern", "num_tokens"], parts, occurrence=F.sum("lines"))
    return counts.where(F.col("occurrence") >= min_occurrence)


def frequent_patterns_levelwise(lines: DataFrame, keys: list[str], min_occurrence: int = DEFAULTS.min_occurrence,
                                max_tokens: int = DEFAULTS.max_tokens) -> DataFrame:
    """Breadth-first mining: level n+1 grows only the occurrences of frequent level-n phrases.

    Level 1 is the frequent tokens; every later occurrence lies inside a run of
    frequent tokens, so the runs (one sorted array
    for equal lines; ``keys`` identify a line) are materialised once in the shared checkpoint folder and each level
    explodes only run positions whose next n entries are consecutive, keeps those
    whose n-token prefix is frequent (semi join) and counts the (n+1)-token phrases.
    Each level is materialised, so level ten does not carry the plan of the nine
    before it.
    """
    parts = _parts(lines, PART_BYTES)
    singles, runs = _frequent_token_runs(lines, keys, min_occurrence, parts)
    level = singles.select("window_end", F.col("token").alias("pattern"), F.lit(1).alias("num_tokens"),
                           "occurrence")
    runs = cut_lineage(runs)
    levels = [level]
    for n in range(1, max_tokens):
        if level.isEmpty():
            break
        survivors = broadcast_if_small(level.select("window_end", F.col("pattern").alias("prefix")))
        grown = (
            _starts(runs, n + 1, ("_part", "lines")).where(_is_phrase(F.lit(n + 1)))
            .select("_part", "lines", "window_end", _run_phrase(F.lit(n)).alias("prefix"), _run_phrase(F.lit(n + 1)).alias("pattern"))
            .join(survivors, ["window_end", "prefix"], "left_semi")
        )
        level = cut_lineage(
            _count(grown, ["window_end", "pattern"], parts, occurrence=F.sum("lines"))
            .where(F.col("occurrence") >= min_occurrence)
            .select("window_end", "pattern", F.lit(n + 1).alias("num_tokens"), "occurrence"))
        levels.append(level)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def score(frequent: DataFrame) -> Column:
    """occurrence * 2^num_tokens as a DOUBLE."""
    return (F.col("occurrence") * F.pow(F.lit(2.0), F.col("num_tokens"))).cast("double")


def scored_patterns(frequent: DataFrame) -> DataFrame:
    return frequent.withColumn("score", score(frequent))


def top_patterns(scored: DataFrame, top_k: int = DEFAULTS.top_k) -> DataFrame:
    """Best ``top_k`` phrases of each window by score, ties by pattern in code-point order.

    The ``row_number() <= k`` filter lets Spark keep only k rows per window in each
    task before the shuffle (a window-group limit), so a window never gathers more
    than k rows per map task.
    """
    w = Window.partitionBy("window_end").orderBy(F.desc("score"), F.asc("pattern"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_k)
    return ranked.select(
        F.col("window_end").alias("time"),
        "pattern",
        F.col("occurrence").cast("bigint").alias("occurrence"),
        "score",
        F.col("rank").cast("int").alias("rank"),
    )
