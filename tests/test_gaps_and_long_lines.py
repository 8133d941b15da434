"""Plans whose size must not follow gaps in time or the length of a line, and tables that are replaced span by span."""

import datetime as dt

from pyspark.sql import functions as F

from logmotifs.operators import matching, mining
from logmotifs.plans import matching as matching_jobs
from logmotifs.plans import reporting
from logmotifs.sources import pattern_tables
from logmotifs.storage import new_folder
from tests.conftest import tables_dir

DAY = dt.datetime(2026, 3, 2)


def test_as_of_match_over_a_year(spark):
    """Dictionaries a year apart cost as much as dictionaries a minute apart."""
    at = lambda *x, **y: DAY + dt.timedelta(*x, **y)
    lists = [(at(0), at(365), "a"), (at(0), at(365), "b"), (at(365), at(365, 30), "c"), (at(365, 30), None, "a"), (at(365, 30), None, "")]
    texts = [(at(-1), "abc"), (at(0), "a"), (at(200), "xbx"), (at(365, 29), "abc"), (at(365, 30), "abc"), (at(900), "b"), (None, "a")]
    dictionaries = spark.createDataFrame(lists, "valid_from timestamp, valid_to timestamp, pattern string")
    messages = spark.createDataFrame(texts, "event_time timestamp, log string")
    found = matching.match_as_of(messages, dictionaries)
    expected = [(t, log, p) for t, log in texts for start, end, p in lists if t and start <= t and (not end or t < end) and p in log]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    rows = found._jdf.queryExecution().optimizedPlan().toString()
    assert "sequence" not in rows


def test_a_very_long_line_of_frequent_tokens(spark):
    line = " ".join(f"t{i % 50}" for i in range(8_000))
    lines = spark.createDataFrame([(1, line), (2, "t1 t2"), (3, "rare t3  t4")], "id long, log string").withColumn("window_end", F.lit(DAY))
    expected = sorted(map(tuple, mining.frequent_patterns(lines, 100).collect()))
    assert len(expected) == 500
    columns = ["window_end", "pattern", "num_tokens", "occurrence"]
    for plan in (mining.frequent_patterns_by_runs, mining.frequent_patterns_levelwise):
        assert sorted(map(tuple, plan(lines, ["id"], 100).select(*columns).collect())) == expected


def rollup_rows(spark, hours, pattern):
    rows = [(DAY + dt.timedelta(hours=h), DAY, pattern, 1) for h in hours]
    return spark.createDataFrame(rows, "window_start timestamp, time timestamp, pattern string, occurrence long")


def test_a_replaced_span_leaves_other_rows(spark):
    path = new_folder(spark, "rollup")
    hour = lambda h: DAY + dt.timedelta(hours=h)
    stored = lambda: sorted((row.window_start, row.pattern) for row in pattern_tables.read_rollup(spark, path).collect())
    pattern_tables.replace_rollup_span(rollup_rows(spark, [1, 8, 20, 30, 50], "old"), path, hour(0), hour(72))
    pattern_tables.replace_rollup_span(rollup_rows(spark, [8], "new"), path, hour(8), hour(9))
    assert stored() == [(hour(1), "old"), (hour(8), "new"), (hour(20), "old"), (hour(30), "old"), (hour(50), "old")]
    pattern_tables.replace_rollup_span(rollup_rows(spark, [], "none"), path, hour(20), hour(49))  # a whole day without hits
    assert stored() == [(hour(1), "old"), (hour(8), "new"), (hour(50), "old")]


def test_backfilling_a_minute_twice_changes_nothing_else(spark):
    d, path = tables_dir("sf0.001"), new_folder(spark, "rollup")
    read = lambda: sorted(map(tuple, pattern_tables.read_rollup(spark, path).collect()))
    whole = sorted(map(tuple, matching_jobs.backfill_rollup(spark, d, target=path).collect()))
    assert whole and read() == whole
    start = whole[len(whole) // 2][0].replace(second=0)
    part = matching_jobs.backfill_rollup(spark, d, target=path, start=start, end=start + dt.timedelta(minutes=1)).collect()
    assert 0 < len(part) < len(whole) and read() == whole
    reporting.rollup_per_second(spark, d, target=path)
    reporting.rollup_per_second(spark, d, target=path)
    assert len(read()) >= reporting.rollup_hits(spark, d).count()
