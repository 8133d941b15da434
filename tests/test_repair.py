"""Repairing a span: against a direct statement, twice in a row, and with everything outside it untouched."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logmotifs.params import Params
from logmotifs.plans.repair import END, START, reprocess_hour
from logmotifs.plans import repair
from logmotifs.sources.pattern_tables import RANKED_TABLE, ROLLUP_TABLE, read_ranked_by_day, read_rollup, replace_rollup_span
from logmotifs.sources.tables import read_ranked_patterns
from logmotifs.storage import new_folder
from tests.conftest import tables_dir
from tests.oracle import assert_same, normalise


def rows(df):
    return normalise(tuple(row) for row in df.collect())


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_counts_match_duckdb(spark, which):
    low = repair.REPROCESS_HOUR_SQL.replace("occurrence >= 300", "occurrence >= 20")
    assert assert_same(reprocess_hour(spark, tables_dir(which), params=Params(min_occurrence=20)), tables_dir(which), low)


def test_only_the_span_changes_and_only_once(spark, small_dir):
    root, few = new_folder(spark, "repair-test"), Params(min_occurrence=20)
    moment = lambda time: F.lit(time).alias("window_start")
    old = [START - dt.timedelta(seconds=1), START, END - dt.timedelta(seconds=1), END]  # two of them lie outside the span
    one = lambda time: spark.range(1).select(moment(time), F.lit(time).alias("time"), F.lit("old").alias("pattern"), F.lit(1).alias("occurrence"))
    stored = one(old[0]).union(one(old[1])).union(one(old[2])).union(one(old[3]))
    replace_rollup_span(stored, f"{root}/{ROLLUP_TABLE}", old[0], END + dt.timedelta(seconds=1))
    first = rows(reprocess_hour(spark, small_dir, root=root, params=few))
    ranked = lambda: rows(read_ranked_by_day(spark, f"{root}/{RANKED_TABLE}"))
    counts = lambda: rows(read_rollup(spark, f"{root}/{ROLLUP_TABLE}"))
    before = ranked(), counts()
    assert rows(reprocess_hour(spark, small_dir, root=root, params=few)) == first
    assert (ranked(), counts()) == before
    assert before[1] == first + rows(one(old[0]).union(one(old[3])))
    outside = ~((F.col("time") > F.lit(START)) & (F.col("time") <= F.lit(END)))
    kept = read_ranked_by_day(spark, f"{root}/{RANKED_TABLE}").where(outside)
    assert rows(kept) == rows(read_ranked_patterns(spark, small_dir).where(outside))


def test_a_broken_window_is_refused(spark, small_dir):
    with pytest.raises(ValueError, match="mining window"):
        reprocess_hour(spark, small_dir, START + dt.timedelta(seconds=1), END)
