import pytest

from logmotifs.operators import mining as operators
from logmotifs.plans import messages, mining
from tests.oracle import assert_same

CASES = [
    (messages.decode_envelopes, messages.DECODE_ENVELOPES_SQL),
    (messages.envelope_rejects, messages.ENVELOPE_REJECTS_SQL),
    (mining.token_positions, mining.TOKEN_POSITIONS_SQL),
    (mining.phrase_occurrences, mining.PHRASE_OCCURRENCES_SQL),
    (mining.phrase_counts, mining.PHRASE_COUNTS_SQL),
    (mining.frequent_patterns, mining.FREQUENT_PATTERNS_SQL),
    (mining.score_patterns, mining.SCORE_PATTERNS_SQL),
    (mining.top_patterns, mining.TOP_PATTERNS_SQL),
    (mining.window_counts, mining.WINDOW_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_duckdb(spark, which, job, sql):
    from tests.conftest import tables_dir

    d = tables_dir(which)
    assert_same(job(spark, d), d, sql)


def test_pruned_equals_one_pass(spark, odd_dir):
    one = mining.frequent_patterns(spark, odd_dir, min_occurrence=40)
    pruned = mining.frequent_patterns_pruned(spark, odd_dir, min_occurrence=40)
    a = sorted(map(tuple, one.collect()))
    b = sorted(map(tuple, pruned.collect()))
    assert a == b
    assert len(a) > 0


def test_phrases_are_counted_in_more_tasks_when_there_are_more_lines(spark):
    """Made-up lines: doubled spaces, a tab, a repeated phrase and a line longer than the longest phrase."""
    logs = ["x x x", "a  b", "a b", "a\tb c", "", " x x", "1 2 3 4 5 6 7 8 9 10 11 12"]
    lines = spark.createDataFrame([(60, log) for log in logs], "at long, log string").selectExpr("timestamp_seconds(at) AS window_end", "log")
    counts = operators.phrase_counts(lines, part_bytes=40)
    assert counts.rdd.getNumPartitions() == 4
    rows = {row["pattern"]: (row["num_tokens"], row["occurrence"]) for row in counts.collect()}
    assert counts.count() == len(rows)
    assert (rows["x"], rows["x x"], rows["x x x"]) == ((1, 5), (2, 3), (3, 1))
    assert (rows["a"], rows["a  b"], rows["a b"], rows["a\tb c"]) == ((1, 2), (2, 1), (2, 1), (2, 1))
    assert rows["3 4 5 6 7 8 9 10 11 12"] == (10, 1) and "1 2 3 4 5 6 7 8 9 10 11" not in rows


def test_a_lines_tokens_are_not_sent_to_other_tasks(spark, monkeypatch):
    """Made-up lines; only the lines themselves and the counts of phrases are moved."""
    monkeypatch.setattr(operators, "PART_BYTES", 100)
    lines = spark.range(40).selectExpr("id", "timestamp_seconds(id - id) AS window_end", "'a b ' || id AS log")
    found = operators.frequent_patterns_by_runs(lines, ["id"], min_occurrence=30)
    assert sorted(row["pattern"] for row in found.collect()) == ["a", "a b", "b"]
    plan = found._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 2 and "REPARTITION_BY_NUM" in plan


def test_counts_are_added_up_in_more_tasks_when_there_are_more_lines(spark, monkeypatch):
    """Made-up lines; each task gets the same share of them however many there are."""
    lines = spark.range(60).selectExpr("id", "timestamp_seconds(id % 2) AS window_end", "'a b a ' || id AS log")
    plans = operators.frequent_patterns_by_runs, operators.frequent_patterns_levelwise
    rows = lambda found: sorted(map(tuple, found.select("window_end", "pattern", "num_tokens", "occurrence").collect()))
    few = [rows(plan(lines, ["id"], min_occurrence=30)) for plan in plans]
    monkeypatch.setattr(operators, "PART_BYTES", 20)
    many = [plan(lines, ["id"], min_occurrence=30) for plan in plans]
    assert [rows(found) for found in many] == few and few[0] == few[1] and len(few[0]) == 10
    assert many[0].rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    periods = operators.frequent_patterns_in_two_periods(lines.selectExpr("id", "log", "id >= 20 AS later"), ["id"], min_occurrence=60)
    assert {tuple(row) for row in periods.collect()} == {("a", 40, 80), ("b", 20, 40), ("a b", 20, 40), ("b a", 20, 40), ("a b a", 20, 40)}


def test_phrases_are_cut_once_for_equal_lines_of_a_part(spark, monkeypatch):
    """Made-up lines that differ only in a number, in four windows."""
    monkeypatch.setattr(operators, "PART_BYTES", 100)
    lines = spark.range(400).selectExpr("id", "timestamp_seconds(id % 4) AS window_end", "'a b ' || id AS log")
    _, runs = operators._frequent_token_runs(lines, ["id"], 50, operators._parts(lines, 100))
    rows = runs.selectExpr("_part", "window_end", "lines").collect()
    parts = {row["_part"] for row in rows}
    assert sum(row["lines"] for row in rows) == 400
    assert len(parts) > 50 and len(rows) <= len(parts) + 3  # a part holds one window, or the end of one and the start of the next
