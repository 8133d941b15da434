"""The physical plans have the shape the jobs are designed for."""

from logmotifs.operators import mining as mining_operators
from logmotifs.plans import matching, mining, reporting
from tests.conftest import tables_dir


def plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_mining_runs_in_the_jvm_with_partial_aggregation(spark):
    p = plan(mining.phrase_counts(spark, tables_dir("sf0.001")))
    assert "EvalPython" not in p
    assert "Generate" in p
    assert p.count("HashAggregate") >= 2
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in p


def test_top_k_is_limited_per_task_before_the_shuffle(spark):
    p = plan(mining_operators.top_patterns(mining.score_patterns(spark, tables_dir("sf0.001"))))
    assert "WindowGroupLimit" in p


def test_static_dictionary_is_broadcast(spark):
    p = plan(matching.match_seed_table(spark, tables_dir("sf0.001")))
    assert "BroadcastNestedLoopJoin" in p
    assert "EvalPython" not in p


def test_tail_filters_reach_the_scan(spark):
    p = plan(reporting.tail_delta(spark, tables_dir("sf0.001"), cursor=10))
    assert "PushedFilters" in p
    assert "GreaterThan(id,10)" in p


def test_frequent_tokens_are_a_broadcast_semi_join(spark):
    p = plan(mining.frequent_patterns(spark, tables_dir("sf0.001"), min_occurrence=5))
    assert "BroadcastHashJoin" in p
    assert "LeftSemi" in p
    assert "EvalPython" not in p
