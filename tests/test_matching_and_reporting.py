import pytest

from logmotifs.plans import dictionary, matching, reporting
from tests.conftest import tables_dir
from tests.oracle import assert_same

CASES = [
    (dictionary.active_dictionary, dictionary.ACTIVE_DICTIONARY_SQL),
    (dictionary.dictionary_by_window, dictionary.DICTIONARY_BY_WINDOW_SQL),
    (matching.match_seed_table, matching.MATCH_STATIC_DICTIONARY_SQL),
    (matching.match_archived_lines, matching.MATCH_ARCHIVED_LINES_SQL),
    (matching.match_as_of, matching.MATCH_AS_OF_SQL),
    (matching.backfill_rollup, matching.BACKFILL_ROLLUP_SQL),
    (matching.traffic_composition, matching.TRAFFIC_COMPOSITION_SQL),
    (reporting.rollup_per_second, reporting.ROLLUP_PER_SECOND_SQL),
    (reporting.rollup_per_100ms, reporting.ROLLUP_PER_100MS_SQL),
    (reporting.dashboard_minute_series, reporting.DASHBOARD_MINUTE_SERIES_SQL),
    (reporting.tail_delta, reporting.TAIL_DELTA_SQL),
    (reporting.next_cursor, reporting.NEXT_CURSOR_SQL),
    (reporting.tail_new_hits, reporting.TAIL_NEW_HITS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_duckdb(spark, which, job, sql):
    d = tables_dir(which)
    n = assert_same(job(spark, d), d, sql)
    assert n > 0


def test_mine_and_match_loop_low_threshold(spark):
    """With a threshold the small tables reach, mined phrases feed later messages only."""
    d = tables_dir("odd")
    got = matching.mine_and_match_loop(spark, d, min_occurrence=20)
    sql = matching.MINE_AND_MATCH_LOOP_SQL.replace(">= 300", ">= 20")
    assert assert_same(got, d, sql) > 0


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_domain_summaries_match_duckdb(spark, which):
    from logmotifs.plans import mining

    d = tables_dir(which)
    assert assert_same(matching.dictionary_coverage(spark, d), d, matching.DICTIONARY_COVERAGE_SQL) > 0
    assert_same(mining.pattern_lifetimes(spark, d, min_occurrence=20), d,
                mining.PATTERN_LIFETIMES_SQL.replace(">= 300", ">= 20"))
