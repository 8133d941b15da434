import pytest

from logmotifs.plans import incidents
from tests.conftest import tables_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_releases_match_duckdb(spark, which):
    low = incidents.COMPARE_RELEASES_SQL.replace(">= 300", ">= 25")
    assert assert_same(incidents.compare_releases(spark, tables_dir(which), min_occurrence=25), tables_dir(which), low)


@pytest.mark.parametrize("which, recurring", [("sf0.001", 300), ("sf0.001", 4), ("odd", 300)])
def test_histories_match_duckdb(spark, which, recurring):
    sql = incidents.TRACE_FAILURES_SQL.replace("AND 299", f"AND {recurring - 1}")
    assert assert_same(incidents.trace_failures(spark, tables_dir(which), recurring), tables_dir(which), sql)
