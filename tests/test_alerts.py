import pytest
from logmotifs.plans import alerts
from tests.conftest import tables_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_rate_changes_match_duckdb(spark, which):
    assert_same(alerts.pattern_rate_changes(spark, tables_dir(which)), tables_dir(which), alerts.PATTERN_RATE_CHANGES_SQL)
