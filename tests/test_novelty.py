"""Novel message types against a direct statement, and announced once, in the batch that first brings them."""

import json
from logmotifs.plans import templates
from tests.oracle import assert_same


def test_novel_types_match_duckdb(spark, odd_dir):
    assert assert_same(templates.novel_messages(spark, odd_dir).drop("example"), odd_dir, templates.NOVEL_MESSAGES_SQL)
