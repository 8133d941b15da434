"""Message types against direct statements, and near errors across blocks of line numbers."""

import random

import pytest

from logmotifs.functions.templates import VARIABLE_WORD, outline, with_template
from logmotifs.functions.text import OUTER_WHITESPACE
from logmotifs.plans import templates
from tests.conftest import tables_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_types_and_precursors_match_duckdb(spark, which):
    assert assert_same(templates.log_templates(spark, tables_dir(which)), tables_dir(which), templates.LOG_TEMPLATES_SQL)
    assert assert_same(templates.error_precursors(spark, tables_dir(which)), tables_dir(which), templates.ERROR_PRECURSORS_SQL)


def test_variable_words_and_repeated_pairs(spark):
    texts = {"at f1 at f2 at f3": "at <*>" + " at", "a a a b": "a a b", " 　": None, "x y7 z": "x <*> z", "٣ 1": "٣ <*>", None: None}
    lines = spark.createDataFrame([(text,) for text in texts], "line string")
    got = {row.line: row.template for row in with_template(lines, "line").collect()}
    assert got == {text: template for text, template in texts.items() if template}


def test_outlines_keep_the_template(spark):
    pick = random.Random(3)
    texts = ["".join(pick.choices("a:b07\t \u3000\x85é٣<*>", k=pick.randrange(25))) for _ in range(3000)]
    lines = spark.createDataFrame([(text, text) for text in texts], "line string, text string")
    both = with_template(lines, "line").withColumnRenamed("template", "want").withColumn("text", outline("text"))
    assert with_template(both, "text").where("template = want").count() == both.count() > 2000
    same = spark.createDataFrame([(f"job {i} took {i}ms\tat x{i}",) for i in range(100)], "line string")
    assert same.select(outline("line")).distinct().count() == 1


def test_errors_are_near_across_blocks_and_gaps(spark, monkeypatch):
    monkeypatch.setattr(templates, "LINE_BLOCK", 7)
    pick = random.Random(5)
    files = {name: sorted(pick.sample(range(1, 900), 250)) for name in "ab"}
    rows = [(name, at, pick.random() < 0.05) for name, numbers in files.items() for at in numbers]
    got = {(row.object_key, row.line_no): row.near for row in
           templates.near_errors(spark.createDataFrame(rows, "object_key string, line_no long, error boolean")).collect()}
    want = {}
    for name in files:
        own = [row for row in rows if row[0] == name]
        want |= {row[:2]: any(later[2] for later in own[i + 1 : i + 11]) for i, row in enumerate(own)}
    assert got == want


def test_every_white_space_character_parts_words(spark):
    """Made-up lines: only those with other characters than plain ASCII ones are rewritten before words are looked for."""
    lines = spark.createDataFrame([(f"a1{space}b{space}{space}c2{space}é",) for space in OUTER_WHITESPACE], "line string")
    assert {row.template for row in with_template(lines, "line").collect()} == {"<*> b <*> é"}
    assert len(VARIABLE_WORD) < 30  # long character classes take most of the time
