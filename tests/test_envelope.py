"""Decoding of envelopes made up for the test, one for each way a message can be odd."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logmotifs.functions.envelope import decoded_fields, is_ordinary, parse

SECOND = dt.datetime(1970, 1, 1, 0, 0, 1)
CASES = {
    '{"timestamp": 1, "log": "x"}': ("x", SECOND, None),
    ' \n{"log": "", "timestamp": 1.0}\t': ("", SECOND, None),
    '{"timestamp": 1, "log": "x"} garbage': (None, None, "not_json"),
    '{"timestamp": 1, "log": "x"}{"a": 1}': (None, None, "not_json"),
    '{"timestamp": 1, "log": "x"}, {"log": "y"}': (None, None, "not_json"),
    '{"timestamp": 1, "log": "x"}], [{"log": "y"}': (None, None, "not_json"),
    '{"timestamp": 1, "log": "x"}} garbage': (None, None, "not_json"),
    '{"timestamp": 1, "log": 1.50}': ("1.50", SECOND, None),
    '{"timestamp": 1, "log": 1.0}': ("1.0", SECOND, None),
    '{"timestamp": 1e0, "log": 1e3}': ("1e3", SECOND, None),
    '{"log": -7, "x": {"log": -8}, "timestamp": 1}': ("-7", SECOND, None),
    '{"timestamp": 1, "x": {"log": 1.0}, "log": 1}': ("1", SECOND, None),
    '{"timestamp": 1, "x": [{"y": { "log":1.0 }}], "log": 1}': ("1", SECOND, None),
    '{"x": "\\"log\\": 1.00", "log":  1.0 , "timestamp": 1}': ("1.0", SECOND, None),
    '{"timestamp": 1, "log": -0.10E+2}': ("-0.10E+2", SECOND, None),
    '{"a": 1, "a": 2, "log": "é\\n", "timestamp": 1}': ("é\n", SECOND, None),
    '{"a": [{"b": 1}, {"b": 2}], "log": "l", "timestamp": 1}': ("l", SECOND, None),
    '{"timestamp": "1", "log": "1"}': ("1", None, "no_timestamp"),
    '{"timestamp": 1, "log": true}': (None, SECOND, "no_log"),
    '{"timestamp": 1, "log": null}': (None, SECOND, "no_log"),
    '{"timestamp": 1}': (None, SECOND, "no_log"),
    '[{"timestamp": 1, "log": "x"}]': (None, None, "not_json"),
    '{"timestamp": 1, "log": "x"': (None, None, "not_json"),
    "plain text": (None, None, "not_json"),
    "": (None, None, "not_json"),
}


@pytest.mark.parametrize("message", CASES)
def test_decoded_fields(spark, message):
    row = spark.createDataFrame([(bytearray(message.encode()),)], "value binary").select(F.inline(F.array(decoded_fields(F.col("value"))))).first()
    assert tuple(row) == CASES[message]


def test_messages_in_the_usual_form_need_no_further_inspection(spark):
    """Messages made up for the test."""
    usual = ['{"timestamp": 1.5, "log": "x"}', ' {"timestamp":1,"log":"\\"é\\" \\\\"}\n']
    others = ['{"log": "x", "timestamp": 1}', '{"timestamp": 1, "log": "x"} x', '{"timestamp": 1, "log": "\\x"}', '{"timestamp": 1, "log": 2}']
    rows = spark.createDataFrame([(bytearray(m.encode()),) for m in usual + others], "value binary")
    found = rows.select(is_ordinary(F.col("value"), parse(F.col("value")))).collect()
    assert [row[0] for row in found] == [True, True, False, False, False, False]
