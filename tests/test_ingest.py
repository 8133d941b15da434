import datetime as dt
import json

from pyspark.sql import functions as F

from logmotifs.functions.text import strip_whitespace
from logmotifs.sources import pattern_tables
from logmotifs.storage import new_folder


def test_strip_is_python_strip(spark):
    samples = ["", "   ", "\t a  b 　", " x ", "\u0085y ", "a\u000bb", "z\u001c", "​q"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(strip_whitespace(F.col("s"))).collect()]
    assert got == [s.strip() for s in samples]
    again = df.select(strip_whitespace(strip_whitespace(F.col("s")))).collect()
    assert [r[0] for r in again] == got


def test_csv_dictionary_roundtrip_keeps_values_exact(spark):
    # Made-up dictionary entries with the awkward characters a hand-kept file holds.
    values = [("  lead", None), ("trail ", "x"), ("tab\tin", None), ("nb sp", None), ('quo"te', None),
              ("comma,here", None), ("", "empty"), (None, "missing"), ("orders/1.*", None), ("CHUNK*", None)]
    df = spark.createDataFrame(values, "pattern string, note string")
    path = new_folder(spark, "csv")
    pattern_tables.write_csv_dictionary(df, path)
    back = [r.pattern for r in pattern_tables.read_csv_dictionary(spark, path).collect()]
    assert sorted(back, key=lambda v: (v is None, v or "")) == sorted([v for v, _ in values],
                                                                      key=lambda v: (v is None, v or ""))
