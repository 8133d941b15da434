"""Tables too large to send to every executor give the same answers as small ones."""

from pyspark.sql import functions as F

from logmotifs import storage
from logmotifs.operators import decode as dec
from logmotifs.operators import matching, mining
from logmotifs.plans.matching import usable_messages
from logmotifs.sources.tables import read_seed_patterns
from tests.conftest import tables_dir


def rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()))


def test_dictionary_in_parts_equals_whole(spark):
    d = tables_dir("odd")
    msgs = usable_messages(spark, d)
    seeds = read_seed_patterns(spark, d)
    whole = matching.match(msgs, seeds)
    parts = matching.match(msgs, seeds, part_bytes=100)
    cols = ["topic", "partition", "offset", "pattern"]
    assert rows(parts, cols) == rows(whole, cols)
    assert len(rows(whole, cols)) > 0


def test_levelwise_shuffled_join_equals_one_pass(spark, monkeypatch):
    d = tables_dir("odd")
    lines = mining.with_window_end(dec.decoded_messages(spark.read.parquet(f"{d}/log_records.parquet"))
                                   .where(F.col("log").isNotNull()), 60)
    monkeypatch.setattr(storage, "BROADCAST_BYTES", 0)
    cols = ["window_end", "pattern", "num_tokens", "occurrence"]
    assert rows(mining.frequent_patterns_levelwise(lines, ["topic", "partition", "offset"], 40), cols) == rows(mining.frequent_patterns(lines, 40), cols)
