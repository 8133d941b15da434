"""Small hand-made cases with known answers for each rule of mining, matching, rollup, tail and decoding."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from logmotifs.functions.envelope import decoded_fields
from logmotifs.operators import matching, mining, tail
from logmotifs.params import Params
from logmotifs.plans import streams
from logmotifs.sources.tables import LOG_RECORD_SCHEMA
from logmotifs.storage import new_folder

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def lines_df(spark, lines, at=T0):
    rows = [(i, at, s) for i, s in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, event_time timestamp, log string")
    return mining.with_window_end(df, 60)


def top(spark, lines, threshold, k=20):
    freq = mining.frequent_patterns(lines_df(spark, lines), threshold)
    return [(r.pattern, r.occurrence, r.score, r.rank)
            for r in mining.top_patterns(mining.scored_patterns(freq), k).orderBy("rank").collect()]


def test_ranking_one_window(spark):
    got = top(spark, ["a b c", "a b c", "a b d", "a  b", "x x x"], 2)
    assert got == [
        ("a b c", 2, 16.0, 1), ("a b", 3, 12.0, 2), ("a", 4, 8.0, 3), ("b", 4, 8.0, 4),
        ("b c", 2, 8.0, 5), ("x x", 2, 8.0, 6), ("x", 3, 6.0, 7), ("c", 2, 4.0, 8),
    ]


def phrases(spark, lines, threshold=1):
    freq = mining.frequent_patterns(lines_df(spark, lines), threshold)
    return sorted((r.pattern, r.occurrence) for r in freq.collect())


def test_mining_edges(spark):
    assert phrases(spark, ["", "    "]) == []
    assert phrases(spark, ["a\tb c"]) == [("a\tb", 1), ("a\tb c", 1), ("c", 1)]
    assert phrases(spark, ["a  b"]) == [("a", 1), ("a  b", 1), ("b", 1)]
    twelve = " ".join(f"t{i}" for i in range(12))
    got = phrases(spark, [twelve])
    assert len(got) == 75
    assert max(len(p.split(" ")) for p, _ in got) == 10
    assert phrases(spark, ["a b"] * 299, 300) == []
    assert phrases(spark, ["a b"] * 300, 300) == [("a", 300), ("a b", 300), ("b", 300)]


def test_levelwise_equals_one_pass_on_edges(spark):
    lines = ["a b c", "a b c", "a b d", "a  b", "x x x", "", "a\tb c"] + ["p q r s"] * 3
    df = lines_df(spark, lines)
    one = sorted(map(tuple, mining.frequent_patterns(df, 2).select("pattern", "num_tokens", "occurrence").collect()))
    lvl = sorted(map(tuple, mining.frequent_patterns_levelwise(df, ["line_id"], 2).select(
        "pattern", "num_tokens", "occurrence").collect()))
    assert one == lvl
    runs = sorted(map(tuple, mining.frequent_patterns_by_runs(df, ["line_id"], 2).select(
        "pattern", "num_tokens", "occurrence").collect()))
    assert one == runs


def test_substring_matching(spark):
    lines = spark.createDataFrame([(s,) for s in ["INFO INFO", "INFORMATION", "info", "BLOCK* x", "BLOCKK x"]],
                                  "log string")
    d = spark.createDataFrame([("INFO",), ("BLOCK*",)], "pattern string")
    got = sorted(map(tuple, matching.match(lines, d).select("log", "pattern").collect()))
    assert got == [("BLOCK* x", "BLOCK*"), ("INFO INFO", "INFO"), ("INFORMATION", "INFO")]


def test_tail_polls(spark):
    base = dt.datetime(2026, 3, 2, 8, 0, 0)

    def at(s):
        return base + dt.timedelta(seconds=s)

    hits = spark.createDataFrame([(1, at(699), "A", 1), (2, at(700), "A", 1), (3, at(701), "A", 1),
                                  (4, at(900), "B", 1), (5, at(950), "A", 1)],
                                 "id long, time timestamp, pattern string, occurrence int")
    now = at(1000)
    expect = {-1: [("A", 2, 5), ("B", 1, 4)], 4: [("A", 1, 5)], 5: []}
    for cursor, rows in expect.items():
        delta = tail.tail_delta(hits, cursor, now, 300)
        assert sorted(map(tuple, delta.collect())) == rows
        assert tail.next_cursor(delta, cursor).first()["cursor"] == 5
    polls = tail.tail_polls(hits, [at(1000), at(1100)], 300)
    assert sorted(map(tuple, polls.collect())) == [(1, "A", 2, 5), (1, "B", 1, 4)]


def test_envelope_fields(spark):
    values = ['{"timestamp":1.5,"log":"a"}', '{"log":"a"}', '{"timestamp":"1.5","log":7}',
              '{"timestamp":1,"log":null}', "oops", '{"timestamp":1704067200.9996,"log":""}',
              '{"timestamp": 1772440123.4567, "log": "trunc', '{"timestamp":0,"log":"x","extra":[1]}',
              '{"log":true,"timestamp":2}']
    df = spark.createDataFrame([(bytearray(v, "utf-8"),) for v in values], "value binary")
    got = [tuple(r) for r in df.select(decoded_fields(F.col("value")).alias("d")).select(
        "d.time", "d.log", "d.reason").collect()]
    epoch = dt.datetime(1970, 1, 1)
    assert got == [
        (epoch + dt.timedelta(seconds=1.5), "a", None),
        (None, "a", "no_timestamp"),
        (None, "7", "no_timestamp"),
        (epoch + dt.timedelta(seconds=1), None, "no_log"),
        (None, None, "not_json"),
        (dt.datetime(2024, 1, 1, 0, 0, 0, 999000), "", None),
        (None, None, "not_json"),
        (epoch, "x", None),
        (epoch + dt.timedelta(seconds=2), None, "no_log"),
    ]


def write_batches(spark, batches):
    """Topic files, one per micro-batch, made up for the test: (seconds after T0, log) per message."""
    folder = new_folder(spark, "golden-topic").replace("file:", "")
    offset = 0
    for i, batch in enumerate(batches):
        rows = []
        for sec, log in batch:
            ts = T0 + dt.timedelta(seconds=sec)
            env = json.dumps({"timestamp": ts.replace(tzinfo=dt.timezone.utc).timestamp(), "log": log})
            rows.append((None, bytearray(env, "utf-8"), "log-entry", 0, offset, ts, 0))
            offset += 1
        path = f"{folder}-stage/{i}"
        spark.createDataFrame(rows, LOG_RECORD_SCHEMA).coalesce(1).write.parquet(path)
        src = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        os.makedirs(folder, exist_ok=True)
        target = os.path.join(folder, f"{i:04d}.parquet")
        os.link(os.path.join(path, src), target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))
    return folder


ONE = Params(min_occurrence=1, top_k=20)


def mined(miner):
    return sorted((r.time, r.pattern, r.occurrence) for r in miner.ranked().collect())


def test_late_rows_dropped_exactly_across_batches(spark):
    folder = write_batches(spark, [[(1, "a"), (62, "z")], [(2, "a")], [(70, "z")], [(3, "a")], [(71, "z")], [(4, "a")]])
    miner = streams.run_miner(spark, folder, params=ONE, max_files_per_trigger=1)
    got = mined(miner)
    assert (T0 + dt.timedelta(minutes=1), "a", 2) in got
    assert (T0 + dt.timedelta(minutes=2), "z", 3) in got


def test_blank_line_advances_time(spark):
    folder = write_batches(spark, [[(1, "a")], [(200, "")]])
    miner = streams.run_miner(spark, folder, params=ONE, max_files_per_trigger=1, finish=False)
    assert mined(miner) == [(T0 + dt.timedelta(minutes=1), "a", 1)]


def test_empty_pattern_matches_every_line(spark):
    from logmotifs.sources.pattern_tables import dictionary_from_list

    lines = spark.createDataFrame([(s,) for s in ["INFO x", "", "y"]], "log string")
    got = sorted(map(tuple, matching.match(lines, dictionary_from_list(spark, ["", "INFO", "INFO"]))
                     .select("log", "pattern").collect()))
    assert got == [("", ""), ("INFO x", ""), ("INFO x", "INFO"), ("y", "")]
