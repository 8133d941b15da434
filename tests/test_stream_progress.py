"""Micro-batches made up for the test: stopping and going on, several topic partitions, and bounded state."""

import datetime as dt
import json
import os

import pytest

from logmotifs.params import Params
from logmotifs.storage import new_folder
from logmotifs.streaming.matcher import StreamingMatcher
from logmotifs.streaming.miner import StreamingMiner

START = dt.datetime(2026, 3, 2, 8)
SMALL = Params(min_occurrence=1, top_k=50, max_tokens=1)
SCHEMA = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestamp_type int, "
          "_file_time timestamp, _file string, _row long, _source string")


def batch(spark, messages):
    """Messages as (partition, offset, second, log), in arrival order; every partition is a source."""
    rows = []
    for partition, offset, second, log in messages:
        value = bytearray(json.dumps({"timestamp": 1, "log": log}).encode())
        rows.append((None, value, "t", partition, offset, START + dt.timedelta(seconds=second), 0, None, f"t-{partition}", offset, f"t-{partition}"))
    return spark.createDataFrame(rows, SCHEMA)


def ranked(miner):
    return sorted(((row.time - START).seconds, row.pattern, row.occurrence) for row in miner.ranked().collect())


@pytest.fixture
def dictionary(spark):
    path = new_folder(spark, "ranked")
    spark.createDataFrame([(START, "a", 1, 1.0)], "time timestamp, pattern string, occurrence int, score double").write.parquet(path)
    return path


def test_going_on_after_finish_counts_open_windows_once(spark, dictionary):
    batches = [[(0, 0, 1, "a"), (0, 1, 2, "a")], [(0, 2, 2, "a"), (0, 3, 3, "b")], [(0, 4, 100, "a")]]
    results = []
    for finishes in ([0, 1, 2], [2]):
        miner = StreamingMiner(spark, new_folder(spark, "miner"), SMALL)
        matcher = StreamingMatcher(spark, new_folder(spark, "matcher"), dictionary, SMALL)
        for number, messages in enumerate(batches):
            for job in (miner, matcher):
                job.process(batch(spark, messages), number)
                if number in finishes:
                    job.finish()
        rollup = sorted(((row.window_start - START).seconds, row.pattern, row.occurrence) for row in matcher.rollup().collect())
        results.append((ranked(miner), rollup))
    assert results[0] == results[1]
    assert results[0] == ([(60, "a", 3), (60, "b", 1), (120, "a", 1)], [(1, "a", 1), (2, "a", 2), (100, "a", 1)])


def test_partitions_in_order_lose_nothing(spark):
    """One partition is read before the other, though both cover the same ten minutes."""
    messages = [(p, i, 60 * i, f"p{p}") for p in (0, 1) for i in range(10)]
    miner = StreamingMiner(spark, new_folder(spark, "miner"), SMALL)
    miner.process(batch(spark, messages), 0)
    miner.process(batch(spark, [(0, 10, 600, "p0"), (1, 10, 600, "p1"), (1, 11, 30, "late")]), 1)
    miner.finish()
    assert ranked(miner) == sorted((60 * i + 60, f"p{p}", 1) for p in (0, 1) for i in range(11))
    assert [row.offset for row in miner.late_rows().collect()] == [11]


def test_state_does_not_grow_with_batches(spark, dictionary):
    root = new_folder(spark, "matcher")
    matcher = StreamingMatcher(spark, root, dictionary, SMALL)
    folders = lambda: [sum(name.startswith("batch_id=") for name in os.listdir(f"{root.removeprefix('file:')}/{table}")) for table in ("runs", "rollup_partials")]
    seen = []
    for number in range(12):
        matcher.process(batch(spark, [(0, number, 90 * number, "a"), (0, max(number - 1, 0), 90 * max(number - 1, 0), "a")]), number)
        seen.append(folders())
    assert seen[-1] == seen[4] and max(map(max, seen)) <= 3
    matcher.finish()
    assert matcher.hits().count() == 12 and sum(row.occurrence for row in matcher.rollup().collect()) == 12


def test_matcher_starts_before_any_pattern_is_stored(spark):
    path = new_folder(spark, "ranked")
    matcher = StreamingMatcher(spark, new_folder(spark, "matcher"), path, SMALL)
    matcher.process(batch(spark, [(0, 0, 1, "a")]), 0)
    spark.createDataFrame([(START, "a", 1, 1.0)], "time timestamp, pattern string, occurrence int, score double").write.parquet(path)
    matcher.process(batch(spark, [(0, 1, 2, "a")]), 1)
    hits = matcher.hits()
    assert [(row.id, row.pattern) for row in hits.collect()] == [(0, "a")]
    assert dict(hits.dtypes)["occurrence"] == "bigint"


def test_offsets_taken_are_kept_as_runs(spark):
    """Repeats are found whatever order offsets come in, and offsets in order stay one run however far they reach."""
    miner = StreamingMiner(spark, new_folder(spark, "miner"), SMALL)
    far = 10**9
    batches = [[0, 1, 2, 5], [3, 5, 1, 9], [4, 6, 7, 8, 0], [*range(10, 15), 12, 3], [far + 1, far], [far, far + 2, 14]]
    for number, offsets in enumerate(batches):
        miner.process(batch(spark, [(p, offset, 1, "a") for offset in offsets for p in (0, 1)]), number)
    _, state = miner.progress.latest()
    runs = spark.read.parquet(miner.store.path("runs", state.runs)).orderBy("partition", "first").collect()
    assert [(row.partition, row.first, row.last) for row in runs] == [(p, *run) for p in (0, 1) for run in ((0, 14), (far, far + 2))]
    assert len(json.dumps(vars(state))) < 1000
    miner.finish()
    assert ranked(miner) == [(60, "a", 2 * (15 + 3))]


def test_a_silent_partition_holds_windows_only_for_a_while(spark):
    miner = StreamingMiner(spark, new_folder(spark, "miner"), Params(min_occurrence=1, top_k=5, max_tokens=1, idle_s=120))
    messages = [[(0, 0, 1, "a"), (1, 0, 1, "b")], [(0, 1, 100, "a")], [(0, 2, 200, "a")], [(1, 1, 2, "late"), (1, 2, 210, "b")], [(0, 3, 300, "a"), (1, 3, 300, "b")]]
    seen = []
    for number, part in enumerate(messages):
        miner.process(batch(spark, part), number)
        seen.append((ranked(miner), len(miner.progress.latest()[1].held)))
    first = [(60, "a", 1), (60, "b", 1)]
    assert seen[:2] == [([], 1), ([], 2)]
    assert seen[2] == ([*first, (120, "a", 1)], 1)  # the other partition has moved on by more than two minutes
    assert [row.offset for row in miner.late_rows().collect()] == [1]
    assert seen[4][0] == [*first, (120, "a", 1), (240, "a", 1), (240, "b", 1)]


def test_readers_see_whole_batches_only(spark):
    root = new_folder(spark, "miner")
    miner, reader = StreamingMiner(spark, root, SMALL), StreamingMiner(spark, root, SMALL)
    rows = lambda: sorted(row.pattern for row in reader.newest_ranked(40).collect())
    miner.process(batch(spark, [(0, 0, 1, "a"), (0, 1, 100, "b")]), 0)
    assert rows() == ["a"]
    half = spark.createDataFrame([(START, "half", 1, 1.0, 1)], "time timestamp, pattern string, occurrence bigint, score double, rank int")
    miner.store.write(half, "ranked", 1)  # as if the job had died before it marked the batch
    assert rows() == ["a"] and [row[1] for row in ranked(reader)] == ["a"]
    for _ in range(2):  # the batch is repeated, also after it was marked
        miner.process(batch(spark, [(0, 2, 200, "c")]), 1)
        assert rows() == ["a", "b"]
    assert [row.pattern for row in reader.newest_ranked(1).collect()] == ["b"]
