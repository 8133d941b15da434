"""Shards of small tables against the byte limit and the splitting rule."""

from collections import defaultdict

from logmotifs.llm import sharding


def shards(rows):
    total = defaultdict(int)
    for row in rows:
        total[row.shard] += row.n_bytes
    return total


def test_only_oversized_buckets_split(spark):
    texts = [None, "", "é" * 50, *("a" * (i % 90) for i in range(500))]
    documents = spark.createDataFrame([(i, text, "0", 9) for i, text in enumerate(texts)], "doc_id long, text string, bits string, n_bytes int")
    rows = sharding.shard(documents, 1000).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    assert {row.doc_id: row.n_bytes for row in rows} == {i: len((text or "").encode()) for i, text in enumerate(texts)}
    total = shards(rows)
    assert max(total.values()) <= 1000
    for name in total:  # the bucket that was split held too much
        parent = sum(size for other, size in total.items() if other.startswith(name[:-1]))
        assert name == "" or parent > 1000
        assert not any(other != name and other.startswith(name) for other in total)


def test_repeated_rows_and_long_texts(spark):
    rows = [(7, "same text")] * 400 + [(8, "x" * 5000), (None, "y"), (None, None)]
    result = sharding.shard(spark.createDataFrame(rows, "doc_id long, text string"), 900).collect()
    assert len(result) == len(rows)
    total = shards(result)
    assert sorted(total.values())[-1] == 5000 and sorted(total.values())[-2] <= 900


def test_pages_of_repeated_rows_keep_the_limit(spark):
    documents = spark.createDataFrame([(1, "é" * 200)] * 12 + [(2, "b" * 300)] * 50, "doc_id long, text string").repartition(5)
    total = shards(sharding.shard(documents, 1000).collect())
    assert sorted(total.values()) == [600, *[800] * 6, *[900] * 16]


def test_empty_table(spark):
    assert sharding.shard(spark.createDataFrame([], "doc_id long, text string"), 10).collect() == []
