"""Near duplicates against a comparison of all pairs."""

import re
import tracemalloc

import numpy as np
import pytest

from logmotifs.llm import jaccard_join
from logmotifs.llm.components import components


def shingles(text, length=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)} or ({tuple(words)} if words else set())


def expected(texts, percent=85, length=4):
    sets = [shingles(text, length) for text in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    return [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root, strict=True))]


def corpus(seed):
    """Families of copies with more and more changed words, passages that many texts share, and odd rows."""
    rng = np.random.default_rng(seed)
    word = lambda: "".join(rng.choice(list("abcdefgÄ"), 4))
    text = lambda n: [word() for _ in range(n)]
    license_lines = text(40)
    texts = [text(n) + license_lines for n in rng.integers(1, 120, 25)] + [text(n) for n in rng.integers(1, 9, 15)]
    for _ in range(4):
        origin = text(int(rng.integers(60, 200)))
        for changes in range(16):
            copy = list(origin)
            for at in rng.integers(0, len(copy), changes // 2):
                copy[at] = word()
            texts.append(copy)
    texts = [" ".join(x) for x in texts]
    texts += [None, "", " \n", "One two", "one  TWO", "one two three", texts[0].upper(), texts[3], texts[3], "Ä b c d", "ä b c d"]
    return [texts[i] for i in rng.permutation(len(texts))]


@pytest.mark.parametrize("part", [4_000, 7])
def test_components_agree_with_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(jaccard_join, "CLUSTER_PART", part)
    texts = corpus(part)
    table = spark.createDataFrame([(i, text, 1, 2) for i, text in enumerate(texts)], "doc_id long, text string, label int, set_key int")
    rows = jaccard_join.near_duplicates(table).orderBy("doc_id").collect()
    assert [(row.doc_id, row.n_shingles, row.component_id) for row in rows] == expected(texts)
    assert len({row.component_id for row in rows}) < len(rows) - 20


def test_other_lengths_and_shares(spark):
    texts = corpus(5)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = jaccard_join.near_duplicates(table, percent=80, length=5).orderBy("doc_id").collect()
    assert [(row.doc_id, row.n_shingles, row.component_id) for row in rows] == expected(texts, 80, 5)
    kept = jaccard_join.keep_one_of_each(table, percent=80, length=5).collect()
    assert {row.doc_id for row in kept} == {row.component_id for row in rows}


def test_groups_skip_no_link():
    rng = np.random.default_rng(2)
    origin = rng.integers(0, 2**60, 60).astype(np.uint64)
    sets = [np.unique(np.where(rng.random(60) < rng.choice([0.02, 0.1]), rng.integers(0, 2**60, 60).astype(np.uint64), origin)) for _ in range(150)]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(np.intersect1d(a, b))
            if 100 * both >= 85 * (len(a) + len(b) - both) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    assert jaccard_join.linked_sets(sets).tolist() == root


def _peak_bytes(job):
    tracemalloc.start()
    job()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def test_memory_follows_the_sets_not_their_square():
    rng = np.random.default_rng(3)
    origin = rng.integers(0, 2**60, 100).astype(np.uint64)
    sets = [np.unique(np.where(rng.random(100) < 0.15, rng.integers(0, 2**60, 100).astype(np.uint64), origin)) for _ in range(1200)]
    assert _peak_bytes(lambda: jaccard_join.linked_sets(sets)) < 8_000_000


def test_shingles_of_many_texts_are_read_in_parts():
    text = " ".join(f"w{i}" for i in range(1000)).encode()
    data = np.frombuffer(text * 1500, np.uint8)
    offsets = np.arange(1501) * len(text)
    assert _peak_bytes(lambda: jaccard_join.shingle_sets(data, offsets)) < 8 * len(data)
    hashes, bounds = jaccard_join.shingle_sets(data, offsets)
    assert (np.diff(bounds) == 997).all() and (hashes.reshape(1500, 997) == hashes[:997]).all()


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}


def test_odd_tables(spark):
    rows = [(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (None, "x y"), (9, None)]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id or 0, row.component_id or 0) for row in found) == [(0, 0), (0, 4), (4, 4), (4, 4), (9, 9)]
    assert jaccard_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
