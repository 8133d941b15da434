"""Removal of repeated passages against direct searches for equal windows."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from logmotifs.llm import byte_repeats, repeats, word_repeats


def corpus(seed):
    """Texts over few symbols with copies, shared passages, periodic stretches and odd rows."""
    rng = np.random.default_rng(seed)
    words = ["a", "bb", "ccc", "dä", "𝄞e", "f,"]
    text = lambda n: " ".join(rng.choice(words, n))
    passage, long = text(60), text(500)
    texts = [text(n) for n in rng.integers(1, 200, 25)]
    texts += [f"{text(5)} {passage} {text(9)}" for _ in range(8)] + [f"{passage}  \t{text(40)}\n{passage}", long, long, long + " end", long[37:]]
    texts += ["x " * 80, "x " * 36, "x " * 35, "x " * 34, "ab" * 60, None, "", "   \n", passage.replace(" ", "\n ")]
    return [texts[i] for i in rng.permutation(len(texts))]


def documents(spark, texts):
    return spark.createDataFrame([(i * 3, text, "b", 1) for i, text in enumerate(texts)], "doc_id long, text string, block string, kept int")


def without_repeated_words(texts, length):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    seen = Counter(tuple(words[i : i + length]) for words in split for i in range(len(words) - length + 1))
    for words in split:
        gone = {k for i in range(len(words) - length + 1) if seen[tuple(words[i : i + length])] > 1 for k in range(i, i + length)}
        yield len(words), len(gone), " ".join(word for i, word in enumerate(words) if i not in gone)


def without_repeated_bytes(texts, length):
    seen = set()
    for text in texts:
        raw = (text or "").encode()
        windows = [raw[i : i + length] for i in range(len(raw) - length + 1)]
        gone = np.zeros(len(raw) + 1, bool)
        for i, window in enumerate(windows):
            gone[i : i + length] |= window in seen
        seen.update(windows)
        kept = bytes(byte for byte, out in zip(raw, gone, strict=False) if not out)
        yield len(raw), int(gone.sum()), int((gone & ~np.roll(gone, 1)).sum()), kept


@pytest.mark.parametrize("crowd", [50_000, 1])
def test_repeated_words(spark, crowd):
    texts = corpus(1)
    rows = word_repeats.remove_repeated_words(documents(spark, texts), crowd=crowd).orderBy("doc_id").collect()
    expected = list(without_repeated_words(texts, 35))
    assert [(row.n_words, row.n_removed, bytes(row.kept).decode()) for row in rows] == expected
    assert sum(gone for _, gone, _ in expected) > 500


@pytest.mark.parametrize("crowd", [50_000, 1])
def test_repeated_bytes(spark, crowd):
    texts = corpus(2)
    rows = byte_repeats.remove_repeated_bytes(documents(spark, texts), crowd=crowd).orderBy("doc_id").collect()
    expected = list(without_repeated_bytes(texts, 50))
    assert [(row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) for row in rows] == expected


def test_bytes_that_repeat_side_by_side_in_one_text_are_not_sent_on():
    kind = repeats.Windows(50, 16, of_words=False, block_bytes=1 << 20, across_only=True)
    counts = lambda *texts: repeats.Block(pa.table({"doc_id": range(len(texts)), "text": texts}), kind).values(255)[1].tolist()
    assert counts("ab" * 40) == [1]
    assert counts("ab" * 40, "ab" * 40) == [2]


@pytest.mark.parametrize("depth", [8, 13, 50])
def test_equal_groups_are_the_repeated_strings(depth):
    data = np.random.default_rng(depth).integers(0, 2, 300).astype(np.uint8)
    data = np.concatenate([data, data[20:120], data[40:90]])
    starts = np.arange(len(data) - depth + 1)
    strings = [data[i : i + depth].tobytes() for i in starts]
    found, group = byte_repeats.equal_groups(data, starts, depth)
    seen = Counter(strings)
    assert sorted(found) == [i for i in starts if seen[strings[i]] > 1]
    assert len(set(group)) == len({(number, strings[i]) for number, i in zip(group, found, strict=True)}) == len({strings[i] for i in found})


@pytest.mark.parametrize("most", [1, 7, 1000])
@pytest.mark.parametrize("depth", [1, 3, 5, 8])
def test_deep_nodes_join_equal_starts(most, depth):
    rng = np.random.default_rng(depth)
    words = np.concatenate([rng.integers(0, 3, 400), np.zeros(40, int), rng.integers(0, 50, 60)]).astype(np.uint64)
    leaves = rng.permutation(len(words) - depth + 1)[:350]
    starts = [tuple(words[i : i + depth]) for i in leaves]
    nodes, seen = word_repeats.deep_nodes(words, leaves, depth, most), Counter(starts)
    assert [node >= 0 for node in nodes] == [seen[start] > 1 for start in starts]
    pairs = {(node, start) for node, start in zip(nodes, starts, strict=True) if node >= 0}
    assert len(pairs) == len({node for node, _ in pairs}) == len({start for _, start in pairs})


def test_one_periodic_text_repeats_itself(spark):
    texts = ["x " * 50, "a b c " * 20, " ".join(map(str, range(90)))]
    rows = word_repeats.remove_repeated_words(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.n_removed for row in rows] == [gone for _, gone, _ in without_repeated_words(texts, 35)] == [50, 60, 0]


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(map(str, range(50)))
    rows = spark.createDataFrame([(5, text), (5, text), (None, text), (None, None)], "doc_id long, text string")
    assert sorted(row.n_removed for row in word_repeats.remove_repeated_words(rows).collect()) == [0, 50, 50, 50]
    found = byte_repeats.remove_repeated_bytes(rows).collect()  # an equal id is no smaller one; no id comes last
    assert sorted((row.doc_id or 0, row.n_removed) for row in found) == [(0, 0), (0, len(text)), (5, 0), (5, 0)]
    assert word_repeats.remove_repeated_words(rows.limit(0)).collect() == []
