"""Removal of repeated passages of words, read from the deep inner nodes of suffix trees.

Stretches of text that may repeat are brought together by fingerprint. There their suffixes are split by prefixes, short
ones where few suffixes share them and longer ones elsewhere, into groups that fit into memory. Each group is a subtree
of the suffix tree: its suffixes in order are the leaves, and the lengths of the prefixes that neighbours share give its
inner nodes. A node at least 35 words deep is a repeated passage, and its leaves are where the passage starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logmotifs.llm.repeats import CROWD, Block, Windows, covered_symbols, remove_repeats
from logmotifs.llm.sequences import word_bounds, word_hashes

LENGTH = 35
#: Words that decide a fingerprint.
GRAM = 8
#: Suffixes in one subtree, at most, unless more of them have the same first words.
SUBTREE = 1 << 17


class Ranks:
    """The order of all runs of 1, 2, 4, ... words in a text, so that any two suffixes are compared in a few steps."""

    def __init__(self, words: np.ndarray, depth: int):
        named = lambda values: np.unique(values, return_inverse=True)[1].astype(np.int32)
        self.levels = [named(words)]
        while 2 ** len(self.levels) <= depth:
            below, step = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(named(below[:-step] * np.int64(len(words) + 1) + below[step:]))

    def shared(self, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
        """How many words suffixes a and b have in common at their start, up to `depth`."""
        length = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.levels))):
            ranks, size = self.levels[level], 2**level
            fits = np.flatnonzero(length + size <= depth)
            equal = ranks[a[fits] + length[fits]] == ranks[b[fits] + length[fits]]
            length[fits[equal]] += size
        return length


def prefix_groups(ranks: Ranks, leaves: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """The leaves in groups of at most `most` that share no prefix with others, unless their longest run is the same."""
    waiting = [(np.arange(len(leaves)), 0)]
    while waiting:
        members, level = waiting.pop()
        if len(members) <= most or level == len(ranks.levels):
            yield members
            continue
        prefix = ranks.levels[level][leaves[members]]
        order = np.argsort(prefix, kind="stable")
        edges = np.flatnonzero(np.diff(prefix[order], prepend=-1, append=-1))
        begin = 0
        while begin < len(edges) - 1:  # small neighbours go together
            end = max(begin + 1, int(np.searchsorted(edges, edges[begin] + most, "right")) - 1)
            waiting.append((members[order[edges[begin] : edges[end]]], level + (end == begin + 1)))
            begin = end


def deep_nodes(words: np.ndarray, leaves: np.ndarray, depth: int, most: int = SUBTREE) -> np.ndarray:
    """For every leaf the number of the inner node at least `depth` words deep that it hangs on, or -1."""
    ranks, nodes, known = Ranks(words, depth), np.full(len(leaves), -1), 0
    top = len(ranks.levels) - 1
    for members in prefix_groups(ranks, leaves, most):
        starts = leaves[members]
        # two runs of 2**top words cover the first `depth` words
        order = np.lexsort((ranks.levels[top][starts + depth - 2**top], ranks.levels[top][starts]))
        common = ranks.shared(starts[order[:-1]], starts[order[1:]], depth)
        node = np.concatenate(([0], np.cumsum(common < depth)))
        inner = np.bincount(node)[node] > 1
        nodes[members[order[inner]]] = known + node[inner]
        known += len(members)
    return nodes


def _repeated(
    data: np.ndarray, bounds: np.ndarray, windows: np.ndarray, owners: np.ndarray, copies: np.ndarray, depth: int
) -> np.ndarray:
    """Mark every suffix that hangs on a deep inner node, or whose stretch has copies."""
    if not len(windows):
        return np.zeros(0, np.int64)
    starts, ends = word_bounds(data, bounds)
    first = np.searchsorted(starts, bounds[:-1])
    line = np.repeat(np.arange(len(windows)), windows)
    leaves = first[line] + np.arange(len(line)) - (np.cumsum(windows) - windows)[line]
    repeated = (deep_nodes(word_hashes(data, starts, ends), leaves, depth) >= 0) | (copies[line] > 1)
    return np.where(repeated, np.iinfo(np.int64).min, np.iinfo(np.int64).max)


def _cut(block: Block, answers: pa.Table) -> pa.Table:
    """Join the words that remain with single spaces."""
    gone = covered_symbols(block, answers, earlier_only=False)
    owner = np.searchsorted(block.bounds, np.arange(len(gone)), "right") - 1
    n = len(block.offsets) - 1
    kept = np.flatnonzero(~gone)
    follows = np.zeros(len(kept), bool)  # another word of the same text comes later
    follows[:-1] = owner[kept[1:]] == owner[kept[:-1]]
    change = np.zeros(len(block.data) + 2, np.int8)
    np.add.at(change, block.starts[kept], 1)
    np.subtract.at(change, block.ends[kept] + follows, 1)
    stays = np.cumsum(change[:-2], dtype=np.int8) > 0
    data = block.data.copy()
    data[block.ends[kept][follows]] = 32
    at = np.concatenate(([0], np.cumsum(stays)))[block.offsets]
    text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data[stays])])
    count = lambda which: pa.array(np.bincount(which, minlength=n).astype(np.int64))
    return pa.table({"doc_id": block.table["doc_id"], "n_words": count(owner), "n_removed": count(owner[gone]), "kept": text.cast(pa.binary())})


def remove_repeated_words(documents: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, and kept, its remaining words as UTF-8.

    A word goes if it lies in a run of `length` words that occurs anywhere else, in the same text too. A null, empty or
    blank text has no words. Repeated rows are repeats of each other.
    """
    kind = Windows(length, GRAM, of_words=True, block_bytes=8 << 20)
    return remove_repeats(documents, kind, partial(_repeated, depth=length), _cut, "doc_id long, n_words long, n_removed long, kept binary", crowd)
