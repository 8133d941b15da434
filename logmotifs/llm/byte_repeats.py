"""Removal of repeated strings of bytes, found by a depth-limited radix sort of suffixes.

Suffixes are ordered only through their first 50 bytes, most significant digits first. Each pass sorts by the next
eight bytes inside the groups of the pass before and sets aside suffixes that stand alone. Groups whose suffixes all go
on with the same bytes, as most do after the first pass, are left as they are. The groups that remain after the last pass
are exactly the repeated strings.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logmotifs.llm.repeats import CROWD, Block, Windows, covered_symbols, remove_repeats
from logmotifs.llm.sequences import least_of_run, run_lengths

LENGTH = 50
#: Bytes that decide a fingerprint.
GRAM = 16
DIGIT = 8


def equal_groups(data: np.ndarray, suffixes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes, by index, whose first `length` bytes are not unique, and the group of equal ones each is in."""
    digits = np.ndarray(max(len(data) - DIGIT + 1, 0), ">u8", np.ascontiguousarray(data), strides=(1,))  # from every byte on
    left, group = np.arange(len(suffixes)), np.zeros(len(suffixes), np.int64)
    for depth in [*range(0, length - DIGIT, DIGIT), length - DIGIT]:
        if not len(left):
            break
        digit = digits[suffixes[left] + depth].astype(np.uint64)
        if depth:
            first, size = run_lengths(group)
            differs = digit != np.repeat(digit[first], size)
            mixed = np.flatnonzero(np.repeat(np.logical_or.reduceat(differs, first), size))
            order = mixed[np.lexsort((digit[mixed], group[mixed]))]
            left[mixed], digit[mixed] = left[order], digit[order]
        else:
            order = np.argsort(digit)
            left, digit = order, digit[order]
        new = np.ones(len(left), bool)
        new[1:] = (digit[1:] != digit[:-1]) | (group[1:] != group[:-1])
        size = np.diff(np.append(np.flatnonzero(new), len(left)))
        shared = np.repeat(size > 1, size)
        left, group = left[shared], np.repeat(np.arange(len(size)), size)[shared]
    return left, group


def _repeated(
    data: np.ndarray, bounds: np.ndarray, windows: np.ndarray, owners: np.ndarray, copies: np.ndarray, length: int
) -> np.ndarray:
    """For every suffix the least document that holds its string too; documents after that one lose it."""
    line = np.repeat(np.arange(len(windows)), windows)
    limits = owners[line]
    if len(line):
        suffixes = bounds[line] + np.arange(len(line)) - (np.cumsum(windows) - windows)[line]
        found, group = equal_groups(data, suffixes, length)
        limits[found] = least_of_run(group, owners[line[found]])
    return limits


def _cut(block: Block, answers: pa.Table) -> pa.Table:
    gone = covered_symbols(block, answers, earlier_only=True)
    n = len(block.offsets) - 1
    before = np.concatenate(([0], np.cumsum(gone)))
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    filled = block.offsets[:-1][np.diff(block.offsets) > 0]
    opens[filled] = gone[filled]
    per_text = lambda sums: pa.array(np.diff(sums[block.offsets]).astype(np.int64))
    at = block.offsets - before[block.offsets]
    kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(block.data[~gone])])
    return pa.table({
        "doc_id": block.table["doc_id"], "n_bytes": pa.array(np.diff(block.offsets).astype(np.int64)), "n_removed": per_text(before),
        "n_spans": per_text(np.concatenate(([0], np.cumsum(opens)))), "kept": kept.cast(pa.binary()),
    })


def remove_repeated_bytes(documents: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, and kept, its remaining bytes.

    A byte goes if it lies in a string of `length` bytes that also starts in a document with a smaller doc_id. A null text
    is empty, and a null doc_id comes after all others. Rows with equal ids keep what only they share.
    """
    kind = Windows(length, GRAM, of_words=False, block_bytes=4 << 20, across_only=True)
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return remove_repeats(documents, kind, partial(_repeated, length=length), _cut, schema, crowd)
