"""Where fixed-length windows of a corpus repeat: how blocks of documents find each other's equal windows.

Comparing every window with every other is out of the question, and so is moving them all. Blocks of documents first
exchange window fingerprints, a sample of about one value for a dozen windows that equal windows always share. Only
stretches of text whose fingerprint occurs again are sent on, each once per block however often it is copied there,
to the task that owns the fingerprint. There an index of suffixes decides which windows are equal, and the answers
go back to the blocks as bit masks.

A fingerprint that very many stretches share is split: its windows travel one by one, to tasks chosen by their whole
content, where equal ones of a block have become one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmotifs.llm.sequences import (
    BYTE_CODES, NO_WINDOW, covered, fingerprint_places, gather, grams, least_of_run, text_bytes, window_fingerprints, word_bounds,
    word_hashes,
)

#: Places with one fingerprint beyond which its windows travel one by one.
CROWD = 50_000
#: Windows in a stretch, at most: one bit each in a mask.
STRETCH = 64
#: Stretches whose masks are made at a time.
SLICE = 1 << 15


class Windows(NamedTuple):
    """Windows of `length` words or bytes; `gram` of them decide a fingerprint.

    A task holds a block of about `block_bytes` of text at a time, with several numbers for each word or byte.
    With `across_only`, windows need not be compared with others of their own document.
    """

    length: int
    gram: int
    of_words: bool
    block_bytes: int
    across_only: bool = False


#: For distinct stretches (bytes, bounds, windows in each, least document, copies): the value that a window must
#: exceed to be marked, for all windows in a row.
Index = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class Block:
    """The documents of one block as arrays."""

    def __init__(self, table: pa.Table, kind: Windows):
        self.kind, self.table = kind, table
        self.doc_ids = table["doc_id"].combine_chunks().fill_null(np.iinfo(np.int64).max).to_numpy()
        self.data, self.offsets = text_bytes(table["text"])
        if kind.of_words:
            self.starts, self.ends = word_bounds(self.data, self.offsets)
            self.symbols = word_hashes(self.data, self.starts, self.ends)
            self.bounds = np.searchsorted(self.starts, self.offsets)
        else:
            self.symbols, self.bounds = BYTE_CODES[self.data], self.offsets
        self.fingerprints = window_fingerprints(self.symbols, self.bounds, kind.gram, kind.length)

    def values(self, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct fingerprints by bucket, how often each occurs, and where each bucket begins."""
        if self.kind.across_only:  # equal windows of two documents lie in two stretches
            found = self.fingerprints[self.stretches[0]]
        else:
            found = fingerprint_places(self.symbols, self.fingerprints, self.kind.gram, self.kind.length)
        values, counts = np.unique(found, return_counts=True)
        bucket = (values % np.uint64(buckets)).astype(np.min_scalar_type(buckets))  # small numbers are sorted faster
        order = np.argsort(bucket, kind="stable")
        return values[order], counts[order], np.searchsorted(bucket[order], np.arange(buckets + 1).astype(bucket.dtype))

    @cached_property
    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """First window of every run of at most STRETCH windows with one fingerprint, and the windows in it."""
        prints = self.fingerprints
        if not len(prints):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        first = np.flatnonzero(np.concatenate(([True], prints[1:] != prints[:-1])))
        size = np.diff(np.append(first, len(prints)))
        first, size = first[prints[first] != NO_WINDOW], size[prints[first] != NO_WINDOW]
        parts = -(-size // STRETCH)
        step = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * STRETCH
        return np.repeat(first, parts) + step, np.minimum(np.repeat(size, parts) - step, STRETCH)

    def spans(self, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of stretches."""
        last = first + size + self.kind.length - 2
        return (self.starts[first], self.ends[last]) if self.kind.of_words else (first, last + 1)

    def owners(self, first: np.ndarray) -> np.ndarray:
        return self.doc_ids[np.searchsorted(self.bounds, first, "right") - 1]


def _packed(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([x.tobytes() for x in arrays], pa.binary())


def _joined(table: pa.Table, column: str, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """The arrays packed in a column in a row, and which row each entry is from."""
    data, offsets = text_bytes(table[column])
    values = np.frombuffer(data.tobytes(), dtype)
    return values, np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) // np.dtype(dtype).itemsize)


def _send_fingerprints(kind: Windows, buckets: int):
    def send(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        values, counts, at = Block(table, kind).values(buckets)
        used = np.flatnonzero(np.diff(at))
        level = np.minimum(np.ceil(np.log2(np.maximum(counts, 1))), 60).astype(np.uint8)  # 0: once, 1: twice, ...
        cut = lambda array: _packed([array[at[k] : at[k + 1]] for k in used])
        return pa.table({
            "bucket": pa.array(used, pa.int64()), "block": pa.array(np.full(len(used), key[0].as_py()), pa.int64()),
            "prints": cut(values), "levels": cut(level),
        })

    return send


def _find_shared(crowd: int):
    def find(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """For every fingerprint that a block sent, two bits: does it occur again, and does a crowd of places have it."""
        values, row = _joined(table, "prints", "<u8")
        levels, _ = _joined(table, "levels", "u1")
        _, which = np.unique(values, return_inverse=True)
        total = np.bincount(which, 2.0**levels)[which]
        at = np.searchsorted(row, np.arange(table.num_rows + 1))
        cut = lambda flags: _packed([np.packbits(flags[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)])
        return pa.table({"block": table["block"], "bucket": table["bucket"], "shared": cut(total > 1), "crowded": cut(total > crowd)})

    return find


def _flags(answers: pa.Table, column: str, at: np.ndarray) -> np.ndarray:
    flags = np.zeros(at[-1], bool)
    for bucket, bits in zip(answers["bucket"].to_pylist(), answers[column].to_pylist(), strict=True):
        flags[at[bucket] : at[bucket + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=at[bucket + 1] - at[bucket])
    return flags


def _send_stretches(kind: Windows, buckets: int):
    def send(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, kind)
        values, _, at = block.values(buckets)
        shared, crowded = _flags(answers, "shared", at), _flags(answers, "crowded", at)
        first, size = block.stretches
        order = np.argsort(values)
        place = order[np.searchsorted(values[order], block.fingerprints[first])] if len(values) else first
        whole = shared[place] & ~crowded[place]
        single = np.repeat(first[crowded[place]], size[crowded[place]])
        single += np.arange(len(single)) - np.repeat(np.cumsum(size[crowded[place]]) - size[crowded[place]], size[crowded[place]])
        parts = []
        for alone, begin, count in ((False, first[whole], size[whole]), (True, single, np.ones(len(single), np.int64))):
            a, b = block.spans(begin, count)
            ids = word_hashes(block.data, a, b)
            if alone:
                ids = grams(block.symbols, kind.length)[begin] if len(begin) else ids
            owner = block.owners(begin)
            by = np.lexsort((owner, ids))
            _, chosen, copies = np.unique(ids[by], return_index=True, return_counts=True)
            pick = by[chosen]  # of equal stretches, the one of the least document
            bucket = (ids if alone else block.fingerprints[begin])[pick] % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1).astype(np.uint64))
            pick, copies = pick[order], copies[order]
            for k in np.flatnonzero(np.diff(edges)):
                own = pick[edges[k] : edges[k + 1]]
                content, bounds = gather(block.data, a[own], b[own])
                fields = (
                    ids[own], np.diff(bounds).astype("<u4"), count[own].astype("u1"), owner[own],
                    np.minimum(copies[edges[k] : edges[k + 1]], 2).astype("u1"), content,
                )
                parts.append((int(k), key[0].as_py(), alone, *(x.tobytes() for x in fields)))
        return pa.Table.from_pylist([dict(zip(_STRETCHES.names, part, strict=True)) for part in parts], _STRETCHES)

    return send


_STRETCHES = pa.schema([
    ("bucket", pa.int64()), ("block", pa.int64()), ("alone", pa.bool_()), ("ids", pa.binary()), ("sizes", pa.binary()),
    ("windows", pa.binary()), ("owners", pa.binary()), ("copies", pa.binary()), ("content", pa.binary()),
])
STRETCHES = (
    "bucket long, block long, alone boolean, ids binary, sizes binary, windows binary, owners binary, copies binary, content binary"
)


def _compare(index: Index):
    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """For every stretch with marked windows its id and mask; for windows sent alone the value to exceed."""
        ids, row = _joined(table, "ids", "<u8")
        sizes, windows = _joined(table, "sizes", "<u4")[0].astype(np.int64), _joined(table, "windows", "u1")[0].astype(np.int64)
        owners, copies = _joined(table, "owners", "<i8")[0], _joined(table, "copies", "u1")[0].astype(np.int64)
        content = text_bytes(table["content"])[0]
        ends = np.cumsum(sizes)
        by = np.lexsort((owners, ids))
        _, chosen, which = np.unique(ids[by], return_index=True, return_inverse=True)
        pick, distinct = by[chosen], np.empty(len(ids), np.int64)
        distinct[by] = which
        data, bounds = gather(content, ends[pick] - sizes[pick], ends[pick])
        limits = index(data, bounds, windows[pick], owners[pick], np.bincount(distinct, copies, len(pick)).astype(np.int64))
        begin = np.cumsum(windows[pick]) - windows[pick]
        alone = np.array(table["alone"].to_pylist(), bool)[row]
        values = np.zeros(len(ids), np.int64)
        for at in range(0, len(ids), SLICE):
            part = distinct[at : at + SLICE]
            inside = np.arange(STRETCH) < windows[pick[part], None]
            bits = limits[np.where(inside, begin[part, None] + np.arange(STRETCH), 0)] < owners[at : at + SLICE, None]
            values[at : at + SLICE] = np.packbits(bits & inside, axis=1, bitorder="little").view("<i8")[:, 0]
        values[alone] = limits[begin[distinct[alone]]]
        use = np.where(alone, values < np.iinfo(np.int64).max, values != 0)
        blocks = table["block"].to_numpy()[row]
        order = np.lexsort((alone, blocks))
        order = order[use[order]]
        edges = np.flatnonzero(np.diff(blocks[order], prepend=-1, append=-1) | np.diff(alone[order].astype(int), prepend=-1, append=-1))
        rows = {name: [] for name in ("block", "alone", "ids", "values")}
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            own = order[a:b]
            for name, value in (("block", blocks[own[0]]), ("alone", alone[own[0]]), ("ids", ids[own].tobytes()), ("values", values[own].tobytes())):
                rows[name].append(value)
        return pa.table(rows, pa.schema([("block", pa.int64()), ("alone", pa.bool_()), ("ids", pa.binary()), ("values", pa.binary())]))

    return compare


def _lookup(keys: np.ndarray, known: np.ndarray, values: np.ndarray, missing: int) -> np.ndarray:
    """values of the keys that are known, else `missing`."""
    if not len(known):
        return np.full(len(keys), missing, values.dtype)
    order = np.argsort(known)
    known, values = known[order], values[order]
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[place] == keys, values[place], np.array(missing, values.dtype))


def marked_windows(block: Block, answers: pa.Table, earlier_only: bool) -> np.ndarray:
    """The starts of the windows that the answers mark.

    earlier_only: a stretch that an earlier document of the same block holds too is marked as a whole.
    """
    alone = np.array(answers["alone"].to_pylist(), bool)
    first, size = block.stretches
    ids, owner = word_hashes(block.data, *block.spans(first, size)), block.owners(first)
    order = np.argsort(ids)  # equal stretches side by side
    first, size, ids, owner = first[order], size[order], ids[order], owner[order]
    whole, single = (answers.filter(pa.array(part)) for part in (~alone, alone))
    masks = _lookup(ids, _joined(whole, "ids", "<u8")[0], _joined(whole, "values", "<u8")[0], 0)
    if earlier_only:
        masks = np.where(owner > least_of_run(ids, owner), NO_WINDOW, masks)
    use = np.flatnonzero(masks)
    bits = np.unpackbits(masks[use].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(bool)
    bits &= np.arange(STRETCH) < size[use, None]
    line, bit = np.nonzero(bits)
    marked = [first[use][line] + bit]
    if single.num_rows and len(block.symbols) >= block.kind.length:
        starts = np.flatnonzero(block.fingerprints != NO_WINDOW)
        keys = grams(block.symbols, block.kind.length)[starts]
        limit = _lookup(keys, _joined(single, "ids", "<u8")[0], _joined(single, "values", "<i8")[0], np.iinfo(np.int64).max)
        marked.append(starts[block.owners(starts) > limit])
    return np.concatenate(marked)


def covered_symbols(block: Block, answers: pa.Table, earlier_only: bool) -> np.ndarray:
    """Which words or bytes of a block lie in a marked window."""
    return covered(marked_windows(block, answers, earlier_only), len(block.symbols), block.kind.length)


def remove_repeats(
    documents: DataFrame, kind: Windows, index: Index, cut: Callable[[Block, pa.Table], pa.Table], schema: str, crowd: int = CROWD
) -> DataFrame:
    """Run the exchange over all documents and let `cut` make the result of each block from the answers."""
    total = documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    spark = documents.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // kind.block_bytes))
    block = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(n)).alias("block")
    blocks = documents.select(block, F.col("doc_id").cast("long"), F.col("text").cast("binary")).repartition(n, "block")
    sent = blocks.groupBy("block").applyInArrow(_send_fingerprints(kind, n), "bucket long, block long, prints binary, levels binary")
    shared = sent.groupBy("bucket").applyInArrow(_find_shared(crowd), "block long, bucket long, shared binary, crowded binary")
    stretches = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(_send_stretches(kind, n), STRETCHES)
    answers = stretches.groupBy("bucket").applyInArrow(_compare(index), "block long, alone boolean, ids binary, values binary")

    def finish(key: tuple[pa.Scalar, ...], table: pa.Table, found: pa.Table) -> pa.Table:
        return cut(Block(table, kind), found)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finish, schema)
