"""Vectorised reading of many texts at once: words, their hashes, and fingerprints of fixed-length windows.

Texts arrive as one byte array with offsets, as Arrow holds them. Nothing here loops over words or characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Symbols worked on at a time, so that memory does not depend on the length of a text.
CHUNK = 1 << 20
#: The same for steps that read every symbol many times, so that all they hold fits into a processor's cache.
SMALL_CHUNK = 1 << 16
_SEEDS = np.random.default_rng(7)
#: A random 64-bit value for each byte.
BYTE_CODES = _SEEDS.integers(1, 2**64, 256, dtype=np.uint64)
_IS_SEPARATOR = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each starts, with the end as last entry. Null: empty."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks) if array.num_chunks else pa.array([], pa.large_binary())
    if array.null_count:
        array = array.fill_null(b"")
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
    data = np.frombuffer(array.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_batch(batch: pa.RecordBatch, column: str = "text", limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts have about `limit` bytes, so that memory does not follow the batch size."""
    _, offsets = text_bytes(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        stop = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1)
        yield batch.slice(begin, stop - begin)
        begin = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; words end at the characters space, \\t, \\n, \\v, \\f, \\r and with their text."""
    inside = ~_IS_SEPARATOR[data]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    first[filled] = inside[filled]
    last[:-1] &= ~inside[1:]
    last[filled[1:] - 1] = inside[filled[1:] - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_TABLES: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_TABLES.get("up", ())) < n:
        _TABLES["up"], _TABLES["down"] = _powers(_BASE, n), _powers(_INVERSE, n)
    return _TABLES["up"], _TABLES["down"]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word's bytes."""
    hashes = np.empty(len(starts), np.uint64)
    begin = 0
    while begin < len(starts):
        stop = max(begin + 1, int(np.searchsorted(ends, starts[begin] + SMALL_CHUNK, "right")))
        origin = starts[begin]
        part = BYTE_CODES[data[origin : ends[stop - 1]]]
        up, down = _power_tables(max(SMALL_CHUNK, len(part)))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=sums[1:])
        a, b = starts[begin:stop] - origin, ends[begin:stop] - origin
        hashes[begin:stop] = mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))
        begin = stop
    return hashes


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """pick (minimum, maximum or logical or) over every `width` values in a row."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def grams(symbols: np.ndarray, length: int) -> np.ndarray:
    """A hash of every `length` symbols in a row."""
    total, size, factor, done = None, 1, _BASE, 0
    part = symbols
    while size <= length:  # joins the powers of two that length consists of
        if length & size:
            n = len(symbols) - length + 1
            piece = part[done : done + n]
            total = piece.copy() if total is None else total * np.uint64(pow(_BASE, size, 2**64)) + piece
            done += size
        if 2 * size <= length:
            part = part[:-size] * np.uint64(factor) + part[size:]
            factor = factor * factor % 2**64
        size *= 2
    return mix(total)


def usable_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """For every symbol, whether `length` symbols from it lie within one text."""
    usable = np.ones(offsets[-1], bool)
    for back in range(1, length):
        at = offsets[1:] - back
        usable[at[at >= offsets[:-1]]] = False
    return usable


NO_WINDOW = np.uint64(2**64 - 1)


def window_fingerprints(symbols: np.ndarray, offsets: np.ndarray, gram: int, length: int) -> np.ndarray:
    """For every symbol, the smallest gram hash inside the `length` symbols from it; NO_WINDOW where a text ends first.

    Equal windows have equal fingerprints, and neighbouring windows mostly share one, so fingerprints are a small
    sample by which equal windows meet.
    """
    least = np.full(len(symbols), NO_WINDOW)
    for begin in range(0, max(len(symbols) - length + 1, 0), SMALL_CHUNK):
        hashes = grams(symbols[begin : begin + SMALL_CHUNK + length - 1], gram)
        smallest = _sliding(np.minimum, hashes, length - gram + 1)
        least[begin : begin + len(smallest)] = smallest
    least[~usable_starts(offsets, length)] = NO_WINDOW
    return least


def fingerprint_places(symbols: np.ndarray, fingerprints: np.ndarray, gram: int, length: int) -> np.ndarray:
    """The gram hashes that are a window's fingerprint, once for every place: equal windows always have two places."""
    width = length - gram + 1
    largest = np.concatenate((np.zeros(width - 1, np.uint64), np.where(fingerprints == NO_WINDOW, np.uint64(0), fingerprints)))
    found = [np.zeros(0, np.uint64)]
    for begin in range(0, max(len(symbols) - gram + 1, 0), SMALL_CHUNK):
        hashes = grams(symbols[begin : begin + SMALL_CHUNK + gram - 1], gram)
        found.append(hashes[_sliding(np.maximum, largest[begin : begin + len(hashes) + width - 1], width) == hashes])
    return np.concatenate(found)


def gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given spans of an array in a row, and where each begins, with the end as last entry."""
    sizes = ends - starts
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    return data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)], bounds


def covered(marked: np.ndarray, n: int, length: int) -> np.ndarray:
    """Which of n symbols lie in a window of `length` symbols that starts at a marked position."""
    starts = np.zeros(n + length - 1, bool)
    starts[marked + length - 1] = True
    return _sliding(np.logical_or, starts, length)


def run_lengths(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal keys begins, and how many there are in it."""
    first = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1])))
    return first, np.diff(np.append(first, len(keys)))


def least_of_run(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For every entry the least value in its run of equal keys."""
    first, size = run_lengths(keys)
    return np.repeat(np.minimum.reduceat(values, first), size) if len(keys) else values
