"""Packing of tokenized documents into fixed-length training sequences, with a certificate of how good it is.

Documents are tokenized once and only their pieces' lengths are packed. Each partition packs its pieces by best-fit
decreasing and compares its number of sequences with a lower bound from dual feasible functions. Where the two
agree no packing can do better. Partitions with a gap give up their least filled sequences, whose pieces meet in new
partitions and are packed again.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logmotifs.llm.sequences import split_batch, text_bytes, word_bounds, word_hashes

CAPACITY = 4096
END_OF_DOCUMENT = 1
#: Pieces that one partition packs at a time, and how many rounds exchange pieces.
PARTITION_PIECES = 50_000
ROUNDS = 3
#: Sequences given up for each one that the bound says could be saved.
RELEASED = 8
#: Bytes of text, and distinct words, tokenized together.
SLICE_BYTES, WORD_BATCH = 2 << 20, 20_000
#: Distinct words beyond which a process starts anew, to bound its memory.
MAX_VOCABULARY = 1_000_000

NAMES = ("doc_id", "piece", "start", "length", "ids_crc32")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Vocabulary:
    """The ids of every distinct word that a process has met, so that each is tokenized once.

    The tokenizer never joins characters across white space, so a text's ids are those of its words in a row.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        ids, sizes = [self.ids], []
        for at in range(0, len(words), WORD_BATCH):
            part = [word.decode() for word in words[at : at + WORD_BATCH]]
            # All words make one input; word_ids says which word each id comes from.
            known = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            sizes.append(np.bincount(np.array(known.word_ids, np.int64), minlength=len(part)))
            ids.append(np.array(known.ids, np.uint32))
        size = np.concatenate(sizes)
        begin = len(self.ids) + np.cumsum(size) - size
        every = np.concatenate((self.hashes, hashes))
        order = np.argsort(every, kind="stable")
        self.hashes, self.ids = every[order], np.concatenate(ids)
        self.begin, self.size = np.concatenate((self.begin, begin))[order], np.concatenate((self.size, size))[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row and where each text's ids start, with the end as last entry."""
        starts, ends = word_bounds(data, offsets)
        hashes, first, which = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > MAX_VOCABULARY:
            self.forget()
        if len(new := np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))):
            raw = data.tobytes()
            self._learn(hashes[new], [raw[starts[i] : ends[i]] for i in first[new]])
        place = np.searchsorted(self.hashes, hashes)[which]
        lengths = self.size[place]
        totals = np.concatenate(([0], np.cumsum(lengths)))
        where = np.arange(totals[-1]) + np.repeat(self.begin[place] - totals[:-1], lengths)
        return self.ids[where], totals[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def _cut(batches: Iterator[pa.RecordBatch], path: str, capacity: int) -> Iterator[pa.RecordBatch]:
    """The pieces of every document: its ids and the end mark, cut only where they exceed the capacity."""
    for batch in (part for batch in batches for part in split_batch(batch, limit=SLICE_BYTES)):
        ids, bounds = _vocabulary(path).encode(*text_bytes(batch.column("text")))
        rows = []
        for doc_id, begin, end in zip(batch.column("doc_id").to_pylist(), bounds[:-1], bounds[1:], strict=True):
            whole = np.append(ids[begin:end], END_OF_DOCUMENT).astype("<u4")
            for piece, at in enumerate(range(0, len(whole), capacity)):
                part = whole[at : at + capacity]
                rows.append((doc_id, piece, at, len(part), crc32(part)))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], NAMES)


def pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, piece, start, length and the CRC-32 of its ids, for every piece of every document.

    A null or empty text is one piece that holds the end mark alone.
    """
    return documents.select("doc_id", "text").mapInArrow(lambda batches: _cut(batches, tokenizer_path, capacity), PIECES)


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that pieces need.

    For a threshold t up to half the capacity, a piece longer than capacity - t needs a sequence of its own, one
    shorter than t counts nothing and any other its length; the sums are valid for every t, so the largest holds.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    weight = np.cumsum(counts * np.arange(capacity + 1))
    number = np.cumsum(counts)
    t = np.arange(0, capacity // 2 + 1)
    alone = number[capacity] - number[capacity - t]
    shared = weight[capacity - t] - np.where(t > 0, weight[t - 1], 0)
    return int(max(alone - (-shared // capacity)))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece its sequence and place in it: longest first, each into the fullest sequence with room."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    rooms: list[int] = []  # the distinct amounts of room left, in order, and the open sequences with each
    having: dict[int, list[int]] = {}
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        k = bisect_left(rooms, size)
        if k == len(rooms):
            room, chosen, opened = capacity, opened, opened + 1
        else:
            room = rooms[k]
            chosen = having[room].pop()
            if not having[room]:
                del having[room], rooms[k]
        sequence[i], offset[i] = chosen, capacity - room
        if left := room - size:
            if left not in having:
                insort(rooms, left)
                having[left] = []
            having[left].append(chosen)
    return sequence, offset


def _packer(capacity: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """Packs one partition. If the bound leaves a gap, the least filled sequences are given up for another round."""

    def pack_part(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "descending") for name in ("length", "doc_id", "piece", "ids_crc32")])
        lengths = table["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        gap = len(np.unique(sequence)) - least_sequences(lengths, capacity)
        if gap > 0 and not last:
            filled = np.bincount(sequence, lengths)
            loose = np.argsort(filled, kind="stable")[: RELEASED * gap]
            sequence[np.isin(sequence, loose)] = -1
        return table.append_column("sequence", pa.array(sequence)).append_column("offset", pa.array(offset))

    return pack_part


def pack(cut: DataFrame, capacity: int = CAPACITY, rounds: int = ROUNDS) -> DataFrame:
    """Give every piece of `cut` a sequence_id and an offset in it; offsets have no gaps.

    `cut` is read more than once, so it should be stored. Returns the columns of `cut` and the two.
    """
    schema = f"{PIECES}, part long, sequence long, offset long"
    waiting, done = cut.select(*NAMES), None
    for number in range(rounds):
        parts = max(1, -(-waiting.count() // PARTITION_PIECES))
        last = number == rounds - 1 or parts == 1
        key = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(number)), F.lit(parts))
        packed = waiting.withColumn("part", key).groupBy("part").applyInArrow(_packer(capacity, last), schema)
        if not last:
            packed = packed.checkpoint()
        sequence_id = F.shiftleft(F.col("part") * rounds + number, 32) + F.col("sequence")
        settled = packed.where("sequence >= 0").select(*NAMES, sequence_id.alias("sequence_id"), "offset")
        done = settled if done is None else done.unionByName(settled)
        if last:
            break
        waiting = packed.where("sequence < 0").select(*NAMES)
    return done
