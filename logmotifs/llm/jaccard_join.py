"""Near duplicates: an exact join of documents whose sets of word shingles overlap by a given share.

Two documents can only be near duplicates if they share one of their rarest shingles, so these bring candidates
together. Which shingles are rare is counted over the whole corpus, on a fixed part of the shingles that both sides
prefer. Documents that common passages make up never meet through those passages.

Candidates are compared with a token-group matrix. Similar documents form small groups, and the matrix tells which
shingles each group holds in any of its documents. A document's overlap with this union bounds its overlap with every
member, and only groups that could hold a near duplicate, and are not linked with it yet, are compared one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmotifs.llm.columns import sent_if_small
from logmotifs.llm.components import components
from logmotifs.llm.sequences import CHUNK, gather, grams, mix, split_batch, text_bytes, word_bounds, word_hashes
from logmotifs.storage import cut_lineage

SHINGLE = 4
PERCENT = 85
#: Bytes of text that are counted together.
BLOCK_BYTES = 8 << 20
#: The part of all shingles, by hash, whose frequency is counted and which come first in the order of rarity.
COUNTED = np.uint64(int(0.3 * 2**64))
GROUP = 32
#: Sets compared by one task, at most; larger clusters are compared in parts, every part with every other.
CLUSTER_PART = 4_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts in a row, ascending in each, and where each text's begin.

    Letters A-Z count as small ones. A text with fewer words than a shingle has all of them as its only shingle. Texts
    are read some at a time, as the working arrays take many times their size.
    """
    sets, sizes, begin = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    while begin < len(offsets) - 1:
        stop = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + CHUNK, "right")) - 1)
        part = offsets[begin : stop + 1]
        hashes, bounds = _shingle_sets(data[part[0] : part[-1]], part - part[0], length)
        sets.append(hashes)
        sizes.append(np.diff(bounds))
        begin = stop
    return np.concatenate(sets), np.cumsum(np.concatenate(sizes))


def _shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends = word_bounds(data, offsets)
    words = word_hashes(data, starts, ends)
    at = np.searchsorted(starts, offsets)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    hashes = grams(words, length) if len(words) >= length else np.zeros(0, np.uint64)
    inside = owner[: len(hashes)] == owner[length - 1 :]
    short = np.flatnonzero((np.diff(at) > 0) & (np.diff(at) < length))
    whole = [mix(np.array([at[i + 1] - at[i]], np.uint64) + grams(words[at[i] : at[i + 1]], int(at[i + 1] - at[i]))) for i in short]
    hashes = np.concatenate((hashes[inside], *whole))
    owner = np.concatenate((owner[: len(inside)][inside], short))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(offsets)))


def _set_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0xA5A5A5A5)))))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _measure(length: int):
    def measure(batches):
        for batch in (part for batch in batches for part in split_batch(batch)):
            hashes, bounds = shingle_sets(*text_bytes(batch.column("text")), length)
            sizes = np.diff(bounds)
            keys = pa.array(_set_keys(hashes, bounds), mask=sizes == 0)
            columns = [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes), keys]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_shingles", "set_key"])

    return measure


class _Sets:
    """The distinct shingle sets of a block."""

    def __init__(self, table: pa.Table, length: int):
        hashes, bounds = shingle_sets(*text_bytes(table["text"]), length)
        keys, first = np.unique(_set_keys(hashes, bounds), return_index=True)
        filled = np.diff(bounds)[first] > 0
        self.keys, first = keys[filled], first[filled]
        self.hashes, self.bounds = gather(hashes, bounds[first], bounds[first + 1])

    def counted(self, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct counted shingles by bucket, the sets that hold each, and where each bucket begins."""
        values, counts = np.unique(self.hashes[self.hashes < COUNTED], return_counts=True)
        bucket = (values % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        return values[order], counts[order], np.searchsorted(bucket[order], np.arange(buckets + 1))


def _send_counts(buckets: int, length: int):
    def send(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        values, counts, at = _Sets(table, length).counted(buckets)
        used = np.flatnonzero(np.diff(at))
        cut = lambda array: pa.array([array[at[k] : at[k + 1]].tobytes() for k in used], pa.binary())
        return pa.table({
            "bucket": pa.array(used, pa.int64()), "block": pa.array(np.full(len(used), key[0].as_py()), pa.int64()),
            "shingles": cut(values), "counts": cut(np.minimum(counts, 65_535).astype("<u2")),
        })

    return send


def _add_counts(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """For every shingle that a block sent, how rare it is: 0 for one set, then the logarithm of the number of sets."""
    data, offsets = text_bytes(table["shingles"])
    _, which = np.unique(np.frombuffer(data.tobytes(), "<u8"), return_inverse=True)
    counts = np.frombuffer(text_bytes(table["counts"])[0].tobytes(), "<u2")
    levels = np.ceil(np.log2(np.bincount(which, counts)))[which].astype(np.uint8)
    at = offsets // 8
    parts = [levels[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
    return pa.table({"block": table["block"], "bucket": table["bucket"], "levels": pa.array(parts, pa.binary())})


def _send_candidates(buckets: int, percent: int, length: int):
    def send(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        """The sets that share one of their rarest shingles with others: their shingles, and those rarest ones."""
        sets = _Sets(table, length)
        values, _, at = sets.counted(buckets)
        levels = np.zeros(len(values), np.uint8)
        for bucket, part in zip(answers["bucket"].to_pylist(), answers["levels"].to_pylist(), strict=True):
            levels[at[bucket] : at[bucket + 1]] = np.frombuffer(part, np.uint8)
        order = np.argsort(values)
        rarity = np.full(len(sets.hashes), 255, np.uint8)  # shingles that nobody counted come last
        counted = sets.hashes < COUNTED
        rarity[counted] = levels[order[np.searchsorted(values, sets.hashes[counted], sorter=order)]]
        size = np.diff(sets.bounds)
        owner = np.repeat(np.arange(len(size)), size)
        by = np.lexsort((sets.hashes, rarity, owner))
        needed = size - (-(-percent * size // 100)) + 1
        rank = np.arange(len(by)) - sets.bounds[:-1][owner]
        keep = (rank < needed[owner]) & (rarity[by] > 0)
        chosen, owners = sets.hashes[by][keep], owner[keep]
        edges = np.searchsorted(owners, np.arange(len(size) + 1))
        found = np.flatnonzero(np.diff(edges))
        cut = lambda array, at: pa.array([array[at[i] : at[i + 1]].tobytes() for i in found], pa.binary())
        return pa.table({"set_key": pa.array(sets.keys[found]), "shingles": cut(sets.hashes, sets.bounds), "rarest": cut(chosen, edges)})

    return send


def _links(batches):
    for batch in batches:
        data, offsets = text_bytes(batch.column("rarest"))
        keys = np.repeat(batch.column("set_key").to_numpy(), np.diff(offsets) // 8)
        yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(data.tobytes(), "<i8")), pa.array(keys)], ["shingle", "set_key"])


def linked_sets(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the first one it is linked with, directly or through others.

    Sets are linked if their common shingles are `percent` of all shingles in either.
    """
    root = np.arange(len(sets))
    if len(sets) < 2:
        return root
    shingles, columns = np.unique(np.concatenate(sets), return_inverse=True)
    columns = np.split(columns, np.cumsum([len(x) for x in sets])[:-1])
    size = np.array([len(x) for x in sets])
    order = np.lexsort(([int(x[0]) for x in columns], size))  # similar sets side by side
    groups = [order[at : at + GROUP] for at in range(0, len(order), GROUP)]
    matrix = np.zeros((len(shingles), len(groups)), bool)
    for g, members in enumerate(groups):
        for i in members:
            matrix[columns[i], g] = True
    listed = [np.concatenate([columns[i] for i in members]) for members in groups]
    begins = [np.cumsum(size[members]) - size[members] for members in groups]
    held = np.zeros(len(shingles), bool)
    for place, i in enumerate(order):
        bound = matrix[columns[i], : place // GROUP + 1].sum(axis=0)
        held[columns[i]] = True
        for g in np.flatnonzero(100 * bound >= percent * size[i]):
            members = groups[g]
            if (root[members] == root[i]).all():
                continue
            common = np.add.reduceat(held[listed[g]], begins[g], dtype=np.int64)
            linked = members[100 * common >= percent * (size[i] + size[members] - common)]
            for other in np.unique(root[linked]):
                low, high = sorted((root[i], other))
                root[root == high] = low
        held[columns[i]] = False
    return root


def _compare(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        keys, first = np.unique(table["set_key"].to_numpy(), return_index=True)
        shingles = table["shingles"].take(pa.array(first)).to_pylist()
        root = linked_sets([np.frombuffer(x, "<u8") for x in shingles], percent)
        return pa.table({"a": pa.array(keys), "b": pa.array(keys[root])})

    return compare


def near_duplicates(documents: DataFrame, percent: int = PERCENT, length: int = SHINGLE) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and text_key, the XXH64 of its text.

    Documents are linked if their common shingles, of `length` words each, are at least `percent` of the shingles in
    either; component_id is the least doc_id that links lead to. A text without words has no shingle and no link. Rows with a null
    doc_id take part, and a component of such rows alone has a null component_id.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    measured = cut_lineage(keyed.mapInArrow(_measure(length), "doc_id long, text_key long, n_shingles long, set_key long"))
    total = documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    n = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // BLOCK_BYTES))
    block = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(n)).alias("block")
    blocks = texts.select(block, F.col("text").cast("binary")).repartition(n, "block")
    counts = blocks.groupBy("block").applyInArrow(_send_counts(n, length), "bucket long, block long, shingles binary, counts binary")
    levels = counts.groupBy("bucket").applyInArrow(_add_counts, "block long, bucket long, levels binary")
    candidates = cut_lineage(
        blocks.groupBy("block")
        .cogroup(levels.groupBy("block"))
        .applyInArrow(_send_candidates(n, percent, length), "set_key long, shingles binary, rarest binary")
    )
    held = candidates.select("set_key", "rarest").mapInArrow(_links, "shingle long, set_key long")
    heads = held.groupBy("shingle").agg(F.min("set_key").alias("head"), F.max("set_key").alias("last")).where("head != last")
    pairs = held.join(heads, "shingle").select(F.col("set_key").alias("a"), F.col("head").alias("b")).where("a != b").distinct()
    clusters = cut_lineage(components(cut_lineage(pairs)))
    parts = clusters.groupBy("label").agg(F.ceil(F.count("*") / CLUSTER_PART).alias("parts"))
    own, other = F.pmod(F.xxhash64("node"), F.col("parts")), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = clusters.join(parts, "label").select("node", "label", own.alias("own"), other.alias("other"))
    task = dealt.select(
        F.col("node").alias("set_key"), "label", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )
    compared = task.join(candidates.select("set_key", "shingles"), "set_key").groupBy("label", "low", "high")
    links = cut_lineage(compared.applyInArrow(_compare(percent), "a long, b long").where("a != b"))
    linked = cut_lineage(components(links)).select(F.col("node").alias("set_key"), "label")
    named = measured.join(linked, "set_key", "left").withColumn("label", F.coalesce("label", "set_key"))
    first = named.groupBy("label").agg(F.min("doc_id").alias("first_id"))
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    return named.join(first, "label", "left").select("doc_id", "n_shingles", component.alias("component_id"), "text_key")


def keep_one_of_each(documents: DataFrame, percent: int = PERCENT, length: int = SHINGLE) -> DataFrame:
    """The documents with the least doc_id of their component, with all their columns.

    Of repeated rows one stays. Rows without a doc_id stay unless a row with one is linked to them.
    """
    found = cut_lineage(near_duplicates(documents, percent, length))
    stays = F.col("doc_id").eqNullSafe(F.col("component_id"))
    gone = cut_lineage(found.where(~stays).select("doc_id", "text_key").distinct())
    same = documents["doc_id"].eqNullSafe(F.col("gone.doc_id")) & (F.xxhash64(documents["text"]) == F.col("gone.text_key"))
    kept = documents.join(sent_if_small(gone).alias("gone"), same, "left_anti")
    repeated = found.where(stays).groupBy("doc_id", "text_key").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])
