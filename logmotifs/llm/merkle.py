"""Merkle manifest of a dataset: one root hash for all documents, and for each document a proof that it belongs to it.

Documents are the leaves of a tree for each language, and the roots of these trees are the leaves of a last one. A
proof holds the siblings on the way from a leaf to the root, so whoever knows the root can check a document alone.

Leaves are dealt in aligned partitions. A partition derives the nodes above its own leaves and misses only those beside
the way from there to the root. The coordinates of these are worked out first, fetched once for all of its leaves, and
every leaf's proof is then put together locally.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logmotifs.storage import cut_lineage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: A partition holds two to the power of this many leaves.
PARTITION_BITS = 12
#: Trees whose proofs are sent to every executor: with at most 64 steps of 150 bytes each, below 10 MB.
BROADCAST_TREES = 1_000

PROOF = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))
NODES = "tree string, size long, level int, place long, node string"
_NODES = pa.schema([("tree", pa.string()), ("size", pa.int64()), ("level", pa.int32()), ("place", pa.int64()), ("node", pa.string())])


def leaf(fields: dict[str, Column]) -> Column:
    """The hash of a document: each of FIELDS in turn as its length in bytes and its value, or `-` if null."""
    values = [fields[name].cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.when(x.isNull(), "-").otherwise(F.concat_ws(":", F.octet_length(x), x)) for x in values)), 256)


def folded(node: Column, proof: Column) -> Column:
    """The root that a leaf's hash and its proof lead to."""
    return F.aggregate(proof, node, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One hash for all siblings of a proof."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _height(size: int) -> int:
    return (size - 1).bit_length()


def _climb(nodes: list[str], levels: int) -> list[list[str]]:
    """The given neighbours and the nodes of as many levels above them."""
    every = [nodes]
    for _ in range(levels):
        below = every[-1]
        every.append([sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return every


def _above(bits: int, top_only: bool):
    def above(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """The nodes above neighbours of one level, up to the one that they all share or the tree's root."""
        tree, group = (x.as_py() for x in key)
        table = table.sort_by("place")
        size, level = table["size"][0].as_py(), table["level"][0].as_py()
        every = _climb(table["node"].to_pylist(), min(bits, _height(size) - level))
        rows = [
            dict(zip(_NODES.names, (tree, size, level + up, (group << bits >> up) + i, node), strict=True))
            for up, nodes in enumerate(every) if up == len(every) - 1 or (up and not top_only)
            for i, node in enumerate(nodes)
        ]
        return pa.Table.from_pylist(rows, _NODES)

    return above


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """The leaves with `place`, their position in their tree from 0, and `size`, the leaves of that tree.

    Leaves are sorted in ranges. Only one row for each range and tree is summed up across ranges.
    """
    dealt = cut_lineage(leaves.repartitionByRange("tree", *order, "leaf").sortWithinPartitions("tree", *order, "leaf"))
    rows = dealt.withColumn("_range", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    ranges = rows.groupBy("tree", "_range").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("tree").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        "tree", "_range", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(Window.partitionBy("tree")).alias("size"),
    )
    placed = rows.join(starts, ["tree", "_range"]).withColumn("place", F.col("_row") + F.col("_shift"))
    return placed.select(*leaves.columns, "size", "place")


def _missing(tops: DataFrame, bits: int) -> DataFrame:
    """For every partition the coordinates of the nodes that its leaves' proofs need from others."""
    height = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    levels = F.explode(F.sequence(F.lit(bits), height - 1)).alias("level")
    steps = tops.where(height > bits).select("tree", "size", F.col("place").alias("partition"), levels)
    own = F.expr(f"shiftright(partition, level - {bits})")
    beside = steps.withColumn("place", own.bitwiseXOR(F.lit(1).cast("long"))).withColumn("is_before", F.col("place") < own)
    return beside.where(F.expr("shiftleft(place, level)") < F.col("size")).drop("size")


def _expand(bits: int):
    def expand(key: tuple[pa.Scalar, ...], table: pa.Table, fetched: pa.Table) -> pa.Table:
        """Every leaf's proof within its tree, from the partition's own nodes and the fetched ones."""
        table = table.sort_by("place")
        n, height = table.num_rows, _height(table["size"][0].as_py())
        own = np.arange(n)
        before, after = [], []
        for level, nodes in enumerate(_climb(table["leaf"].to_pylist(), min(bits, height))[:-1]):
            beside = (own >> level) ^ 1
            node = pa.array([*nodes, ""]).take(pa.array(np.minimum(beside, len(nodes))))
            left = pa.array(beside < own >> level)
            before.append(pa.compute.if_else(left, node, ""))
            after.append(pa.compute.if_else(left, "", node))
        known = {row["level"]: row for row in fetched.to_pylist()}
        for level in range(bits, height):
            row = known.get(level, {"node": "", "is_before": False})
            before.append(pa.repeat(row["node"] if row["is_before"] else "", n))
            after.append(pa.repeat("" if row["is_before"] else row["node"], n))
        by_leaf = pa.array(np.arange(n * height).reshape(height, n).T.ravel())
        side = lambda levels: pa.concat_arrays([pa.array([], pa.string()), *levels]).take(by_leaf)
        steps = pa.StructArray.from_arrays([side(before), side(after)], ["before", "after"])
        return table.append_column("proof", pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * height, pa.int32()), steps))

    return expand


def prove(leaves: DataFrame, order: list[str], bits: int = PARTITION_BITS) -> DataFrame:
    """The leaves with `proof`, the way from each to the root of its own tree.

    `leaves` has the columns tree, leaf (a hash) and those of `order`; others are kept. Leaves that are equal in
    `order` are ordered by their hash.
    """
    placed = cut_lineage(numbered(leaves, order))
    group = F.shiftright("place", bits).alias("partition")
    nodes = placed.select("tree", "size", F.lit(0).alias("level"), "place", F.col("leaf").alias("node"))
    tops = cut_lineage(nodes.groupBy("tree", group).applyInArrow(_above(bits, True), NODES))
    largest = tops.agg(F.max("size")).first()[0] or 0
    inner, known, level = tops, tops, bits
    while level < _height(largest):
        waiting = inner.where(f"level = {level}")
        inner = cut_lineage(waiting.groupBy("tree", group).applyInArrow(_above(bits, False), NODES))
        known, level = known.unionByName(inner), level + bits
    fetched = _missing(tops, bits).join(known.select("tree", "level", "place", "node").distinct(), ["tree", "level", "place"])
    keyed = placed.withColumn("partition", group)
    schema = T.StructType([*keyed.schema.fields, T.StructField("proof", PROOF)])
    proofs = keyed.groupBy("tree", "partition").cogroup(fetched.groupBy("tree", "partition")).applyInArrow(_expand(bits), schema)
    return proofs.select(*placed.columns, "proof")


def manifest(documents: DataFrame, claims: dict[str, Column] | None = None, bits: int = PARTITION_BITS) -> DataFrame:
    """One row per document: doc_id, leaf, subroot of its language, root of all, and proof, the way to that root.

    claims: more columns, named, that are computed from each document beside its leaf and kept in the result.
    Documents of a language ascend by doc_id, null first, and languages by their bytes, null first. Repeated rows are
    leaves of their own. An empty table has no root and gives no row.
    """
    tree = F.when(F.col("lang").isNull(), "").otherwise(F.concat(F.lit("="), "lang"))
    own = leaf({name: F.col(name) for name in FIELDS})
    more = [value.alias(name) for name, value in (claims or {}).items()]
    leaves = cut_lineage(documents.select(tree.alias("tree"), F.col("doc_id").cast("long"), own.alias("leaf"), *more))
    proofs = cut_lineage(prove(leaves, ["doc_id"], bits))
    subroots = cut_lineage(proofs.where("place = 0").select(F.col("tree").alias("name"), folded(F.col("leaf"), F.col("proof")).alias("leaf")))
    trunk = prove(subroots.withColumn("tree", F.lit("")), ["name"], bits)
    ways = cut_lineage(trunk.select(
        F.col("name").alias("tree"), F.col("leaf").alias("subroot"), folded(F.col("leaf"), F.col("proof")).alias("root"), F.col("proof").alias("way")
    ))
    joined = proofs.join(F.broadcast(ways) if ways.count() <= BROADCAST_TREES else ways, "tree")
    return joined.select("doc_id", "leaf", "subroot", "root", F.concat("proof", "way").alias("proof"), *(claims or {}))
