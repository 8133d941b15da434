"""Centroid clustering in whole numbers, with an equal-average equal-variance search for the nearest centroid.

Centroids are sorted by the mean of their components. A vector looks at them outward from its own mean: the difference
of two means, and that of two deviations, bound the distance from below, so most centroids are ruled out before any
distance is computed. Only bounds are floating-point numbers, with room for their error; distances are exact.

All vectors are read in every round, but only one sum for each centroid leaves a task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmotifs.storage import cut_lineage

DIMENSIONS = 64
CENTROIDS = 8
ROUNDS = 10
SEED = 3
#: Steps of a component per unit, and the largest number that one is kept as: squared distances then fit 64 bits.
SCALE = 1024
LIMIT = 1 << 27
#: Vectors worked on at a time.
SLICE = 1 << 14


class Search(NamedTuple):
    """Centroids in the order of their means, with the number of each."""

    centroids: np.ndarray
    numbers: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> Search:
        order = np.argsort(centroids.mean(axis=1), kind="stable")
        return cls(centroids[order], order, *_mean_and_deviation(centroids[order]))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, the smaller one of equals, and their squared distance."""
        n, last = len(vectors), len(self.means) - 1
        means, deviations = _mean_and_deviation(vectors)
        best, found = np.full(n, np.iinfo(np.int64).max), np.full(n, last + 1)
        right = np.searchsorted(self.means, means)
        left, open_rows = right - 1, np.arange(n)
        while len(open_rows):
            down, up, mean = left[open_rows], right[open_rows], means[open_rows]
            below = np.where(down >= 0, mean - self.means[np.maximum(down, 0)], np.inf)
            above = np.where(up <= last, self.means[np.minimum(up, last)] - mean, np.inf)
            gap = np.minimum(below, above)
            # the centroids left on either side have means that differ even more
            going = vectors.shape[1] * gap**2 <= _reach(best[open_rows])
            open_rows, gap = open_rows[going], gap[going]
            lower = (below <= above)[going]
            place = np.where(lower, down[going], up[going])
            left[open_rows] -= lower
            right[open_rows] += ~lower
            bound = vectors.shape[1] * gap**2 + (deviations[open_rows] - self.deviations[place]) ** 2
            near = bound <= _reach(best[open_rows])
            rows, place = open_rows[near], place[near]
            distance = ((vectors[rows] - self.centroids[place]) ** 2).sum(axis=1)
            number = self.numbers[place]
            closer = (distance < best[rows]) | ((distance == best[rows]) & (number < found[rows]))
            best[rows[closer]], found[rows[closer]] = distance[closer], number[closer]
        return found, best


def _mean_and_deviation(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    means = vectors.mean(axis=1)
    return means, np.sqrt(((vectors - means[:, None]) ** 2).sum(axis=1))


def _reach(best: np.ndarray) -> np.ndarray:
    """A squared distance with room for the rounding of bounds, which grows with the numbers that they come from."""
    return best * (1 + 1e-6) + 1.0


def whole_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """vec_id and vector, its components times SCALE rounded down, packed as 32-bit integers.

    Vectors of another length, or with a null, infinite or undefined component, are left out. Components beyond LIMIT
    count as LIMIT.
    """

    def pack(batches):
        for batch in batches:
            lists = batch.column("embedding")
            usable = pa.compute.equal(pa.compute.list_value_length(lists), dimensions).fill_null(False)
            batch = batch.filter(usable)
            values = batch.column("embedding").flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            finite = np.isfinite(values).all(axis=1)  # null components have become NaN
            whole = np.clip(np.floor(values[finite] * SCALE), -LIMIT, LIMIT).astype("<i4")
            packed = pa.array([row.tobytes() for row in whole], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(finite)), packed], ["vec_id", "vector"])

    return embeddings.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(pack, "vec_id long, vector binary")


def _unpacked(column: pa.Array, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, dimensions).astype(np.int64)


def _slices(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            yield batch.slice(at, SLICE)


def _sums(vectors: DataFrame, search: Search) -> DataFrame:
    """For every centroid that has vectors their number and the sum of each component, added up within each task first."""
    k, dimensions = search.centroids.shape

    def add(batches):
        counts, sums = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
        for batch in _slices(batches):
            rows = _unpacked(batch.column("vector"), dimensions)
            found, _ = search.nearest(rows)
            counts += np.bincount(found, minlength=k)
            for number in np.unique(found):
                sums[number] += rows[found == number].sum(axis=0)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = vectors.select("vector").mapInArrow(add, "cluster long, n long, sums array<long>")
    exact = lambda i: F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)"))
    return parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*map(exact, range(dimensions))).alias("sums"))


def first_centroids(vectors: DataFrame, k: int = CENTROIDS, seed: int = SEED) -> np.ndarray:
    """The k vectors whose ids have the smallest hashes; fewer if there are fewer vectors. Those without an id come last."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(rank.asc_nulls_last(), "vector").limit(k).collect()
    return np.array([np.frombuffer(row["vector"], "<i4") for row in rows], np.int64)


def fit(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED) -> np.ndarray:
    """The centroids after the given rounds. An empty table has none.

    Every round assigns all vectors and moves each centroid to the mean of its own, rounded down; one without stays.
    """
    centroids = first_centroids(vectors, k, seed)
    for _ in range(rounds if len(centroids) else 0):
        for row in _sums(vectors, Search.over(centroids)).collect():  # one row for each centroid
            centroids[row["cluster"]] = [int(total) // row["n"] for total in row["sums"]]
    return centroids


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, cluster and distance, the squared distance from the nearest centroid, for every vector."""
    search = Search.over(centroids) if len(centroids) else None

    def find(batches):
        for batch in _slices(batches):
            found, distance = search.nearest(_unpacked(batch.column("vector"), centroids.shape[1]))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(found, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(find, "vec_id long, cluster int, distance long")


def cluster(embeddings: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """One row per usable vector: vec_id, cluster, distance, cluster_inertia, inertia and centroid.

    Inertia is the sum of distances, of a cluster and of all, and at most the largest 64-bit number. Repeated rows count
    as often as they occur; an empty table gives no row.
    """
    vectors = cut_lineage(whole_vectors(embeddings))
    centroids = fit(vectors, k, rounds, seed)
    found = cut_lineage(assign(vectors, centroids))
    total = F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")
    sums = {row["cluster"]: int(row["total"]) for row in found.groupBy("cluster").agg(total).collect()}
    held = lambda number: min(number, np.iinfo(np.int64).max)
    rows = [(number, held(own), held(sum(sums.values())), centroids[number].tolist()) for number, own in sums.items()]
    about = found.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
