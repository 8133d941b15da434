"""Centroid clustering against a direct computation in Python's own integers."""

from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from logmotifs.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster int, inertia string"


def expected(rows, k=8, rounds=10):
    usable = [(i, v) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and isfinite(x) for x in v)]
    whole = [(i, [floor(1024 * float(np.float32(x))) for x in v]) for i, v in usable]
    order = sorted(whole, key=lambda x: (x[0] is None, sha256(f"3:{x[0]}".encode()).hexdigest(), x[1]))
    centroids = [v for _, v in order[:k]]
    square = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    nearest = lambda v: min((square(v, c), number) for number, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in whole:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(own) for x in zip(*own, strict=True)] if own else c for own, c in zip(members, centroids, strict=True)]
    found = [(i, *nearest(v)[::-1]) for i, v in whole]
    total = lambda number: sum(d for _, c, d in found if number in (None, c))
    return [(i, c, d, total(c), total(None), centroids[c]) for i, c, d in found]


def rows_of(spark, rows):
    found = clustering.cluster(spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)).collect()
    return sorted(map(tuple, found), key=str)


def test_equals_direct_clustering(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.3, (6, 64))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.1, 64)).tolist()) for i in range(150)]
    rows += [(i, rows[3][1]) for i in range(200, 240)] + [rows[4], rows[4], (None, rows[5][1])]
    odd = [None, [], [0.5] * 63, [0.5] * 65, [None] + [0.5] * 63, [nan] + [0.5] * 63, [inf] + [0.5] * 63]
    rows += [(300 + i, v) for i, v in enumerate(odd)] + [(400, [0.0] * 64), (401, [-0.0001] * 64)]
    assert rows_of(spark, rows) == sorted(expected(rows), key=str)


def test_ties_few_vectors_and_none(spark):
    rows = [(i, [float(i % 2)] * 64) for i in range(5)]
    assert rows_of(spark, rows) == sorted(expected(rows), key=str)
    assert rows_of(spark, []) == []
    huge = rows_of(spark, [(i, [3e38 * (-1) ** i] * 64) for i in range(40)])
    assert {row[2] for row in huge} == {0}


@pytest.mark.parametrize("spread", [3, 1000, 1 << 26])
def test_search_finds_the_nearest_of_many(spread):
    rng = np.random.default_rng(spread)
    centroids, vectors = rng.integers(-spread, spread, (200, 6)), rng.integers(-spread, spread, (500, 6))
    found, distance = clustering.Search.over(centroids).nearest(vectors)
    every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (found == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
