"""Quality classifier: a linear support vector machine over n-grams scaled by naive Bayes.

A document is the set of its n-grams: words, pairs of words, and runs of up to three word shapes, where a shape
keeps a word's punctuation and case but not its letters, and a word that follows itself has a shape of its own.
Each n-gram weighs as much as the logarithm of how much more often good documents hold it than bad ones. On these
weights a hinge-loss model is fitted by dual coordinate descent, and its margins become probabilities by a logistic
curve fitted on documents that the model has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmotifs.llm.columns import labelled_sample
from logmotifs.llm.sequences import mix, split_batch, text_bytes, word_bounds, word_hashes

#: Labelled documents that the model is fitted on, at most.
MAX_EXAMPLES = 8_000
BUCKETS = 1 << 18
PASSES = 12
PENALTY = 1.0
MIN_SCORE = 0.3

#: Letters become a or A, digits 0; other characters stay. Bytes of non-ASCII characters count as small letters.
_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[48:58], _SHAPES[65:91], _SHAPES[97:123], _SHAPES[128:] = 48, 65, 97, 97
_AGAIN = np.uint64(0x5851F42D4C957F2D)


class Model(NamedTuple):
    weights: np.ndarray
    slope: float
    intercept: float


def _shape_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of every word's shape, runs of one character counting as one."""
    shapes = _SHAPES[data]
    keep = np.ones(len(shapes), bool)
    keep[1:] = shapes[1:] != shapes[:-1]
    keep[starts] = True
    at = np.concatenate(([0], np.cumsum(keep)))
    return word_hashes(shapes[keep], at[starts], at[ends])


def document_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram buckets of every text in a row, and where each text's begin, with the end as last entry."""
    starts, ends = word_bounds(data, offsets)
    words, shapes = word_hashes(data, starts, ends), _shape_hashes(data, starts, ends)
    owner = np.searchsorted(offsets, starts, "right") - 1
    shapes[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])] = _AGAIN
    keys = []
    for kind, symbols, longest in ((1, words, 2), (2, shapes, 3)):
        gram = np.full(len(symbols), kind, np.uint64)
        for length in range(1, longest + 1):
            n = max(len(symbols) - length + 1, 0)
            gram = mix(gram[:n] * np.uint64(31) + symbols[length - 1 : length - 1 + n])
            inside = owner[:n] == owner[length - 1 : length - 1 + n]
            keys.append(owner[:n][inside] * BUCKETS + (gram[inside] % np.uint64(BUCKETS)).astype(np.int64))
    found = np.unique(np.concatenate(keys))
    return found % BUCKETS, np.searchsorted(found, np.arange(len(offsets)) * BUCKETS)


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for batch in batches for part in split_batch(batch)):
        found, bounds = document_features(*text_bytes(batch.column("text")))
        rows = [found[a:b].astype("<i4").tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("quality"), pa.array(rows, pa.binary())], ["doc_id", "quality", "features"]
        )


def log_count_ratios(examples: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each bucket, the log ratio of its share among good and among bad documents; 0 where no document has it."""
    counts = np.zeros((2, BUCKETS))
    for features, label in zip(examples, good, strict=True):
        counts[int(label), features] += 1
    shares = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    return np.where(counts.sum(axis=0) > 0, np.log(shares[1] / shares[0]), 0.0)


def fit_hinge(examples: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Bucket weights of the hinge-loss model, by dual coordinate descent; rare classes weigh as much as common ones."""
    sign = np.where(good, 1.0, -1.0)
    limit = PENALTY * np.where(good, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    values = [ratios[x] / np.sqrt(max(len(x), 1)) for x in examples]
    norms = [float(v @ v) for v in values]
    weights, dual, order = np.zeros(BUCKETS), np.zeros(len(examples)), np.random.default_rng(1)
    for _ in range(PASSES):
        for i in order.permutation(len(examples)):
            if norms[i] == 0:
                continue
            gradient = sign[i] * (weights[examples[i]] @ values[i]) - 1
            new = min(max(dual[i] - gradient / norms[i], 0.0), limit[i])
            if new != dual[i]:
                weights[examples[i]] += (new - dual[i]) * sign[i] * values[i]
                dual[i] = new
    return weights * ratios


def _margin(features: np.ndarray, weights: np.ndarray) -> float:
    return float(weights[features].sum() / np.sqrt(max(len(features), 1)))


def fit_logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the curve from margins to probabilities, by Newton steps on softened labels."""
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    design = np.stack([margins, np.ones(len(margins))])
    curve = np.array([0.0, np.log((n_good + 1) / (n_bad + 1))])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(curve @ design, -30, 30)))
        gradient = design @ (chance - target) + 1e-3 * curve
        hessian = (design * (chance * (1 - chance))) @ design.T + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        curve = curve - step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
    return float(curve[0]), float(curve[1])


def fit(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Model:
    """Fit on at most `max_examples` labelled documents that are not held out. Without labels, every score is 0.5."""
    chosen = documents.select("doc_id", "text").join(F.broadcast(labelled_sample(labels, max_examples)), "doc_id")
    rows = chosen.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text").mapInArrow(
        _featurize, "doc_id long, quality int, features binary"
    )
    examples = sorted((row["doc_id"], row["quality"], bytes(row["features"])) for row in rows.collect())
    if not examples:
        return Model(np.zeros(BUCKETS, np.float32), 0.0, 0.0)
    features = [np.frombuffer(x[2], "<i4") for x in examples]
    good = np.array([x[1] == 1 for x in examples])
    seen = np.arange(len(examples)) % 5 > 0
    known = [x for x, use in zip(features, seen, strict=True) if use]
    weights = fit_hinge(known, good[seen], log_count_ratios(known, good[seen])) if known else np.zeros(BUCKETS)
    margins = np.array([_margin(x, weights) for x, use in zip(features, seen, strict=True) if not use])
    return Model(weights.astype(np.float32), *fit_logistic(margins, good[~seen]))


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in (part for batch in batches for part in split_batch(batch)):
        found, bounds = document_features(*text_bytes(batch.column("text")))
        sums = np.concatenate(([0.0], np.cumsum(model.weights[found], dtype=np.float64)))
        margins = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.sqrt(np.maximum(np.diff(bounds), 1))
        scores = 1 / (1 + np.exp(-np.clip(model.slope * margins + model.intercept, -30, 30)))
        predicted = pa.array((scores >= MIN_SCORE).astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), predicted], ["doc_id", "score", "predicted"])


def score(documents: DataFrame, model: Model) -> DataFrame:
    """One row per document: doc_id, score from 0 to 1, the chance of good quality, and predicted, 1 from MIN_SCORE on.

    A null or empty text has no n-gram and gets the score of a document that nothing speaks for or against.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_score, model=model), "doc_id long, score double, predicted int"
    )
