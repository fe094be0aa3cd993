"""Toxicity scores from hashed word n-grams and skip-grams, fitted with FTRL-proximal.

Every word, its first letters, each pair of neighbouring words and each pair with one
word between them is a feature, hashed to one of ``2^FEATURE_BITS`` weights.
FTRL-proximal learns with a rate per weight and keeps most weights at exactly
zero, so the fitted model is a short list that is sent to all workers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillage.llm.storage import as_document, give_back_memory
from sillage.llm.words import FACTOR, PUNCTUATION, Words, mixed, words

FEATURE_BITS = 22
STEM_BYTES = (4, 6)
BIAS = 0  # the feature that every text has


def _features(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words of a group of rows, and the word each belongs to."""
    h, last, at = found.hash, found.last(), np.arange(len(found.hash))
    kinds, owners = [h, *mixed(found.stems)], [at] * (1 + len(found.stems))
    for gap in (1, 2):
        first = np.flatnonzero(at + gap < last)
        kinds.append(mixed(h[first] * np.uint64(FACTOR) + h[first + gap] + np.uint64(gap)))
        owners.append(first)
    numbers = (np.concatenate(kinds) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    return np.maximum(numbers, 1), np.concatenate(owners)


def _distinct_features(texts: pa.Array) -> pa.Array:
    """The distinct feature numbers of each text as 32-bit integers."""
    out = []
    for found in words(texts, PUNCTUATION, STEM_BYTES):
        numbers, owners = _features(found)
        rows = np.searchsorted(found.first, owners, "right") - 1
        pairs = np.unique(rows.astype(np.int64) << FEATURE_BITS | numbers)
        cuts = np.searchsorted(pairs, np.arange(len(found.rows) + 1, dtype=np.int64) << FEATURE_BITS)
        plain = (pairs & ((1 << FEATURE_BITS) - 1)).astype("<i4")
        out += [plain[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.array(out, pa.binary())


class FTRL:
    """Logistic regression over sets of features, updated one text at a time."""

    def __init__(self, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.5, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)

    def weights(self, at) -> np.ndarray:
        z, rate = self.z[at], (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / rate)

    def learn(self, features: np.ndarray, label: int) -> None:
        at = np.append(features, BIAS)
        w, n = self.weights(at), self.n[at]
        step = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        self.z[at] += step - (np.sqrt(n + step * step) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + step * step


def fit(documents: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "toxic",
        sample: int = 16_000, passes: int = 3) -> Broadcast:
    """Learns from about ``sample`` labelled documents, chosen by a hash of their id (all, if there are fewer).

    Rows without an id or label are not used; an id labelled both ways counts
    as toxic. The texts are reduced to feature numbers where they lie; one
    task then makes ``passes`` over those. Returns the weights, sent to all
    workers as one array.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("id")).agg(F.max(label).alias("label"))
    share = min(1.0, sample / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    examples = (documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
                .select("id", "label", F.arrow_udf(_distinct_features, "binary")("text").alias("features"))
                .repartition(1).sortWithinPartitions(F.xxhash64("id"), "features"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.frombuffer(f.as_py(), "<i4"), y.as_py()) for b in batches for f, y in zip(b["features"], b["label"])]
        model = FTRL()
        for _ in range(passes):
            for features, y in rows:
                model.learn(features, y)
        used = np.flatnonzero(np.abs(model.z) > model.l1)
        yield pa.RecordBatch.from_pydict({"features": [used.astype("<i4").tobytes()], "weights": [model.weights(used).astype("<f4").tobytes()]})

    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    for row in examples.mapInArrow(learn, "features binary, weights binary").collect():
        weights[np.frombuffer(row.features, "<i4")] = np.frombuffer(row.weights, "<f4")
    return documents.sparkSession.sparkContext.broadcast(weights)


def score(documents: DataFrame, model: Broadcast, text: str = "text", leave_out: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``score``, the probability that the text is toxic, to each row (``document``).

    Whole texts are scored; null and empty texts get the score of the bias alone.
    """
    def scored(texts: pa.Array) -> pa.Array:
        weights, out = model.value, []
        for found in words(texts, PUNCTUATION, STEM_BYTES):
            numbers, owners = _features(found)
            used = np.flatnonzero(weights[numbers])
            rows = np.searchsorted(found.first, owners[used], "right") - 1
            pairs = np.unique(rows.astype(np.int64) << FEATURE_BITS | numbers[used])
            sums = np.bincount(pairs >> FEATURE_BITS, weights[pairs & ((1 << FEATURE_BITS) - 1)], len(found.rows))
            out.append(1 / (1 + np.exp(-np.clip(sums + weights[BIAS], -30, 30))))
        return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(scored, batches)
        give_back_memory()

    return documents.select(as_document(documents, leave_out), scores(F.col(text)).alias("score"))
