"""Toxicity score: a linear classifier over character n-grams scaled by naive Bayes ratios.

A feature is the presence of a byte n-gram (upper-case ASCII read as lower
case) anywhere in the text.  Its value is the log ratio of how often toxic
and other training texts hold it, so that a logistic regression starts from
what naive Bayes knows and corrects it where n-grams overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.llm.common import hash_sample, with_batch_columns

LENGTHS = (4, 5, 6)
BITS = 20
BLOCK = 1 << 20
PAD = b"\0" * 8
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class ToxicityModel(NamedTuple):
    """``feature_of`` maps an n-gram bucket to its place in ``weights``, or -1."""

    feature_of: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        margin = np.full(len(texts), self.intercept)
        found = [pair for pair in _present(texts, self.feature_of, len(self.weights))]
        if found:
            pairs = np.unique(np.concatenate(found))
            margin += np.bincount(
                pairs // len(self.weights), self.weights[pairs % len(self.weights)], minlength=len(texts)
            )
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def _buckets(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (text ends, first position, n-gram buckets) for blocks of at most ``BLOCK`` positions.

    Texts lie in one buffer with zero bytes between them, so an n-gram never
    joins two texts; memory is the batch plus one block, however long a text.
    """
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    data = _LOWER[np.frombuffer(PAD.join([*parts, b""]) + PAD, np.uint8)]
    ends = np.cumsum([len(p) + len(PAD) for p in parts])
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    for n in LENGTHS:
        mask = np.uint64((1 << 8 * n) - 1)
        for at in range(0, len(words), BLOCK):
            mixed = (words[at : at + BLOCK] & mask) * np.uint64(0x9E3779B97F4A7C15)
            yield ends, at, (mixed >> np.uint64(64 - BITS)).astype(np.int64) + (n - LENGTHS[0] << BITS)


def _present(texts: list[str | None], feature_of: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield distinct ``text * size + feature`` codes of the n-grams each block holds."""
    for ends, at, buckets in _buckets(texts):
        feature = feature_of[buckets]
        hits = np.flatnonzero(feature >= 0)
        row = np.searchsorted(ends, hits + at, side="right")
        inside = row < len(texts)
        yield np.unique(row[inside] * size + feature[hits[inside]])


def fit(texts: list[str | None], labels: np.ndarray, features: int = 4096, steps: int = 400) -> ToxicityModel:
    """Fit on labelled texts.  With one class only, every text gets that class's smoothed share."""
    labels = np.asarray(labels, float)
    total = len(LENGTHS) << BITS
    ones, n = labels.sum(), len(labels)
    prior = float(np.log((ones + 1) / (n - ones + 1)))
    if ones in (0, n):
        return ToxicityModel(np.full(total, -1, np.int32), np.zeros(1), prior)
    held = np.zeros((2, total))
    every = np.arange(total)
    for at in range(0, n, 256):
        codes = [c for c in _present(texts[at : at + 256], every, total)]
        codes = np.unique(np.concatenate(codes))
        for k in (0, 1):
            held[k] += np.bincount(codes[labels[at + codes // total] == k] % total, minlength=total)
    ratio = np.log((held[1] + 1) / (ones + 2)) - np.log((held[0] + 1) / (n - ones + 2))
    seen = held.sum(0)
    strength = np.where(seen >= 3, np.abs(ratio) * np.sqrt(seen), 0)
    chosen = np.argsort(-strength, kind="stable")[:features]
    chosen = chosen[strength[chosen] > 0]
    feature_of = np.full(total, -1, np.int32)
    feature_of[chosen] = np.arange(len(chosen))
    size = max(1, len(chosen))
    pairs = [at * size + c for at in range(0, n, 256) for c in _present(texts[at : at + 256], feature_of, size)]
    pairs = np.unique(np.concatenate(pairs))
    scale = ratio[chosen] if len(chosen) else np.zeros(1)
    weights, bias = _logistic(pairs // size, pairs % size, scale, labels, prior, steps)
    return ToxicityModel(feature_of, weights * scale, bias)


def _logistic(rows, cols, scale, labels, bias, steps, penalty=1e-3, rate=0.05):
    """Full-batch Adam on the L2-regularised logistic loss; the order of the rows doesn't matter."""
    w, n = np.zeros(len(scale)), len(labels)
    params = np.concatenate([w, [bias]])
    m, v = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, (params[:-1] * scale)[cols], minlength=n) + params[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - labels
        slope = np.bincount(cols, error[rows], minlength=len(scale)) * scale / n + penalty * params[:-1]
        grad = np.concatenate([slope, [error.mean()]])
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        params -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return params[:-1], float(params[-1])


def fit_on_sample(docs: DataFrame, labels: DataFrame, label: str, max_texts: int = 12_000) -> ToxicityModel:
    """Fit on at most ``max_texts`` whole labelled texts, chosen by a hash of ``doc_id``.

    The labels alone decide which texts are read.  Repeated labels or
    documents of one id count once, with the greater label and text.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("_label"))
    chosen = docs.join(F.broadcast(hash_sample(known, "doc_id", max_texts)), "doc_id")
    rows = chosen.groupBy("doc_id").agg(F.max("text").alias("text"), F.any_value("_label").alias("_label")).orderBy("doc_id").toPandas()
    return fit(rows["text"].tolist(), rows["_label"].to_numpy())


def score_texts(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Replace ``text`` by the score of each whole text; null and empty texts get the model's base rate."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    field = T.StructField(column, T.DoubleType())
    return with_batch_columns(docs, [field], lambda b: [shared.value.scores(b.column("text").to_pylist())], drop=("text",))
