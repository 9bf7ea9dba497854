"""Score texts for toxicity with a linear classifier over character n-grams.

An n-gram's value in a text is its naive Bayes log-count ratio: how much more
common it is in toxic training texts than in others. Logistic regression then
weighs these values, so n-grams that mislead are corrected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larchmere.llm.words import blocks, utf8

NGRAM_BYTES = 5
FEATURE_BITS = 18
MIN_LOG_RATIO = 1.0
# Training texts taken of each class. Bounds what the driver holds to fit.
MAX_TEXTS_PER_CLASS = 1500
# Bytes of training text that are cut into n-grams together.
_FIT_BYTES = 1 << 18


class ToxicityModel(NamedTuple):
    """One weight per n-gram slot, its log-count ratio included."""

    weights: np.ndarray
    intercept: float


def _ngram_slots(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct n-gram slots, A-Z lower-cased; a text shorter than
    an n-gram has none."""
    data, offsets = utf8(texts)
    lower = np.frombuffer(bytes(range(256)).lower(), np.uint8)[data].astype(np.uint64)
    n = max(0, len(lower) - NGRAM_BYTES + 1)
    gram = np.zeros(n, np.uint64)
    for k in range(NGRAM_BYTES):
        gram = (gram << np.uint64(8)) | lower[k : k + n]
    slots = ((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    last_at, place = np.zeros(1 << FEATURE_BITS, np.int64), np.arange(n)
    for a, b in zip(offsets.tolist(), offsets[1:].tolist(), strict=False):
        own = slots[a : max(a, b - NGRAM_BYTES + 1)]
        at = place[: len(own)]
        last_at[own] = at
        yield own[last_at[own] == at]  # of equal slots, the one written last


def _counts(slots: Iterable[np.ndarray]) -> np.ndarray:
    """How many texts hold each n-gram, and one more."""
    held = np.ones(1 << FEATURE_BITS)
    for own in slots:
        held[own] += 1
    return held


def fit(texts: pa.Array, toxic: np.ndarray, steps: int = 120, penalty: float = 1e-3) -> ToxicityModel:
    """Fit the classifier. Both classes weigh the same, however rare one is, so
    a score of 0.5 divides them evenly.

    The texts are cut into n-grams twice, a few at a time: first to find the
    n-grams that tell the classes apart, then to keep those alone."""
    if not toxic.any() or toxic.all():
        return ToxicityModel(np.zeros(1 << FEATURE_BITS), 1.0 if toxic.any() else -1.0)

    def rows(chosen: pa.Array) -> Iterator[np.ndarray]:
        for block in blocks([pa.record_batch([chosen], ["text"])], "text", _FIT_BYTES):
            yield from _ngram_slots(block.column("text"))

    in_toxic, in_other = (_counts(rows(texts.filter(pa.array(c)))) for c in (toxic, ~toxic))
    ratio = np.log(in_toxic / in_toxic.sum()) - np.log(in_other / in_other.sum())
    # N-grams that are rare, or about as common in either class, say little.
    ratio[(in_toxic + in_other < 7) | (np.abs(ratio) < MIN_LOG_RATIO)] = 0
    telling = [own[ratio[own] != 0].astype(np.int32) for own in rows(texts)]
    slot, row = np.concatenate(telling), np.repeat(np.arange(len(telling), dtype=np.int32), list(map(len, telling)))

    value, sign = ratio[slot], np.where(toxic, 1.0, -1.0)
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    weight, intercept = np.zeros(1 << FEATURE_BITS), 0.0
    moved, moved_0 = np.full(1 << FEATURE_BITS, 1e-8), 1e-8
    for _ in range(steps):
        score = np.bincount(row, value * weight[slot], len(texts)) + intercept
        pull = share * sign / (1 + np.exp(np.clip(sign * score, -30, 30)))
        slope = np.bincount(slot, value * pull[row], 1 << FEATURE_BITS) - penalty * weight
        moved, moved_0 = moved + slope**2, moved_0 + pull.sum() ** 2
        weight += 0.05 * slope / np.sqrt(moved)
        intercept += 0.05 * pull.sum() / np.sqrt(moved_0)
    return ToxicityModel(weight * ratio, float(intercept))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_per_class: int = MAX_TEXTS_PER_CLASS,
                   key: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Train on the labelled texts of ``docs``.

    At most ``max_per_class`` texts of each class are used, picked by the hash
    of their key; rows with a null label or key are left out. Without texts of
    both classes, the model gives every text the one class there is, or 0.
    """
    known = labels.select(F.col(key).alias("key"), (F.col(toxic) > 0).alias("toxic")).dropna()
    picked = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("key"), "key").limit(max_per_class) for c in (True, False)]
    sample = F.broadcast(picked[0].union(picked[1]))  # bounded by max_per_class
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(sample, "key").select("text", "toxic").toArrow()
    return fit(rows["text"].combine_chunks(), np.array(rows["toxic"].to_pylist(), bool))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the chance from 0 to 1 that each whole text is
    toxic. A null or empty text gets the score of a text without n-grams."""
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            total = np.array([model.weights[s].sum() for s in _ngram_slots(batch.column(text))]) + model.intercept
            chance = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.record_batch([*batch.columns, pa.array(chance)], [*batch.schema.names, "score"])

    docs = docs.drop("score")
    return docs.mapInArrow(score, docs.withColumn("score", F.lit(0.0)).schema)
