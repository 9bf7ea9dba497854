"""Fingerprint documents so that two versions can be told apart by what differs.

A fingerprint is an invertible Bloom lookup sketch: the digests of a text's
paragraphs are summed into a few cells. The cells of two versions are subtracted,
which leaves only the paragraphs that differ, and peeling the cells that hold a
single digest recovers those. When too many differ for the sketch, both texts are
sketched again with twice the cells.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larchmere.llm.words import SPACED, WordScanner, blocks, mix

# A paragraph ends with a punctuation mark or with one word in eight, told by
# the word's hash, so that short and unbroken texts have several too.
PARAGRAPH_ENDS = b".!?;:,"
_WORDS_PER_END = 8
CELLS = 16
_HASHES = 3


class Paragraphs(NamedTuple):
    """Digests of several texts' paragraphs, and the text each belongs to."""

    digest: np.ndarray
    owner: np.ndarray
    count: np.ndarray  # one entry per text


class Sketch(NamedTuple):
    """Cells of several texts, ``size`` for each."""

    size: int
    count: np.ndarray
    digest: np.ndarray
    check: np.ndarray

    def minus(self, other: Sketch) -> Sketch:
        return Sketch(self.size, self.count - other.count, self.digest ^ other.digest, self.check ^ other.check)


def paragraphs(scan: WordScanner, texts: pa.Array) -> Paragraphs:
    """Digest each paragraph with its number among equal ones of its text, so
    that repeated paragraphs count each."""
    words = scan(texts)
    if not len(words.hash):
        return Paragraphs(words.hash, np.zeros(0, np.int64), np.diff(words.first))
    last = np.isin(words.data[words.end - 1], np.frombuffer(PARAGRAPH_ENDS, np.uint8)) | (words.hash % np.uint64(_WORDS_PER_END) == 0)
    begins = np.concatenate(([True], last[:-1]))
    begins[words.first[:-1][words.first[:-1] < len(begins)]] = True
    start = np.flatnonzero(begins)
    place = np.arange(len(begins)) - start[np.cumsum(begins) - 1]
    digest = np.add.reduceat(mix(words.hash + place.astype(np.uint64)), start)
    owner = np.searchsorted(words.first, start, "right") - 1
    count = np.bincount(owner, minlength=len(texts))
    order = np.lexsort((digest, owner))
    digest, owner = digest[order], owner[order]
    new = np.ones(len(digest), bool)
    new[1:] = (digest[1:] != digest[:-1]) | (owner[1:] != owner[:-1])
    at = np.arange(len(digest))
    return Paragraphs(mix(digest + (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64)), owner, count)


def _check(digest: np.ndarray) -> np.ndarray:
    return mix(digest ^ np.uint64(0xA5A5A5A5)) & np.uint64(0xFFFFFFFF)


def _cells(digest: np.ndarray, owner: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The cells of each digest: one in each third of its text's cells."""
    third = size // _HASHES
    for k in range(_HASHES):
        width = third if k < _HASHES - 1 else size - third * k
        yield owner * size + k * third + (mix(digest + np.uint64(size * _HASHES + k)) % np.uint64(width)).astype(np.int64)


def sketch(found: Paragraphs, size: int = CELLS) -> Sketch:
    """Sum the paragraph digests of each text into ``size`` cells."""
    n = len(found.count) * size
    out = Sketch(size, np.zeros(n, np.int32), np.zeros(n, np.uint64), np.zeros(n, np.uint64))
    _toggle(out, found.digest, found.owner, np.ones(len(found.digest), np.int32))
    return out


def _toggle(cells: Sketch, digest: np.ndarray, owner: np.ndarray, sign: np.ndarray) -> None:
    check = _check(digest)
    for at in _cells(digest, owner, cells.size):
        np.add.at(cells.count, at, sign)
        np.bitwise_xor.at(cells.digest, at, digest)
        np.bitwise_xor.at(cells.check, at, check)


def peel(left: Sketch) -> tuple[np.ndarray, np.ndarray]:
    """Recover the digests that a difference of sketches holds: how many each
    text has, and whether that is all of them. ``left`` is used up."""
    texts = len(left.count) // left.size
    differing = np.zeros(texts, np.int64)
    while True:
        at = np.flatnonzero(np.abs(left.count) == 1)
        at = at[_check(left.digest[at]) == left.check[at]]
        if not len(at):
            break
        owner = at // left.size
        _, first = np.unique(np.stack((owner.astype(np.uint64), left.digest[at])), axis=1, return_index=True)
        at, owner = at[first], owner[first]
        differing += np.bincount(owner, minlength=texts)
        _toggle(left, left.digest[at], owner, -left.count[at])
    return differing, ~(left.count.astype(bool) | left.digest.astype(bool)).reshape(texts, left.size).any(axis=1)


def _pick(found: Paragraphs, texts: np.ndarray) -> Paragraphs:
    """The paragraphs of some of the texts, numbered anew."""
    number = np.full(len(found.count), -1)
    number[texts] = np.arange(len(texts))
    own = number[found.owner] >= 0
    return Paragraphs(found.digest[own], number[found.owner[own]], found.count[texts])


def likeness(a: Paragraphs, b: Paragraphs, size: int = CELLS) -> np.ndarray:
    """The share of paragraphs that two versions have in common, from 0 to 1:
    shared ones over all distinct ones. Two texts without any are alike."""
    total = a.count + b.count
    differing, todo = np.zeros(len(total), np.int64), np.arange(len(total))
    while len(todo):
        # Each digest recovered empties a cell, so fewer cells than that can't do.
        large = np.abs(a.count - b.count)[todo] > size
        now, todo = todo[~large], todo[large]
        if len(now):
            found, whole = peel(sketch(_pick(a, now), size).minus(sketch(_pick(b, now), size)))
            differing[now[whole]] = found[whole]
            todo = np.concatenate((todo, now[~whole]))
        size *= 2
    return np.where(total > 0, (total - differing) / np.maximum(total + differing, 1), 1.0)


def fingerprint_texts(found: Paragraphs, size: int = CELLS) -> list[str]:
    """Each text's cells as one string; equal texts have equal strings."""
    cells = sketch(found, size)
    packed = np.empty((len(found.count), size), [("count", "<i4"), ("digest", "<u8"), ("check", "<u4")])
    for name in packed.dtype.names:
        packed[name] = getattr(cells, name).reshape(packed.shape)
    return [base64.b64encode(row.tobytes()).decode() for row in packed]


def compare_versions(docs: DataFrame, versions: list[str], text: str = "text", size: int = CELLS) -> DataFrame:
    """Fingerprint ``text`` and compare it with other versions in the same row.

    Adds ``fingerprint`` and, for each column ``v`` of ``versions``,
    ``fingerprint_v`` and ``near_v`` (see :func:`likeness`), and leaves out the
    texts themselves. Null texts are empty. Each row gives one row.
    """
    kept = [c for c in docs.columns if c not in (text, *versions)]
    added = ["fingerprint", *[f"{kind}_{v}" for v in versions for kind in ("fingerprint", "near")]]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = WordScanner(SPACED)
        for batch in blocks(batches, text):
            own = paragraphs(scan, batch.column(text))
            columns = [*[batch.column(c) for c in kept], pa.array(fingerprint_texts(own, size), pa.string())]
            for version in versions:
                other = paragraphs(scan, batch.column(version))
                columns += [pa.array(fingerprint_texts(other, size), pa.string()), pa.array(likeness(own, other, size), pa.float64())]
            yield pa.record_batch(columns, [*kept, *added])

    schema = docs.select(*kept, *[F.lit(0.0 if c.startswith("near") else "").alias(c) for c in added]).schema
    return docs.mapInArrow(compare, schema)
