"""Words of whole texts as numpy arrays, for operators that compare word runs.

Words are found and hashed on the UTF-8 bytes, a few array operations per
megabyte instead of Python work per word. Only A-Z is lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes that separate words: everything in ASCII but digits and letters, or
# only the six ASCII white-space characters. Bytes of other scripts are >= 0x80
# and always belong to words.
PUNCTUATED = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
SPACED = b" \t\n\r\x0b\x0c"

BLOCK_BYTES = 2 << 20
FEWEST_FILTER_BITS, MOST_FILTER_BITS = 18, 28
_BITMAP_BYTES = 4096  # of Spark's bitmap functions
_SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1


class Words(NamedTuple):
    """Words of several texts: byte ranges, hashes, and each text's first word."""

    data: np.ndarray  # the texts' bytes, end to end
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # one entry per text and one for the end


def blocks(batches: Iterable[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of ``column``; a
    longer text stands alone. Bounds the arrays built for one block."""
    for batch in batches:
        length = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(length, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows] if len(part) else [0]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class WordScanner:
    """Finds and hashes the words between ``separators``; equal words, A-Z
    lower-cased, have equal hashes in every task."""

    def __init__(self, separators: bytes):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        folded = np.frombuffer(bytes(range(256)).lower(), np.uint8)
        self.value = mix(folded.astype(np.uint64) + np.uint64(0x51ED27))
        self.power = self.inverse = np.ones(1, np.uint64)

    def _reach(self, n: int) -> None:
        if len(self.power) < n:
            n = max(n, _SLICE_BYTES)
            steps = np.full(n, _BASE, np.uint64)
            back = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
            steps[0] = back[0] = 1
            self.power, self.inverse = np.cumprod(steps), np.cumprod(back)

    def __call__(self, texts: pa.Array) -> Words:
        data, offsets = utf8(texts)
        start, end = self.bounds(data, offsets)
        return Words(data, start, end, self.hashes(data, start, end), np.searchsorted(start, offsets))

    def bounds(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the words of texts that begin at ``offsets`` start and end."""
        inside = self.inside[data]
        joined = inside[1:] & inside[:-1]  # this byte and the next are one word
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        joined[inner - 1] = False
        start, end = inside.copy(), inside.copy()
        start[1:] &= ~joined
        end[:-1] &= ~joined
        return np.flatnonzero(start), np.flatnonzero(end) + 1

    def hashes(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        out, a = np.empty(len(start), np.uint64), 0
        while a < len(start):
            base = start[a]
            b = max(a + 1, int(np.searchsorted(end, base + _SLICE_BYTES, "right")))
            n = int(end[b - 1] - base)
            self._reach(n + 1)
            total = np.zeros(n + 1, np.uint64)
            np.cumsum(self.value[data[base : base + n]] * self.power[:n], out=total[1:])
            s, e = start[a:b] - base, end[a:b] - base
            out[a:b] = (total[e] - total[s]) * self.inverse[s] + (e - s).astype(np.uint64)
            a = b
        return mix(out)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` words; one fewer run than words for
    each further word. Runs may cross texts: callers take the runs they need."""
    n = max(0, len(words) - width + 1)
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + words[k : k + n]
    return mix(out)


def text_shingles(words: Words, width: int) -> Iterator[np.ndarray]:
    """Each text's shingle hashes in order; a text of fewer words than
    ``width`` but not none has its whole word run as one shingle."""
    runs = shingle_hashes(words.hash, width)
    for a, b in zip(words.first.tolist(), words.first[1:].tolist(), strict=False):
        yield runs[a : b - width + 1] if b - a >= width else shingle_hashes(words.hash[a:b], b - a) if b > a else runs[:0]


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """Which slots the 64-bit values of the only column of ``hashes`` fall into,
    one bit each.

    Values are tested by :func:`passes`; a few others pass too, so exact joins
    follow. There are about eight slots or more for each value, up to
    ``2 ** MOST_FILTER_BITS``, which bounds what reaches the driver and the
    executors.
    """
    value = hashes.select(F.col(hashes.columns[0]).alias("value")).dropna()
    count = value.agg(F.approx_count_distinct("value")).first()[0]
    bits = min(MOST_FILTER_BITS, max(FEWEST_FILTER_BITS, (8 * count).bit_length()))
    slot = F.col("value").bitwiseAND((1 << bits) - 1) + 1  # bitmaps count from 1
    parts = value.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    held = np.zeros((1 << bits) // 8, np.uint8).reshape(-1, _BITMAP_BYTES)
    for part in parts.toArrow().to_batches():
        for at, found in zip(part.column("part").to_numpy(), part.column("bits"), strict=True):
            held[at - 1] = np.frombuffer(found.as_buffer(), np.uint8)
    return held.ravel()


def passes(held: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit value may be among those of ``held``."""
    slot = values & np.uint64(8 * len(held) - 1)
    return (held[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
