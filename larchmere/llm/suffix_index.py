"""Remove byte runs that an earlier document holds too, with suffix arrays.

A text position is repeated if the ``length`` bytes from there also start in a
document with a smaller id. Equal strings of that length have the same rarest
short run of bytes, their seed, at the same place. So consecutive positions with
one seed form a stretch, and only stretches that share a seed are compared:

1. Of equal stretches, all but those of the first document are repeated whole.
2. The others meet in the task of their seed, in the order of the ids. There a
   :class:`SuffixFamily` takes them in batches: each batch gets a suffix array,
   is merge-scanned against the levels that exist, and becomes a level itself;
   levels of equal size merge, so their number grows with the logarithm.

Strings are compared byte by byte in the arrays. A seed of very many different
stretches is split: each of its positions goes to the task of its own string.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larchmere.llm.linking import stored
from larchmere.llm.words import blocks, mix, utf8

MATCH_BYTES = 50
SEED_BYTES = 16
# Positions in one stretch at most; `place` holds start * 64 + positions.
_STRETCH = 63
# Different stretches of a seed from which its positions are dealt one by one.
_CROWDED = 2000
# Stretches that get one suffix array together.
_BATCH = 20_000
_FACTOR = 0x9E3779B97F4A7C15 | 1
_LAST = (1 << 63) - 1


def run_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """The hash of the ``width`` bytes from each position on, by doubling."""
    span, h, out, done = 1, mix(data.astype(np.uint64) + np.uint64(77)), None, 0
    while True:
        if width & span:
            if out is None:
                out = h
            else:
                n = len(h) - done
                out = out[:n] * np.uint64(pow(_FACTOR, span, 1 << 64)) + h[done:]
            done += span
        if done == width:
            return mix(out)
        h = h[:-span] * np.uint64(pow(_FACTOR, span, 1 << 64)) + h[span:]
        span *= 2


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    span, least = 1, values
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    n = len(values) - width + 1
    return np.minimum(least[:n], least[width - span : width - span + n])


class Stretches(NamedTuple):
    text: np.ndarray  # index of the text
    start: np.ndarray  # in the bytes of all texts
    positions: np.ndarray
    seed: np.ndarray
    content: np.ndarray  # hash of all bytes that the positions' strings cover


def find_stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> Stretches:
    """The stretches of texts that begin at ``offsets`` in ``data``."""
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none, none, none)
    strings = run_hashes(data, length)
    seeds = _least_of(run_hashes(data, SEED_BYTES), length - SEED_BYTES + 1)
    inside = np.zeros(len(strings) + 1, np.int8)  # whether the string stays in one text
    long = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - length + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    opens = inside.copy()
    opens[1:] &= (seeds[1:] != seeds[:-1]) | ~inside[:-1]
    opens[offsets[:-1][long]] = True
    closes = np.flatnonzero(inside & np.append(opens[1:] | ~inside[1:], True)) + 1
    start, most = np.flatnonzero(opens), min(_STRETCH, length)  # so that the first and last string cover all bytes
    pieces = -(-(closes - start) // most)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start, closes = np.repeat(start, pieces) + nth * most, np.repeat(closes, pieces)
    n = np.minimum(closes - start, most)
    content = mix(strings[start] * np.uint64(3) + strings[start + n - 1] + n.astype(np.uint64))
    return Stretches(np.searchsorted(offsets, start, "right") - 1, start, n, seeds[start], content)


def settle(same: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which rows have a row with an equal value in ``same`` and a smaller ``order``."""
    by = np.lexsort((order, same))
    opens = np.append(True, same[by][1:] != same[by][:-1])[: len(by)]
    out = np.empty(len(by), bool)
    out[by] = order[by] > order[by][np.flatnonzero(opens)][np.cumsum(opens) - 1] if len(by) else False
    return out


def _apart(order: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Keys that spread settled rows over all tasks."""
    return mix(order.view(np.uint64) * np.uint64(_FACTOR) + place.view(np.uint64)).view(np.int64)


def _numbered(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``order``, the document's place in the corpus, and ``tag``, which tells
    different texts under one id apart."""
    return docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(key).cast("long"), F.lit(_LAST)).alias("order"),
        F.hash(F.coalesce(text, F.lit(""))).alias("tag"), F.coalesce(text, F.lit("")).alias("text"))


def _seeded(rows: DataFrame, length: int) -> DataFrame:
    """All stretches. One with an earlier equal in its block is settled there,
    so that copies without number don't meet in one task."""
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", 1 << 20):
            data, offsets = utf8(batch.column("text"))
            found = find_stretches(data, offsets, length)
            order, tag = (batch.column(c).to_numpy()[found.text] for c in ("order", "tag"))
            place = (found.start - offsets[found.text]) * 64 + found.positions
            known = settle(found.content, order)
            seed = np.where(known, _apart(order, place), found.seed.view(np.int64))
            yield pa.record_batch({
                "seed": seed, "content": found.content.view(np.int64), "order": order, "tag": tag,
                "place": place, "known": pa.array(known)})

    return rows.select("order", "tag", "text").mapInArrow(
        find, "seed long, content long, order long, tag int, place long, known boolean")


class Level(NamedTuple):
    """A suffix array: positions in ``text``, sorted by the string that starts
    there, each string once, with the first document that holds it."""

    text: np.ndarray
    suffix: np.ndarray
    order: np.ndarray


class SuffixFamily:
    """Finds strings of ``length`` bytes that came before, batch by batch."""

    def __init__(self, length: int):
        self.length, self.levels = length, []

    def strings(self, text: np.ndarray, suffix: np.ndarray) -> np.ndarray:
        whole = np.lib.stride_tricks.sliding_window_view(text, self.length)[suffix]
        return np.ascontiguousarray(whole).view(f"S{self.length}").ravel()

    def add(self, text: np.ndarray, position: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Whether the string at each ``position`` of ``text`` starts in a
        document with a smaller ``order``, here or in an earlier batch."""
        if not len(position):
            return np.zeros(0, bool)
        own = self.strings(text, position)
        by = np.lexsort((order, own))
        own = own[by]
        opens = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        own, first = own[opens], order[by][opens]
        batch = Level(text, position[by][opens], first)
        for level in self.levels:
            held = self.strings(level.text, level.suffix)
            at = np.minimum(np.searchsorted(held, own), len(held) - 1)
            first = np.where(held[at] == own, np.minimum(first, level.order[at]), first)
        out = np.empty(len(by), bool)
        out[by] = order[by] > np.repeat(first, np.diff(np.append(opens, len(by))))
        self.levels.append(batch)
        while len(self.levels) > 1 and len(self.levels[-2].suffix) < 2 * len(self.levels[-1].suffix):
            self.levels.append(self.merge(self.levels.pop(-2), self.levels.pop()))
        return out

    def merge(self, a: Level, b: Level) -> Level:
        text = np.concatenate((a.text, b.text))
        suffix, order = np.concatenate((a.suffix, b.suffix + len(a.text))), np.concatenate((a.order, b.order))
        own = self.strings(text, suffix)
        by = np.argsort(own, kind="stable")  # two sorted runs: merged in one pass
        own = own[by]
        opens = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        return Level(text, suffix[by][opens], np.minimum.reduceat(order[by], opens))


def _contested(spark: SparkSession, rows: DataFrame, open_: DataFrame, length: int) -> DataFrame:
    """The repeated parts of stretches that share only their seed with others."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", 1 << 20):
            data, offsets = utf8(batch.column("text"))
            which = batch.column("stretches")
            own, each = which.flatten(), np.diff(which.offsets.to_numpy())
            doc = np.repeat(np.arange(len(each)), each)
            place, key, crowded = (own.field(c).to_numpy(zero_copy_only=False) for c in ("place", "seed", "crowded"))
            order, tag = (batch.column(c).to_numpy()[doc] for c in ("order", "tag"))
            start, n = offsets[doc] + place // 64, place % 64
            # Single positions instead of the stretches of crowded seeds.
            parts = np.where(crowded, n, 1)
            nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            place, start, n, key, order, tag, crowded = (np.repeat(c, parts) for c in (place, start, n, key, order, tag, crowded))
            start, place = start + nth, np.where(crowded, (place // 64 + nth) * 64 + 1, place)
            n = np.where(crowded, 1, n)
            known = np.zeros(len(n), bool)
            if crowded.any():
                strings = run_hashes(data, length)[start]
                key = np.where(crowded, strings.view(np.int64), key)
                known[crowded] = settle(strings[crowded], order[crowded])
                key = np.where(known, _apart(order, place), key)
            size = np.where(known, 0, n + length - 1)
            ends = np.append(0, np.cumsum(size))
            taken = data[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
            yield pa.record_batch({
                "seed": key, "order": order, "tag": tag, "place": place,
                "bytes": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(n), [None, pa.py_buffer(ends), pa.py_buffer(taken)]).cast(pa.binary())})

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = SuffixFamily(length)

        def decide(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            text, offsets = utf8_bytes(rows.column("bytes"))
            order, tag, place = (rows.column(c).to_numpy() for c in ("order", "tag", "place"))
            n = np.maximum(np.diff(offsets) - length + 1, 0)
            which = np.repeat(np.arange(len(n)), n)
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            again = family.add(text, offsets[which] + nth, order[which])
            opens = again & np.append(True, ~again[:-1] | (which[1:] != which[:-1]))[: len(again)]
            closes = again & np.append(~again[1:] | (which[1:] != which[:-1]), True)[: len(again)]
            a, b = np.flatnonzero(opens), np.flatnonzero(closes)
            runs = (place[which[a]] // 64 + nth[a]) * 64 + b - a + 1
            known = np.flatnonzero(n == 0)
            row = np.concatenate((which[a], known))
            return pa.record_batch({"order": order[row], "tag": tag[row], "place": np.concatenate((runs, place[known]))})

        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= _BATCH:
                yield decide(held)
                held, n = [], 0
        if held:
            yield decide(held)

    wanted = open_.groupBy("order", "tag").agg(F.collect_set(F.struct("place", "seed", "crowded")).alias("stretches"))
    texts = rows.select("order", "tag", "text").join(wanted, ["order", "tag"])
    strings = texts.mapInArrow(read, "seed long, order long, tag int, place long, bytes binary")
    return strings.repartition("seed").sortWithinPartitions("order").mapInArrow(compare, "order long, tag int, place long")


def utf8_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column end to end, and where each begins."""
    values = pa.concat_arrays([c.cast(pa.large_binary()) for c in column.chunks])
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    buffer = values.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def remove_repeated_bytes(spark: SparkSession, docs: DataFrame, length: int = MATCH_BYTES,
                          key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut each byte that lies in a string of ``length`` bytes that also starts
    in a document with a smaller id.

    Returns one row per document: ``key``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept``, the remaining bytes, which may end
    inside a character. Strings are judged on the input, not on what is left,
    and never cross documents; overlaps count. A null text is empty; a null id
    comes after all others; documents with one id don't count as earlier than
    each other. ``length`` is at least 17; other columns are ignored.
    """
    rows = _numbered(docs, key, text)
    same, near = Window.partitionBy("seed", "content"), Window.partitionBy("seed")
    met = (
        _seeded(rows, length).repartition("seed")
        .withColumn("known", F.col("known") | (F.col("order") > F.min("order").over(same)))
        .withColumn("contested", F.min("content").over(near) != F.max("content").over(near))
        .withColumn("crowded", F.count_if(~F.col("known")).over(near) > _CROWDED)
        .where("known OR contested").select("seed", "order", "tag", "place", "known", "crowded"))
    met = stored(spark, met, "stretches")
    parts = stored(spark, _contested(spark, rows, met.where("NOT known"), length), "repeated-parts")
    found = met.where("known").select("order", "tag", "place").union(parts)
    spans = found.groupBy("order", "tag").agg(F.collect_list("place").alias("places"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            removed, runs, kept = [], [], []
            for k, places in enumerate(batch.column("places")):
                own = data[offsets[k] : offsets[k + 1]]
                place = places.values.to_numpy() if places.is_valid else np.zeros(0, np.int64)
                edge = np.zeros(len(own) + 1, np.int64)
                np.add.at(edge, place // 64, 1)
                np.add.at(edge, place // 64 + place % 64 + length - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                removed.append(int(gone.sum()))
                runs.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0])))
                kept.append(own[~gone].tobytes())
            yield pa.record_batch({
                "key": batch.column("key"), "n_bytes": np.diff(offsets), "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary())})

    kind = rows.schema["key"].dataType.simpleString()
    return rows.join(spans, ["order", "tag"], "left").select("key", "text", "places").mapInArrow(
        cut, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("key", key)
