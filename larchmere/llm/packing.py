"""Pack tokenized documents into sequences of bounded length.

The packing is worked out on the number of pieces of each length, of which
there are at most ``capacity`` whatever the corpus holds. Pieces above a third
of the capacity go at most two to a sequence, each matched with the longest
partner that fits; shorter ones then fill the tightest gap left, longest first.
Pieces find their place by their rank among those of equal length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larchmere.llm.token_counts import byte_symbols
from larchmere.llm.words import SPACED, WordScanner, blocks, utf8
from larchmere.session import scratch_path

CAPACITY = 4096
# Token ids kept for words seen before; past this many, the memory is emptied.
_REMEMBERED = 1 << 18
_ENCODED_TOGETHER = 200

PLACES = "length long, first_rank long, last_rank long, sequence_id long, per_sequence long, offset long"


def plan_places(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: rows of :data:`PLACES`.

    Pieces of ``length`` ranked ``first_rank`` to ``last_rank`` fill sequences
    from ``sequence_id`` on, ``per_sequence`` to each, from ``offset`` on.
    ``counts`` maps lengths from 1 to ``capacity`` to numbers of pieces.
    """
    left, used, places, sequences = dict(counts), dict.fromkeys(counts, 0), [], 0
    open_runs: dict[int, list[tuple[int, int]]] = {}  # gap: runs of sequences (first, number) with that gap
    gaps: list[int] = []

    def place(length: int, sequence: int, number: int, each: int, gap: int) -> None:
        """Put ``each`` pieces into ``number`` sequences that have ``gap`` tokens left."""
        rank = used[length]
        places.append((length, rank, rank + number * each - 1, sequence, each, capacity - gap))
        used[length] += number * each
        left[length] -= number * each

    def leave(gap: int, sequence: int, number: int) -> None:
        if gap and number:
            if gap not in open_runs:
                insort(gaps, gap)
            open_runs.setdefault(gap, []).append((sequence, number))

    large = sorted((n for n in counts if n * 3 > capacity), reverse=True)
    waiting = sorted(large)  # lengths that still have pieces
    for length in large:
        while left[length]:
            k = bisect_left(waiting, capacity - length + 1) - 1  # the longest partner that fits
            while k >= 0 and not left[waiting[k]]:
                waiting.pop(k)
                k -= 1
            partner = waiting[k] if k >= 0 else None
            if partner == length and left[length] == 1:
                k -= 1
                while k >= 0 and not left[waiting[k]]:
                    waiting.pop(k)
                    k -= 1
                partner = waiting[k] if k >= 0 else None
            if partner is None:
                number, gap = left[length], capacity - length
                place(length, sequences, number, 1, capacity)
            elif partner == length:
                number, gap = left[length] // 2, capacity - 2 * length
                place(length, sequences, number, 2, capacity)
            else:
                number, gap = min(left[length], left[partner]), capacity - length - partner
                place(length, sequences, number, 1, capacity)
                place(partner, sequences, number, 1, capacity - length)
            leave(gap, sequences, number)
            sequences += number

    for length in sorted((n for n in counts if n * 3 <= capacity), reverse=True):
        while left[length]:
            k = bisect_left(gaps, length)
            if k == len(gaps):  # no gap is wide enough: open new sequences
                number = -(-left[length] // (capacity // length))
                leave(capacity, sequences, number)
                sequences += number
                continue
            gap = gaps[k]
            sequence, number = open_runs[gap].pop()
            if not open_runs[gap]:
                del open_runs[gap]
                gaps.pop(k)
            each = min(gap // length, left[length])
            filled = min(number, left[length] // each)
            place(length, sequence, filled, each, gap)
            leave(gap - each * length, sequence, filled)
            leave(gap, sequence + filled, number - filled)
    return places


class WordEncoder:
    """Token ids of words, exactly as the tokenizer gives them.

    The library's cost per call, and that of its normalizer, are far above its
    cost per word. Words of lower-case letters need no normalizing, and each
    ends in the one token that carries the end-of-word mark, so many of them
    are encoded in one call. Other words go through the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        mark, vocab = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word[[i for token, i in vocab.items() if mark and token.endswith(mark)]] = True
        self.symbols = dict(enumerate(byte_symbols())) | {0x20: " "}

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in encoded]

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and each word's number of ids."""
        texts = [w.decode() for w in words]
        simple = [t.isalpha() and (t.isascii() or is_normalized("NFC", t) and t == t.lower()) for t in texts]
        letters = np.flatnonzero(simple)
        groups = [letters[a : a + _ENCODED_TOGETHER] for a in range(0, len(letters), _ENCODED_TOGETHER)]
        lines = [b" ".join([words[k] for k in g]).lower().decode("latin-1").translate(self.symbols) for g in groups]
        length, apart = np.zeros(len(words), np.int64), [np.flatnonzero(~np.array(simple, bool))]
        order, found = [], []
        for group, e in zip(groups, self.plain.encode_batch_fast(lines, add_special_tokens=False), strict=True):
            ids = np.array(e.ids, np.uint32)
            last = np.flatnonzero(self.ends_word[ids])
            if len(last) == len(group):
                length[group] = np.diff(last, prepend=-1)
                order.append(group)
                found.append(ids)
            else:
                apart.append(group)
        order.append(np.concatenate(apart))
        ids = [e.ids for e in self.tokenizer.encode_batch_fast([texts[k] for k in order[-1]], add_special_tokens=False)]
        length[order[-1]] = np.fromiter(map(len, ids), np.int64, len(ids))
        found.append(np.fromiter(chain.from_iterable(ids), np.uint32))
        return ragged_take(np.concatenate(found), length[np.concatenate(order)], np.argsort(np.concatenate(order))), length


def ragged_take(flat: np.ndarray, length: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The rows ``which`` of a ragged array, end to end."""
    n = length[which]
    first = (np.cumsum(length) - length)[which]
    return flat[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]


class TextEncoder:
    """Token ids of whole texts. No token of this vocabulary crosses white
    space, so each distinct word is encoded once and remembered by its hash."""

    def __init__(self, tokenizer_json: str, end_token: int):
        self.words, self.scan, self.end_token = WordEncoder(tokenizer_json), WordScanner(SPACED), end_token
        self.forget()

    def forget(self) -> None:
        self.known, self.first, self.length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def _learn(self, data: bytes, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        new = ~np.isin(hashes, self.known, assume_unique=True)
        if len(self.known) > _REMEMBERED:
            self.forget()
            new[:] = True
        ids, n = self.words([data[a:b] for a, b in zip(start[new].tolist(), end[new].tolist(), strict=True)])
        known = np.concatenate((self.known, hashes[new]))
        order = np.argsort(known, kind="stable")
        self.first = np.concatenate((self.first, len(self.flat) + np.cumsum(n) - n))[order]
        self.known, self.length, self.flat = known[order], np.concatenate((self.length, n))[order], np.concatenate((self.flat, ids))

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        data, offsets = utf8(texts)
        start, end = self.scan.bounds(data, offsets)
        # A full stop or comma after a letter, before white space, is a token of its own.
        last, before = data[end - 1], data[end - 2] | 0x20
        stop = ((last == 0x2E) | (last == 0x2C)) & (end - start > 1) & (before >= 0x61) & (before <= 0x7A)
        at = np.flatnonzero(stop)
        start, end = np.insert(start, at + 1, end[at] - 1), np.insert(end, at, end[at] - 1)
        hashes, where, which = np.unique(self.scan.hashes(data, start, end), return_index=True, return_inverse=True)
        raw = data.tobytes()
        self._learn(raw, hashes, start[where], end[where])
        word = np.searchsorted(self.known, hashes)[which]
        n = self.length[word]
        ends = np.concatenate(([0], np.cumsum(n)))
        ids = self.flat[np.repeat(self.first[word] - ends[:-1], n) + np.arange(ends[-1])]
        cuts = ends[np.searchsorted(start, offsets)].tolist()
        end_token = np.array([self.end_token], np.uint32)
        out = [np.concatenate((ids[a:b], end_token)) for a, b in zip(cuts, cuts[1:], strict=False)]
        if b"<|" in raw:  # a special string may be one token, but only as it is written
            for k, t in enumerate(texts.to_pylist()):
                if t and "<|" in t:
                    out[k] = np.concatenate((self.words.whole([t])[0], end_token))
        return out


def tokenize_pieces(docs: DataFrame, tokenizer_json: str, end_token: int = 1, capacity: int = CAPACITY,
                    keep_ids: bool = False, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's token ids and ``end_token``, cut into pieces of at most
    ``capacity``: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32`` and,
    with ``keep_ids``, the ``ids`` themselves. ``task`` and ``nth``, its number
    among the task's pieces of equal length, tell the pieces of a length apart."""
    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = TextEncoder(tokenizer_json, end_token), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in blocks(batches, "text", 1 << 20):
            rows = [
                (k, a // capacity, a, ids[a : a + capacity])
                for k, ids in enumerate(encode(batch.column("text")))
                for a in range(0, len(ids), capacity)
            ]
            owner, piece, start, ids = zip(*rows, strict=True) if rows else ([], [], [], [])
            length = np.fromiter(map(len, ids), np.int64, len(ids))
            order = np.argsort(length, kind="stable")
            sizes = np.bincount(length, minlength=capacity + 1)
            nth = np.empty_like(length)
            nth[order] = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes - seen, sizes)
            seen += sizes
            columns = {
                "key": batch.column("key").take(pa.array(owner, pa.int64())),
                "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                "length": length,
                "ids_crc32": pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64()),
                "task": np.full(len(ids), task, np.int64), "nth": nth,
            }
            if keep_ids:
                columns["ids"] = pa.array([x.view(np.int32) for x in ids], pa.list_(pa.int32()))
            yield pa.record_batch(columns)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long, task long, nth long" + ", ids array<int>" * keep_ids
    return rows.mapInArrow(pieces, schema).withColumnRenamed("key", key)


def pack_pieces(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` instead of ``task`` and ``nth``.

    ``pieces`` is read twice, so pass a stored table. Its ``length`` is from 1 to
    ``capacity``, and ``nth`` counts from 0 within each ``task`` and length.
    Places are given to each task's pieces of a length together; only then do the
    pieces themselves move, once. Sequences have no gaps before their end, and no
    piece is cut or dropped.
    """
    runs = pieces.groupBy("length", "task").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("task")) - F.col("_n")
    runs = runs.withColumn("_before", before)
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    # A few rows for each length, of which there are at most `capacity`.
    places = spark.createDataFrame(plan_places(counts, capacity), PLACES).withColumnsRenamed({"sequence_id": "_sequence", "offset": "_offset"})
    runs = runs.join(F.broadcast(places), "length").where("first_rank < _before + _n AND last_rank >= _before")
    rank = F.col("_before") + F.col("nth") - F.col("first_rank")
    return pieces.join(runs, ["length", "task"]).where("_before + nth BETWEEN first_rank AND last_rank").select(
        *[c for c in pieces.columns if c not in ("task", "nth")],
        (F.col("_sequence") + F.floor(rank / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("_offset") + rank % F.col("per_sequence") * F.col("length")).alias("offset"))


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_json: str, end_token: int = 1,
                   capacity: int = CAPACITY, keep_ids: bool = False, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the columns of :func:`tokenize_pieces` with
    ``sequence_id`` and ``offset``. A null or empty text is its end token
    alone; repeated rows are packed each; an empty table gives no rows.
    """
    path = scratch_path(spark, "pieces")
    tokenize_pieces(docs, tokenizer_json, end_token, capacity, keep_ids, key, text).write.parquet(path)
    return pack_pieces(spark, spark.read.parquet(path), capacity)
