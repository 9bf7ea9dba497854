"""Align the tokens that two tokenizers give the same text.

Both tokenizers' tokens tile the bytes of a text. Where tokens of both end at
one byte, the text is cut into groups; tokens that share bytes are linked.
Several tokens may share one character, so ends are counted in the bytes that
the tokens stand for.

Neither vocabulary has tokens that go on past a word into white space, so each
distinct word with the white space before it is encoded and aligned once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larchmere.llm.linking import stored
from larchmere.llm.packing import ragged_take
from larchmere.llm.token_counts import byte_symbols
from larchmere.llm.words import WordScanner, blocks, mix, utf8

# Links kept for words seen before; past this many, callers empty the memory.
_REMEMBERED = 1 << 22
_ENCODED_TOGETHER = 10_000
_SPACES = [*range(0x09, 0x0E), *range(0x1C, 0x21)]
# Last two bytes of the other white-space characters. Some other characters end
# like them; no word begins after those either.
_WIDE_SPACES = [0xC285, 0xC2A0, 0x9A80, 0x819F, *range(0x8080, 0x808B), 0x80A8, 0x80A9, 0x80AF]


class Encoded(NamedTuple):
    """The tokens of several words: ids, the byte after each (counted through all
    words), each word's number of tokens, and whether they stand for its bytes."""

    ids: np.ndarray
    ends: np.ndarray
    count: np.ndarray
    whole: np.ndarray


def encoded(words: list[bytes], ids: list[list[int]], token_bytes: list[bytes]) -> Encoded:
    """Each token ends after the bytes that it stands for. Spans in characters
    would not tell where tokens end that share one."""
    count = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = list(chain.from_iterable(ids))
    parts = [token_bytes[i] for i in flat]
    size = np.fromiter(map(len, parts), np.int64, len(parts))
    cuts = np.append(0, np.cumsum(count))
    if b"".join(parts) == b"".join(words):
        whole = np.ones(len(words), bool)
    else:
        whole = np.array([b"".join(parts[i:j]) == w for i, j, w in zip(cuts.tolist(), cuts[1:].tolist(), words, strict=False)], bool)
    begin = np.cumsum([0, *map(len, words)])
    before = np.append(0, np.cumsum(size))
    ends = before[1:] - np.repeat(before[cuts[:-1]] - begin[:-1], count)
    return Encoded(np.array(flat, np.int64), ends, count, whole)


class ByteLevelTokens:
    """Words under a byte-level BPE tokenizer file; special strings are plain text."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        byte = {c: b for b, c in enumerate(byte_symbols())}
        self.bytes = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            if set(token) <= byte.keys():
                self.bytes[i] = bytes(map(byte.__getitem__, token))

    def __call__(self, words: list[bytes]) -> Encoded:
        found = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return encoded(words, [e.ids for e in found], self.bytes)


class PieceTokens:
    """Words under a sentencepiece model, which puts a space before each text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.mark = self.model.piece_to_id("▁")
        size = range(self.model.get_piece_size())
        self.bytes = [bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i)
                      else self.model.id_to_piece(i).replace("▁", " ").encode() for i in size]

    def __call__(self, words: list[bytes]) -> Encoded:
        spaced = [w.startswith(b" ") for w in words]
        texts = [w[s:].decode() for w, s in zip(words, spaced, strict=True)]
        ids = self.model.encode(texts, num_threads=1)
        # A lone space has no text after it to put one before.
        ids = [i[0 if s else 1 :] if t else [self.mark] for i, s, t in zip(ids, spaced, texts, strict=True)]
        return encoded(words, ids, self.bytes)


class Words(NamedTuple):
    """Aligned words: ragged arrays, and one row of ``sizes`` for each word."""

    sizes: np.ndarray  # tokens of either kind, groups, links, bytes of `groups`, whether whole
    pairs: np.ndarray  # linked ids, a << 32 | b, word by word
    groups: np.ndarray  # text such as "12,7|30;", word by word


def align(words: list[bytes], a: Encoded, b: Encoded) -> Words:
    """All words at once: they lie end to end, and both kinds of tokens end with each."""
    whole = a.whole & b.whole
    (ids_a, ends_a), (ids_b, ends_b) = ((x.ids[np.repeat(whole, x.count)], x.ends[np.repeat(whole, x.count)]) for x in (a, b))
    # Between neighbouring ends lies one token of either kind: a link.
    ends = np.union1d(ends_a, ends_b)
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    pairs = ids_a[np.searchsorted(ends_a, ends)] << 32 | ids_b[np.searchsorted(ends_b, ends)]
    group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
    marks = [",|"[last] for last in (common[group_a] == ends_a).tolist()] + [",;"[last] for last in (common[group_b] == ends_b).tolist()]
    order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
    text = [str(i) + mark for i, mark in zip(np.concatenate((ids_a, ids_b)).tolist(), marks, strict=True)]
    text = [text[k] for k in order.tolist()]
    letters = np.append(0, np.cumsum(np.fromiter(map(len, text), np.int64, len(text))))
    word_ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))

    def held(places: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(places, word_ends, "right"), prepend=0)

    tokens = held(ends_a) + held(ends_b)
    sizes = np.stack((held(ends_a), held(ends_b), held(common), held(ends), np.diff(letters[np.cumsum(tokens)], prepend=0), whole), 1)
    return Words(sizes.astype(np.int64), pairs, np.frombuffer("".join(text).encode(), np.uint8))


class Growing:
    """An array that grows at its end, in place as long as there is room."""

    def __init__(self, empty: np.ndarray):
        self.held, self.size = empty, 0

    def extend(self, more: np.ndarray) -> None:
        if (needed := self.size + len(more)) > len(self.held):
            wider = np.empty((max(needed, 2 * len(self.held)), *self.held.shape[1:]), self.held.dtype)
            wider[: self.size] = self.held[: self.size]
            self.held = wider
        self.held[self.size : needed] = more
        self.size = needed


class Aligner:
    """Aligns texts, each distinct word once until :meth:`forget`."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self.first, self.second = ByteLevelTokens(tokenizer_json), PieceTokens(model)
        self.scan = WordScanner(b"")
        self.scan.value = mix(np.arange(256, dtype=np.uint64) + np.uint64(0x51ED27))  # letter case counts
        self.space = np.zeros(256, bool)
        self.space[_SPACES] = True
        self.wide = np.zeros(1 << 16, bool)
        self.wide[_WIDE_SPACES] = True
        self.forget()

    def forget(self) -> None:
        self.known, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.memory = [Growing(a) for a in (np.zeros((0, 6), np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint8))]

    @property
    def words(self) -> Words:
        return Words(*(part.held[: part.size] for part in self.memory))

    @property
    def full(self) -> bool:
        return self.memory[1].size > _REMEMBERED

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where words begin, with the white space before them."""
        opens = (data == 0x20) | (data == 0x0A)
        opens[1:] &= ~self.space[data[:-1]]
        opens[2:] &= ~self.wide[data[:-2].astype(np.int64) << 8 | data[1:-1]]
        opens[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(opens)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the words of all texts, which index ``self.words``,
        and where each text's begin."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        lead = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ").cast(pa.large_string())
        data, offsets = utf8(pc.binary_join_element_wise(lead, texts, pa.scalar("", pa.large_string())))
        start = self.starts(data, offsets)
        end = np.append(start[1:], len(data))[: len(start)]
        hashes, where, which = np.unique(self.scan.hashes(data, start, end), return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, hashes)
        unseen = np.append(self.known, np.uint64(0))[place] != hashes
        unseen[place == len(self.known)] = True
        new, raw = where[unseen], data.tobytes()
        for k in range(0, len(new), _ENCODED_TOGETHER):
            words = [raw[a:b] for a, b in zip(start[new[k : k + _ENCODED_TOGETHER]].tolist(), end[new[k : k + _ENCODED_TOGETHER]].tolist(), strict=True)]
            for part, more in zip(self.memory, align(words, self.first(words), self.second(words)), strict=True):
                part.extend(more)
        self.at = np.insert(self.at, place[unseen], len(self.at) + np.arange(len(new)))
        self.known = np.insert(self.known, place[unseen], hashes[unseen])
        return self.at[np.searchsorted(self.known, hashes)][which], np.searchsorted(start, offsets)


def _sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    total = np.concatenate((np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)))
    return total[cuts[1:]] - total[cuts[:-1]]


def _settled(words: Words, which: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Whether each text's words all kept their bytes."""
    return _sums(1 - words.sizes[which, 5], cuts) == 0


def pair_counts(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """How often each pair of ids, ``a`` and ``b``, is linked in all texts."""
    def linked(words: Words, seen: np.ndarray) -> pa.RecordBatch:
        pairs, at = np.unique(words.pairs, return_inverse=True)
        n = np.bincount(at, np.repeat(seen, words.sizes[:, 3]), len(pairs)).astype(np.int64)
        return pa.record_batch({"a": pairs[n > 0] >> 32, "b": pairs[n > 0] & 0xFFFFFFFF, "n": n[n > 0]})

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words are counted as long as they are remembered, then their links at once.
        aligner, seen = Aligner(tokenizer_json, model), np.zeros(0, np.int64)
        for batch in blocks(batches, "text"):
            if aligner.full:
                yield linked(aligner.words, seen)
                aligner.forget()
                seen = np.zeros(0, np.int64)
            which, cuts = aligner(batch.column("text"))
            valid = np.repeat(_settled(aligner.words, which, cuts), np.diff(cuts))
            now = np.bincount(which[valid], minlength=len(aligner.words.sizes))
            now[: len(seen)] += seen
            seen = now
        yield linked(aligner.words, seen)

    return docs.select("text").mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def align_tokens(spark: SparkSession, docs: DataFrame, tokenizer_json: str, model: bytes,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE tokenizer file (a) and of a
    sentencepiece model (b) over each text with a space before it.

    Returns one row per document: ``key``, the numbers of tokens ``n_a`` and
    ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair of ids is
    the most frequent of its b id in all texts), ``count_sum`` (the pairs'
    frequencies, over all links) and ``groups_sha256``, the digest of the
    groups' ids written as ``a1,a2|b1;a3|b2,b3``. A text that is null or empty,
    or whose bytes a tokenizer changes, has no tokens: zeros and ''. Every row
    gives one; other columns are ignored.

    All tasks hold the pairs' frequencies. Their number is bounded by the two
    vocabularies, not by the corpus.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    best = F.max("n").over(Window.partitionBy("b"))
    pairs = stored(spark, pair_counts(rows, tokenizer_json, model), "token-pairs")
    table = pairs.select(F.expr("a << 32 | b").alias("pair"), "n", (F.col("n") == best).alias("best")).toArrow()
    pair, n, top = (table.column(c).to_numpy() for c in ("pair", "n", "best"))
    order = np.argsort(pair)
    shared = spark.sparkContext.broadcast((pair[order], np.stack((top, n), 1).astype(np.int64)[order]))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, (pair, value) = Aligner(tokenizer_json, model), shared.value
        for batch in blocks(batches, "text", 1 << 20):
            if aligner.full:
                aligner.forget()
            which, cuts = aligner(batch.column("text"))
            words, valid = aligner.words, _settled(aligner.words, which, cuts)
            own, which = np.unique(which, return_inverse=True)
            links = words.sizes[own, 3]
            at = np.minimum(np.searchsorted(pair, ragged_take(words.pairs, words.sizes[:, 3], own)), len(pair) - 1)
            weight = _sums(value[at], np.append(0, np.cumsum(links))) if len(pair) else np.zeros((len(own), 2), np.int64)
            sums = _sums(np.concatenate((words.sizes[own, :5], weight), 1)[which], cuts) * valid[:, None]
            letters = ragged_take(words.groups, words.sizes[:, 4], own[which])
            ends = np.cumsum(_sums(words.sizes[own, 4][which], cuts)).tolist()
            digests = [hashlib.sha256(letters[a : b - 1].tobytes()).hexdigest() if s else ""
                       for a, b, s in zip([0, *ends], ends, sums[:, 0].tolist(), strict=False)]
            yield pa.record_batch({
                "key": batch.column("key"), **dict(zip(("n_a", "n_b", "n_groups", "n_links"), sums.T, strict=False)),
                "n_best": sums[:, 5], "count_sum": sums[:, 6], "groups_sha256": digests})

    kind = rows.schema["key"].dataType.simpleString()
    counts = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
    return rows.mapInArrow(measure, f"key {kind}, {counts}, groups_sha256 string").withColumnRenamed("key", key)
