"""Count the tokens of texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens; the distinct ones of a batch are merged together
in numpy. Their symbols lie in one ragged array, and every round applies, in
each pre-token at once, that pre-token's lowest-rank pair. What is left when no
pair has a rank is the token count.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larchmere.llm.words import blocks

# White space as Unicode defines it, without Python's extra separators.
_SPACE = "\t-\r \x85\xa0  -     　"
# How byte-level BPE cuts texts; a chunk is a run of such pre-tokens that can
# be cut on its own.
_CHUNK = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Counts kept for chunks seen before; past this many, the memory is emptied.
_REMEMBERED = 1 << 19
_NO_RANK = np.int64(1) << 40


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class PairMerger:
    """Merges pre-tokens under the ranked pairs of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.symbol = np.array([vocab[c] for c in byte_symbols()], np.int64)
        self.size = max(vocab.values()) + 1
        key = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(key, kind="stable")
        self.key, self.rank = key[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.special = [t["content"] for t in spec["added_tokens"]]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.key, pair), len(self.key) - 1)
        return np.where(self.key[at] == pair, self.rank[at], _NO_RANK)

    def counts(self, pre_tokens: list[bytes]) -> np.ndarray:
        """How many tokens each pre-token becomes; none of them is empty."""
        length = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        out, owner = length.copy(), np.arange(len(pre_tokens))
        symbols = self.symbol[np.frombuffer(b"".join(pre_tokens), np.uint8)]
        while len(length):
            first = np.concatenate(([0], np.cumsum(length)[:-1]))
            rank = np.full(len(symbols), _NO_RANK)
            rank[:-1] = self._ranks(symbols[:-1], symbols[1:])
            rank[first + length - 1] = _NO_RANK  # the last symbol of a sequence has no partner
            lowest = np.minimum.reduceat(rank, first)
            hit = (rank == np.repeat(lowest, length)) & (rank < _NO_RANK)
            # In a run such as a a a the pairs overlap: take every other one, from the left.
            at = np.flatnonzero(hit)
            run = np.concatenate(([True], np.diff(at) > 1))[: len(at)]
            at = at[(np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            length = np.add.reduceat(keep, first, dtype=np.int64)
            out[owner] = length
            going = (lowest < _NO_RANK) & (length > 1)
            symbols = symbols[keep & np.repeat(going, np.diff(np.append(first, len(keep))))]
            owner, length = owner[going], length[going]
        return out


def _counter(tokenizer_json: str):
    import regex

    merger, pre_token, known = PairMerger(tokenizer_json), regex.compile(_PRE_TOKEN), {}
    special = re.compile("|".join(map(re.escape, merger.special))) if merger.special else None

    def count(texts: list[str]) -> list[int]:
        # A special string inside a text is one token, as the library has it by default.
        marks = [len(special.findall(t)) if special else 0 for t in texts]
        chunks = [
            [c for part in special.split(t) for c in _CHUNK.findall(part)] if m else _CHUNK.findall(t)
            for t, m in zip(texts, marks, strict=True)
        ]
        if len(known) > _REMEMBERED:
            known.clear()
        new = list({c for cs in chunks for c in cs}.difference(known))
        if new:
            pieces = [[p.encode() for p in pre_token.findall(c)] for c in new]
            counts = merger.counts([p for ps in pieces for p in ps])
            ends = np.cumsum([len(ps) for ps in pieces])
            total = np.concatenate(([0], np.cumsum(counts)))[ends]
            known.update(zip(new, np.diff(total, prepend=0).tolist(), strict=True))
        return [m + sum(map(known.__getitem__, cs)) for m, cs in zip(marks, chunks, strict=True)]

    return count


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every whole text.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file. No
    begin or end tokens are counted; a null or empty text has no tokens. Every
    row gives one row, repeated ones too; other columns are ignored.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _counter(tokenizer_json)
        for batch in blocks(batches, "text"):
            n = tokens([t or "" for t in batch.column("text").to_pylist()])
            yield pa.record_batch({"key": batch.column("key"), "n_bytes": batch.column("n_bytes"), "n_tokens": pa.array(n, pa.int64())})

    rows = docs.select(
        F.col(key).alias("key"), F.col(text).alias("text"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long").select(
        F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file below ``folder``, by default the one
    that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def read_tokenizer_model(name: str, folder: str | None = None) -> bytes:
    """As :func:`read_tokenizer`, for files that aren't text."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
