"""Find long passages that documents share, even if a few words were changed.

Documents are sampled for seeds, short word runs picked so that two texts with a
long enough run in common pick one of the same. Each seed is joined to its first
occurrence in the corpus. Where seeds that occur again follow each other closely,
every run as long as a passage is joined to its first occurrence too: the lines of
a passage may each stand in earlier documents that don't hold the passage. What
two documents share is chained in order, at a cost for the words skipped between,
and the chains are aligned beyond their ends.

An edited passage can still consist of seeds that all occur first elsewhere. So
seeds that occur earlier but lie in no passage found so far are looked up again,
in pairs that nearly span a passage, and these are joined to all earlier
documents that hold the pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larchmere.llm.linking import repeated_values, settled, stored
from larchmere.llm.words import PUNCTUATED, WordScanner, blocks, hash_filter, mix, passes, shingle_hashes

MIN_WORDS = 50
SEED_WORDS = 8
# One seed at least is picked among so many neighbouring ones: an unchanged run
# of SEED_WORDS + SEED_WINDOW - 1 words is always found.
SEED_WINDOW = 6
GAP_COST = 0.25
# Matches at one offset, at most so many words apart, are one piece.
_NEAR = 32
# How far chains are extended beyond their ends, in words: from a single seed to
# a whole passage.
_REACH = 48
# How many more words may be inserted than deleted on the way, or the reverse.
_DRIFT = 6


def pick_seeds(hashes: np.ndarray, window: int = SEED_WINDOW) -> np.ndarray:
    """Positions of the least hash of every ``window`` neighbouring ones."""
    if len(hashes) <= window:
        return np.array([np.argmin(hashes)]) if len(hashes) else np.zeros(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(hashes, window).argmin(axis=1)
    return np.unique(least + np.arange(len(least)))


def document_seeds(docs: DataFrame) -> DataFrame:
    """``seed``, ``key`` and word ``position`` of the seeds of ``key, text``."""
    def seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = WordScanner(PUNCTUATED)
        for batch in blocks(batches, "text"):
            words = scan(batch.column("text"))
            runs, found = shingle_hashes(words.hash, SEED_WORDS), []
            for a, b in zip(words.first.tolist(), words.first[1:].tolist(), strict=False):
                found.append(a + pick_seeds(runs[a : max(a, b - SEED_WORDS + 1)]))
            at = np.concatenate([*found, np.zeros(0, np.int64)]).astype(np.int64)
            owner = np.repeat(np.arange(len(found)), list(map(len, found)))
            yield pa.record_batch({
                "seed": runs[at].view(np.int64), "key": batch.column("key").take(pa.array(owner)), "position": at - words.first[owner]})

    return docs.mapInArrow(seeds, "seed long, key long, position long")


class _PrefixMax:
    """A Fenwick tree: the greatest value put at or before a place."""

    def __init__(self, size: int):
        self.best = [(-1e18, -1)] * (size + 1)

    def put(self, place: int, value: tuple[float, int]) -> None:
        place += 1
        while place < len(self.best):
            self.best[place] = max(self.best[place], value)
            place += place & -place

    def up_to(self, place: int) -> tuple[float, int]:
        place, found = place + 1, (-1e18, -1)
        while place:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def chain(pieces: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Chain matching pieces ``(start, other_start, words)`` of two documents.

    Returns ``(start, end, other_start, other_end)`` of each chain. A piece
    follows one that ends before it in both documents if the words skipped cost
    less than the chain so far is worth.
    """
    pieces = sorted(pieces)
    ends = sorted(range(len(pieces)), key=lambda i: pieces[i][0] + pieces[i][2])
    places = {y: k for k, y in enumerate(sorted({p[1] + p[2] for p in pieces} | {p[1] for p in pieces}))}
    tree, score, before, done = _PrefixMax(len(places)), [0.0] * len(pieces), [-1] * len(pieces), 0
    for i, (x, y, words) in enumerate(pieces):
        while done < len(ends) and pieces[ends[done]][0] + pieces[ends[done]][2] <= x:
            j = ends[done]
            x_end, y_end = pieces[j][0] + pieces[j][2], pieces[j][1] + pieces[j][2]
            tree.put(places[y_end], (score[j] + GAP_COST * (x_end + y_end), j))
            done += 1
        best, j = tree.up_to(places[y])
        gain = best - GAP_COST * (x + y)
        score[i], before[i] = words + max(gain, 0.0), j if gain > 0 else -1
    out, used = [], [False] * len(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: -score[i]):
        if used[i]:
            continue
        last = first = i
        while not used[i]:
            used[i], first = True, i
            i = before[i] if before[i] >= 0 else i
        out.append((pieces[first][0], pieces[last][0] + pieces[last][2], pieces[first][1], pieces[last][1] + pieces[last][2]))
    return out


def passage_runs(seeds: DataFrame, words: DataFrame, min_words: int) -> DataFrame:
    """``seed``, ``key`` and ``position`` of the runs of ``min_words`` words that
    may occur again. All seeds picked inside such a run are among ``seeds``, so
    no ``SEED_WINDOW`` neighbouring places in it are without one."""
    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.uint64), 0, 0)]
            for key, spots, own in zip(*(batch.column(c) for c in ("key", "spots", "words")), strict=True):
                at, own = np.unique(spots.values.to_numpy()), own.values.to_numpy().view(np.uint32).astype(np.uint64)
                cuts = np.flatnonzero(np.diff(at) > SEED_WINDOW) + 1
                for first, last in zip(at[np.append(0, cuts)].tolist(), at[np.append(cuts, len(at)) - 1].tolist(), strict=True):
                    low = max(0, first - SEED_WINDOW + 1)
                    if last + SEED_WINDOW - 1 + SEED_WORDS - low >= min_words:
                        found.append((shingle_hashes(own[low : last + SEED_WINDOW - 1 + SEED_WORDS], min_words), key.as_py(), low))
            hashes, keys, lows = zip(*found, strict=True)
            sizes = list(map(len, hashes))
            yield pa.record_batch({
                "seed": np.concatenate(hashes).view(np.int64), "key": np.repeat(np.array(keys, np.int64), sizes),
                "position": np.concatenate([low + np.arange(n) for low, n in zip(lows, sizes, strict=True)])})

    spots = seeds.groupBy("key").agg(F.collect_list("position").alias("spots"))
    return spots.join(words, "key").select("key", "spots", "words").mapInArrow(runs, "seed long, key long, position long")


def first_matches(spark: SparkSession, seeds: DataFrame, words: int) -> DataFrame:
    """Each of the ``seeds``, runs of so many ``words``, with its first occurrence in an earlier document."""
    # Stored, so that the join can split the rows of a seed that very many documents hold.
    first = seeds.groupBy("seed").agg(F.min(F.struct("key", "position")).alias("first"), F.max("key").alias("last"))
    first = stored(spark, first.where("first.key < last").drop("last"), "first-seeds")
    return seeds.join(first, "seed").where("first.key < key").select(
        "key", F.col("first.key").alias("other"), "position", F.col("first.position").alias("other_position"),
        F.lit(words).cast("long").alias("words"), "seed")


def outside_passages(seeds: DataFrame, passages: DataFrame) -> DataFrame:
    """``seeds`` with ``open``: whether they touch none of the ``passages`` of their document."""
    begun = passages.select("key", (F.col("start") - SEED_WORDS + 1).alias("position"), F.lit(None).cast("long").alias("seed"), "end")
    rows = seeds.select("key", "position", "seed", F.lit(None).cast("long").alias("end")).union(begun)
    before = Window.partitionBy("key").orderBy("position", "seed").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("open", F.coalesce(F.max("end").over(before) <= F.col("position"), F.lit(True)))
    return rows.where("seed IS NOT NULL").select("key", "position", "seed", "open")


def seed_pairs(seeds: DataFrame, min_words: int, held: np.ndarray | None = None) -> DataFrame:
    """Pairs of seeds of one document that nearly span a passage of ``min_words``:
    ``pair``, a hash of both, ``key``, where the first and the second one stand, and both seeds.

    ``seeds`` are ``key, position, seed, open``. Pairs without an open seed from the
    first to the second are left out, and those that don't pass ``held``, if given.
    """
    least, most = min_words // 2, min_words + _DRIFT

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64)] * 3 + [np.zeros(0, bool)]
        for batch in batches:
            # Seeds near the end of a batch wait for those that follow in the next one.
            own = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "position", "seed", "open")]
            key, position, seed, is_open = (np.concatenate(c) for c in zip(rest, own, strict=True))
            near = (key == key[-1:]) & (position >= position[-1:] - most)
            rest, fresh = [c[near] for c in (key, position, seed, is_open)], np.arange(len(key)) >= len(rest[0])
            # Of a word said again and again, the first and the last run are enough. Equal seeds
            # further apart may have others between them that aren't among ``seeds``.
            opened, inner = np.append(0, np.cumsum(is_open)), np.zeros(len(key), bool)
            inner[1:-1] = (seed[1:-1] == seed[:-2]) & (seed[1:-1] == seed[2:]) & (key[:-2] == key[2:]) & (position[2:] - position[:-2] <= 2 * SEED_WINDOW)
            at = np.flatnonzero(~inner)
            key, position, seed, fresh, before, after = key[at], position[at], seed[at], fresh[at], opened[at], opened[at + 1]
            first = np.arange(len(key))
            for step in range(1, len(key)):
                first = first[first < len(key) - step]
                first = first[(key[first] == key[first + step]) & (position[first + step] - position[first] <= most)]
                if not len(first):
                    break
                a = first[fresh[first + step] & (position[first + step] - position[first] >= least)]
                a = a[after[a + step] > before[a]]
                pair = mix(seed[a].view(np.uint64) * np.uint64(3) + mix(seed[a + step].view(np.uint64)))
                kept = slice(None) if held is None else passes(held, pair)
                a, pair = a[kept], pair[kept]
                yield pa.record_batch({"pair": pair.view(np.int64), "key": key[a], "position": position[a], "last": position[a + step],
                                       "seed": seed[a], "last_seed": seed[a + step]})

    ordered = seeds.repartition("key").sortWithinPartitions("key", "position")
    return ordered.mapInArrow(pairs, "pair long, key long, position long, last long, seed long, last_seed long")


def further_matches(spark: SparkSession, seeds: DataFrame, repeated: DataFrame, passages: DataFrame, min_words: int) -> DataFrame:
    """Matches of ``repeated`` seeds outside the ``passages`` found so far, with every
    earlier document that holds two of them, or one and a neighbour, as far apart as
    in a passage. A frequent line alone gives no pair."""
    later = stored(spark, seed_pairs(outside_passages(repeated, passages), min_words), "later-pairs")
    # Most seeds are in none of these pairs: they are left out before any are paired.
    sought = later.select(F.explode(F.array("seed", "last_seed")).alias("seed")).distinct()
    seeds = seeds.join(sought, "seed", "left_semi").withColumn("open", F.lit(True))
    earlier = seed_pairs(seeds, min_words, hash_filter(later.select("pair"))).select(
        "pair", F.col("key").alias("other"), F.col("position").alias("other_position"), F.col("last").alias("other_last"))
    both = later.join(earlier, "pair").where("other < key")
    ends = F.explode(F.array(F.struct("position", "other_position"), F.struct(F.col("last").alias("position"), F.col("other_last").alias("other_position"))))
    return both.select("key", "other", ends.alias("at")).select(
        "key", "other", "at.position", "at.other_position", F.lit(SEED_WORDS).cast("long").alias("words")).distinct()


def chain_matches(matches: DataFrame) -> DataFrame:
    """Chains of the matches ``key, other, position, other_position, words`` of each two documents."""
    names = ["key", "other", "position", "other_position", "words"]

    def chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, pieces = None, []

        def close() -> list[tuple]:
            return [(*pair, *c) for c in chain(pieces)] if pair else []

        for batch in batches:
            key, other, x, y, words = (batch.column(c).to_numpy() for c in names)
            # Matches at one offset, each within reach of the one before, are one piece.
            new = np.ones(len(key), bool)
            new[1:] = (np.diff(key) != 0) | (np.diff(other) != 0) | (np.diff(x - y) != 0) | (np.diff(x) > _NEAR)
            first = np.flatnonzero(new)
            end = np.maximum.reduceat(x + words, first) if len(first) else x
            out = []
            for k, o, a, b, n in zip(key[first].tolist(), other[first].tolist(), x[first].tolist(), y[first].tolist(),
                                     (end - x[first]).tolist(), strict=True):
                if (k, o) != pair:
                    out += close()
                    pair, pieces = (k, o), []
                if pieces and pieces[-1][0] - pieces[-1][1] == a - b and a - pieces[-1][0] - pieces[-1][2] < SEED_WINDOW:
                    pieces[-1] = (*pieces[-1][:2], max(pieces[-1][2], a + n - pieces[-1][0]))  # goes on from the last batch
                else:
                    pieces.append((a, b, n))
            yield _table(out)
        yield _table(close())

    ordered = matches.select(*names).repartition("key", "other").sortWithinPartitions("key", "other", F.col("position") - F.col("other_position"), "position")
    return ordered.mapInArrow(chains, "key long, other long, start long, end long, other_start long, other_end long")


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = np.array(rows, np.int64).reshape(-1, 6).T
    return pa.record_batch(list(columns), ["key", "other", "start", "end", "other_start", "other_end"])


def _word_arrays(docs: DataFrame, held: np.ndarray) -> DataFrame:
    """The word hashes, cut to 32 bits, of the documents whose key passes ``held``."""
    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = WordScanner(PUNCTUATED)
        for batch in blocks(batches, "text"):
            batch = batch.filter(pa.array(passes(held, batch.column("key").to_numpy().view(np.uint64))))
            words = scan(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), pa.array(words.hash.astype(np.uint32).view(np.int32)))
            yield pa.record_batch({"key": batch.column("key"), "words": lists})

    return docs.mapInArrow(hashes, "key long, words array<int>")


def _padded(lists: pa.Array, backwards: bool, filler: int) -> np.ndarray:
    """A row of ``_REACH`` words for each list, from its end if ``backwards``."""
    size = np.diff(lists.offsets.to_numpy())[:, None]
    out, place = np.full((len(lists), _REACH), filler, np.int64), np.arange(_REACH)
    out[place >= _REACH - size if backwards else place < size] = lists.flatten().to_numpy()
    return out[:, ::-1] if backwards else out


def _extension(own: pa.Array, other: pa.Array, backwards: bool) -> tuple[np.ndarray, np.ndarray]:
    """How many words of both documents to extend each chain by: to where words
    that agree most outweigh those replaced, inserted or deleted, at two for one."""
    drift = np.arange(-_DRIFT, _DRIFT + 1)
    a = _padded(own, backwards, 1 << 40)
    b = np.pad(_padded(other, backwards, 1 << 41), ((0, 0), (_DRIFT, _DRIFT)), constant_values=1 << 41)
    best, reached = np.zeros(len(a), np.int64), np.zeros((2, len(a)), np.int64)
    # The best score of the first i own words with the first i + drift of the other document.
    live, score = np.arange(len(a)), np.tile(np.where(drift < 0, -1000, -2 * drift), (len(a), 1))
    for i in range(1, _REACH + 1):
        step = score + np.where(a[:, i - 1 : i] == b[:, i - 1 : i + 2 * _DRIFT], 1, -2)
        step[:, :-1] = np.maximum(step[:, :-1], score[:, 1:] - 2)
        score = np.maximum.accumulate(step + 2 * drift, axis=1) - 2 * drift
        top = score.argmax(axis=1)
        value = score[np.arange(len(top)), top]
        better = value > best[live]
        best[live[better]] = value[better]
        reached[0, live[better]], reached[1, live[better]] = i, i + drift[top[better]]
        going = value + _REACH - i > best[live]  # others can't get better any more
        if 2 * going.sum() < len(live):
            live, score, a, b = live[going], score[going], a[going], b[going]
    return reached[0], reached[1]


def align(chains: DataFrame, words: DataFrame) -> DataFrame:
    """``chains`` extended at both ends as far as the two documents agree."""
    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, other_before = _extension(batch.column("before"), batch.column("other_before"), True)
            after, other_after = _extension(batch.column("after"), batch.column("other_after"), False)
            moved = {"start": -before, "other_start": -other_before, "end": after, "other_end": other_after}
            names = ["key", "other", "start", "end", "other_start", "other_end"]
            yield pa.record_batch([batch.column(c).to_numpy() + moved.get(c, 0) for c in names], names)

    def ends(prefix: str) -> list:
        low = F.greatest(F.lit(0), F.col(prefix + "start") - _REACH).cast("int")
        return [F.slice("words", low + 1, F.col(prefix + "start").cast("int") - low).alias(prefix + "before"),
                F.slice("words", F.col(prefix + "end").cast("int") + 1, F.lit(_REACH)).alias(prefix + "after")]

    both = chains.join(words, "key").select(*chains.columns, *ends(""))
    both = both.join(words.withColumnRenamed("key", "other"), "other").select(*both.columns, *ends("other_"))
    return both.mapInArrow(extend, chains.schema)


def repeated_passages(spark: SparkSession, docs: DataFrame, min_words: int = MIN_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of ``min_words`` or more words that stand in an earlier document too.

    Returns ``key``, the words from ``start`` up to ``end`` (counted from 0),
    the ``other`` document, which has a lesser key, and where the passage
    stands in it (``other_start``, ``other_end``). Both documents hold that many
    words together; passages of different documents may overlap. Keys are
    integers and tell documents apart: rows without one are not compared, nor
    are rows of equal keys. Null and empty texts have no passages.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key IS NOT NULL")
    return settled(spark, lambda: _aligned_passages(spark, rows, min_words), "passages").withColumnRenamed("key", key)


def _aligned_passages(spark: SparkSession, docs: DataFrame, min_words: int) -> DataFrame:
    seeds = stored(spark, repeated_values(document_seeds(docs), "seed", "key"), "seeds")
    words = _word_arrays(docs, hash_filter(seeds.select("key")))
    runs = stored(spark, repeated_values(passage_runs(seeds, words, min_words), "seed", "key"), "runs")
    repeated = stored(spark, first_matches(spark, seeds, SEED_WORDS), "first-matches")
    found = stored(spark, _matched_passages(spark, docs, repeated.union(first_matches(spark, runs, min_words)), min_words), "found")
    further = further_matches(spark, seeds, repeated, found, min_words)
    return found.union(_matched_passages(spark, docs, further, min_words)).distinct()


def _matched_passages(spark: SparkSession, docs: DataFrame, matches: DataFrame, min_words: int) -> DataFrame:
    """Passages of ``min_words`` or more around the ``matches``."""
    chains = stored(spark, chain_matches(matches), "chains")
    long_enough = F.least(F.col("end") - F.col("start"), F.col("other_end") - F.col("other_start")) >= min_words
    words = _word_arrays(docs, hash_filter(chains.select(F.explode(F.array("key", "other")).alias("key"))))
    return align(chains, words).where(long_enough).distinct()


def cut_passages(docs: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the words of their ``passages`` (``key, start, end``) cut
    out of ``text``; what stands between other words stays as it is. Documents
    without passages are unchanged."""
    spans = passages.groupBy(key).agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    names = docs.columns
    rows = docs.join(spans, key, "left").select(*names, "_spans")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = WordScanner(PUNCTUATED)
        for batch in blocks(batches, text):
            texts, spans = batch.column(text).to_pylist(), batch.column("_spans").to_pylist()
            touched = [k for k, s in enumerate(spans) if s]
            words = scan(pa.array([texts[k] for k in touched], pa.string()))
            offset = 0
            for n, k in enumerate(touched):
                raw, first, keep, at = texts[k].encode(), int(words.first[n]), [], 0
                for span in sorted(spans[k], key=lambda s: s["start"]):
                    a, b = int(words.start[first + span["start"]]) - offset, int(words.end[first + span["end"] - 1]) - offset
                    keep.append(raw[at : max(at, a)])
                    at = max(at, b)
                texts[k] = b"".join([*keep, raw[at:]]).decode()
                offset += len(raw)
            columns = [pa.array(texts, pa.string()) if c == text else batch.column(c) for c in names]
            yield pa.record_batch(columns, names)

    return rows.mapInArrow(cut, docs.schema)
