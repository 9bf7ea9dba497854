"""Find benchmark passages in documents with a prefix-filtered set join.

An item's passages are its windows of consecutive words. A window can only
stand where its rarest shingle (a short word run) stands, so documents are
searched for one shingle per window. The words around each find must reach as
far as the window does, and then be equal to it word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larchmere.llm.words import PUNCTUATED, WordScanner, blocks, hash_filter, passes, shingle_hashes
from larchmere.session import scratch_path

WINDOW_WORDS = 10
SHINGLE_WORDS = 3


def _plain(raw: bytes) -> list[bytes]:
    """The words of ``raw``, A-Z lower-cased."""
    return raw.lower().translate(bytes(0x20 if b in PUNCTUATED else b for b in range(256))).split()


def item_windows(items: DataFrame, window: int = WINDOW_WORDS, key: str = "item_id", text: str = "text") -> DataFrame:
    """Every window of every item: ``item``, the ``words`` of the window, and
    the hashes of its shingles. An item of fewer words is one window; one
    without words has none."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = WordScanner(PUNCTUATED)
        for batch in blocks(batches, "text", 1 << 18):
            rows, found = [], scan(batch.column("text"))
            for k, t in enumerate(batch.column("text").to_pylist()):
                words, hashes = _plain((t or "").encode()), found.hash[found.first[k] : found.first[k + 1]]
                size = min(window, len(words))
                runs = shingle_hashes(hashes, min(SHINGLE_WORDS, size)).view(np.int64).tolist() if words else []
                rows += [(k, [w.decode() for w in words[a : a + size]], runs[a : a + size - min(SHINGLE_WORDS, size) + 1])
                         for a in range(len(words) - size + 1) if size]
            owner, words, shingles = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.record_batch({
                "item": batch.column("item").take(pa.array(owner, pa.int64())),
                "words": pa.array(words, pa.list_(pa.string())), "shingles": pa.array(shingles, pa.list_(pa.int64())),
            })

    rows = items.select(F.col(key).cast("string").alias("item"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, "item string, words array<string>, shingles array<long>")


def _finds(texts: pa.Array, scan: WordScanner, held: np.ndarray, widths: list[int]):
    """The words of ``texts``, and where shingles that pass ``held`` begin: for
    each width, word positions in the whole block, their texts and hashes."""
    words, found = scan(texts), []
    for width in widths:
        runs = shingle_hashes(words.hash, width)
        at = np.flatnonzero(passes(held, runs))
        owner = np.searchsorted(words.first, at, "right") - 1
        inside = at + width <= words.first[owner + 1]
        found.append((at[inside], owner[inside], runs[at[inside]]))
    return words, [np.concatenate(x) for x in zip(*found, strict=True)]


def shingle_counts(docs: DataFrame, wanted: DataFrame, widths: list[int], text: str = "text") -> DataFrame:
    """How often each ``shingle`` of ``wanted`` stands in ``docs``, as ``n``."""
    held = hash_filter(wanted.select("shingle"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = WordScanner(PUNCTUATED)
        for batch in blocks(batches, "text"):
            shingle, n = np.unique(_finds(batch.column("text"), scan, held, widths)[1][2], return_counts=True)
            yield pa.record_batch({"shingle": shingle.view(np.int64), "n": n})

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "shingle long, n long")
    return counted.groupBy("shingle").agg(F.sum("n").alias("n")).join(wanted.select("shingle").distinct(), "shingle")


def _candidates(docs: DataFrame, held: np.ndarray, widths: list[int], window: int) -> DataFrame:
    """Each document's number of words, and the words around every find:
    ``before`` of them stand before the shingle at word ``position``."""
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = WordScanner(PUNCTUATED)
        for batch in blocks(batches, "text"):
            words, (at, owner, shingle) = _finds(batch.column("text"), scan, held, widths)
            order = np.argsort(owner, kind="stable")
            at, owner, shingle = at[order], owner[order], shingle[order]
            low = np.maximum(at - window + 1, words.first[owner])
            high = np.minimum(at + window, words.first[owner + 1])
            data = words.data.tobytes() if len(at) else b""
            around = [b" ".join(_plain(data[a:b])) for a, b in zip(words.start[low].tolist(), words.end[high - 1].tolist(), strict=True)]
            finds = pa.StructArray.from_arrays(
                [pa.array(shingle.view(np.int64)), pa.array(at - words.first[owner]), pa.array(at - low), pa.array(around, pa.binary()).cast(pa.string())],
                ["shingle", "position", "before", "around"])
            ends = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            yield pa.record_batch({
                "row": batch.column("row"), "key": batch.column("key"), "n_words": np.diff(words.first),
                "finds": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), finds),
            })

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(search, f"row long, key {kind}, n_words long, "
                                   "finds array<struct<shingle: long, position: long, before: long, around: string>>")


def find_contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                       key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Which words of each document stand in a window of a benchmark item.

    Returns one row per document: ``key``; ``n_words``; ``n_hit``, its words
    inside any occurrence of any window; and ``items``, the sorted ids (as
    strings) of the items whose windows occur. A null text has no words. Equal
    item ids count once, and an item without an id adds hits but no id.
    """
    path = scratch_path(spark, "item-windows")
    item_windows(items, window, item_key, item_text).write.parquet(path)
    windows = spark.read.parquet(path)
    shingles = windows.select("words", "shingles").distinct().select("words", F.posexplode("shingles").alias("offset", "shingle"))
    widths = sorted(r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS))).distinct().collect()) or [SHINGLE_WORDS]

    # The prefix of each window: its shingle that the documents hold least often.
    counts = shingle_counts(docs, shingles, widths, text)
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset"))
    path = scratch_path(spark, "window-prefixes")
    (shingles.join(counts, "shingle", "left").groupBy("words").agg(rarest.alias("p"))
     .where("p.n > 0").select("words", "p.shingle", "p.offset").write.parquet(path))
    prefixes = spark.read.parquet(path)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    path = scratch_path(spark, "contamination-candidates")
    _candidates(rows, hash_filter(prefixes.select("shingle")), widths, window).write.parquet(path)
    found = spark.read.parquet(path)

    start = F.col("before") - F.col("offset")
    matches = (
        found.select("row", F.inline("finds")).join(prefixes, "shingle")
        .withColumn("around", F.split("around", " "))
        .where((start >= 0) & (start + F.size("words") <= F.size("around")))
        .where(F.slice("around", (start + 1).cast("int"), F.size("words")) == F.col("words"))
        .select("row", "words", (F.col("position") - F.col("offset")).alias("start"), F.size("words").alias("n"))
    )
    path = scratch_path(spark, "contamination-matches")
    matches.write.parquet(path)
    matches = spark.read.parquet(path)
    earlier = Window.partitionBy("row").orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("n")
    fresh = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce("reached", F.lit(0))))
    hits = (matches.select("row", "start", "n").distinct().withColumn("reached", F.max(end).over(earlier))
            .groupBy("row").agg(F.sum(fresh).alias("n_hit")))
    named = (matches.select("row", "words").distinct().join(windows.select("words", "item").distinct(), "words")
             .groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items")))
    return (
        found.select("row", "key", "n_words").join(hits, "row", "left").join(named, "row", "left")
        .select(F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )
