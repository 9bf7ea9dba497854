"""Link documents whose word shingles largely agree, by a grouped prefix join.

All shingles have one order, rare ones first. Two sets that are similar enough
share a shingle among the first few of each, their prefixes. Documents with
the same prefix and set size form a group and enter the join as one.

A shingle that k groups hold would give k * k / 2 pairs. Instead, each group is
first paired with one hub per shingle and size band; the pairs are verified on
the whole sets and joined to components. Only groups that still lie in different
components are then paired with each other, so no link is lost. Two sets meet at
the first shingle that both hold, not at each one they share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larchmere.llm.linking import components, repeated_values, settled, stored
from larchmere.llm.words import SPACED, WordScanner, blocks, hash_filter, mix, passes, text_shingles

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# Shingles are counted this many at a time; those that a count finds three
# times or more may be common. The order needs no exact counts, only to be the
# same for every document.
_COUNTED_TOGETHER = 1 << 22
# At most so many are told from the others; beyond that, only the more common.
_MOST_COMMON = 1 << 25
# Words of the signature that rules out most pairs before their sets are read.
_SIGNATURE_WORDS = 8
# Sets with more shingles than this also have a wider one, which tells them
# apart where 512 slots can't.
_WIDE_FROM = 400
_WIDE_WORDS = 128
# So many shingles before each one are looked at to tell whether two sets have
# met already. Two that met longer ago are paired again, which only costs time.
_REMEMBERED = 8


def common_shingles(spark: SparkSession, docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """The ``shingle`` hashes that ``text`` holds often."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan, held, size = WordScanner(SPACED), [], 0

        def often() -> pa.RecordBatch:
            shingle, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch({"shingle": shingle[n > 2].view(np.int64), "n": n[n > 2]})

        for batch in blocks(batches, "text"):
            held += text_shingles(scan(batch.column("text")), width)
            size = sum(map(len, held))
            if size > _COUNTED_TOGETHER:
                yield often()
                held = []
        if held:
            yield often()

    counted = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counted = stored(spark, counted, "common-shingles")
    # One row for each doubling of the count.
    sizes = counted.groupBy(F.floor(F.log2("n")).alias("size")).count().orderBy(F.desc("size")).collect()
    least, held = 0, 0
    for r in sizes:
        held += r["count"]
        if held > _MOST_COMMON:
            least = 2 ** (r["size"] + 1)
            break
    return counted.where(F.col("n") >= least).select("shingle")


def _parities(shingles: np.ndarray, words: int) -> np.ndarray:
    """The parity of the number of shingles in each of ``64 * words`` slots."""
    slots = (shingles >> np.uint64(40)).astype(np.int64) % (64 * words)
    return np.packbits(np.bincount(slots, minlength=64 * words).astype(np.uint8) & 1).view(np.int64)


def shingle_sets(docs: DataFrame, common: np.ndarray, percent: int, width: int = SHINGLE_WORDS, whole: np.ndarray | None = None) -> DataFrame:
    """Each document's shingle set: ``set_id`` (a hash of the set; null if it
    is empty), its size ``n``, its prefix in the common order and its
    ``signature``: the parity of the number of shingles in each of 512 slots,
    so that two sets differ in at least as many shingles as slots. Large sets
    have a ``wide`` signature too. ``rare`` counts the shingles that are not
    common, and ``frequent`` is the signature of those that are. With
    ``whole``, only texts whose ``text_id`` passes that filter, and whole sets."""
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = WordScanner(SPACED)
        for batch in blocks(batches, "text"):
            if whole is not None:
                batch = batch.filter(pa.array(passes(whole, batch.column("text_id").to_numpy().view(np.uint64))))
            ids, sizes, shingles, parities, wide, rare, frequent = [], [], [], [], [], [], []
            for found in text_shingles(scan(batch.column("text")), width):
                own = np.unique(found)
                ids.append(int(mix(mix(own).sum(keepdims=True) + np.uint64(len(own))).view(np.int64)[0]) if len(own) else None)
                sizes.append(len(own))
                parities.append(_parities(own, _SIGNATURE_WORDS))
                wide.append(_parities(own, _WIDE_WORDS) if len(own) > _WIDE_FROM and whole is None else None)
                if whole is None:
                    often = passes(common, own)
                    rare.append(len(own) - np.count_nonzero(often))
                    frequent.append(_parities(own[often], _SIGNATURE_WORDS))
                    own = own[np.argsort(often, kind="stable")][: len(own) - -(-percent * len(own) // 100) + 1]
                shingles.append(own.view(np.int64))
            unknown = [None] * len(ids)
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, shingles)]), pa.int32()), pa.array(np.concatenate([*shingles, np.zeros(0, np.int64)])))
            yield pa.record_batch({
                "key": batch.column("key"), "text_id": batch.column("text_id"),
                "set_id": pa.array(ids, pa.int64()), "n": pa.array(sizes, pa.int64()), "shingles": lists,
                "signature": pa.ListArray.from_arrays(
                    pa.array(np.arange(len(ids) + 1) * _SIGNATURE_WORDS, pa.int32()),
                    pa.array(np.concatenate([*parities, np.zeros(0, np.int64)]))),
                "wide": pa.array(wide, pa.list_(pa.int64())), "rare": pa.array(rare or unknown, pa.int64()),
                "frequent": pa.array(frequent or unknown, pa.list_(pa.int64()))})

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(build, f"key {kind}, text_id long, set_id long, n long, shingles array<long>, "
                                  "signature array<long>, wide array<long>, rare long, frequent array<long>")


def _with_hubs(shared: DataFrame, percent: int) -> DataFrame:
    """Pair each set with the hub of each of its shingles and size bands: the
    set that has the fewest shingles to itself, as the original of many edited
    copies does. Sets of one band differ little enough in size to link."""
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    alone = shared.groupBy("set_id", "n").agg((prefix - F.count("*")).alias("alone")).select("set_id", "alone")
    rows = shared.withColumn("band", F.floor(F.log("n") / F.log(F.lit(100 / percent)))).join(alone, "set_id")
    hubs = rows.groupBy("shingle", "band").agg(F.min(F.struct("alone", "set_id")).alias("hub"))
    return rows.join(hubs, ["shingle", "band"]).where("hub.set_id != set_id").select(*_pairs("hub.set_id", "set_id"))


def _slots_apart(a: str, b: str) -> Column:
    """In how many slots two signatures differ."""
    return sum(F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(_SIGNATURE_WORDS))


def plausible(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` that their sizes and signatures don't rule out."""
    known = texts.select("set_id", "n", "signature", "wide")
    both = pairs.join(known.toDF("a", "n_a", "bits_a", "wide_a"), "a").join(known.toDF("b", "n_b", "bits_b", "wide_b"), "b")
    most_apart = (F.col("n_a") + F.col("n_b")) * (100 - percent) / (100 + percent) + 1e-6
    differing = F.aggregate(F.zip_with("wide_a", "wide_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return both.where((F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
                      & (_slots_apart("bits_a", "bits_b") <= most_apart)
                      & (F.coalesce(differing, F.lit(0)) <= most_apart)).select("a", "b")


def first_meetings(rows: DataFrame) -> DataFrame:
    """The ``rows`` of shingles where sets of different parts may meet first.

    Shingles that the same sets hold, as those of one shared passage, pair the
    same sets: only the first of them in the common order stays.
    """
    held = rows.groupBy("shingle").agg(
        F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("sets"), F.bit_xor(F.xxhash64("set_id")).alias("holders"),
        F.min(F.struct("set_id", "position")).alias("least"))
    first = held.where("low < high").groupBy("sets", "holders").agg(F.min(F.struct("least.position", "shingle")).alias("first"))
    return rows.join(first.select("first.shingle"), "shingle")


def _pairs_across_parts(rows: DataFrame, percent: int) -> DataFrame:
    """Pair the sets of different parts that may be similar, at the first shingle
    that both hold. Nothing before it is shared: the rare ones there differ, and
    add to what the common ones differ in."""
    before = Window.partitionBy("set_id").orderBy("position").rowsBetween(-_REMEMBERED, -1)
    rows = rows.withColumn("before", F.collect_list("shingle").over(before))
    a, b = rows.alias("a"), rows.alias("b")
    need = (F.col("a.n") + F.col("b.n")) * percent / (100 + percent) - 1e-6
    most = F.least(F.col("a.n") - F.col("a.position"), F.col("b.n") - F.col("b.position"))
    most_apart = F.col("a.n") + F.col("b.n") - 2 * need
    alone = F.least("a.position", "a.rare") + F.least("b.position", "b.rare")
    meet = ((F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.part") < F.col("b.part")) & (F.least("a.n", "b.n") >= need) & (most >= need)
            & (_slots_apart("a.signature", "b.signature") <= most_apart)
            & (alone + _slots_apart("a.frequent", "b.frequent") <= most_apart) & ~F.arrays_overlap("a.before", "b.before"))
    return a.join(b, meet).select(*_pairs("a.set_id", "b.set_id")).distinct()


def verified_links(spark: SparkSession, docs: DataFrame, texts: DataFrame, pairs: DataFrame, percent: int, width: int) -> DataFrame:
    """The ``pairs`` of set ids whose whole sets are similar enough. ``texts``
    gives one text of each set; only those in pairs are read again."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(texts, "set_id")
    held = hash_filter(wanted.select("text_id"))
    whole = shingle_sets(docs, held, percent, width, held).groupBy("set_id").agg(F.first("shingles").alias("shingles"))
    sets = stored(spark, whole, "shingle-sets")
    both = (pairs.join(sets.toDF("a", "in_a"), "a").join(sets.toDF("b", "in_b"), "b")
            .select("a", "b", F.size("in_a").alias("n_a"), F.size("in_b").alias("n_b"), F.size(F.array_intersect("in_a", "in_b")).alias("shared")))
    return stored(spark, both.where(F.col("shared") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("shared")) * percent).select("a", "b"), "links")


def _pairs(left: str, right: str) -> tuple:
    return F.least(left, right).alias("a"), F.greatest(left, right).alias("b")


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = MIN_PERCENT, width: int = SHINGLE_WORDS,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents that are near copies of each other.

    Two documents link if their sets of ``width``-word shingles share at least
    ``percent`` of their union. Returns one row per document: ``key``,
    ``n_shingles`` and ``component_id``, the least key reachable by links. A text
    of fewer words is one shingle; one without words links with nothing and is
    a component of its own. Null keys are kept, but never name a component that
    has another key. Sets are told apart by a 64-bit hash.
    """
    return settled(spark, lambda: _linked_groups(spark, docs, percent, width, key, text), "near-duplicates")


def _linked_groups(spark: SparkSession, docs: DataFrame, percent: int, width: int, key: str, text: str) -> DataFrame:
    docs = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("text"))
    sets = stored(spark, shingle_sets(docs, hash_filter(common_shingles(spark, docs, width)), percent, width), "prefixes")
    full = sets.where("n > 0").withColumn("prefix_id", F.xxhash64("shingles"))
    texts = full.groupBy("set_id", "n", "prefix_id").agg(
        F.min("text_id").alias("text_id"), *(F.min(c).alias(c) for c in ("signature", "wide", "rare", "frequent")))
    texts = stored(spark, texts, "set-texts")

    # One group for each prefix and size, named by its least set.
    groups = full.groupBy("n", "prefix_id").agg(F.min(F.struct("set_id", "shingles")).alias("g"))
    postings = groups.select("n", F.col("g.set_id").alias("set_id"), F.posexplode("g.shingles").alias("position", "shingle"))
    postings = postings.select("shingle", "set_id", F.col("n").cast("long"), F.col("position").cast("long"))
    shared = stored(spark, repeated_values(postings, "shingle"), "shared-shingles")
    leaders = texts.groupBy("n", "prefix_id").agg(F.min("set_id").alias("leader"), F.count("*").alias("sets")).where("sets > 1")
    members = stored(spark, texts.join(leaders, ["n", "prefix_id"]).select("leader", "set_id"), "group-members")

    first = _with_hubs(shared, percent).union(
        members.where("leader != set_id").select(*_pairs("leader", "set_id"))).distinct()
    first = stored(spark, plausible(first, texts, percent), "pairs")
    links = verified_links(spark, docs, texts, first, percent, width)
    parts = stored(spark, components(spark, links), "components")

    # Groups are expanded to their members, which meet at the first shingle of their prefix.
    leading = postings.where("position = 0").join(members.where("leader != set_id").select(F.col("leader").alias("set_id")).distinct(), "set_id").join(
        shared.where("position = 0").select("set_id"), "set_id", "left_anti")
    expanded = shared.unionByName(leading).join(members.toDF("set_id", "member"), "set_id", "left").select(
        "shingle", F.coalesce("member", "set_id").alias("set_id"), "n", "position")
    labelled = expanded.join(parts.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("part", F.coalesce("component", "set_id"))
    open_ = stored(spark, first_meetings(labelled.drop("component")).join(texts.select("set_id", "signature", "rare", "frequent"), "set_id"), "open-shingles")
    second = _pairs_across_parts(open_, percent).join(first, ["a", "b"], "left_anti")
    second = stored(spark, plausible(second, texts, percent), "pairs")
    links = links.union(verified_links(spark, docs, texts, second, percent, width))
    parts = stored(spark, components(spark, links), "components")

    placed = sets.select("key", "set_id", "n").join(parts.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "key", "n", F.coalesce("component", "set_id").alias("part"))
    least = placed.where("part IS NOT NULL").groupBy("part").agg(F.min("key").alias("component_id"))
    return placed.join(least, "part", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))
