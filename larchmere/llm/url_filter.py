"""Judge URLs by rules and by an exact membership filter, in SQL functions only.

Listed keys are held in a cascade of Bloom filters. The first level encodes the
listed keys; each further level encodes the keys that the level before it lets
through by mistake, taken from the complete set of keys in the corpus. No key of
that set is misjudged, and the pages need no join to be tested. Keys are dealt by
hash into as many cascades as keep each filter small, whatever their number.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larchmere.session import scratch_path

BITS_PER_KEY = 10
HASHES = 7
# A filter of this size is sent to every task at once. More listed keys make more
# cascades, which are used one after the other.
FILTER_BYTES = 8 << 20
# A DNS name has no more characters than this.
LONGEST_NAME = 253


class UrlRule(NamedTuple):
    """``pattern`` is a host and the start of a path, such as ``example.org/en/``."""

    verdict: str
    pattern: str


class CascadeLevel(NamedTuple):
    """One Bloom filter: a stored table with one array of 64-bit words."""

    path: str
    bits: int


def url_host(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    A-Z lower-cased; empty without ``://`` or a URL."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://`` or a URL."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[UrlRule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of verdict and pattern; else null."""
    found = F.lit(None).cast("struct<verdict:string,pattern:string>")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        name, slash, start = rule.pattern.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.pattern).alias("pattern"))).otherwise(found)
    return found


def _bit_positions(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level), F.lit(k), key), F.lit(bits)) for k in range(HASHES)]


def _holds(spark: SparkSession, level: int, filter_: CascadeLevel, key: Column) -> Column:
    """Whether a level's filter lets ``key`` through. The filter reaches the
    executors as the value of a scalar subquery."""
    words, held = spark.read.parquet(filter_.path).select("words").scalar(), F.lit(True)
    for position in _bit_positions(key, level, filter_.bits):
        held = held & (F.getbit(F.get(words, F.shiftright(position, 6).cast("int")), F.pmod(position, F.lit(64)).cast("int")) == 1)
    return held


def _write_level(spark: SparkSession, keys: DataFrame, count: int, level: int) -> CascadeLevel:
    """Store the Bloom filter of ``keys`` as one array of words."""
    words = max(1, -(-count * BITS_PER_KEY // 64))
    positions = keys.select(F.explode(F.array(*_bit_positions(F.col("key"), level, words * 64))).alias("bit"))
    filled = positions.groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")).alias("bits"))
    every = spark.range(words).select(F.col("id").alias("word"))
    ordered = F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits"))))
    path = scratch_path(spark, f"url-filter-{level}")
    every.join(filled, "word", "left").agg(ordered["bits"].alias("words")).coalesce(1).write.parquet(path)
    return CascadeLevel(path, words * 64)


def build_cascade(spark: SparkSession, keys: DataFrame) -> list[CascadeLevel]:
    """A cascade over ``keys``: every distinct ``key`` of the corpus, none of
    them null, with its ``listed`` flag. ``keys`` is read for each of the two
    first levels, so pass a stored table."""
    member, other = keys.where("listed").select("key"), keys.where("NOT listed").select("key")
    levels: list[CascadeLevel] = []
    while count := member.count():
        level = len(levels)
        levels.append(_write_level(spark, member, count, level))
        path = scratch_path(spark, f"url-filter-passed-{level}")
        other.where(_holds(spark, level, levels[-1], F.col("key"))).write.parquet(path)
        member, other = spark.read.parquet(path), member
    return levels


def in_cascade(spark: SparkSession, levels: list[CascadeLevel], key: Column) -> Column:
    """Whether ``key``, one of the keys the cascade was built over, is listed:
    it is if an odd number of levels let it through in a row."""
    listed = F.lit(False) if len(levels) % 2 == 0 else F.lit(True)
    for level in reversed(range(len(levels))):
        listed = F.when(_holds(spark, level, levels[level], key), listed).otherwise(F.lit(level % 2 == 1))
    return listed


def _names_above(host: Column) -> Column:
    """``host`` and the domains above it, as far as they can be DNS names."""
    whole = F.length(host) <= LONGEST_NAME
    labels = F.split(F.substring(host, -LONGEST_NAME - 1, LONGEST_NAME + 1), r"\.")
    names = F.transform(labels, lambda _, k: F.array_join(F.slice(labels, k + 1, F.size(labels)), "."))
    # The first label of a longer text may have been cut.
    return F.when(whole, names).otherwise(F.slice(names, 2, LONGEST_NAME))


def listed_hosts(pages_hosts: DataFrame, listed: DataFrame) -> DataFrame:
    """Each ``key`` of ``pages_hosts`` with ``listed``: whether it or a domain above
    it is a ``host`` of the table ``listed``, in whatever case that is written."""
    names = pages_hosts.select("key", F.explode(_names_above(F.col("key"))).alias("name"))
    entries = listed.select(F.lower("host").alias("name")).where("name != ''").distinct()
    found = names.join(entries, "name", "left_semi").select("key").distinct().withColumn("listed", F.lit(True))
    return pages_hosts.join(found, "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("listed"))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: list[UrlRule], listed: DataFrame,
               key: str = "page_id", url: str = "url", filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    The longest fitting rule decides. Without one, a page is blocked if its host or
    a domain above it is a ``host`` of the table ``listed``; null and empty entries
    there list nothing. A null URL, or one without ``://``, has an empty host and
    path, fits no rule and is allowed. Each row gives one row; an empty table
    gives none; other columns are ignored.
    """
    path, judged_path = scratch_path(spark, "url-hosts"), scratch_path(spark, "url-verdicts")
    listed_hosts(pages.select(url_host(F.col(url)).alias("key")).distinct(), listed).write.parquet(path)
    keys = spark.read.parquet(path)
    shares = max(1, -(-keys.where("listed").count() * BITS_PER_KEY // (8 * filter_bytes)))

    def share(host: str) -> Column:
        return F.pmod(F.xxhash64(F.lit("share"), host), F.lit(shares))

    judged = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    rule = matching_rule(rules, F.col("host"), F.col("path"))
    for k in range(shares):
        held = in_cascade(spark, build_cascade(spark, keys.where(share("key") == k)), F.col("host"))
        verdict = F.coalesce("_rule.verdict", F.when(held, "block").otherwise("allow"))
        judged.where(share("host") == k).withColumn("_rule", rule).select(
            key, "host", "path", F.col("_rule.pattern").alias("rule"), verdict.alias("verdict")).write.mode("append").parquet(judged_path)
    return spark.read.parquet(judged_path)
