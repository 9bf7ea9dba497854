"""Steps that the joins of similar texts share: stored tables, repeated values
and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larchmere.session import scratch_path


# Tables that :func:`stored` wrote for the result now being worked out, if it is
# one that :func:`settled` keeps.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


# Whether Spark removes the shuffle files of a query when it ends. Otherwise they stay
# until the driver happens to collect garbage, those of all steps side by side.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(spark: SparkSession, frame: DataFrame, path: str) -> None:
    """Write ``frame`` and free the disk that its shuffles took."""
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def stored(spark: SparkSession, frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written below the shared checkpoint folder and read again."""
    path, passing = scratch_path(spark, purpose), _passing.get()
    if passing is not None:
        passing.append(path)
    _write(spark, frame, path)
    return spark.read.parquet(path)


def settled(spark: SparkSession, build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """What ``build`` returns, stored. The tables that were stored on the way to it
    are removed: they are often larger than the corpus."""
    made: list[str] = []
    before = _passing.set(made)
    try:
        path = scratch_path(spark, purpose)
        _write(spark, build(), path)
    finally:
        _passing.reset(before)
        for table in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(table)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return spark.read.parquet(path)


def repeated_values(rows: DataFrame, column: str, spread_by: str | None = None) -> DataFrame:
    """The rows whose value in ``column`` occurs again. All columns are longs
    without nulls, and rows with equal values lie together in the result.

    With ``spread_by``, tasks take ranges of both columns, so that a value of
    very many rows is shared out. The first and the last row of each task stay
    then, whether or not their value occurs again.
    """
    names = rows.columns

    def repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row of a batch waits for the next batch, to be compared with
        # both of its neighbours.
        held, before, sought = [np.zeros(0, np.int64)] * len(names), None, names.index(column)

        def again(part: list[np.ndarray], after: np.ndarray) -> pa.RecordBatch:
            value, same = part[sought], np.zeros(len(part[0]) + 1, bool)
            same[0] = value[0] == before or bool(spread_by) and before is None
            same[1:-1] = value[1:] == value[:-1]
            same[-1] = value[-1] in after or bool(spread_by) and not len(after)
            return pa.record_batch([p[same[:-1] | same[1:]] for p in part], names)

        for batch in batches:
            part = [np.concatenate((h, batch.column(c).to_numpy())) for h, c in zip(held, names, strict=True)]
            if len(part[0]) > 1:
                yield again([p[:-1] for p in part], part[sought][-1:])
                before = part[sought][-2]
            held = [p[-1:] for p in part]
        if len(held[0]):
            yield again(held, held[0][:0])

    dealt = rows.repartitionByRange(column, spread_by) if spread_by else rows.repartition(column)
    return dealt.sortWithinPartitions(column).mapInArrow(repeated, rows.schema)


def _to_least(links: DataFrame) -> DataFrame:
    """Links from each node's larger neighbours to the least of its neighbours and itself."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))


def _to_root(links: DataFrame) -> DataFrame:
    """Links from each node and its smaller neighbours to the least of them."""
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    least = down.groupBy("node").agg(F.min("other").alias("least"))
    joined = down.join(least, "node").where("other > least").select("other", "least")
    return joined.union(least).toDF("a", "b")


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least reachable node, for every linked node.

    ``links`` has two columns of comparable ids; null, repeated and self links
    add nothing. Each round links nodes to smaller ones until every node is
    linked to its component's least alone, in a number of rounds that grows
    with the logarithm of the longest path. A node with many links never needs
    them in one task.
    """
    links = stored(spark, links.toDF("a", "b").where("a != b").distinct(), "links")
    seen = None
    while True:
        links = stored(spark, _to_root(_to_least(links).distinct()).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        seen = now
