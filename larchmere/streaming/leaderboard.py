"""A monthly district leaderboard kept up to date while sale records arrive.

The stream keeps one running count per (month, district) in the state store,
so a late record for an earlier month updates that month. Each trigger emits
the full count table, which holds one row per month and district and so does
not grow with the number of records, and the leaderboard is re-ranked from it
and written to a new folder below ``boards``. Once that is done, a row in the
table ``published`` names the folder, and readers take the latest one named, so
they never see half a board. Counts live in the checkpointed state, so a restart
neither loses nor double counts records; a replayed trigger publishes the same
board again. Earlier boards stay until their owner expires them.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larchmere.functions.dates import period_label
from larchmere.operators.ranking import count_periods, rank_districts
from larchmere.operators.sales import DEFAULT_COUNTY, FIRST_YEAR, LAST_YEAR


def monthly_leaderboard(counts: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` per month from ``period, district, count`` rows."""
    return rank_districts(counts, ["period"], n).select(
        F.year("period").alias("year"),
        F.month("period").alias("month"),
        period_label("period", "month").alias("dot"),
        "district",
        "count",
        F.col("rank").cast("int").alias("rank"),
    )


def start_monthly_leaderboard(
    sales: DataFrame,
    target: str,
    checkpoint: str,
    county: str = DEFAULT_COUNTY,
    n: int = 5,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Starts the stream over streaming sale records ``sales``; the leaderboard
    is kept as Parquet at ``target``. With ``available_now`` the stream stops
    once every file present at start is processed; otherwise it runs on a
    ``processing_time`` trigger until stopped."""
    counts = count_periods(sales, "month", county, first, last)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        folder = uuid4().hex
        monthly_leaderboard(batch, n).write.parquet(f"{target}/boards/{folder}")
        # One row is one file, which appears whole or not at all.
        named = batch.sparkSession.createDataFrame([(epoch_id, folder)], "epoch long, folder string")
        named.coalesce(1).write.mode("append").parquet(f"{target}/published")

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_leaderboard(spark: SparkSession, target: str) -> DataFrame:
    """The latest published leaderboard: the board of the last finished trigger."""
    latest = spark.read.parquet(f"{target}/published").agg(F.max_by("folder", "epoch")).first()[0]
    return spark.read.parquet(f"{target}/boards/{latest}")
