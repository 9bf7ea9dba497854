"""Reports on cameras: what landed, what was unreadable, scored and detected.

Times are instants, so days and delays don't depend on the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larchmere.sources.frames import png_complete

_DAY = 86_400_000_000  # microseconds


def utc_day(instant: Column | str) -> Column:
    """The calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / _DAY).cast("int"))


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6


def detections_per_frame(outputs: DataFrame, kept: DataFrame) -> DataFrame:
    """``frame_id``, ``scored_at`` and ``detections`` of each scored frame, also of
    those without any."""
    counts = kept.groupBy("frame_id").agg(F.count("*").alias("n"))
    scored = outputs.select("frame_id", "scored_at").dropDuplicates(["frame_id"])
    return scored.join(counts, "frame_id", "left").select("frame_id", "scored_at", F.coalesce("n", F.lit(0)).alias("detections"))


def camera_daily_report(frames: DataFrame, scored: DataFrame) -> DataFrame:
    """Per ``camera_id`` and UTC ``day`` of capture: ``frames`` landed, ``invalid``
    files among them, frames ``scored``, their ``detections``, and the mean and
    longest delay from capture to score in seconds.

    ``frames`` are stored frame files; ``scored`` comes from
    :func:`detections_per_frame`. Copies of a frame count once; scored frames that
    never landed count nowhere. File contents are checked where they are read, and
    not shuffled.
    """
    landed = frames.select(
        "frame_id", "camera_id", "captured_at", (~png_complete("content")).alias("invalid")).dropDuplicates(["frame_id"])
    delay = seconds_between("captured_at", "scored_at")
    return landed.join(scored, "frame_id", "left").groupBy("camera_id", utc_day("captured_at").alias("day")).agg(
        F.count("*").alias("frames"), F.count_if("invalid").alias("invalid"), F.count("scored_at").alias("scored"),
        F.coalesce(F.sum("detections"), F.lit(0)).alias("detections"), F.avg(delay).alias("mean_delay_s"), F.max(delay).alias("max_delay_s"))
