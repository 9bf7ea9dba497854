"""Frames and detections per camera and hour, kept up to date while frames land.

A frame counts in the window in which it was captured. If it lands later after
that than the limit allows, it changes no window and goes to a side table. Frames
arrive in the order in which they landed, so once a frame has been seen that was
captured a limit after a window's end, that window is final, and its state is
dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larchmere.operators.cameras import seconds_between

WINDOW = "1 hour"
LATE_AFTER_SECONDS = 3600


def _late(limit: int) -> Column:
    return seconds_between("captured_at", "modification_time") > limit


def start_camera_activity(
    frames: DataFrame, scored: DataFrame, target: str, checkpoint: str, window: str = WINDOW, limit: int = LATE_AFTER_SECONDS,
) -> list[StreamingQuery]:
    """Start the two streams below ``target`` and ``checkpoint``: one keeps the
    windows, one sets late frames aside. They end when all present frames are read.

    ``frames`` is a stream of ``frame_id, camera_id, captured_at,
    modification_time``; ``scored`` has the ``detections`` of each scored
    ``frame_id``, and other frames count nowhere. A window's state is the set of
    its frames, so a frame that is delivered twice counts once.
    """
    counted = frames.join(scored.select("frame_id", "detections"), "frame_id")
    seen = F.collect_set(F.struct("frame_id", "detections")).alias("seen")
    windows = (
        counted.where(~_late(limit)).withWatermark("captured_at", f"{limit} seconds")
        .groupBy("camera_id", F.window("captured_at", window).alias("window")).agg(seen)
        .select("camera_id", F.col("window.start").alias("window_start"), F.size("seen").cast("long").alias("frames"),
                F.aggregate("seen", F.lit(0).cast("long"), lambda total, frame: total + frame["detections"]).alias("detections")))

    def publish(changed: DataFrame, batch: int) -> None:
        # A batch that is repeated after a failure adds the same rows again,
        # which the reader takes once.
        changed.withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{target}/windows")

    def start(rows: DataFrame, name: str):
        return rows.writeStream.option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True)

    late = counted.where(_late(limit)).drop("detections")
    return [
        start(windows, "windows").outputMode("update").foreachBatch(publish).start(),
        start(late, "late").format("parquet").outputMode("append").start(f"{target}/late"),
    ]


def read_activity(spark: SparkSession, target: str) -> DataFrame:
    """``camera_id``, ``window_start``, ``frames`` and ``detections`` as last published."""
    latest = F.max_by(F.struct("frames", "detections"), "batch").alias("latest")
    return spark.read.parquet(f"{target}/windows").groupBy("camera_id", "window_start").agg(latest).select(
        "camera_id", "window_start", "latest.*")


def read_late_frames(spark: SparkSession, target: str) -> DataFrame:
    """The scored frames that came too late, each once."""
    return spark.read.parquet(f"{target}/late").dropDuplicates(["frame_id"])
