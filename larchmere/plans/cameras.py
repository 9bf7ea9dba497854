"""Camera jobs: the daily report, and activity per hour and object tracks while frames land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larchmere.operators import cameras, detection
from larchmere.session import scratch_path
from larchmere.sources.tables import read_table
from larchmere.streaming.activity import read_activity, start_camera_activity
from larchmere.streaming.tracks import TRACK_SCHEMA, boxes_per_frame, start_object_tracks

LANDED_SCHEMA = "frame_id long, camera_id string, captured_at timestamp, modification_time timestamp"


def scored_frames(spark: SparkSession, root: str) -> DataFrame:
    """Every scored frame with its number of kept detections."""
    outputs = read_table(spark, root, "model_outputs")
    return cameras.detections_per_frame(outputs, detection.suppress_overlaps(outputs))


def camera_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """What each camera delivered each day, and how long its results took."""
    return cameras.camera_daily_report(read_table(spark, root, "frame_files"), scored_frames(spark, root))


def live_camera_activity(
    spark: SparkSession, landed: str, scored: DataFrame, target: str, checkpoint: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Follow the Parquet files of :data:`LANDED_SCHEMA` that arrive at ``landed``
    until all present ones are read; returns the windows so far. Another run with
    the same ``checkpoint`` goes on from there."""
    frames = spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landed)
    for query in start_camera_activity(frames, scored, target, checkpoint):
        query.awaitTermination()
    return read_activity(spark, target)


def object_tracks(
    spark: SparkSession, landed: str, outputs: DataFrame, target: str, checkpoint: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Follow objects through the Parquet files of :data:`LANDED_SCHEMA` that arrive
    at ``landed``, until all present ones are read; returns the tracks so far.
    ``outputs`` is the detector's output, whose boxes are worked out once and stored.
    Another run with the same ``checkpoint`` continues the open tracks."""
    boxes = scratch_path(spark, "boxes-per-frame")
    boxes_per_frame(outputs).write.parquet(boxes)
    frames = spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landed)
    start_object_tracks(frames, spark.read.parquet(boxes), target, checkpoint).awaitTermination()
    return spark.read.schema(TRACK_SCHEMA).parquet(target)
