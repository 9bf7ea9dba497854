"""Frame jobs: quarantine of broken frame files, image ingestion from a landing
folder, preprocessing, scoring and batch detection on landed frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larchmere.operators import frames as frame_ops
from larchmere.operators.frames import ModelLoader
from larchmere.session import scratch_path
from larchmere.sources import frames as frame_source
from larchmere.sources.tables import read_table
from larchmere.streaming.detection import detect, detect_stream
from larchmere.streaming.redelivery import first_complete_files

# Encoded files that are shuffled together.
MICRO_BATCH_BYTES = 512 << 20


def invalid_frame_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes the rows of frame files that are not complete PNG images to a
    quarantine table below the shared checkpoint folder; returns it."""
    target = scratch_path(spark, "frame-quarantine")
    frame_source.quarantine_invalid_frames(read_table(spark, root, "frame_files"), target)
    return spark.read.parquet(target)


def ingest_frames(spark: SparkSession, landing: str, target: str, checkpoint: str) -> DataFrame:
    """Streams decoded images from the landing files at ``landing`` (a folder or
    glob) into Parquet at ``target`` until the files present are processed;
    returns the table. Rerunning with the same checkpoint adds only new files."""
    query = (
        frame_source.read_frames(spark, landing, streaming=True)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()
    return spark.read.parquet(target)


def landed_images(spark: SparkSession, landing: str) -> DataFrame:
    """Decoded landing images (batch) with the frame id from each file name.
    :func:`unnumbered_images` lists those whose name holds none."""
    images = frame_source.read_frames(spark, landing, streaming=False)
    return images.withColumn("frame_id", frame_source.frame_id_from_path("origin")).where("frame_id IS NOT NULL")


def unnumbered_images(spark: SparkSession, landing: str) -> DataFrame:
    """``origin`` of the landing images that no job processes because their name
    holds no frame id, to be set aside and renamed."""
    images = frame_source.read_frames(spark, landing, streaming=False).select("origin")
    return images.where(frame_source.frame_id_from_path("origin").isNull())


def preprocess_frames(spark: SparkSession, landing: str) -> DataFrame:
    """``frame_id, tensor`` of every decodable landing image."""
    return frame_ops.preprocess_frames(landed_images(spark, landing)).select("frame_id", "tensor")


def score_frames(spark: SparkSession, landing: str, load_model: ModelLoader) -> DataFrame:
    """Model output layers of every decodable landing image. Preprocessing and
    scoring share one Python pass, so the tensors never travel back to the JVM."""
    return frame_ops.score_images(landed_images(spark, landing), load_model)


def realtime_frame_detection(
    spark: SparkSession, landing: str, load_model: ModelLoader, names: DataFrame | None,
    target: str, checkpoint: str,
) -> DataFrame:
    """Runs the detection stream over the landing files until those present are
    processed, then returns the appended detection table."""
    images = frame_source.read_frames(spark, landing, streaming=True)
    detect_stream(images, load_model, names, target, checkpoint).awaitTermination()
    return spark.read.parquet(target)


def redelivered_frame_detection(
    spark: SparkSession, landing: str, load_model: ModelLoader, names: DataFrame | None,
    target: str, checkpoint: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Like :func:`realtime_frame_detection`, for cameras that send frames again
    under other paths: only a frame's first complete file is scored. Returns
    ``frame_id, cand_idx, label`` and the ``path`` of that file below ``landing``.
    A micro-batch takes files up to ``MICRO_BATCH_BYTES``, or ``max_files_per_trigger``
    if given: each one visits the state of all frames, so many small ones are slow."""
    files = frame_source.read_files(
        spark, landing, max_files_per_trigger=max_files_per_trigger, max_bytes_per_trigger=MICRO_BATCH_BYTES)
    images = frame_source.decode_frames(first_complete_files(files))
    # File names come back without the host part of the folder's address.
    folder = landing.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    found = detect(images, load_model, names, with_origin=True).select(
        "frame_id", "cand_idx", "label", F.substring_index("origin", folder, -1).alias("path"))
    (found.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start(target).awaitTermination())
    return spark.read.parquet(target)
