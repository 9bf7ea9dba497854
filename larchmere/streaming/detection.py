"""Continuous detection on camera frames landing as image files.

Each micro-batch decodes the new files, then preprocesses and scores
them in one Python pass with the caller's model (loaded once per task), and
runs the detection chain as per-frame array expressions. Nothing is grouped
across frames, so the stream keeps no state beyond the file source's list of
seen files and the sink's commit log; kept detections are appended to a
Parquet table, and the checkpoint makes a restart neither lose nor repeat
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larchmere.operators.detection import (
    CONFIDENCE_THRESHOLD,
    IOU_THRESHOLD,
    decoded_array,
    labelled_detections,
    suppressed_array,
)
from larchmere.operators.frames import INPUT_SIZE, ModelLoader, score_images
from larchmere.sources.frames import frame_id_from_path


def detect(
    images: DataFrame,
    load_model: ModelLoader,
    names: DataFrame | None,
    threshold: float = CONFIDENCE_THRESHOLD,
    iou_threshold: float = IOU_THRESHOLD,
    size: tuple[int, int] = INPUT_SIZE,
    with_origin: bool = False,
) -> DataFrame:
    """Kept, labelled detections of decoded frames (batch or stream); the frame
    id is read from the file name. With ``with_origin`` each one names its file."""
    with_ids = images.withColumn("frame_id", frame_id_from_path("origin")).where(F.col("frame_id").isNotNull())
    origin = ["origin"] if with_origin else []
    scored = score_images(with_ids, load_model, size, with_origin=with_origin)
    boxes = decoded_array(F.col("layers"), F.col("frame_w"), F.col("frame_h"), threshold)
    kept = scored.select("frame_id", *origin, F.inline(suppressed_array(boxes, iou_threshold))).select(
        "frame_id", F.col("cand_idx").cast("int").alias("cand_idx"), "class_id", "confidence",
        "left", "top", "width", "height", "right", "bottom", *origin,
    )
    return labelled_detections(kept, names, *origin)


def detect_stream(
    images: DataFrame,
    load_model: ModelLoader,
    names: DataFrame | None,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    **options,
) -> StreamingQuery:
    """Starts appending detections of the streaming ``images`` to Parquet at
    ``target``."""
    writer = (
        detect(images, load_model, names, **options)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(target)
