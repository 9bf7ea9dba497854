"""Detection jobs over the detector's stored raw output per frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larchmere.operators import detection
from larchmere.sources.class_names import class_names_from_text
from larchmere.sources.tables import read_table

NAMES_FILE = "model/detector.names"


def _outputs(spark: SparkSession, root: str) -> DataFrame:
    """The detector's output per frame."""
    return read_table(spark, root, "model_outputs").select("frame_id", "frame_w", "frame_h", "layers")


def class_names(spark: SparkSession, root: str, names_file: str = NAMES_FILE) -> DataFrame:
    """``class_id, class_name`` of one class-name file of ``label_files``."""
    files = read_table(spark, root, "label_files").where(F.col("name") == names_file)
    return class_names_from_text(files).select("class_id", "class_name")


def scan_class_names(spark: SparkSession, root: str) -> DataFrame:
    return class_names_from_text(read_table(spark, root, "label_files"))


def flatten_candidates(spark: SparkSession, root: str) -> DataFrame:
    return detection.flatten_candidates(_outputs(spark, root))


def best_class(spark: SparkSession, root: str) -> DataFrame:
    return detection.best_class(_outputs(spark, root))


def filter_confidence(spark: SparkSession, root: str) -> DataFrame:
    return detection.filter_confidence(_outputs(spark, root))


def decode_boxes(spark: SparkSession, root: str) -> DataFrame:
    return detection.decode_boxes(_outputs(spark, root))


def suppress_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return detection.suppress_overlaps(_outputs(spark, root))


def join_class_names(spark: SparkSession, root: str, names_file: str = NAMES_FILE) -> DataFrame:
    passing = detection.filter_confidence(_outputs(spark, root))
    return detection.join_class_names(passing, class_names(spark, root, names_file)).select(
        "frame_id", "cand_idx", "class_id", "class_name"
    )


def batch_detections(spark: SparkSession, root: str, names_file: str | None = NAMES_FILE) -> DataFrame:
    """Kept, labelled boxes of every frame: best class, threshold, pixel boxes,
    suppression, class names and labels."""
    kept = detection.suppress_overlaps(_outputs(spark, root))
    names = class_names(spark, root, names_file) if names_file else None
    return detection.labelled_detections(kept, names)


def detection_label(spark: SparkSession, root: str) -> DataFrame:
    return batch_detections(spark, root).select("frame_id", "cand_idx", "label")


def detections_per_class(spark: SparkSession, root: str) -> DataFrame:
    return detection.detections_per_class(batch_detections(spark, root)).select(
        "class_id", "class_name", "detections", "frames"
    )


def detections_per_camera_class(spark: SparkSession, root: str) -> DataFrame:
    frames = read_table(spark, root, "frame_files").select("frame_id", "camera_id")
    return detection.detections_per_camera_class(batch_detections(spark, root), frames).select(
        "camera_id", "class_id", "class_name", "detections", "frames"
    )
