"""Follow detected objects from frame to frame of their camera while frames land.

A box continues the track of the box it overlaps most in the camera's frame before
it; any other box starts a track. What a camera needs to go on is its last frame's
boxes, so its state stays small however long the stream runs. The frames of one
camera are followed one after the other, different cameras at once.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from larchmere.operators.detection import CONFIDENCE_THRESHOLD, IOU_THRESHOLD, decoded_array, suppressed_array

# Ships this module's code with each task, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRACK_SCHEMA = "frame_id long, cand_idx int, camera_id string, track_id string, step int"
_STATE_SCHEMA = "frame_id long, captured long, boxes string"
_ORDER = ["landed", "frame_id"]


def boxes_per_frame(
    outputs: DataFrame, threshold: float = CONFIDENCE_THRESHOLD, iou_threshold: float = IOU_THRESHOLD
) -> DataFrame:
    """``boxes`` of each scored ``frame_id``: its kept detections by candidate, each
    as ``[cand_idx, left, top, right, bottom]``; empty for a frame without any."""
    kept = suppressed_array(decoded_array(F.col("layers"), F.col("frame_w"), F.col("frame_h"), threshold), iou_threshold)
    box = F.transform(kept, lambda b: F.array(*(b[c].cast("long") for c in ("cand_idx", "left", "top", "right", "bottom"))))
    empty = F.array().cast("array<array<bigint>>")
    # Copies of a frame are told by its few boxes, so that no layers are shuffled.
    return outputs.select("frame_id", F.coalesce(F.array_sort(box), empty).alias("boxes")).dropDuplicates(["frame_id"])


def linked_boxes(before: np.ndarray, after: np.ndarray, threshold: float = IOU_THRESHOLD) -> dict[int, int]:
    """For rows of ``after``, the row of ``before`` that each one continues.

    Rows are ``[left, top, right, bottom]``. Pairs whose intersection exceeds
    ``threshold`` times their union are taken by overlap, then by position in
    ``before`` and in ``after``; each box is linked at most once.
    """
    sides = np.minimum(before[:, None, 2:], after[None, :, 2:]) - np.maximum(before[:, None, :2], after[None, :, :2])
    shared = np.clip(sides, 0, None).prod(axis=2)
    area_before, area_after = ((b[:, 2:] - b[:, :2]).prod(axis=1) for b in (before, after))
    union = area_before[:, None] + area_after[None, :] - shared
    old, new = np.nonzero(shared > threshold * union)
    links: dict[int, int] = {}
    taken = set()
    for k in np.lexsort((new, old, -shared[old, new] / union[old, new])):
        if new[k] not in links and old[k] not in taken:
            links[int(new[k])] = int(old[k])
            taken.add(old[k])
    return links


class CameraTracks:
    """The open tracks of one camera: its last frame's boxes, each with track and step."""

    def __init__(self, frame_id: int | None = None, captured: int | None = None, boxes: str = "[]"):
        self.frame_id, self.captured, self.boxes = frame_id, captured, json.loads(boxes)

    def saved(self) -> tuple[int | None, int | None, str]:
        return self.frame_id, self.captured, json.dumps(self.boxes)

    def visit(self, frame_id: int, captured: int, boxes: Iterable[Iterable[int]]) -> list[tuple[int, int, str, int]]:
        """``frame_id, cand_idx, track_id, step`` of each box of the next frame. A
        copy of the last frame, or one captured before it, changes nothing."""
        if self.frame_id is not None and (frame_id == self.frame_id or captured < self.captured):
            return []
        found = [[int(v) for v in box] for box in boxes]
        before = np.array([b[:4] for b in self.boxes], dtype=np.int64).reshape(-1, 4)
        links = linked_boxes(before, np.array([b[1:] for b in found], dtype=np.int64).reshape(-1, 4))
        tracks = [
            (self.boxes[links[k]][4], self.boxes[links[k]][5] + 1) if k in links else (f"{frame_id}:{box[0]}", 1)
            for k, box in enumerate(found)
        ]
        self.frame_id, self.captured = frame_id, captured
        self.boxes = [[*box[1:], *track] for box, track in zip(found, tracks, strict=True)]
        return [(frame_id, box[0], *track) for box, track in zip(found, tracks, strict=True)]


def _visit_all(tracks: CameraTracks, camera: str, frames: pd.DataFrame) -> pd.DataFrame:
    rows = [
        (frame_id, cand_idx, camera, track_id, step)
        for frame in zip(frames["frame_id"], frames["captured"], frames["boxes"], strict=True)
        for frame_id, cand_idx, track_id, step in tracks.visit(int(frame[0]), int(frame[1]), frame[2])
    ]
    return pd.DataFrame(rows, columns=["frame_id", "cand_idx", "camera_id", "track_id", "step"])


def _continue_camera(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    tracks = CameraTracks(*state.get) if state.exists else CameraTracks()
    yield _visit_all(tracks, key[0], pd.concat(list(batches)).sort_values(_ORDER))
    state.update(tracks.saved())


def _scored(frames: DataFrame, boxes: DataFrame) -> DataFrame:
    return frames.select(
        "frame_id", "camera_id", F.unix_micros("captured_at").alias("captured"), F.unix_micros("modification_time").alias("landed"),
    ).join(boxes.select("frame_id", "boxes"), "frame_id")


def track_objects(frames: DataFrame, boxes: DataFrame) -> DataFrame:
    """:data:`TRACK_SCHEMA` of all present frames at once; gives the rows that
    :func:`start_object_tracks` gives. A task reads its cameras' frames in landing
    order and holds one Arrow batch of them."""
    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        camera, tracks = None, CameraTracks()
        for batch in batches:
            for name, part in batch.groupby("camera_id"):  # sorted by camera, as the batches are
                if name != camera:
                    camera, tracks = name, CameraTracks()
                yield _visit_all(tracks, name, part)

    return _scored(frames, boxes).repartition("camera_id").sortWithinPartitions("camera_id", *_ORDER).mapInPandas(follow, TRACK_SCHEMA)


def start_object_tracks(frames: DataFrame, boxes: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Start appending :data:`TRACK_SCHEMA` rows to Parquet at ``target``, until all
    present frames are read.

    ``frames`` is a stream of ``frame_id, camera_id, captured_at,
    modification_time`` in landing order; ``boxes`` comes from
    :func:`boxes_per_frame`, and frames that it lacks are passed over. Another
    start with the same ``checkpoint`` continues the open tracks.
    """
    tracks = _scored(frames, boxes).groupBy("camera_id").applyInPandasWithState(
        _continue_camera, TRACK_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return (tracks.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(target))
