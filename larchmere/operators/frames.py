"""Frame preprocessing and model scoring, the two steps that run Python.

Both work on Arrow batches in ``mapInPandas`` with NumPy, one frame at a time
inside a batch, and emit small output batches so a batch of large frames
never sits in memory twice. The model is loaded once per task.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType, FloatType, IntegerType, LongType, StringType, StructField, StructType,
)

# The functions here run in Python workers. Pickling them by value ships their
# code with each task, so executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INPUT_SIZE = (416, 416)
OUTPUT_ROWS_PER_BATCH = 8

TENSOR_SCHEMA = StructType([
    StructField("frame_id", LongType()),
    StructField("frame_w", IntegerType()),
    StructField("frame_h", IntegerType()),
    StructField("tensor", ArrayType(FloatType())),
])

SCORED_SCHEMA = StructType([
    StructField("frame_id", LongType()),
    StructField("frame_w", IntegerType()),
    StructField("frame_h", IntegerType()),
    StructField("layers", ArrayType(ArrayType(ArrayType(FloatType())))),
])


def resize_bilinear(image: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resize of an ``(H, W, C)`` image, aspect ratio ignored: output
    pixel (i, j) samples the source at ``x = (j + 0.5) W / out_w - 0.5``,
    ``y = (i + 0.5) H / out_h - 0.5``, clamped to the edges."""
    h, w = image.shape[:2]
    ys = np.clip((np.arange(out_h) + 0.5) * h / out_h - 0.5, 0, h - 1)
    xs = np.clip((np.arange(out_w) + 0.5) * w / out_w - 0.5, 0, w - 1)
    y0 = np.floor(ys).astype(np.int64)
    x0 = np.floor(xs).astype(np.int64)
    y1 = np.minimum(y0 + 1, h - 1)
    x1 = np.minimum(x0 + 1, w - 1)
    wy = (ys - y0)[:, None, None].astype(np.float32)
    wx = (xs - x0)[None, :, None].astype(np.float32)
    img = image.astype(np.float32)
    top = img[y0][:, x0] * (1 - wx) + img[y0][:, x1] * wx
    bottom = img[y1][:, x0] * (1 - wx) + img[y1][:, x1] * wx
    return top * (1 - wy) + bottom * wy


def frame_tensor(
    data: bytes, height: int, width: int, channels: int,
    size: tuple[int, int] = INPUT_SIZE, scale: float = 1 / 255,
    mean: tuple[float, float, float] = (0.0, 0.0, 0.0), swap_rb: bool = True,
) -> np.ndarray:
    """The model input of one decoded frame (BGR bytes, row by row): resized,
    red and blue swapped, mean subtracted, scaled, channel-first float32."""
    image = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
    # Gray frames repeat their one plane; an alpha plane is dropped.
    image = np.repeat(image, 3, axis=2) if channels == 1 else image[:, :, :3]
    out_w, out_h = size
    resized = resize_bilinear(image, out_h, out_w)
    if swap_rb:
        resized = resized[:, :, ::-1]
    resized = (resized - np.asarray(mean, dtype=np.float32)) * np.float32(scale)
    return np.ascontiguousarray(resized.transpose(2, 0, 1), dtype=np.float32)


def preprocess_frames(
    images: DataFrame, size: tuple[int, int] = INPUT_SIZE, scale: float = 1 / 255,
    mean: tuple[float, float, float] = (0.0, 0.0, 0.0), swap_rb: bool = True,
) -> DataFrame:
    """``frame_id, frame_w, frame_h, tensor`` per decoded frame: the original
    size and the model input (3 x H x W floats, channel-first, flattened).
    ``images`` holds ``frame_id, height, width, n_channels, data``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for r in batch.itertuples(index=False):
                t = frame_tensor(r.data, r.height, r.width, r.n_channels, size, scale, mean, swap_rb)
                out.append({
                    "frame_id": int(r.frame_id), "frame_w": int(r.width), "frame_h": int(r.height),
                    "tensor": t.ravel(),
                })
                if len(out) == OUTPUT_ROWS_PER_BATCH:
                    yield pd.DataFrame(out)
                    out = []
            if out:
                yield pd.DataFrame(out)

    cols = images.select("frame_id", "height", "width", "n_channels", "data")
    return cols.mapInPandas(run, TENSOR_SCHEMA)


# A model loader returns a callable that takes a batch of frames (a pandas
# DataFrame with frame_id, frame_w, frame_h and tensor, a float32 array of
# shape 3 x H x W) and returns, per frame, its output layers (each a list of
# candidate rows) or None when the frame is not scored.
ModelLoader = Callable[[], Callable[[pd.DataFrame], list]]


def _as_layers(layers) -> list | None:
    if layers is None:
        return None
    return [np.asarray(layer, dtype=np.float32).tolist() for layer in layers]


def score_images(
    images: DataFrame, load_model: ModelLoader, size: tuple[int, int] = INPUT_SIZE,
    scale: float = 1 / 255, mean: tuple[float, float, float] = (0.0, 0.0, 0.0), swap_rb: bool = True,
    with_origin: bool = False,
) -> DataFrame:
    """Preprocesses and scores decoded frames in one Python pass (the tensor
    never goes back to the JVM): ``frame_id, frame_w, frame_h, layers``, and the
    file's ``origin`` if asked for. Frames the model does not score give no row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for batch in batches:
            for start in range(0, len(batch), OUTPUT_ROWS_PER_BATCH):
                part = batch.iloc[start:start + OUTPUT_ROWS_PER_BATCH]
                frames = pd.DataFrame({
                    "frame_id": part["frame_id"].astype("int64").to_numpy(),
                    "frame_w": part["width"].astype("int32").to_numpy(),
                    "frame_h": part["height"].astype("int32").to_numpy(),
                    "tensor": [
                        frame_tensor(r.data, r.height, r.width, r.n_channels, size, scale, mean, swap_rb)
                        for r in part.itertuples(index=False)
                    ],
                })
                outputs = [_as_layers(x) for x in model(frames)]
                scored = frames.drop(columns=["tensor"]).assign(layers=outputs, **{c: part[c].to_numpy() for c in origin})
                scored = scored[scored["layers"].notna()]
                if len(scored):
                    yield scored

    origin = ["origin"] if with_origin else []
    cols = images.select("frame_id", "height", "width", "n_channels", "data", *origin)
    return cols.mapInPandas(run, StructType(SCORED_SCHEMA.fields + [StructField(c, StringType()) for c in origin]))


def score_frames(tensors: DataFrame, load_model: ModelLoader, size: tuple[int, int] = INPUT_SIZE) -> DataFrame:
    """Runs the model on preprocessed frames (``frame_id, frame_w, frame_h,
    tensor``, the tensor flattened channel-first at ``size``); returns
    ``frame_id, frame_w, frame_h, layers``."""
    out_w, out_h = size
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for batch in batches:
            for start in range(0, len(batch), OUTPUT_ROWS_PER_BATCH):
                part = batch.iloc[start:start + OUTPUT_ROWS_PER_BATCH].copy()
                part["tensor"] = [
                    np.asarray(t, dtype=np.float32).reshape(3, out_h, out_w) for t in part["tensor"]
                ]
                outputs = [_as_layers(x) for x in model(part)]
                scored = part.drop(columns=["tensor"]).assign(layers=outputs)
                scored = scored[scored["layers"].notna()]
                if len(scored):
                    yield scored

    cols = tensors.select("frame_id", "frame_w", "frame_h", "tensor")
    return cols.mapInPandas(run, SCORED_SCHEMA)
