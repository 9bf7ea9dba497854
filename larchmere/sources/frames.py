"""Camera frames: image files landing in a folder, and stored frame files.

One rule says which files are images: :func:`read_png`. Landing files that break
it are passed over, in batch and as a stream, and stored frame files that do can
be quarantined and reported.
"""

from __future__ import annotations

import struct
import sys
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The functions here run in Python workers. Pickling them by value ships their
# code with each task, so executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# What Spark's binary file source gives for each file.
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_DECODED_SCHEMA = pa.schema([
    ("origin", pa.string()), ("height", pa.int32()), ("width", pa.int32()), ("n_channels", pa.int32()), ("data", pa.binary())])
# Pixels after which a batch is handed on: a camera frame is often larger and goes
# alone, so a task holds one such frame at a time, however many files it reads.
_DECODED_BYTES = 1 << 20


def read_files(
    spark: SparkSession,
    uri: str,
    streaming: bool = True,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    file_pattern: str | None = None,
    recursive: bool = True,
) -> DataFrame:
    """``origin, landed, content`` of the files at ``uri``. Files are found in every
    subfolder (cameras nest retries and backfills at any depth) when ``recursive``;
    ``file_pattern`` restricts their names. As a stream, each new file is read once
    (the source remembers the paths it has seen), in the order of landing, and
    ``max_files_per_trigger`` or ``max_bytes_per_trigger`` bounds a micro-batch."""
    reader = spark.readStream.schema(_FILE_SCHEMA) if streaming else spark.read
    reader = reader.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if streaming:  # else files a week older than the newest one seen are passed over
        reader = reader.option("maxFileAge", "36500d")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif streaming and max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.load(uri).select(F.col("path").alias("origin"), F.col("modificationTime").alias("landed"), "content")


def read_frames(spark: SparkSession, uri: str, streaming: bool = True, **options) -> DataFrame:
    """Decoded images from the files at ``uri``: ``origin, height, width,
    n_channels, data`` (pixels row by row, channels in the order blue, green,
    red). ``options`` are those of :func:`read_files`. Files that aren't
    complete PNG images are passed over; :func:`invalid_frame_files` reports the
    same ones."""
    return decode_frames(read_files(spark, uri, streaming, **options))


def decode_frames(files: DataFrame) -> DataFrame:
    """``origin, height, width, n_channels, data`` of the complete PNG images in
    ``content``, in batch or as a stream."""
    return files.select("origin", "content").mapInArrow(decoded_batches, "origin string, height int, width int, n_channels int, data binary")


def decoded_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The images in batches of ``origin, content``, few at a time."""
    for batch in batches:
        rows, held = [], 0
        for origin, content in zip(*batch.columns, strict=True):
            image = decode_png(content.as_py())
            if image is None:
                continue
            rows.append((origin.as_py(), *image.shape, image.ravel()))
            held += image.nbytes
            if held >= _DECODED_BYTES:
                yield _decoded(rows)
                rows, held = [], 0
        yield _decoded(rows)


def _decoded(rows: list[tuple]) -> pa.RecordBatch:
    *columns, pixels = zip(*rows, strict=True) if rows else [[]] * len(_DECODED_SCHEMA)
    # A frame that goes alone isn't copied.
    data = pixels[0] if len(pixels) == 1 else np.concatenate([np.zeros(0, np.uint8), *pixels])
    ends = np.cumsum([0, *map(len, pixels)], dtype=np.int32)
    data = pa.Array.from_buffers(pa.binary(), len(pixels), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return pa.record_batch([*(pa.array(c, f.type) for c, f in zip(columns, _DECODED_SCHEMA, strict=False)), data], schema=_DECODED_SCHEMA)


def frame_id_from_path(path: Column | str) -> Column:
    """The frame number a landing file name carries: the hexadecimal digits
    before its suffix; null without any."""
    c = F.col(path) if isinstance(path, str) else path
    digits = F.regexp_extract(c, r"([0-9A-Fa-f]+)\.[^./]*$", 1)
    return F.when(digits != "", F.conv(digits, 16, 10).cast("long"))


_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Adam7 passes: (x start, y start, x step, y step).
_ADAM7 = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))


class PngImage(NamedTuple):
    """A complete PNG: its header, its colour table if any, and its filtered rows."""

    width: int
    height: int
    depth: int
    color: int
    passes: list[tuple[int, int, int, int]]  # x start, y start, x step, y step
    palette: bytes
    rows: bytes


def _pass_sizes(image: PngImage) -> list[tuple[int, int, int]]:
    """The rows of each pass, the pixels in a row, and its bytes."""
    out = []
    for x0, y0, dx, dy in image.passes:
        w, h = max(0, -(-(image.width - x0) // dx)), max(0, -(-(image.height - y0) // dy))
        out.append((h if w else 0, w, -(-w * image.depth * _CHANNELS[image.color] // 8)))
    return out


def read_png(data: bytes | None) -> PngImage | None:
    """The image in ``data`` if it is a complete PNG, else None: signature, a
    header chunk first, image data that inflates to exactly the size the header
    declares, an end chunk, and a correct checksum on every chunk."""
    if not data or data[:8] != _SIGNATURE:
        return None
    pos, header, palette, idat, ended = 8, None, b"", [], False
    while pos + 12 <= len(data):
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 12 + length
        if end > len(data):
            return None
        body = data[pos + 8:pos + 8 + length]
        if zlib.crc32(kind + body) != struct.unpack(">I", data[end - 4:end])[0]:
            return None
        if header is None and kind != b"IHDR":
            return None
        if kind == b"IHDR":
            header = body
        elif kind == b"PLTE":
            palette = body
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
        pos = end
    if not ended or header is None or len(header) != 13 or not idat:
        return None
    width, height, depth, color, _, _, interlace = struct.unpack(">IIBBBBB", header)
    if color not in _CHANNELS:
        return None
    image = PngImage(width, height, depth, color, list(_ADAM7) if interlace == 1 else [(0, 0, 1, 1)], palette, b"")
    expected = sum(h * (1 + size) for h, _, size in _pass_sizes(image))
    try:
        inflater = zlib.decompressobj()
        rows = inflater.decompress(b"".join(idat), expected + 1)
    except zlib.error:
        return None
    return image._replace(rows=rows) if len(rows) == expected and inflater.eof else None


def png_is_complete(data: bytes | None) -> bool:
    """Whether :func:`read_png` finds an image."""
    return read_png(data) is not None


def _unfiltered(rows: np.ndarray, step: int) -> np.ndarray:
    """Bytes of an image from rows that each begin with their filter: a byte is
    stored less a guess from the bytes ``step`` to the left, above, and above
    left. All pixels on a diagonal are done at once: their neighbours are known."""
    filters, size = rows[:, 0], rows.shape[1] - 1
    if not filters.any():
        return rows[:, 1:]
    high, wide = len(rows), -(-size // step)
    stored = np.zeros((high, wide * step), np.int16)
    stored[:, :size] = rows[:, 1:]
    stored, out = stored.reshape(high, wide, step), np.zeros((high + 1, wide + 1, step), np.int16)
    for diagonal in range(high + wide - 1):
        y = np.arange(max(0, diagonal - wide + 1), min(high, diagonal + 1))
        x = diagonal - y
        left, up, corner = out[y + 1, x], out[y, x + 1], out[y, x]
        near_left, near_up, near_corner = abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)
        nearest = np.where((near_left <= near_up) & (near_left <= near_corner), left, np.where(near_up <= near_corner, up, corner))
        guess = np.choose(filters[y][:, None], (np.zeros_like(left), left, up, (left + up) // 2, nearest))
        out[y + 1, x + 1] = (stored[y, x] + guess) & 255
    return out[1:, 1:].reshape(high, -1)[:, :size].astype(np.uint8)


def decode_png(data: bytes | None) -> np.ndarray | None:
    """Pixels of a complete PNG as an array (height, width, channels): gray, or
    blue, green and red, with alpha if the file has it beside three colours.
    Samples of 16 bits keep their upper half; None if the file isn't complete."""
    image = read_png(data)
    if image is None:
        return None
    channels, at = _CHANNELS[image.color], 0
    pixels = np.zeros((image.height, image.width, channels), np.uint8)
    for (x0, y0, dx, dy), (h, w, size) in zip(image.passes, _pass_sizes(image), strict=True):
        if not h:
            continue
        rows = np.frombuffer(image.rows, np.uint8, h * (1 + size), at).reshape(h, 1 + size)
        at += h * (1 + size)
        if rows[:, 0].max() > 4:
            return None
        own = _unfiltered(rows, max(1, channels * image.depth // 8))
        if image.depth == 16:
            own = own[:, ::2]
        elif image.depth < 8:
            bits = np.unpackbits(own, axis=1)[:, : w * image.depth].reshape(h, w, image.depth)
            own = bits @ (1 << np.arange(image.depth)[::-1]).astype(np.uint8)
            if image.color == 0:
                own = own * (255 // ((1 << image.depth) - 1))
        pixels[y0::dy, x0::dx] = own.reshape(h, w, channels)
    if image.color == 3:
        table = np.zeros((256, 3), np.uint8)
        table[: len(image.palette) // 3] = np.frombuffer(image.palette, np.uint8).reshape(-1, 3)
        pixels = table[pixels[..., 0]]
    if image.color == 4:
        pixels = pixels[..., :1]
    return pixels if pixels.shape[2] == 1 else pixels[..., [2, 1, 0, *range(3, pixels.shape[2])]]


def png_complete(content: Column | str) -> Column:
    """Boolean column: :func:`png_is_complete` of a binary column, evaluated in
    Arrow batches."""
    @F.pandas_udf("boolean")
    def check(blobs: pd.Series) -> pd.Series:
        return blobs.map(lambda b: png_is_complete(None if b is None else bytes(b)))

    return check(F.col(content) if isinstance(content, str) else content)


def invalid_frame_files(frames: DataFrame) -> DataFrame:
    """Stored frame files whose content is not a complete PNG: ``frame_id,
    camera_id, path, length``, each frame once. Only the verdict leaves the
    Python worker; the file bytes are not shuffled."""
    return (
        frames.where(~png_complete("content"))
        .select("frame_id", "camera_id", "path", "length")
        .dropDuplicates(["frame_id"])
    )


def quarantine_invalid_frames(frames: DataFrame, target: str, mode: str = "errorifexists") -> None:
    """Writes the rows of undecodable frame files to a Parquet quarantine table."""
    invalid_frame_files(frames).write.mode(mode).parquet(target)
