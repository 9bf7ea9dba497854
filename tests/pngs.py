"""Small PNG files for tests, written with zlib and struct."""

from __future__ import annotations

import struct
import zlib

import numpy as np


def chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def png_bytes(rgb: np.ndarray) -> bytes:
    """An 8-bit RGB PNG of the (H, W, 3) array, every row filter 0."""
    h, w, _ = rgb.shape
    raw = b"".join(b"\x00" + rgb[y].astype(np.uint8).tobytes() for y in range(h))
    header = struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def solid_png(r: int, g: int, b: int, w: int = 8, h: int = 6) -> bytes:
    return png_bytes(np.tile(np.array([r, g, b], dtype=np.uint8), (h, w, 1)))
