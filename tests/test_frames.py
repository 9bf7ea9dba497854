import os
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from larchmere.operators import frames as frame_ops
from larchmere.plans import frames as frame_jobs
from larchmere.sources import frames as frame_source
from larchmere.sources.tables import read_table
from tests.pngs import chunk, png_bytes, solid_png


def test_png_completeness():
    # The broken files below are made up for the test: cut short, a flipped
    # byte under a checksum, and random bytes.
    good = solid_png(1, 2, 3)
    assert frame_source.png_is_complete(good)
    assert not frame_source.png_is_complete(b"")
    assert not frame_source.png_is_complete(None)
    assert not frame_source.png_is_complete(good[:-20])
    assert not frame_source.png_is_complete(good[:40])
    broken_crc = bytearray(good)
    broken_crc[40] ^= 0xFF
    assert not frame_source.png_is_complete(bytes(broken_crc))
    assert not frame_source.png_is_complete(np.random.default_rng(1).bytes(300))


def test_invalid_frame_files(spark, sf):
    frames = read_table(spark, sf, "frame_files")
    got = sorted(r.frame_id for r in frame_source.invalid_frame_files(frames).collect())
    expected = sorted({r.frame_id for r in frames.collect() if not frame_source.png_is_complete(r.content and bytes(r.content))})
    assert got == expected


def _land(workdir, files):
    for rel, data in files.items():
        path = os.path.join(workdir, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)


def test_preprocess_solid_frame(spark, workdir):
    _land(workdir, {"cam/0000000000000007.png": solid_png(255, 51, 0, w=20, h=10)})
    images = frame_jobs.landed_images(spark, workdir + "/*/*.png")
    r = frame_ops.preprocess_frames(images).first()
    t = np.asarray(r.tensor, dtype=np.float32).reshape(3, 416, 416)
    assert r.frame_id == 7
    assert np.allclose(t[0], 1.0) and np.allclose(t[1], 0.2) and np.allclose(t[2], 0.0)


def _bilinear_reference(img, out_h, out_w):
    h, w, c = img.shape
    out = np.zeros((out_h, out_w, c))
    for i in range(out_h):
        for j in range(out_w):
            y = min(max((i + 0.5) * h / out_h - 0.5, 0), h - 1)
            x = min(max((j + 0.5) * w / out_w - 0.5, 0), w - 1)
            y0, x0 = int(np.floor(y)), int(np.floor(x))
            y1, x1 = min(y0 + 1, h - 1), min(x0 + 1, w - 1)
            dy, dx = y - y0, x - x0
            out[i, j] = ((1 - dy) * ((1 - dx) * img[y0, x0] + dx * img[y0, x1])
                         + dy * ((1 - dx) * img[y1, x0] + dx * img[y1, x1]))
    return out


@pytest.mark.parametrize("shape,size", [((7, 5), (4, 3)), ((5, 9), (13, 11))])
def test_resize_matches_per_pixel_bilinear(shape, size):
    img = np.random.default_rng(0).integers(0, 256, (*shape, 3)).astype(np.uint8)
    got = frame_ops.resize_bilinear(img, size[1], size[0])
    assert np.allclose(got, _bilinear_reference(img, size[1], size[0]), atol=1e-3)


def test_stream_and_batch_read_the_same_frames(spark, workdir):
    rng = np.random.default_rng(5)
    files = {f"cam/{i:016x}.png": png_bytes(rng.integers(0, 256, (4 + i, 6, 3))) for i in range(1, 4)}
    files["cam/00000000000000ff.png"] = solid_png(1, 2, 3)[:30]  # made-up truncated file
    files["cam/00000000000000fe.png"] = b""
    _land(workdir + "/landing", files)
    glob = workdir + "/landing/*/*.png"
    batch = frame_source.read_frames(spark, glob, streaming=False)
    streamed = frame_jobs.ingest_frames(spark, glob, workdir + "/out", workdir + "/ckpt")
    assert sorted(map(tuple, batch.collect()), key=str) == sorted(map(tuple, streamed.collect()), key=str)
    assert streamed.count() == 3
    r = [x for x in batch.collect() if x.origin.endswith("0000000000000001.png")][0]
    pixels = np.frombuffer(r.data, dtype=np.uint8).reshape(r.height, r.width, 3)
    assert r.n_channels == 3 and pixels.shape == (5, 6, 3)
    # Rerunning the stream from its checkpoint adds nothing.
    again = frame_jobs.ingest_frames(spark, glob, workdir + "/out", workdir + "/ckpt")
    assert again.count() == 3


def test_large_frames_are_decoded_one_at_a_time():
    # Made-up frames: six large ones, then two small ones around a broken file.
    large, small = solid_png(1, 2, 3, w=1280, h=720), solid_png(4, 5, 6, w=4, h=2)
    files = pa.record_batch({"origin": list("abcdefghi"), "content": [large] * 6 + [small, b"", small]})
    got = list(frame_source.decoded_batches([files, files.slice(7, 1)]))
    assert [batch.column("origin").to_pylist() for batch in got] == [*map(list, "abcdef"), ["g", "i"], []]
    assert got[0].to_pylist() == [{"origin": "a", "height": 720, "width": 1280, "n_channels": 3, "data": bytes([3, 2, 1]) * 720 * 1280}]
    assert got[6].column("data").to_pylist() == [bytes([6, 5, 4]) * 8] * 2


def test_channel_order_reaches_the_model(spark, workdir):
    _land(workdir, {"cam/0000000000000001.png": solid_png(200, 100, 0), "cam/0000000000000002.png": solid_png(0, 100, 200)})

    def load():
        def model(frames):
            # Made-up model: one candidate whose class-0 score is the mean red input.
            return [[[[0.5, 0.5, 0.1, 0.1, 1.0, float(t[0].mean()), 0.1]]] for t in frames["tensor"]]
        return model

    scored = frame_jobs.score_frames(spark, workdir + "/*/*.png", load)
    scores = {r.frame_id: r.layers[0][0][5] for r in scored.collect()}
    assert abs(scores[1] - 200 / 255) < 1e-3 and abs(scores[2]) < 1e-6
    tensors = frame_ops.preprocess_frames(frame_jobs.landed_images(spark, workdir + "/*/*.png"))
    separate = frame_ops.score_frames(tensors, load)
    assert {r.frame_id: r.layers[0][0][5] for r in separate.collect()} == scores
    assert {(r.frame_id, r.frame_w, r.frame_h) for r in separate.collect()} == {(1, 8, 6), (2, 8, 6)}


def test_frame_without_passing_candidates_gives_no_rows(spark, workdir):
    from larchmere.streaming.detection import detect

    _land(workdir, {"cam/0000000000000001.png": solid_png(9, 9, 9), "cam/0000000000000002.png": solid_png(1, 1, 1)})

    def load():
        def model(frames):
            # Made-up model output: frame 1 has one confident box, frame 2 none.
            return [[[[0.5, 0.5, 0.2, 0.2, 1.0, 0.9 if fid == 1 else 0.25, 0.1]]] for fid in frames["frame_id"]]
        return model

    names = spark.createDataFrame([(0, "cone"), (1, "van")], "class_id int, class_name string")
    rows = detect(frame_jobs.landed_images(spark, workdir + "/*/*.png"), load, names).collect()
    assert [(r.frame_id, r.class_name, r.label) for r in rows] == [(1, "cone", "cone:0.90")]
    # 8 x 6 frame: width trunc(1.6) = 1, left trunc(4 - 0.5) = 3; height 1, top trunc(3 - 0.5) = 2.
    assert (rows[0].left, rows[0].top, rows[0].width, rows[0].height) == (3, 2, 1, 1)


def test_frames_in_nested_folders_are_found(spark, workdir):
    deep = "cam/2026-03-03/retry/backfill/retry/0000000000000005.png"
    _land(workdir, {"cam/0000000000000004.png": solid_png(1, 2, 3), deep: solid_png(4, 5, 6),
                    "cam/notes.txt": b"made-up note, not an image"})
    got = sorted(r.origin.split("/")[-1] for r in frame_source.read_frames(spark, workdir, streaming=False).collect())
    assert got == ["0000000000000004.png", "0000000000000005.png"]


def test_gray_and_alpha_frames_give_three_planes():
    gray = bytes([51] * (4 * 5))
    t = frame_ops.frame_tensor(gray, 4, 5, 1, size=(6, 3))
    assert t.shape == (3, 3, 6) and np.allclose(t, 0.2)
    bgra = bytes([0, 51, 255, 7] * (2 * 2))
    t = frame_ops.frame_tensor(bgra, 2, 2, 4, size=(2, 2))
    assert np.allclose(t[0], 1.0) and np.allclose(t[1], 0.2) and np.allclose(t[2], 0.0)


def damaged_copies() -> dict[str, bytes]:
    """Copies of one made-up frame, damaged in ways that a decoder may not mind."""
    good = png_bytes(np.random.default_rng(3).integers(0, 256, (9, 7, 3)))
    end, data = good.index(b"IEND"), good.index(b"IDAT")
    flipped = bytearray(good)
    flipped[-1] ^= 1  # checksum of the end chunk
    summed = bytearray(good)
    summed[end - 8] ^= 1  # checksum of the image data
    return {"half": good[: len(good) // 2], "no-end": good[: end - 4], "cut-end": good[:-3], "end-sum": bytes(flipped),
            "data-sum": bytes(summed), "no-data": good[: data - 4], "empty": b"", "good": good}


def test_batch_stream_preprocessing_and_quarantine_agree(spark, workdir):
    files = damaged_copies()
    _land(workdir + "/landing", {f"cam/{k:016x}.png": data for k, data in enumerate(files.values())})
    whole = [k for k, name in enumerate(files) if name == "good"]
    images = frame_jobs.landed_images(spark, workdir + "/landing")
    streamed = frame_jobs.ingest_frames(spark, workdir + "/landing", workdir + "/out", workdir + "/ckpt")
    assert [r.frame_id for r in images.collect()] == whole
    assert [r.frame_id for r in streamed.select(frame_source.frame_id_from_path("origin").alias("frame_id")).collect()] == whole
    assert [r.frame_id for r in frame_jobs.preprocess_frames(spark, workdir + "/landing").collect()] == whole
    stored = spark.createDataFrame(
        [(k, "cam", "p", len(d), bytearray(d)) for k, d in enumerate(files.values())], "frame_id long, camera_id string, path string, length long, content binary")
    assert sorted(r.frame_id for r in frame_source.invalid_frame_files(stored).collect()) == [k for k in range(len(files)) if k not in whole]


@pytest.mark.parametrize("color, depth, interlace", [(2, 8, 0), (2, 8, 1), (0, 8, 0), (0, 2, 1), (3, 4, 0), (6, 8, 0), (4, 8, 1), (2, 16, 0)])
def test_decoding_undoes_every_filter(color, depth, interlace):
    """Encodes made-up pixels with each row filter in turn and decodes them."""
    channels, rng = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[color], np.random.default_rng(color + depth)
    high, wide, step = 11, 13, max(1, channels * depth // 8)
    samples = rng.integers(0, 1 << depth, (high, wide, channels))
    raw = b""
    for x0, y0, dx, dy in frame_source._ADAM7 if interlace else [(0, 0, 1, 1)]:
        part, above = samples[y0::dy, x0::dx], None
        for k, row in enumerate(part if part.shape[1] else []):
            bits = (row.reshape(-1, 1) >> np.arange(depth)[::-1]) & 1
            line = [0] * step + np.packbits(bits).astype(int).tolist()
            above = above or [0] * len(line)
            raw += bytes([k % 5])
            for i in range(step, len(line)):
                a, b, c = line[i - step], above[i], above[i - step]
                p = a + b - c
                near = min((abs(p - a), 0, a), (abs(p - b), 1, b), (abs(p - c), 2, c))[2]
                raw += bytes([(line[i] - (0, a, b, (a + b) // 2, near)[k % 5]) % 256])
            above = line
    palette = rng.integers(0, 256, (16, 3)).astype(np.uint8)
    header = struct.pack(">IIBBBBB", wide, high, depth, color, 0, 0, interlace)
    data = b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + (chunk(b"PLTE", palette.tobytes()) if color == 3 else b"")
    data += chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
    expected = palette[samples[..., 0]] if color == 3 else samples >> 8 if depth == 16 else samples * (255 // ((1 << depth) - 1))
    expected = expected[..., :1] if color in (0, 4) else expected[..., [2, 1, 0, *range(3, expected.shape[2])]]
    assert np.array_equal(frame_source.decode_png(data), expected)
