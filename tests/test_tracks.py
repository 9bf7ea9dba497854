import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta

from larchmere.plans import cameras as jobs
from larchmere.plans.detections import batch_detections
from larchmere.streaming.tracks import boxes_per_frame, track_objects

START = datetime(2026, 3, 28, 22, 30, tzinfo=UTC)


def plain_tracks(frames, scored, kept):
    """The tracks by a loop over all frames; ``kept`` has the boxes of a frame by candidate."""
    last, seen, rows = {}, set(), set()
    for f in sorted(frames, key=lambda f: (f.modification_time, f.frame_id)):
        if f.frame_id in seen or f.frame_id not in scored:
            continue
        seen.add(f.frame_id)
        before_at, before = last.get(f.camera_id, (f.captured_at, {}))
        if f.captured_at < before_at:
            continue
        pairs = []
        for i, (a, _, _) in before.items():
            for j, b in kept[f.frame_id].items():
                w, h = min(a[2], b[2]) - max(a[0], b[0]), min(a[3], b[3]) - max(a[1], b[1])
                inter = max(w, 0) * max(h, 0)
                union = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inter
                if inter > 0.4 * union:
                    pairs.append((-inter / union, i, j))
        links = {}
        for _, i, j in sorted(pairs):
            if j not in links and i not in links.values():
                links[j] = i
        now = {}
        for j, b in kept[f.frame_id].items():
            _, track, step = before[links[j]] if j in links else (None, f"{f.frame_id}:{j}", 0)
            now[j] = (b, track, step + 1)
            rows.add((f.frame_id, j, f.camera_id, track, step + 1))
        last[f.camera_id] = (f.captured_at, now)
    return rows


def test_tracks_equal_a_plain_loop(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    kept = defaultdict(dict)
    for r in batch_detections(spark, root).collect():
        kept[r.frame_id][r.cand_idx] = (r.left, r.top, r.right, r.bottom)
    frames, outputs = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("frame_files", "model_outputs"))
    frames = frames.drop("content")
    scored = {r.frame_id for r in outputs.select("frame_id").collect()}
    got = [tuple(r) for r in track_objects(frames, boxes_per_frame(outputs)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_tracks(frames.collect(), scored, kept)


def test_stream_continues_tracks_after_a_restart(spark, workdir):
    # Made-up frames of two cameras: boxes drift, some frames land late, twice or unscored.
    rng, frames, outputs = random.Random(5), [], []
    for k in range(60):
        captured = START + timedelta(minutes=k)
        landed = captured + timedelta(minutes=3 if k % 9 == 4 else 0.5)
        frames += [(k, "ab"[k % 3 == 0], captured, landed)] * (2 if k % 7 == 0 else 1)
        centres = [(0.2 + 0.005 * k, 0.3), (0.7, 0.8 - 0.004 * k), (rng.random(), rng.random())][: k % 13 and 3]
        layer = [[x, y, 0.2, 0.2, 0.9, 0.9, 0.0] for x, y in centres] or [[0.5, 0.5, 0.1, 0.1, 0.0, 0.0, 0.0]]
        outputs += [(k, 640, 480, [layer])] * (k % 11 != 5)
    frames.sort(key=lambda f: (f[3], f[0]))
    table = spark.createDataFrame(outputs, "frame_id long, frame_w int, frame_h int, layers array<array<array<float>>>")

    def land(part):
        for k in range(0, len(part), 8):  # one file after the other
            spark.createDataFrame(part[k : k + 8], jobs.LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(workdir + "/landed")

    def follow():
        return jobs.object_tracks(spark, workdir + "/landed", table, workdir + "/out", workdir + "/ckpt", 2)

    land(frames[:33])
    follow()
    land(frames[33:])
    got = [tuple(r) for r in follow().collect()]
    every = spark.createDataFrame(frames, jobs.LANDED_SCHEMA)
    assert sorted(got) == sorted(tuple(r) for r in track_objects(every, boxes_per_frame(table)).collect())
    assert max(r[4] for r in got) > 5 and len({r[3] for r in got}) > 5
