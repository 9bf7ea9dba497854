from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from larchmere.operators import cameras
from larchmere.plans import cameras as jobs
from larchmere.plans.detections import batch_detections
from larchmere.sources.frames import png_is_complete
from larchmere.streaming.activity import read_late_frames
from tests.pngs import solid_png

START = datetime(2026, 3, 28, 22, 30, tzinfo=UTC)


@pytest.fixture(params=["UTC", "America/New_York", "Europe/Berlin"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_daily_report_of_made_up_frames(spark, zone):
    # Frame 2 is cut short, 3 was never scored, 4 lies past midnight UTC and over a
    # change to summer time; 9 was scored but never landed.
    good, times = solid_png(1, 2, 3), {1: START, 2: START, 3: START, 4: START + timedelta(hours=2, minutes=20)}
    files = [(k, "a", t, good[:30] if k == 2 else good) for k, t in times.items()] + [(1, "a", START, good), (5, "b", START, None)]
    scored = [(1, START + timedelta(seconds=1.5), 2), (4, times[4] + timedelta(hours=1), 0), (9, START, 7)]
    frames = spark.createDataFrame(files, "frame_id long, camera_id string, captured_at timestamp, content binary")
    report = cameras.camera_daily_report(frames, spark.createDataFrame(scored, "frame_id long, scored_at timestamp, detections long"))
    assert {tuple(map(str, r)) for r in report.collect()} == {
        ("a", "2026-03-28", "3", "1", "1", "2", "1.5", "1.5"), ("a", "2026-03-29", "1", "0", "1", "0", "3600.0", "3600.0"),
        ("b", "2026-03-28", "1", "1", "0", "0", "None", "None")}


def test_daily_report_equals_a_plain_loop(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    detections, scored = defaultdict(int), {}
    for r in batch_detections(spark, root).select("frame_id").collect():
        detections[r.frame_id] += 1
    for r in spark.read.parquet(f"{root}/model_outputs.parquet").select("frame_id", "scored_at").collect():
        scored[r.frame_id] = r.scored_at
    files = {r.frame_id: r for r in spark.read.parquet(f"{root}/frame_files.parquet").collect()}
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for k, r in files.items():
        row = expected[r.camera_id, r.captured_at.date()]
        for i, n in enumerate((1, not png_is_complete(bytes(r.content)), k in scored, detections[k] if k in scored else 0)):
            row[i] += n
    got = {(r[0], r[1]): list(r[2:6]) for r in jobs.camera_daily_report(spark, root).collect()}
    assert got == expected


def landed_frames(n):
    """Made-up frames in landing order: every tenth is late within the limit, every
    25th beyond it, and some are delivered twice."""
    rows = []
    for k in range(n):
        captured = START + timedelta(minutes=7 * k)
        delay = timedelta(minutes=95 if k % 25 == 7 else 50 if k % 10 == 3 else 1)
        rows += [(k, "ab"[k % 3 == 0], captured, captured + delay)] * (2 if k % 6 == 0 else 1)
    return sorted(rows, key=lambda r: (r[3], r[0]))


def test_live_activity_with_late_frames_and_a_restart(spark, workdir, zone):
    rows = landed_frames(120)
    scored = {k: k % 4 for k in range(120) if k % 11}
    expected = defaultdict(lambda: [0, 0])
    for k, camera, captured, landed in set(rows):
        if k in scored and landed - captured <= timedelta(hours=1):
            window = expected[camera, captured.replace(minute=0).timestamp()]
            window[0] += 1
            window[1] += scored[k]
    table = spark.createDataFrame(list(scored.items()), "frame_id long, detections long")

    def land(part):
        for k in range(0, len(part), 9):  # one file after the other
            spark.createDataFrame(part[k : k + 9], jobs.LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(workdir + "/landed")

    def follow():
        return jobs.live_camera_activity(spark, workdir + "/landed", table, workdir + "/out", workdir + "/ckpt", 3)

    land(rows[:70])
    follow()
    land(rows[70:])
    got = {(r.camera_id, r.window_start.timestamp()): [r.frames, r.detections] for r in follow().collect()}
    assert got == expected
    late = {r.frame_id for r in read_late_frames(spark, workdir + "/out").collect()}
    assert late == {k for k in scored if k % 25 == 7}
    assert {tuple(r) for r in follow().collect()} == {tuple(r) for r in follow().collect()}
