import os
from datetime import UTC, datetime

from larchmere.plans.frames import redelivered_frame_detection
from tests.pngs import solid_png

HOUR = 3600
START = datetime(2026, 5, 4, 6, tzinfo=UTC).timestamp()


def one_box_model():
    """Finds one box in every frame."""
    def model(frames):
        return [[[[0.5, 0.5, 0.2, 0.2, 0.9, 0.9]]] for _ in frames["frame_id"]]
    return model


def land(folder, files):
    """Made-up files: path, content, hours after the start."""
    for path, content, hours in files:
        target = os.path.join(folder, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as f:
            f.write(content)
        os.utime(target, (START + hours * HOUR,) * 2)


def test_a_frame_is_scored_once(spark, workdir):
    image = solid_png(9, 8, 7)
    first = [
        ("cam/01.png", image, 0), ("cam/retry/01.png", image, 0.5),  # in one micro-batch
        ("cam/02.png", image[:-20], 0), ("cam/03.png", image, 1), ("cam/04.png", image, 1), ("cam/notes.txt", b"", 1)]
    second = [
        ("again/cam/01.png", image, 2), ("again/cam/02.png", image, 2), ("third/cam/02.png", image, 3),
        ("again/cam/03.png", image[:50], 2), ("again/cam/04.png", image, 26), ("third/cam/04.png", image, 27), ("cam/05.png", image, 80)]
    third = [("fourth/cam/01.png", image, 81), ("again/cam/05.png", image, 81)]
    expected = {(1, "cam/01.png"), (3, "cam/03.png"), (4, "cam/04.png")}
    steps = (
        (first, set()), (second, {(2, "again/cam/02.png"), (4, "again/cam/04.png"), (5, "cam/05.png")}), (third, {(1, "fourth/cam/01.png")}))
    for files, more in steps:  # each one is a restart
        land(workdir + "/landing", files)
        got = redelivered_frame_detection(
            spark, workdir + "/landing", one_box_model, None, workdir + "/out", workdir + "/ckpt", max_files_per_trigger=4).collect()
        expected |= more
        assert {(r.frame_id, r.path) for r in got} == expected and len(got) == len(expected)
    assert {(r.cand_idx, r.label) for r in got} == {(0, "0.90")}


def test_many_small_files_are_one_micro_batch(spark, workdir):
    image = solid_png(9, 8, 7)
    land(workdir + "/landing", [(f"{folder}/{k:03x}.png", image, hours) for folder, hours in (("cam", 0), ("again", 1)) for k in range(150)])
    got = redelivered_frame_detection(spark, workdir + "/landing", one_box_model, None, workdir + "/out", workdir + "/ckpt").collect()
    assert sorted(r.path for r in got) == [f"cam/{k:03x}.png" for k in range(150)]
    assert [name for name in os.listdir(workdir + "/ckpt/sources/0") if name.isdigit()] == ["0"]
