import pytest
from pyspark.sql import functions as F

from larchmere.functions.text import detection_label
from larchmere.operators import detection
from larchmere.plans import detections
from larchmere.sources.class_names import SCAN_CLASS_NAMES_SQL, class_names_from_text
from tests.conftest import as_rows, assert_same_rows, plan_text

OUTPUT_SCHEMA = "frame_id bigint, frame_w int, frame_h int, layers array<array<array<float>>>"


def _outputs(spark, frames):
    return spark.createDataFrame(frames, OUTPUT_SCHEMA)


def _cand(cx, cy, w, h, *scores, objectness=0.0):
    return [cx, cy, w, h, objectness, *scores]


def test_best_class_first_maximum_and_nan(spark):
    frame = (1, 640, 480, [[_cand(0.5, 0.5, 0.1, 0.1, 0.1, 0.7, 0.7)],
                           [_cand(0.5, 0.5, 0.1, 0.1, 0.2, float("nan"), 0.9)]])
    rows = {r.cand_idx: r for r in detection.best_class(_outputs(spark, [frame])).collect()}
    assert rows[0].class_id == 1 and abs(rows[0].confidence - 0.7) < 1e-6
    assert rows[1].class_id == 1


def test_threshold_is_strict_and_skips_nan(spark):
    frame = (1, 640, 480, [[_cand(0.5, 0.5, 0.1, 0.1, 0.5), _cand(0.5, 0.5, 0.1, 0.1, float("nan")),
                            _cand(0.5, 0.5, 0.1, 0.1, 0.5078125, objectness=0.0)]])
    rows = detection.filter_confidence(_outputs(spark, [frame])).collect()
    assert [(r.cand_idx, r.class_id) for r in rows] == [(2, 0)]


def test_decode_example_box(spark):
    frame = (1, 640, 480, [[_cand(4 / 256, 0.5, 10 / 256, 0.25, 0.9)]])
    r = detection.decode_boxes(_outputs(spark, [frame])).first()
    assert (r.left, r.top, r.width, r.height, r.right, r.bottom) == (-2, 180, 25, 120, 23, 300)


def _suppress(spark, boxes, threshold=0.4):
    # boxes: (cand_idx, confidence, left, top, width, height)
    rows = [(1, i, 0, c, l, t, w, h, l + w, t + h) for i, c, l, t, w, h in boxes]
    df = spark.createDataFrame(
        rows, "frame_id bigint, cand_idx int, class_id int, confidence double, left bigint, top bigint, "
              "width bigint, height bigint, right bigint, bottom bigint")
    packed = df.groupBy("frame_id").agg(F.collect_list(F.struct(*df.columns[1:])).alias("boxes"))
    kept = packed.select(F.inline(detection.suppressed_array(F.col("boxes"), threshold)))
    return sorted(r.cand_idx for r in kept.collect())


def test_suppression_examples(spark):
    assert _suppress(spark, [(0, 0.9, 0, 0, 100, 100), (1, 0.8, 30, 0, 100, 100), (2, 0.7, 60, 0, 100, 100)]) == [0, 2]
    assert _suppress(spark, [(0, 0.9, 0, 0, 70, 10), (1, 0.8, 30, 0, 70, 10)]) == [0, 1]
    assert _suppress(spark, [(5, 0.8, 0, 0, 50, 50), (3, 0.8, 0, 0, 50, 50)]) == [3]
    assert _suppress(spark, [(0, 0.9, 0, 0, 50, 50), (1, 0.6, 0, 0, 0, 0), (2, 0.7, 0, 0, 50, 50)]) == [0, 1]


def _greedy(boxes, threshold=0.4):
    kept = []
    for b in sorted(boxes, key=lambda b: (-b["confidence"], b["cand_idx"])):
        def overlap(k):
            iw = max(0, min(k["right"], b["right"]) - max(k["left"], b["left"]))
            ih = max(0, min(k["bottom"], b["bottom"]) - max(k["top"], b["top"]))
            inter = iw * ih
            union = k["width"] * k["height"] + b["width"] * b["height"] - inter
            return inter > threshold * union
        if not any(overlap(k) for k in kept):
            kept.append(b)
    return kept


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_suppression_equals_plain_greedy_loop(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    boxes = [r.asDict() for r in detections.decode_boxes(spark, root).collect()]
    by_frame = {}
    for b in boxes:
        by_frame.setdefault(b["frame_id"], []).append(b)
    expected = sorted((f, b["cand_idx"]) for f, bs in by_frame.items() for b in _greedy(bs))
    got = sorted((r.frame_id, r.cand_idx) for r in detections.suppress_overlaps(spark, root).collect())
    assert got == expected


def test_suppression_is_idempotent(spark, sf):
    kept = detections.suppress_overlaps(spark, sf)
    packed = kept.groupBy("frame_id").agg(F.collect_list(F.struct(*kept.columns[1:])).alias("boxes"))
    again = packed.select("frame_id", F.inline(detection.suppressed_array(F.col("boxes"))))
    assert as_rows(again.collect()) == as_rows(kept.collect())


SQL_CASES = [
    ("flatten_candidates", detection.FLATTEN_CANDIDATES_SQL),
    ("best_class", detection.BEST_CLASS_SQL),
    ("filter_confidence", detection.FILTER_CONFIDENCE_SQL),
    ("decode_boxes", detection.DECODE_BOXES_SQL),
    ("join_class_names", detection.JOIN_CLASS_NAMES_SQL),
    ("scan_class_names", SCAN_CLASS_NAMES_SQL),
    ("suppress_overlaps", detection.SUPPRESS_OVERLAPS_SQL),
    ("batch_detections", detection.BATCH_DETECTIONS_SQL),
    ("detection_label", detection.DETECTION_LABEL_SQL),
    ("detections_per_class", detection.DETECTIONS_PER_CLASS_SQL),
    ("detections_per_camera_class", detection.DETECTIONS_PER_CAMERA_CLASS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_reference_sql(spark, sf, duck, name, sql):
    assert_same_rows(getattr(detections, name)(spark, sf), duck, sql)


def test_class_name_lines(spark):
    files = spark.createDataFrame([("a", "a\n\nb\n\n"), ("b", "\n\n"), ("c", "x\r\ny\r\n")], "name string, body string")
    got = sorted(tuple(r) for r in class_names_from_text(files).collect())
    assert got == [("a", 0, "a"), ("a", 1, ""), ("a", 2, "b"), ("b", 0, ""), ("c", 0, "x\r"), ("c", 1, "y\r")]


def test_labels_round_half_even(spark):
    df = spark.createDataFrame([("cat", 0.625), ("dog", 0.875), (None, 0.5)], "name string, c double")
    got = [r[0] for r in df.select(detection_label("name", "c")).collect()]
    assert got == ["cat:0.62", "dog:0.88", "0.50"]
    assert [r[0] for r in df.select(detection_label(None, "c")).collect()] == ["0.62", "0.88", "0.50"]


def test_missing_class_name_fails(spark, sf):
    with pytest.raises(Exception, match="no class name"):
        detections.join_class_names(spark, sf, "model/detector-legacy.names").collect()


def test_batch_plan_has_no_python_and_one_scan(spark, sf):
    plan = plan_text(detections.batch_detections(spark, sf))
    assert "Python" not in plan
    assert plan.count("FileScan parquet") == 2  # model outputs and the names file


def test_counts_per_class_and_camera(spark, sf):
    dets = detections.batch_detections(spark, sf).toPandas()
    per_class = {r.class_id: (r.detections, r.frames) for r in detections.detections_per_class(spark, sf).collect()}
    expected = dets.groupby("class_id").agg(d=("cand_idx", "size"), f=("frame_id", "nunique"))
    assert per_class == {k: (v.d, v.f) for k, v in expected.iterrows()}
    cams = spark.read.parquet(f"{sf}/frame_files.parquet").select("frame_id", "camera_id").toPandas().drop_duplicates("frame_id")
    joined = dets.merge(cams, on="frame_id", how="left")
    per_cam = {(r.camera_id, r.class_id): (r.detections, r.frames)
               for r in detections.detections_per_camera_class(spark, sf).collect()}
    expected = joined.groupby(["camera_id", "class_id"], dropna=False).agg(d=("cand_idx", "size"), f=("frame_id", "nunique"))
    assert per_cam == {(None if isinstance(k[0], float) else k[0], k[1]): (v.d, v.f) for k, v in expected.iterrows()}


def test_repeated_frames_count_once(spark, sf):
    outputs = spark.read.parquet(f"{sf}/model_outputs.parquet").select("frame_id", "frame_w", "frame_h", "layers")
    once = outputs.dropDuplicates(["frame_id"])
    doubled = outputs.unionByName(outputs).repartition(16)
    for step in (detection.suppress_overlaps, detection.best_class):
        assert as_rows(step(doubled).collect()) == as_rows(step(once).collect())


def test_scan_class_names_from_files(spark, workdir):
    from larchmere.sources.class_names import scan_class_names

    with open(f"{workdir}/a.names", "w", newline="") as f:
        f.write("cat\ndog\n\n")
    with open(f"{workdir}/b.names", "w", newline="") as f:
        f.write("x\r\ny\r\n")
    rows = sorted((r.name.rsplit("/", 1)[1], r.class_id, r.class_name)
                  for r in scan_class_names(spark, f"{workdir}/*.names").collect())
    assert rows == [("a.names", 0, "cat"), ("a.names", 1, "dog"), ("b.names", 0, "x\r"), ("b.names", 1, "y\r")]
