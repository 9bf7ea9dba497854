"""Object-detection post-processing over a detector's raw output.

A frame's output is a list of layers, each a list of candidates
``[cx, cy, w, h, objectness, score_0, ...]`` with the box relative to the
frame. Every step here is a column expression over that one row: candidates
are numbered, scored, thresholded, decoded to pixels and suppressed inside
the frame's own arrays with higher-order functions, and only the kept boxes
are exploded into rows. No step regroups candidates by frame, so batch jobs
have no shuffle until repeated frames are dropped from the small result, and
the same expressions run unchanged on a stream.

Semantics:

* ``cand_idx`` numbers a frame's candidates from 0, layer by layer, then by
  row within the layer.
* The class is the first index of the largest score from index 5 on (a NaN
  score counts as largest); objectness is never read. The confidence is that
  score as a double.
* A candidate passes when its confidence is above the threshold and not NaN.
* Boxes are scaled by the original frame size in double and truncated
  toward zero: ``width = trunc(w W)``, ``left = trunc(trunc(cx W) - width / 2)``;
  they are not clipped.
* Suppression is greedy per frame across classes: boxes are visited by
  confidence descending, then ``cand_idx``; a box is kept unless its
  intersection exceeds ``iou_threshold`` times its union with an already kept
  box. A zero-area box is always kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larchmere.functions.text import detection_label as label_text
from larchmere.operators.lookups import join_required

CONFIDENCE_THRESHOLD = 0.5
IOU_THRESHOLD = 0.4

# Column functions over one frame's arrays.


def candidate_array(layers: Column) -> Column:
    """``array<struct<layer, row, cand_idx, values>>`` of every candidate."""
    nested = F.transform(
        layers,
        lambda rows, li: F.transform(
            rows, lambda v, ri: F.struct(li.alias("layer"), ri.alias("row"), v.alias("values"))
        ),
    )
    return F.transform(
        F.flatten(nested),
        lambda c, i: F.struct(
            c["layer"].alias("layer"), c["row"].alias("row"), i.alias("cand_idx"), c["values"].alias("values")
        ),
    )


def best_class_of(values: Column) -> tuple[Column, Column]:
    """``(class_id, confidence)`` of one candidate's value list."""
    scores = F.slice(values, 6, F.size(values) - 5)
    best = F.array_max(scores)
    return (F.array_position(scores, best) - 1).cast("int"), best.cast("double")


def scored_array(layers: Column) -> Column:
    """Every candidate with ``cand_idx``, ``class_id``, ``confidence`` and ``values``.

    The flattened position is the candidate number, so the layer and row need
    not be carried here; one pass over the candidates scores them all."""
    def score(v, i):
        class_id, confidence = best_class_of(v)
        return F.struct(
            i.alias("cand_idx"), class_id.alias("class_id"), confidence.alias("confidence"), v.alias("values")
        )
    return F.transform(F.flatten(layers), score)


def passing(c: Column, threshold: float = CONFIDENCE_THRESHOLD) -> Column:
    """Confidence above ``threshold`` and not NaN (NaN compares as largest)."""
    return (c > F.lit(threshold)) & ~F.isnan(c)


def passing_array(layers: Column, threshold: float = CONFIDENCE_THRESHOLD) -> Column:
    return F.filter(scored_array(layers), lambda c: passing(c["confidence"], threshold))


def decoded_array(
    layers: Column, frame_w: Column, frame_h: Column, threshold: float = CONFIDENCE_THRESHOLD
) -> Column:
    """Passing candidates with pixel boxes ``left, top, width, height, right, bottom``."""
    W = frame_w.cast("double")
    H = frame_h.cast("double")

    def decode(c):
        v = c["values"]
        width = (v[2].cast("double") * W).cast("long")
        height = (v[3].cast("double") * H).cast("long")
        left = ((v[0].cast("double") * W).cast("long") - width / 2).cast("long")
        top = ((v[1].cast("double") * H).cast("long") - height / 2).cast("long")
        return F.struct(
            c["cand_idx"].alias("cand_idx"), c["class_id"].alias("class_id"),
            c["confidence"].alias("confidence"),
            left.alias("left"), top.alias("top"), width.alias("width"), height.alias("height"),
            (left + width).alias("right"), (top + height).alias("bottom"),
        )
    return F.transform(passing_array(layers, threshold), decode)


def _overlaps(k: Column, b: Column, iou_threshold: float) -> Column:
    inter_w = F.greatest(F.lit(0), F.least(k["right"], b["right"]) - F.greatest(k["left"], b["left"]))
    inter_h = F.greatest(F.lit(0), F.least(k["bottom"], b["bottom"]) - F.greatest(k["top"], b["top"]))
    inter = inter_w * inter_h
    union = k["width"] * k["height"] + b["width"] * b["height"] - inter
    return inter > F.lit(iou_threshold) * union


def _by_confidence(a: Column, b: Column) -> Column:
    return (
        F.when(a["confidence"] > b["confidence"], -1)
        .when(a["confidence"] < b["confidence"], 1)
        .when(a["cand_idx"] < b["cand_idx"], -1)
        .when(a["cand_idx"] > b["cand_idx"], 1)
        .otherwise(0)
    )


def suppressed_array(boxes: Column, iou_threshold: float = IOU_THRESHOLD) -> Column:
    """Greedy non-maximum suppression of one frame's decoded boxes.

    A fold over the boxes in visiting order carries the kept list; its cost is
    (boxes x kept) per frame, which the confidence threshold keeps small.
    """
    ordered = F.array_sort(boxes, _by_confidence)
    empty = F.filter(ordered, lambda b: F.lit(False))
    return F.aggregate(
        ordered,
        empty,
        lambda kept, b: F.when(
            F.exists(kept, lambda k: _overlaps(k, b, iou_threshold)), kept
        ).otherwise(F.concat(kept, F.array(b))),
    )


# Operators over tables of model output rows (frame_id, frame_w, frame_h, layers).


def distinct_frames(outputs: DataFrame) -> DataFrame:
    """One row per frame_id (repeated deliveries of a frame are identical)."""
    return outputs.dropDuplicates(["frame_id"])


def flatten_candidates(outputs: DataFrame) -> DataFrame:
    """One row per candidate: ``frame_id, layer, row, cand_idx, values``."""
    return distinct_frames(outputs).select(
        "frame_id", F.inline(candidate_array(F.col("layers")))
    ).select(
        "frame_id", F.col("layer").cast("int").alias("layer"), F.col("row").cast("int").alias("row"),
        F.col("cand_idx").cast("int").alias("cand_idx"), "values",
    )


def _per_candidate(rows: DataFrame) -> DataFrame:
    # Repeated frames give identical candidate rows; the small per-candidate
    # result is deduplicated instead of the large layer arrays.
    return rows.dropDuplicates(["frame_id", "cand_idx"])


def best_class(outputs: DataFrame) -> DataFrame:
    """Every candidate's best class and confidence."""
    rows = outputs.select("frame_id", F.inline(scored_array(F.col("layers")))).select(
        "frame_id", F.col("cand_idx").cast("int").alias("cand_idx"), "class_id", "confidence"
    )
    return _per_candidate(rows)


def filter_confidence(outputs: DataFrame, threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """The candidates whose confidence passes ``threshold``."""
    rows = outputs.select("frame_id", F.inline(passing_array(F.col("layers"), threshold))).select(
        "frame_id", F.col("cand_idx").cast("int").alias("cand_idx"), "class_id", "confidence"
    )
    return _per_candidate(rows)


def _cast_kept(df: DataFrame) -> DataFrame:
    return df.select(
        "frame_id", F.col("cand_idx").cast("int").alias("cand_idx"), "class_id", "confidence",
        "left", "top", "width", "height", "right", "bottom",
    )


def decode_boxes(outputs: DataFrame, threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Passing candidates with their pixel boxes on the original frame."""
    boxes = decoded_array(F.col("layers"), F.col("frame_w"), F.col("frame_h"), threshold)
    rows = outputs.select("frame_id", F.inline(boxes))
    return _per_candidate(_cast_kept(rows))


def kept_boxes(
    outputs: DataFrame, threshold: float = CONFIDENCE_THRESHOLD, iou_threshold: float = IOU_THRESHOLD
) -> DataFrame:
    """The boxes that survive non-maximum suppression, one row each."""
    boxes = decoded_array(F.col("layers"), F.col("frame_w"), F.col("frame_h"), threshold)
    rows = outputs.select("frame_id", F.inline(suppressed_array(boxes, iou_threshold)))
    return _cast_kept(rows)


def suppress_overlaps(
    outputs: DataFrame, threshold: float = CONFIDENCE_THRESHOLD, iou_threshold: float = IOU_THRESHOLD
) -> DataFrame:
    """Kept boxes of every frame, repeated frames counted once."""
    return _per_candidate(kept_boxes(outputs, threshold, iou_threshold))


def join_class_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """Adds ``class_name`` (``names``: class_id, class_name); a class id without
    a name fails the job, no row is dropped."""
    return join_required(df, names.select("class_id", "class_name"), ["class_id"], "class_name", "class name")


def with_labels(df: DataFrame, named: bool = True) -> DataFrame:
    """Adds ``label``: ``class_name:0.87``, or the confidence alone when unnamed."""
    return df.withColumn("label", label_text("class_name" if named else None, "confidence"))


def labelled_detections(kept: DataFrame, names: DataFrame | None, *also: str) -> DataFrame:
    """Kept boxes with ``class_name`` and ``label``, in the detection row layout,
    followed by the columns ``also``."""
    if names is None:
        named = kept.withColumn("class_name", F.lit(None).cast("string"))
        return with_labels(named, named=False).select(*DETECTION_COLUMNS, *also)
    return with_labels(join_class_names(kept, names)).select(*DETECTION_COLUMNS, *also)


DETECTION_COLUMNS = (
    "frame_id", "cand_idx", "class_id", "class_name", "confidence",
    "left", "top", "width", "height", "right", "bottom", "label",
)


def detections_per_class(detections: DataFrame) -> DataFrame:
    """Per class: kept boxes and distinct frames showing it."""
    return detections.groupBy("class_id", "class_name").agg(
        F.count(F.lit(1)).alias("detections"), F.countDistinct("frame_id").alias("frames")
    )


def detections_per_camera_class(detections: DataFrame, frames: DataFrame) -> DataFrame:
    """Per camera and class: kept boxes and distinct frames. ``frames`` maps
    ``frame_id`` to ``camera_id`` (repeats allowed); a detection of an unknown
    frame counts under a null camera. The join is a plain equi-join so that
    adaptive execution broadcasts the frame table only when it is small."""
    cameras = frames.select("frame_id", "camera_id").dropDuplicates(["frame_id"])
    return (
        detections.join(cameras, "frame_id", "left")
        .groupBy("camera_id", "class_id", "class_name")
        .agg(F.count(F.lit(1)).alias("detections"), F.countDistinct("frame_id").alias("frames"))
    )


# Reference queries in DuckDB SQL over ``model_outputs`` and ``label_files`` views.

_CANDIDATES_SQL = """
SELECT frame_id, frame_w, frame_h, CAST(k - 1 AS INTEGER) AS cand_idx, cands[k] AS c
FROM (SELECT frame_id, frame_w, frame_h, cands, generate_series(1, len(cands)) AS ks
      FROM (SELECT DISTINCT ON (frame_id) frame_id, frame_w, frame_h,
                   flatten(list_transform(layers, lambda l, li: list_transform(l, lambda v, ri:
                     {'layer': li - 1, 'row': ri - 1, 'values': v}))) AS cands
            FROM model_outputs)) , unnest(ks) AS t(k)
"""

_SCORED_SQL = f"""
SELECT frame_id, frame_w, frame_h, cand_idx, c.values AS v,
       CAST(list_position(list_transform(s, lambda x: isnan(x) OR x = list_max(s)), true) - 1 AS INTEGER) AS class_id,
       CAST(CASE WHEN list_bool_or(list_transform(s, lambda x: isnan(x))) THEN 'NaN'::DOUBLE ELSE list_max(s) END AS DOUBLE) AS confidence
FROM (SELECT *, list_slice(c.values, 6, len(c.values)) AS s FROM ({_CANDIDATES_SQL}))
"""

FLATTEN_CANDIDATES_SQL = f"""
SELECT frame_id, CAST(c.layer AS INTEGER) AS layer, CAST(c.row AS INTEGER) AS row, cand_idx, c.values AS values
FROM ({_CANDIDATES_SQL})
"""

BEST_CLASS_SQL = f"SELECT frame_id, cand_idx, class_id, confidence FROM ({_SCORED_SQL})"

_PASSING_SQL = f"SELECT * FROM ({_SCORED_SQL}) WHERE confidence > 0.5 AND NOT isnan(confidence)"

FILTER_CONFIDENCE_SQL = f"SELECT frame_id, cand_idx, class_id, confidence FROM ({_PASSING_SQL})"

_DECODED_SQL = f"""
SELECT frame_id, cand_idx, class_id, confidence, lft AS "left", tp AS top, width, height,
       lft + width AS "right", tp + height AS bottom
FROM (SELECT *, CAST(trunc(trunc(v[1]::DOUBLE * frame_w) - width / 2) AS BIGINT) AS lft,
                CAST(trunc(trunc(v[2]::DOUBLE * frame_h) - height / 2) AS BIGINT) AS tp
      FROM (SELECT *, CAST(trunc(v[3]::DOUBLE * frame_w) AS BIGINT) AS width,
                      CAST(trunc(v[4]::DOUBLE * frame_h) AS BIGINT) AS height
            FROM ({_PASSING_SQL})))
"""

DECODE_BOXES_SQL = _DECODED_SQL

JOIN_CLASS_NAMES_SQL = f"""
WITH names AS (
  SELECT CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS class_id, unnest(parts) AS class_name
  FROM (SELECT string_split(regexp_replace(body, '\\n+$', ''), chr(10)) AS parts
        FROM label_files WHERE name = 'model/detector.names'))
SELECT p.frame_id, p.cand_idx, p.class_id, n.class_name
FROM ({FILTER_CONFIDENCE_SQL}) p LEFT JOIN names n USING (class_id)
"""

# Greedy suppression as a recursive walk over each frame's boxes in visiting
# order, carrying the kept ranks; a box is kept unless an earlier kept box
# overlaps it by more than 0.4 of the union.
SUPPRESS_OVERLAPS_SQL = f"""
WITH RECURSIVE boxes AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY frame_id ORDER BY confidence DESC, cand_idx) AS INTEGER) AS rn
  FROM (SELECT DISTINCT * FROM ({_DECODED_SQL}))
),
earlier AS (
  SELECT b.frame_id, b.rn,
         list(a.rn) FILTER (WHERE a.rn IS NOT NULL AND
           greatest(0, least(a."right", b."right") - greatest(a."left", b."left"))
           * greatest(0, least(a.bottom, b.bottom) - greatest(a.top, b.top))
           > 0.4 * (a.width * a.height + b.width * b.height
                    - greatest(0, least(a."right", b."right") - greatest(a."left", b."left"))
                    * greatest(0, least(a.bottom, b.bottom) - greatest(a.top, b.top)))) AS overlapping
  FROM boxes b LEFT JOIN boxes a ON a.frame_id = b.frame_id AND a.rn < b.rn
  GROUP BY b.frame_id, b.rn
),
walk(frame_id, rn, kept) AS (
  SELECT frame_id, 1, [1] FROM boxes WHERE rn = 1
  UNION ALL
  SELECT w.frame_id, w.rn + 1,
         CASE WHEN list_has_any(w.kept, coalesce(e.overlapping, [])) THEN w.kept ELSE list_append(w.kept, w.rn + 1) END
  FROM walk w JOIN earlier e ON e.frame_id = w.frame_id AND e.rn = w.rn + 1
),
final AS (SELECT frame_id, arg_max(kept, rn) AS kept FROM walk GROUP BY frame_id)
SELECT b.frame_id, b.cand_idx, b.class_id, b.confidence, b."left", b.top, b.width, b.height, b."right", b.bottom
FROM boxes b JOIN final f ON f.frame_id = b.frame_id AND list_contains(f.kept, b.rn)
"""

_NAMES_SQL = """
SELECT CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS class_id, unnest(parts) AS class_name
FROM (SELECT string_split(regexp_replace(body, '\\n+$', ''), chr(10)) AS parts
      FROM label_files WHERE name = 'model/detector.names')
"""

BATCH_DETECTIONS_SQL = f"""
SELECT k.frame_id, k.cand_idx, k.class_id, n.class_name, k.confidence, k."left", k.top, k.width, k.height,
       k."right", k.bottom, n.class_name || ':' || printf('%.2f', k.confidence) AS label
FROM ({SUPPRESS_OVERLAPS_SQL}) k LEFT JOIN ({_NAMES_SQL}) n USING (class_id)
"""

DETECTION_LABEL_SQL = f"SELECT frame_id, cand_idx, label FROM ({BATCH_DETECTIONS_SQL})"

DETECTIONS_PER_CLASS_SQL = f"""
SELECT class_id, class_name, count(*) AS detections, count(DISTINCT frame_id) AS frames
FROM ({BATCH_DETECTIONS_SQL}) GROUP BY class_id, class_name
"""

DETECTIONS_PER_CAMERA_CLASS_SQL = f"""
SELECT f.camera_id, d.class_id, d.class_name, count(*) AS detections, count(DISTINCT d.frame_id) AS frames
FROM ({BATCH_DETECTIONS_SQL}) d
LEFT JOIN (SELECT DISTINCT ON (frame_id) frame_id, camera_id FROM frame_files) f USING (frame_id)
GROUP BY f.camera_id, d.class_id, d.class_name
"""
