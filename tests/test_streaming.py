import os
import shutil

import pyarrow.dataset as ds
from pyspark.sql import functions as F

from larchmere.operators import ranking
from larchmere.plans import detections
from larchmere.sources.sales import stream_sales_csv
from larchmere.sources.tables import read_table
from larchmere.streaming.detection import detect_stream
from larchmere.sources.frames import read_frames
from larchmere.streaming.leaderboard import read_leaderboard, start_monthly_leaderboard
from tests.conftest import as_rows

CSV = {"header": "false", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _write_in_order(df, path, files):
    ordered = df.withColumn("_o", F.monotonically_increasing_id())
    ordered.repartitionByRange(files, "_o").sortWithinPartitions("_o").drop("_o").write.options(**CSV).csv(path)


def test_stream_leaderboard_equals_batch_and_survives_restart(spark, sf, workdir):
    pp = read_table(spark, sf, "price_paid")
    first = pp.where(F.col("date_of_transfer") >= "2005")
    late = pp.where(~(F.col("date_of_transfer") >= "2005") | F.col("date_of_transfer").isNull())
    incoming = os.path.join(workdir, "incoming")
    _write_in_order(first, os.path.join(workdir, "part1"), 4)
    os.makedirs(incoming)
    for name in os.listdir(os.path.join(workdir, "part1")):
        if name.endswith(".csv"):
            shutil.copy(os.path.join(workdir, "part1", name), os.path.join(incoming, "a-" + name))
    target, ckpt = os.path.join(workdir, "board"), os.path.join(workdir, "ckpt")
    start_monthly_leaderboard(stream_sales_csv(spark, incoming, 1), target, ckpt).awaitTermination()
    assert as_rows(read_leaderboard(spark, target).collect()) == as_rows(ranking.top_districts_per_month(first).collect())

    # Late records for earlier months arrive after a restart.
    _write_in_order(late, os.path.join(workdir, "part2"), 3)
    for name in os.listdir(os.path.join(workdir, "part2")):
        if name.endswith(".csv"):
            shutil.copy(os.path.join(workdir, "part2", name), os.path.join(incoming, "b-" + name))
    start_monthly_leaderboard(stream_sales_csv(spark, incoming, 2), target, ckpt).awaitTermination()
    expected = as_rows(ranking.top_districts_per_month(pp).collect())
    assert as_rows(read_leaderboard(spark, target).collect()) == expected

    # A restart with nothing new changes nothing.
    start_monthly_leaderboard(stream_sales_csv(spark, incoming, 2), target, ckpt).awaitTermination()
    assert as_rows(read_leaderboard(spark, target).collect()) == expected

    # A newer board whose write has not finished is not read.
    read_leaderboard(spark, target).limit(1).write.parquet(os.path.join(target, "boards", "unfinished"))
    assert as_rows(read_leaderboard(spark, target).collect()) == expected


def _stored_outputs(path):
    def load():
        dataset = ds.dataset(path, format="parquet")

        def model(frames):
            ids = [int(i) for i in frames["frame_id"]]
            table = dataset.to_table(columns=["frame_id", "layers"], filter=ds.field("frame_id").isin(ids))
            found = dict(zip(table["frame_id"].to_pylist(), table["layers"].to_pylist()))
            return [found.get(i) for i in ids]
        return model
    return load


def test_detection_stream_equals_batch_without_repeats(spark, sf, workdir):
    landing = os.path.join(workdir, "landing")
    frames = read_table(spark, sf, "frame_files").select("path", "content").collect()
    paths = sorted({r.path for r in frames})
    half = set(paths[: len(paths) // 2])
    content = {r.path: bytes(r.content or b"") for r in frames}

    def land(selected):
        for p in selected:
            target = os.path.join(landing, p)
            os.makedirs(os.path.dirname(target), exist_ok=True)
            with open(target, "wb") as f:
                f.write(content[p])

    names = detections.class_names(spark, sf)
    loader = _stored_outputs(f"{sf}/model_outputs.parquet")
    glob = landing + "/landing/frames"
    out, ckpt = os.path.join(workdir, "dets"), os.path.join(workdir, "ckpt")
    land(half)
    detect_stream(read_frames(spark, glob), loader, names, out, ckpt).awaitTermination()
    land(set(paths) - half)
    detect_stream(read_frames(spark, glob), loader, names, out, ckpt).awaitTermination()
    # A file delivered again (same path, newer time) and a restart add nothing.
    land(paths[:2])
    detect_stream(read_frames(spark, glob), loader, names, out, ckpt).awaitTermination()

    streamed = spark.read.parquet(out)
    batch = detections.batch_detections(spark, sf)
    valid = read_frames(spark, glob, streaming=False).select(
        F.conv(F.regexp_extract("origin", r"([0-9a-f]+)\.png$", 1), 16, 10).cast("long").alias("frame_id"))
    expected = batch.join(valid, "frame_id", "left_semi")
    assert streamed.count() == streamed.select("frame_id", "cand_idx").distinct().count()
    assert as_rows(streamed.select(*batch.columns).collect()) == as_rows(expected.collect())
