"""Pass each camera frame on once, however often it lands.

Cameras that lose a connection send frames again, under other paths, so the list of
files already read doesn't tell such copies. The stream keeps the landing time of
each frame's first complete file, and drops it when copies no longer count.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from larchmere.sources.frames import frame_id_from_path, png_complete

# Ships this module's code with each task, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REMEMBERED_HOURS = 24


def first_complete_files(files: DataFrame, hours: int = REMEMBERED_HOURS) -> DataFrame:
    """``origin, content`` of each frame's first complete PNG among the streamed
    ``files`` (``origin, landed, content``); the frame id comes from the file name.

    Further files of a frame count again once ``hours`` have passed since the one
    that was passed on. Incomplete files are dropped before and leave no trace.
    Files have to come roughly as they landed: one that landed more than ``hours``
    before the newest file of an earlier micro-batch is passed over. A task holds
    the files of one frame in one micro-batch, which the reader bounds.
    """
    remembered = hours * 3_600_000_000

    def choose(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        seen = state.get[0] if state.exists else None
        landed = pd.concat(list(batches)).sort_values(["landed_at", "origin"])
        chosen = []
        for at in landed["landed_at"]:
            new = seen is None or at >= seen + remembered
            chosen.append(new)
            seen = int(at) if new else seen
        state.update((seen,))
        state.setTimeoutTimestamp((seen + remembered) // 1000 + 1)
        yield landed.loc[chosen, ["origin", "content"]]

    numbered = files.withColumn("frame_id", frame_id_from_path("origin")).where("frame_id IS NOT NULL")
    complete = numbered.where(png_complete("content")).withColumn("landed_at", F.unix_micros("landed"))
    return complete.withWatermark("landed", f"{hours} hours").groupBy("frame_id").applyInPandasWithState(
        choose, "origin string, content binary", "landed_at long", "append", GroupStateTimeout.EventTimeTimeout)
