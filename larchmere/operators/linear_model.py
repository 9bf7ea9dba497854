"""Least squares on many features, fitted by merging triangular factors.

Sums of products lose half of the digits when columns nearly depend on each
other. Here every task reduces its rows to one small triangular matrix with the
same inner products (a QR factor), and factors merge by the same step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str, seed: int, share: float = 0.2) -> Column:
    """True for about ``share`` of the keys, the same ones whatever the order or
    partitioning of the rows."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000)) < int(share * 1_000_000)


def triangular_factor(rows: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """A square matrix R with R'R = Z'Z, where Z has the ``columns`` (doubles
    without nulls) of all rows. One task merges one small factor for each other
    task, a few at a time."""
    k = len(columns)

    def reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, k))
        for batch in batches:
            block = np.column_stack([c.to_numpy() for c in batch.columns])
            factor = np.linalg.qr(np.vstack((factor, block)), mode="r")
        yield pa.record_batch(list(factor.T.copy()), [f"z{i}" for i in range(k)])

    schema = ", ".join(f"z{i} double" for i in range(k))
    merged = rows.select(*columns).mapInArrow(reduce, schema).repartition(1).mapInArrow(reduce, schema)
    factor = np.column_stack([c.to_numpy() for c in merged.toArrow().columns])
    return np.vstack((factor, np.zeros((k - len(factor), k))))


def least_squares_weights(rows: DataFrame, features: Sequence[str], label: str) -> np.ndarray:
    """The intercept and one weight per feature that minimise the squared error;
    the shortest such vector, in units of the columns' sizes, if several do."""
    factor = triangular_factor(rows.select(F.lit(1.0).alias("_one"), *features, label), ["_one", *features, label])
    scale = np.linalg.norm(factor, axis=0)[:-1]
    scale[scale == 0] = 1
    return np.linalg.lstsq(factor[:, :-1] / scale, factor[:, -1], rcond=None)[0] / scale


def value_model(
    df: DataFrame, features: Sequence[str], label: str, key: str, divisor: float = 1000, seed: int = 42, share: float = 0.2
) -> DataFrame:
    """Fit ``label / divisor`` on ``features`` over part of the rows and predict all.

    Returns ``key``, ``split`` ('test' for the rows held out, else 'train'),
    ``actual`` and ``prediction``. Rows with a missing value (null or NaN) are
    left out, and rows with one key count once.
    """
    values = {f"_x{i}": F.col(c).cast("double") for i, c in enumerate(features)} | {"actual": F.col(label).cast("double") / divisor}
    rows = df.select(key, *[c.alias(name) for name, c in values.items()]).dropna(subset=list(values)).dropDuplicates([key])
    rows = rows.withColumn("split", F.when(held_out(key, seed, share), "test").otherwise("train"))
    names = list(values)[:-1]
    intercept, *weights = least_squares_weights(rows.where("split = 'train'"), names, "actual").tolist()
    prediction = sum((F.col(c) * w for c, w in zip(names, weights, strict=True)), F.lit(intercept))
    return rows.select(key, "split", "actual", prediction.alias("prediction"))
