"""Whiten embeddings along their principal components, found by Jacobi-Davidson.

The covariance matrix is never built. It is applied to a few vectors at a time
by one distributed pass over the centred rows. Each round takes the best pairs
within the subspace searched so far (Rayleigh-Ritz), locks those whose residual
is down to rounding, and widens the subspace by the corrections of the others:
a few MINRES steps on the covariance, shifted and kept apart from what is found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larchmere.llm.linking import stored

SCALE = 256
COMPONENTS = 4
# Vectors searched beyond those wanted, so that none with a larger value is missed.
_GUARDS = 4
_INNER_STEPS = 4
_MOST_WIDTH = 96
_MOST_ROUNDS = 200
_ROUNDING = 64 * np.finfo(float).eps

Product = Callable[[np.ndarray], np.ndarray]


class Components(NamedTuple):
    """Principal components of a list of integer vectors."""

    n: int
    sums: np.ndarray  # of each dimension
    vectors: np.ndarray  # one column for each component
    values: np.ndarray
    total: float  # the trace of the covariance


def _apart(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``vectors`` without their parts along ``basis``; twice, for rounding."""
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
    return vectors


def _widened(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """An orthonormal basis of the parts of ``vectors`` that ``basis`` lacks."""
    new = np.zeros((len(basis), 0))
    for v in vectors.T:
        size = np.linalg.norm(v)
        v = _apart(v[:, None], np.hstack((basis, new)))
        if np.linalg.norm(v) > 1e-10 * size > 0:
            new = np.hstack((new, _apart(v / np.linalg.norm(v), np.hstack((basis, new)))))
            new[:, -1] /= np.linalg.norm(new[:, -1])
    return new


def _corrections(product: Product, found: np.ndarray, ritz: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """MINRES steps on each column's correction equation, all in step, so that
    each costs one distributed product: (I - QQ')(V - value)(I - QQ') t = -residual,
    where Q holds the column of ``ritz`` and ``found``."""
    def kept_apart(x: np.ndarray) -> np.ndarray:
        for _ in range(2):
            x = x - found @ (found.T @ x)
            x = x - ritz * (ritz * x).sum(0)
        return x

    # Lanczos with the rotations of a QR factorization, column by column.
    v = kept_apart(-residuals)
    beta = np.linalg.norm(v, axis=0)
    live = beta > 0
    v, before = np.where(live, v / np.where(live, beta, 1), 0), np.zeros_like(v)
    t, d, d_before = np.zeros_like(v), np.zeros_like(v), np.zeros_like(v)
    eta, last, c, c_before, s, s_before = beta, np.zeros_like(beta), *np.ones((2, len(beta))), *np.zeros((2, len(beta)))
    for _ in range(_INNER_STEPS):
        w = kept_apart(product(v) - v * values)
        alpha = (v * w).sum(0)
        w = w - alpha * v - last * before
        following = np.linalg.norm(w, axis=0)
        diagonal = c * alpha - c_before * s * last
        size = np.hypot(diagonal, following)
        live = live & (size > 0)
        safe = np.where(live, size, 1)
        upper, top = s * alpha + c_before * c * last, s_before * last
        d_before, d = d, np.where(live, (v - top * d_before - upper * d) / safe, 0)
        c_before, s_before = c, s
        c, s = np.where(live, diagonal / safe, 1), np.where(live, following / safe, 0)
        t = t + np.where(live, c * eta * d, 0)
        eta = -s * eta
        live = live & (following > 1e-12 * np.abs(values).max())
        before, v = v, np.where(live, w / np.where(following > 0, following, 1), 0)
        last = following
        if not live.any():
            break
    return t


def leading_pairs(product: Product, size: int, wanted: int, total: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix without negative
    ones, known by its ``product`` with a block of vectors, and unit
    eigenvectors. Values that are zero to rounding are left out. ``total`` is
    the matrix's trace."""
    wanted, start = min(wanted, size), np.random.default_rng(7).standard_normal((size, min(size, wanted + _GUARDS)))
    basis = _widened(np.zeros((size, 0)), start)
    image = product(basis)
    for _ in range(_MOST_ROUNDS):
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        ritz = basis @ turn[:, :wanted]
        residuals = image @ turn[:, :wanted] - ritz * values[:wanted]
        # A pair is locked when it and all before it are down to rounding.
        done = np.linalg.norm(residuals, axis=0) <= _ROUNDING * max(values[0], total / size)
        locked = wanted if done.all() else int(np.argmin(done))
        if locked == wanted or basis.shape[1] == size:
            real = values[:wanted] > _ROUNDING * total
            return values[:wanted][real], ritz[:, real]
        if basis.shape[1] > _MOST_WIDTH:  # go on from the best pairs
            kept = turn[:, : 2 * (wanted + _GUARDS)]
            basis, image = basis @ kept, image @ kept
        open_ = ~done & (np.arange(wanted) >= locked)
        new = _corrections(product, ritz[:, :locked], ritz[:, open_], values[:wanted][open_], residuals[:, open_])
        new = _widened(basis, np.hstack((new, residuals[:, open_])))
        if not new.shape[1]:
            new = _widened(basis, np.random.default_rng(basis.shape[1]).standard_normal((size, 1)))
        basis, image = np.hstack((basis, new)), np.hstack((image, product(new)))
    raise RuntimeError("the principal components did not converge")


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0), np.int64)


def _summed(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], dtype: str) -> np.ndarray:
    """The sum over all rows of ``x`` of what ``of`` gives for a block of them.
    Each task adds up its own blocks; the parts are added by position."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + of(_matrix(batch.column("x")))
        if not np.isscalar(total):
            yield pa.record_batch({"at": np.arange(total.size), "part": total.ravel()})

    parts = rows.select("x").mapInArrow(add, f"at long, part {dtype}").groupBy("at").agg(F.sum("part").alias("part")).toArrow()
    return parts.sort_by("at").column("part").to_numpy()


def find_components(fit: DataFrame, wanted: int = COMPONENTS) -> Components:
    """Principal components of the rows of ``x``, a stored table of arrays of
    longs with one length. Covariances have the number of rows as divisor."""
    n = fit.count()
    if not n:
        return Components(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    sums = _summed(fit, lambda x: x.sum(0), "long")
    mean = sums / n
    total = float(_summed(fit, lambda x: np.square(x - mean).sum(keepdims=True), "double")[0]) / n

    def product(vectors: np.ndarray) -> np.ndarray:
        def times(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ vectors)

        return _summed(fit, times, "double").reshape(vectors.shape) / n

    values, vectors = leading_pairs(product, len(sums), wanted, total) if total else (np.zeros(0), np.zeros((len(sums), 0)))
    return Components(n, sums, vectors, values, total)


def whiten_embeddings(spark: SparkSession, embeddings: DataFrame, wanted: int = COMPONENTS,
                      key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Project each embedding on the leading principal components, with unit
    variance along each.

    Entries count in whole 256ths, rounded down. Components are those of the
    different vectors, each taken once; ``n`` is their number. Returns one row
    per embedding and component: ``key``, ``component`` (from 1, by falling
    variance), ``n``, ``deviation`` (the squared distance of ``n`` times the
    vector from their sum, an exact decimal), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (how far the
    covariance of ``whitened`` is from the identity at most).

    Rows whose vector is null or empty, or holds null or non-finite entries,
    are left out; so are components without variance, and thus all rows if there
    is but one vector. Vectors of different lengths are an error. Other columns
    are ignored.
    """
    usable = F.col("vector").isNotNull() & (F.size("vector") > 0) & F.forall(
        "vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = embeddings.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")).where(usable)
    rows = rows.select("key", F.transform("vector", lambda c: F.floor(c * SCALE)).alias("x"))
    fit = stored(spark, rows.select("x").distinct(), "distinct-vectors")
    shortest, longest = fit.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if shortest != longest:
        raise ValueError(f"embeddings have between {shortest} and {longest} entries")
    n, sums, vectors, values, total = find_components(fit, wanted)
    scaled, count = vectors / np.sqrt(values), len(values)
    error = 0.0
    if count:
        def squares(x: np.ndarray) -> np.ndarray:
            white = (x - sums / n) @ scaled
            return white.T @ white

        error = float(np.abs(_summed(fit, squares, "double").reshape(count, count) / n - np.eye(count)).max())

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not (count and batch.num_rows):
                continue
            x = _matrix(batch.column("x"))
            largest = max(map(abs, (int(x.min()), int(x.max())))) * n + int(np.abs(sums).max())
            exact = x if largest**2 * len(sums) < 1 << 63 else x.astype(object)
            apart = exact * n - sums
            deviation = pa.array([int(d) for d in (apart * apart).sum(1)], pa.decimal128(38, 0))
            row = np.repeat(np.arange(len(x)), count)
            yield pa.record_batch({
                "key": batch.column("key").take(pa.array(row)),
                "component": pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()),
                "n": np.full(len(row), n), "deviation": deviation.take(pa.array(row)),
                "whitened": ((x - sums / n) @ scaled).ravel(),
                "explained": np.tile(values / (total or 1), len(x)), "identity_error": np.full(len(row), error)})

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(
        project, f"key {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    ).withColumnRenamed("key", key)
