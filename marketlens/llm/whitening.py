"""Whitening embeddings by a covariance that comes from variances alone.

A vector's entries become whole numbers on a fixed grid.  For every dimension, and
for the sum of every two dimensions, Spark adds up squared values exactly.  The
covariance of two dimensions is half of what the variance of their sum exceeds
their own variances by (the polarisation identity).  Values are centred on the
rounded mean before they are squared, so the sums stay small; what rounding left
out is known exactly and taken off.

The covariance matrix has one row per dimension and goes to the driver, which
finds its principal components.  Vectors never do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps of the grid per unit, and the whole number that stands for zero.
STEPS, ZERO = 1024, 100_000
#: Vectors whose sums of dimension pairs are in memory at once.
ROWS_AT_ONCE = 4096


@dataclass
class Whitener:
    """Principal components of ``n`` vectors; ``sums`` has each dimension's total on the grid."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has only finite entries, and as many as most vectors have."""
    odd = F.exists(column, lambda e: e.isNull() | F.isnan(e) | (F.abs(e.cast("double")) == float("inf")))
    whole = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & ~odd)
    length = whole.groupBy(F.size(column).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return whole.where(F.size(column) == (length.d if length else 0))


def _on_grid(entry: Column) -> Column:
    return F.floor(entry.cast("double") * STEPS) + ZERO


def _centred(vectors: pa.Array, middle: np.ndarray) -> np.ndarray:
    """Vectors on the grid, less the whole numbers ``middle``; Python's integers where 64 bits might not do."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, len(middle))
    steps = np.floor(entries * STEPS)
    if np.abs(steps).max(initial=0) >= 2 ** 53:
        return np.vectorize(int, otypes=[object])(steps) + ZERO - middle.astype(object)
    centred = steps.astype(np.int64) + ZERO - middle
    return centred if np.abs(centred).max(initial=0) < 2 ** 24 else centred.astype(object)


def _squares(middle: np.ndarray):
    """A function on Arrow batches: per task, the sums of squares of all dimensions (i = j) and pair sums."""
    d = len(middle)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((d, d), object)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                y = _centred(batch.column(0).slice(start, ROWS_AT_ONCE), middle)
                for i in range(d):
                    pairs = y[:, i:] + y[:, i:i + 1]
                    pairs[:, 0] = y[:, i]
                    totals[i, i:] += (pairs * pairs).sum(axis=0).astype(object)
        i, j = np.triu_indices(d)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                                          pa.array([Decimal(int(t)) for t in totals[i, j]], pa.decimal128(38, 0))], names=["i", "j", "squares"])

    return run


def fit(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitener | None:
    """The strongest components of all ``vectors``, which :func:`usable` has passed; None without any.

    Directions in which the vectors don't vary have no component.
    """
    first = vectors.select(F.size(column).alias("d")).first()
    if first is None:
        return None
    d = first.d
    n, *sums = vectors.agg(F.count(F.lit(1)), *[F.sum(_on_grid(F.get(column, F.lit(i)))) for i in range(d)]).first()
    middle = np.array([s // n for s in sums], np.int64)
    rest = [s % n for s in sums]
    found = (vectors.select(column).mapInArrow(_squares(middle), "i int, j int, squares decimal(38,0)")
             .groupBy("i", "j").agg(F.sum("squares").alias("squares")).collect())  # one row per pair of dimensions
    spread = {(r.i, r.j): n * int(r.squares) - (rest[r.i] + (rest[r.j] if r.i != r.j else 0)) ** 2 for r in found}
    covariance = np.zeros((d, d))
    for (i, j), both in spread.items():
        covariance[i, j] = covariance[j, i] = both / n ** 2 if i == j else (both - spread[i, i] - spread[j, j]) / (2 * n ** 2)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1].T
    real = values > d * np.finfo(float).eps * max(values[0], 0.0)
    values, axes = values[real][:components], axes[real][:components]
    # Eigenvectors have no sign of their own; the entry that is farthest from zero is positive here.
    axes = axes * np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    return Whitener(n, sums, axes, values, values / max(np.trace(covariance), np.finfo(float).tiny))


def add_whitened(vectors: DataFrame, model: Whitener, column: str = "embedding") -> DataFrame:
    """Add ``whitened``, one number per component, and ``deviation`` to ``vectors``.

    ``deviation`` is the squared distance from the mean on the grid, times ``n``
    squared, which makes it a whole number.
    """
    kept, n = vectors.drop("whitened", "deviation"), model.n
    middle, rest = np.array([s // n for s in model.sums], np.int64), [s % n for s in model.sums]
    axes = (model.axes / np.sqrt(model.variances)[:, None]).T
    offset, rest_squares = np.array(rest) / n @ axes, sum(r * r for r in rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = _centred(batch.column(column), middle)
            white = y.astype(float) @ axes - offset
            squares, cross = (y * y).sum(axis=1), (y.astype(object) if n * len(rest) >= 2 ** 38 else y) @ np.array(rest)
            deviation = [Decimal(n * n * int(a) - 2 * n * int(b) + rest_squares) for a, b in zip(squares, cross)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(white), pa.list_(pa.float64())),
                                              pa.array(deviation, pa.decimal128(38, 0))], names=[*batch.schema.names, "whitened", "deviation"])

    schema = kept.withColumn("whitened", F.array(F.lit(0.0))).withColumn("deviation", F.lit(0).cast("decimal(38,0)")).schema
    return kept.mapInArrow(run, schema)


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of the whitened vectors is from the identity matrix, in its worst entry."""
    at = [F.col("whitened")[k] for k in range(components)]
    pairs = [(a, b) for a in range(components) for b in range(a, components)]
    found = whitened.agg(*[F.avg(c) for c in at], *[F.avg(at[a] * at[b]) for a, b in pairs]).first()
    return max((abs(square - found[a] * found[b] - (a == b)) for (a, b), square in zip(pairs, found[components:])), default=0.0)


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 8) -> DataFrame:
    """One row per usable vector and component, strongest first.

    Adds ``component`` (from 1), ``n`` (vectors that the covariance comes from),
    ``deviation``, ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` to the other columns of ``vectors``, and
    replaces those so named.  Vectors that are null, empty, or hold null or
    non-finite entries have no row, nor have those of another length than most.
    Repeated rows count and stay.  If all vectors are equal, or there is one only,
    nothing varies and the result is empty.
    """
    rows = usable(vectors.drop("component", "n", "deviation", "whitened", "explained", "identity_error"), column)
    model = fit(rows, column, components)
    if model is None:  # no vector at all, so no row either
        model = Whitener(1, [], np.empty((0, 0)), np.empty(0), np.empty(0))
        rows = rows.where("false")
    white = add_whitened(rows, model, column)
    error = identity_error(white, len(model.variances)) if len(model.variances) else 0.0
    shares = F.lit([float(e) for e in model.explained]).cast("array<double>")
    kept = [c for c in white.columns if c not in ("whitened", "deviation", column)]
    return (white.select(*kept, "deviation", F.posexplode("whitened").alias("_at", "whitened"))
            .select(*kept, (F.col("_at") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("_at")).alias("explained"), F.lit(error).alias("identity_error")))
