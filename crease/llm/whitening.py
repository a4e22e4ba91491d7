"""Whitening of embeddings: uncorrelated components of unit variance.

The covariance of all distinct vectors is added up by Spark; it has one row and column
for each dimension of the vectors, however many there are. The driver finds its leading
eigenvectors: Householder reflections make the matrix tridiagonal, bisection by Sturm
counts finds the greatest eigenvalues, and inverse iteration their vectors. Every
row is then projected on these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm.tables import stored
from crease.llm.vectors import as_matrix, whole_vectors

# Sums of components below this fit a long for four billion vectors.
MOST = 1 << 31
EPS = np.finfo(float).eps
# Eigenvalues closer than this share of the matrix's norm are a cluster, whose vectors are kept orthogonal.
CLUSTER = 1e-3
ADDED = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the reflections that lead to it."""
    a, size, reflections = np.array(matrix, float), len(matrix), []
    for k in range(size - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v) or 1.0
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = p - (v @ p) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1, k] -= 2 * v[0] * (v @ a[k + 1 :, k])
        reflections.append(v)
    return a.diagonal().copy(), a.diagonal(-1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each shift: the negative pivots of its Sturm sequence."""
    tiny = EPS * EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0.0)) + np.finfo(float).tiny
    pivot, below = diagonal[0] - shifts, np.zeros(len(shifts), int)
    for i in range(len(diagonal)):
        if i:
            pivot = diagonal[i] - shifts - off[i - 1] ** 2 / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The greatest eigenvalues in falling order, bisected until the bounds are neighbouring numbers."""
    reach = np.abs(np.concatenate([off, [0.0]])) + np.abs(np.concatenate([[0.0], off]))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    rank = len(diagonal) - np.arange(1, count + 1)  # this many eigenvalues are smaller or equal
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return high
        above = count_below(diagonal, off, middle) <= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    diagonal, off, reflections = tridiagonalise(matrix)
    values = leading_eigenvalues(diagonal, off, count)
    size, norm = len(diagonal), np.abs(matrix).sum(axis=1).max() or 1.0
    slim = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    vectors = np.zeros((size, count))
    start = np.random.default_rng(0)
    for k, value in enumerate(values):
        cluster = vectors[:, :k][:, values[:k] - value <= CLUSTER * norm]
        # A shift a little beside the eigenvalue keeps the system solvable; members of a cluster get different ones.
        shifted = slim - (value + 4 * EPS * norm * (k + 1)) * np.eye(size)
        vector = start.standard_normal(size)
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector -= cluster @ (cluster.T @ vector)
        vectors[:, k] = vector / np.linalg.norm(vector)
    for k in reversed(range(len(reflections))):
        v = reflections[k]
        vectors[k + 1 :] -= 2 * np.outer(v, v @ vectors[k + 1 :])
    return values, vectors


def covariance(fit: DataFrame, vector: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance of all vectors, divisor n. Each task centres its vectors and sends on one matrix."""
    size = len(mean)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                centred = as_matrix(batch.column(0)) - mean
                total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], names=["i", "row"])

    parts = fit.select(vector).mapInArrow(multiply, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "value"))
    sums = parts.groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros((size, size))
    total[sums["i"].to_numpy(), sums["j"].to_numpy()] = sums["value"].to_numpy()
    return (total + total.T) / (2 * n)


def whiten(table: DataFrame, vector: str = "embedding", components: int = 4) -> DataFrame:
    """One row for each row of ``table`` and leading component of its vectors, with the whitened value.

    Vectors are taken as whole numbers (see ``whole_vectors``, which says what rows are
    left out). Mean and covariance are those of the distinct vectors, so repeated rows
    don't weigh more; they all get their values. The vector column gives way to:

    * ``component`` (from 1, by falling variance) and ``whitened``, the centred vector's
      length along the component, over its standard deviation;
    * ``n``, the distinct vectors, and ``deviation``, the squared distance of n times the
      vector from the sum of these vectors, exactly, or null if a long cannot hold it;
    * ``explained``, the component's share of the whole variance;
    * ``identity_error``, how far the covariance of the whitened values is from the identity.

    Components without variance are left out, so a table with fewer than two distinct
    vectors gives no rows. Other columns stay; those named like a new one are replaced.
    """
    spark, added = table.sparkSession, T.StructType.fromDDL(ADDED)
    new = {f.name.lower() for f in added}
    kept = [f for f in table.schema.fields if f.name != vector and f.name.lower() not in new]
    columns = [F.col(f"`{f.name}`") for f in kept]
    rows = stored(whole_vectors(table.select(*columns, F.col(f"`{vector}`")), vector, MOST), "whole-vectors")
    fit = stored(rows.select(F.col(f"`{vector}`").alias("x")).distinct(), "distinct-vectors")
    schema = T.StructType([*kept, *added])
    sums = fit.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("total"), F.count("*").alias("n")).orderBy("i").toArrow()
    if not sums.num_rows:
        return spark.createDataFrame([], schema)
    n, total = sums["n"][0].as_py(), sums["total"].to_numpy()
    matrix = covariance(fit, "x", total / n, n)
    values, vectors = leading_components(matrix, min(components, len(total)))
    real = values > len(total) * EPS * max(values[0], 0.0)
    if not real.any():
        return spark.createDataFrame([], schema)
    values, vectors = values[real], vectors[:, real]
    explained = values / matrix.trace()
    # One column for each component: its size depends on the vectors' length only.
    shared = spark.sparkContext.broadcast(vectors / np.sqrt(values))

    def project(x: np.ndarray) -> np.ndarray:
        return (x - total / n) @ shared.value

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(list(project(as_matrix(batch.column(0))).T), names=names)

    names = [f"c{k}" for k in range(len(values))]
    white = fit.mapInArrow(check, ", ".join(f"{name} double" for name in names))
    pairs = [(a, b) for a in range(len(names)) for b in range(a + 1)]
    found = white.agg(*[F.covar_pop(names[a], names[b]) for a, b in pairs]).first()
    error = max(abs(value - (a == b)) for (a, b), value in zip(pairs, found))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = as_matrix(batch.column(len(kept)))
            apart = n * x - total
            squares = (apart * apart).sum(axis=1)
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            at = pa.array(np.repeat(np.arange(len(x)), k))
            size = len(x) * k
            yield pa.RecordBatch.from_arrays([
                *[batch.column(i).take(at) for i in range(len(kept))],
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(size, n)),
                pa.array(np.repeat(squares, k), mask=np.repeat(~fits, k)),
                pa.array(project(x).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(size, error)),
            ], names=schema.names)

    return rows.mapInArrow(transform, schema)
