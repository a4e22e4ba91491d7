"""The vector operators against brute force, on small invented vectors."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm import queries, topk, whitening

SCHEMA = "vec_id long, embedding array<float>, score string, n string"


def invented(seed: int, n: int, size: int) -> list[tuple]:
    """Random vectors, some of them repeated, among rows that take no part."""
    rng = np.random.default_rng(seed)
    vectors = (rng.standard_normal((n, size)) * np.linspace(2, 0.1, size)).astype(np.float32)
    vectors[n // 2 : n // 2 + 5] = vectors[0]
    rows = [(i, v.tolist(), "x", None) for i, v in enumerate(vectors)]
    bad = vectors[0].tolist()
    return rows + [(n, None, "x", None), (n + 1, [], "x", None), (n + 2, [None, *bad[1:]], "x", None),
                   (n + 3, [math.nan, *bad[1:]], "x", None), (n + 4, [math.inf, *bad[1:]], "x", None), (n + 5, bad[:-1], "x", None)]


def whole(rows: list[tuple]) -> dict[int, np.ndarray]:
    size = len(rows[0][1])
    return {r[0]: np.floor(256 * np.array(r[1], float)).astype(int) for r in rows
            if r[1] and len(r[1]) == size and None not in r[1] and np.isfinite(r[1]).all()}


@pytest.mark.parametrize("size", [1, 2, 3, 20])
def test_leading_components_equal_the_library(size):
    rng = np.random.default_rng(size)
    mixed = np.linalg.qr(rng.standard_normal((size, size)))[0]
    for values in (np.linspace(5, 1, size), np.repeat([3.0, 3.0, 1.0], size)[:size], np.zeros(size)):  # also repeated eigenvalues
        matrix = mixed @ np.diag(values) @ mixed.T
        matrix = (matrix + matrix.T) / 2
        k = min(4, size)
        found, vectors = whitening.leading_components(matrix, k)
        assert found == pytest.approx(np.sort(values)[::-1][:k], abs=1e-13)
        assert np.abs(vectors.T @ vectors - np.eye(k)).max() < 1e-13
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13


def test_whitening_equals_brute_force(spark):
    rows = invented(1, 300, 6)
    vectors = whole(rows)
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 4 * len(vectors)
    fit = np.array(sorted({tuple(v) for v in vectors.values()}))
    n, total = len(fit), fit.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = {}
    for r in found:
        x, k = vectors[r.vec_id], -r.component
        assert (r.n, r.score, r.deviation) == (n, "x", sum(int(n * a - s) ** 2 for a, s in zip(x, total)))
        assert abs(r.whitened) == pytest.approx(abs((x - total / n) @ components[:, k]) / math.sqrt(values[k]), abs=1e-9)
        assert r.explained == pytest.approx(values[k] / values.sum()) and r.identity_error < 1e-9
        white[r.vec_id, r.component] = r.whitened
    assert white[0, 1] == white[150, 1]


def test_whitening_without_variance(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], "x", None)] * 3, SCHEMA)
    assert whitening.whiten(rows).count() == whitening.whiten(rows.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], "x", None) for i in range(5)], SCHEMA)
    assert {r.component for r in whitening.whiten(line).collect()} == {1}


@pytest.mark.parametrize("block,size", [(16_384, 7), (64, 1), (100, 20)])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, block, size):
    monkeypatch.setattr(topk, "BLOCK_ROWS", block)
    monkeypatch.setattr(topk, "QUERIES_AT_ONCE", 3)
    rows = invented(2, 300, size)
    vectors = whole(rows)
    table = spark.createDataFrame([*rows, (None, rows[0][1], "x", None)], SCHEMA)
    found = topk.nearest_by_product(table, F.col("vec_id") % 50 == 0).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    want = {q: sorted((-int(v @ vectors[q]), i) for i, v in vectors.items() if i != q)[:5] for q in vectors if q % 50 == 0}
    assert got == want


def test_nearest_vectors_of_few_rows(spark):
    table = spark.createDataFrame([(0, [0.5, 0.0], "x", None), (3, [0.0, 0.0], "x", None)], SCHEMA)
    rows = topk.nearest_by_product(table, F.col("vec_id") == 0).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in rows] == [(0, 1, 3, 0)]
    assert topk.nearest_by_product(table.limit(0), F.lit(True)).count() == topk.nearest_by_product(table, F.lit(None)).count() == 0


def test_queries_on_the_sample_vectors(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    n = spark.read.parquet(f"{folder}/embeddings.parquet").count()
    assert queries.whitened_embeddings(spark, folder).count() == 4 * n
    assert queries.nearest_embeddings(spark, folder).count() == 5 * -(-n // 50)


def test_copies_of_the_queries_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 30)
    found = topk.nearest_by_product(spark.createDataFrame(invented(3, 300, 4), SCHEMA), F.col("vec_id") % 50 == 0)
    assert found.count() == 30
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
