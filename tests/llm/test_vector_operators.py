"""Whitening and exact search against numpy, on vectors made up for these tests."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_warehouse.llm.exact_search import Columns, largest_products
from retail_warehouse.llm.whitening import inertia_above, strongest_components, tridiagonal, whitened

ODD = [(1000, None), (1020, []), (1040, [float("nan")] * 24), (1060, [None] + [1.0] * 23), (1080, [1.0]), (1100, [float("inf")] * 24)]
SHAPE = "vec_id long, embedding array<float>"


@pytest.fixture(scope="module")
def vectors():
    x = np.random.default_rng(2).normal(size=(500, 24)).astype(np.float32) * np.linspace(2, 0.2, 24, dtype=np.float32)
    x[100:300] = x[100]  # a large group of equal vectors
    return x


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + ODD
    return spark.createDataFrame(rows, SHAPE).selectExpr("*", "1 AS x", "2 AS rank", "3 AS n").repartition(5).cache()


@pytest.mark.parametrize("size, k, fall", [(1, 1, 0), (3, 4, 1), (24, 4, 0), (24, 4, 5), (40, 40, 1)])
def test_contour_finds_the_largest_eigenvalues(size, k, fall):
    b = np.random.default_rng(size).normal(size=(size, size)) * np.exp(-fall * np.arange(size) / size)
    a = b @ b.T
    values, vectors = strongest_components(a, k)
    assert values == pytest.approx(np.linalg.eigvalsh(a)[::-1][:k], rel=1e-9)
    assert np.abs(a @ vectors - vectors * values).max() < 1e-11 * values[0]
    assert [inertia_above(*tridiagonal(a), s) for s in (0, values[0] * 0.5)] == [size, (np.linalg.eigvalsh(a) > values[0] * 0.5).sum()]


def test_equal_eigenvalues_and_missing_variance():
    assert strongest_components(np.diag([3.0, 3, 3, 1, 0]), 2)[0] == pytest.approx([3, 3])
    assert strongest_components(np.diag([3.0, 3, 3, 1, 0]), 5)[0] == pytest.approx([3, 3, 3, 1])
    assert len(strongest_components(np.zeros((3, 3)), 2)[0]) == 0


def test_whitened_equals_numpy(spark, table, vectors):
    x = np.floor(vectors.astype(float) * 256).astype(np.int64)
    once = np.unique(x, axis=0)
    values, basis = np.linalg.eigh(np.cov(once.T, bias=True))
    want = (x - once.mean(0)) @ basis[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = defaultdict(dict)
    for r in whitened(spark, table, 3).collect():
        got[r["vec_id"]][r["component"]] = r
    assert sorted(got) == list(range(500))
    assert np.abs([[abs(got[i][c]["whitened"]) for c in (1, 2, 3)] for i in range(500)] - np.abs(want)).max() < 1e-9
    assert [int(got[i][1]["deviation"]) for i in range(500)] == ((len(once) * x - once.sum(0)) ** 2).sum(1).tolist()
    assert got[0][2]["explained"] == pytest.approx(values[-2] / values.sum()) and got[0][2]["identity_error"] < 1e-9


def test_exact_search_equals_numpy(spark, table, vectors):
    x = np.floor(vectors.astype(float) * 64).astype(np.int64)
    got = defaultdict(list)
    for r in largest_products(spark, table, F.col("vec_id") % 20 == 0, 7).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    scores = x @ x.T
    assert got == {q: [(n + 1, i, scores[q, i]) for n, i in enumerate(
        [i for i in np.lexsort((np.arange(500), -scores[q])).tolist() if i != q][:7])] for q in range(0, 500, 20)}


def test_pruned_search_keeps_every_tie():
    rng = np.random.default_rng(4)
    x = rng.integers(-3, 4, (3000, 40)) * np.array([20] * 8 + [1] * 32)
    queries = x[:70]
    for q, (places, products) in zip(queries, Columns(x).best(queries, 5)):
        every = x @ q
        assert set(np.flatnonzero(every >= np.sort(every)[-5])) <= set(places.tolist()) and (products == every[places]).all()
        assert len(places) < 1000


def test_few_rows(spark, table):
    assert whitened(spark, table.limit(0)).count() == 0
    assert whitened(spark, table.where("vec_id BETWEEN 100 AND 200")).count() == 0  # equal vectors have no variance
    assert largest_products(spark, table.limit(0), F.lit(True)).count() == 0
    assert {(r["query_id"], r["vec_id"]) for r in largest_products(spark, table.where("vec_id < 3"), F.lit(True)).collect()} == {
        (a, b) for a in range(3) for b in range(3) if a != b}
