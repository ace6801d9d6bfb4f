"""Whitening and nearest neighbours against brute force on invented vectors."""

import math

import numpy as np
import pytest

from caresheet.llm.neighbour_graph import SEEDS, NeighbourGraph
from caresheet.llm.nearest import nearest_vectors
from caresheet.llm.spectral import eigenvectors
from caresheet.llm.whitening import Grid, whiten

SCHEMA = "id long, vector array<double>, score string, shard string, component int, length int"
UNUSABLE = [None, [], [0.5, None, 1.0, 2.0], [math.nan] * 4, [math.inf, 0.0, 0.0, 1.0], [1.0, 2.0]]


def rows(spark, vectors):
    """Vectors numbered from 0, with columns that are named like results."""
    data = [(i, None if v is None else [None if x is None else float(x) for x in v], "text", "text", 7, 7)
            for i, v in enumerate(vectors)]
    return spark.createDataFrame(data, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    found = [list(row) for row in rng.standard_normal((500, 4)).round(3) * [3, 2, 1, 1]]
    return found + [found[0]] * 30 + UNUSABLE


def usable(vectors, length=4):
    return {i: np.array(v, float) for i, v in enumerate(vectors)
            if v and len(v) == length and None not in v and np.isfinite(v).all()}


@pytest.mark.parametrize("matrix", [
    np.diag([1.0, 2.0, 3.0]), np.eye(5), np.zeros((3, 3)), np.array([[2.0]]), np.outer(range(6), range(6)).astype(float),
    np.cov(np.random.default_rng(1).standard_normal((300, 24)).T), np.diag(2.0 ** -np.arange(30))])
def test_eigenvectors_take_a_matrix_apart(matrix):
    values, found = eigenvectors(matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-12 * max(1, np.abs(matrix).max()))
    assert np.allclose(found.T @ found, np.eye(len(matrix)), atol=1e-13)
    assert np.allclose(matrix @ found, found * values, atol=1e-12 * max(1, np.abs(matrix).max()))


def test_whitening_equals_brute_force(spark, vectors):
    points = {i: Grid().points(v) for i, v in usable(vectors).items()}
    data = np.stack(list(points.values()))
    centred = data - data.mean(axis=0)
    covariance = centred.T @ centred / len(data)
    variances, directions = (part[..., ::-1] for part in np.linalg.eigh(covariance))
    want = dict(zip(points, centred @ directions[:, :3] / np.sqrt(variances[:3])))
    got = whiten(rows(spark, vectors), key="id", vector="vector", components=3).collect()
    assert len(got) == 3 * len(points)
    signs = {r["component"]: np.sign(r["whitened"] * want[0][r["component"] - 1]) for r in got if r["key"] == 0}
    for r in got:
        at = r["component"] - 1
        assert r["whitened"] * signs[r["component"]] == pytest.approx(want[r["key"]][at], abs=1e-9)
        assert r["explained"] == pytest.approx(variances[at] / variances.sum())
        assert r["n"] == len(data) and r["identity_error"] < 1e-9
        assert int(r["deviation"]) == sum((len(data) * int(x) - int(s)) ** 2
                                          for x, s in zip(points[r["key"]], data.sum(axis=0)))


def test_whitening_of_few_vectors(spark):
    assert whiten(rows(spark, UNUSABLE[:5]), key="id", vector="vector").count() == 0
    equal = whiten(rows(spark, [[1, 2], [1, 2]]), key="id", vector="vector").collect()
    assert len(equal) == 4 and all(r["whitened"] is None and r["explained"] is None and r["identity_error"] is None
                                   and r["deviation"] == 0 for r in equal)
    line = whiten(rows(spark, [[0, 0], [1, 1], [2, 2]]), key="id", vector="vector").collect()
    assert {r["component"]: r["whitened"] is None for r in line} == {1: False, 2: True}
    large = whiten(rows(spark, [[1e5, 0], [-1e5, 3]] * 20), key="id", vector="vector").first()
    assert int(large["deviation"]) > 2 ** 50


def nearest(vectors, ask, count):
    other = [(float(np.sqrt(((v - vectors[ask]) ** 2).sum())), i) for i, v in vectors.items() if i != ask]
    return [(ask, rank, i, pytest.approx(score)) for rank, (score, i) in enumerate(sorted(other)[:count], 1)]


def test_neighbours_equal_brute_force(spark, vectors):
    known = usable([*vectors, [0.0] * 4])
    table = rows(spark, [*vectors, [0.0] * 4])
    known = {i: v for i, v in known.items() if v.any()}
    got = nearest_vectors(table, table.where("id % 50 = 0 OR id >= 500"), count=5).orderBy("query_id", "rank").collect()
    want = [row for ask in known if ask % 50 == 0 or ask >= 500 for row in nearest(known, ask, 5)]
    # The graph is searched approximately: distances are right, and nearly all neighbours are found.
    assert len(got) == len(want)
    assert sum(tuple(g) == w for g, w in zip(got, want)) >= 0.97 * len(want)


def test_neighbours_in_small_tables(spark):
    few = rows(spark, [[1, 0], [0, 1], [1, 0], [0, 0], None])
    got = nearest_vectors(few, few, count=5).orderBy("query_id", "rank").collect()
    assert [tuple(r)[:3] for r in got] == [(0, 1, 2), (0, 2, 1), (1, 1, 0), (1, 2, 2), (2, 1, 0), (2, 2, 1)]
    assert nearest_vectors(few.where("false"), few.where("false")).count() == 0


def test_graph_reaches_clusters_of_near_copies():
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((20, 16)) * 5
    data = np.repeat(centres, 150, axis=0) + rng.standard_normal((3000, 16)) * np.repeat(10.0 ** -np.arange(20), 150)[:, None]
    assert len(data) > SEEDS
    asked = data[::30]
    found = NeighbourGraph(data).nearest(asked, 10, 160)
    apart = ((asked[:, None] - data[None]) ** 2).sum(axis=2)
    limit = np.sort(apart, axis=1)[:, 9]
    # Copies closer than single precision tells apart count as equally near.
    assert (np.take_along_axis(apart, found, 1) <= limit[:, None] + 1e-4).mean() >= 0.95
