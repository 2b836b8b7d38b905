"""Clustering and whitening of vectors against plain NumPy; all vectors are made up for the tests."""

import hashlib

import numpy as np
import pytest

from carestar.llm import centroids, whitening

ODD_VECTORS = [None, [], [1.0, 2.0], [float("nan")] + [0.0] * 63, [float("inf")] + [0.0] * 63, [None] + [0.0] * 63]
SCHEMA = "vec_id long, embedding array<float>, cluster string, n string, x string"


def vectors(spark, points, odd=ODD_VECTORS):
    rows = [(i, point, "own", "own", "own") for i, point in enumerate([p.tolist() for p in points] + odd)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(4)
    own = rng.normal(0, 0.1, (150, 64)) + rng.normal(0, 1, (5, 64))[rng.integers(0, 5, 150)]
    return np.concatenate([own, own[:1].repeat(70, axis=0), np.zeros((3, 64))]).astype(np.float32)


def plain_clusters(points, seed=3):
    x = np.floor(points.astype(float) * 1024).astype(int)
    at = x[sorted(range(len(x)), key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:8]]
    for turn in range(11):
        distance = ((x[:, None] - at) ** 2).sum(axis=2)
        own = distance.argmin(axis=1)
        if turn < 10:
            at = np.array([x[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else at[c]
                           for c in range(len(at))])
    return own, distance.min(axis=1), at


def test_clusters_equal_plain_rounds(spark, points, monkeypatch):
    monkeypatch.setattr(centroids, "ZONE_ROWS", 16)
    own, distance, at = plain_clusters(points)
    rows = centroids.cluster_vectors(vectors(spark, points)).collect()
    assert sorted(row.vec_id for row in rows) == list(range(len(points)))
    for row in rows:
        mine = own == own[row.vec_id]
        assert (row.cluster, row.distance) == (own[row.vec_id], distance[row.vec_id])
        assert (row.cluster_inertia, row.inertia) == (distance[mine].sum(), distance.sum())
        assert row.centroid == at[row.cluster].tolist()


def test_boxes_rule_centroids_out_but_never_the_nearest():
    rng = np.random.default_rng(1)
    at = rng.integers(-1000, 1000, (20, 6))
    zones = [at[c] + rng.integers(-200, 200, (30, 6)) for c in range(20)]
    some = [centroids.box_candidates(zone.min(axis=0), zone.max(axis=0), at) for zone in zones]
    assert sum(map(len, some)) < 200
    for zone, candidates in zip(zones, some):
        distance = ((zone[:, None] - at) ** 2).sum(axis=2)
        assert set(distance.argmin(axis=1)) <= set(candidates)
        assert (centroids.nearest(zone, at)[0] == distance.argmin(axis=1)).all()


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (5, 2)])
def test_curve_visits_neighbouring_cells(dimensions, bits):
    cells = np.indices((1 << bits,) * dimensions).reshape(dimensions, -1).T
    places = centroids.curve_places(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_few_huge_or_no_vectors(spark):
    few = np.array([[1e30] * 64, [-1e30] * 64], np.float32)
    assert {row.distance for row in centroids.cluster_vectors(vectors(spark, few)).collect()} == {0}
    assert centroids.cluster_vectors(vectors(spark, [])).count() == 0
    assert centroids.cluster_vectors(vectors(spark, [], [])).count() == 0


def test_whitened_values_equal_plain_ones(spark, points):
    x = np.floor(points.astype(float) * 64).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    rows = whitening.whiten(vectors(spark, points)).collect()
    assert sorted(row.vec_id for row in rows) == list(range(n))
    values = np.array([row.whitened for row in sorted(rows, key=lambda row: row.vec_id)])
    plain = (x - sums / n) @ axes[:, ::-1][:, :32] / np.sqrt(variances[::-1][:32])
    assert np.allclose(np.abs(values), np.abs(plain), atol=1e-6)
    assert np.allclose(np.cov(values.T, bias=True), np.eye(32), atol=1e-8)
    for row in rows:
        assert row.n == n and row.identity_error < 1e-8
        assert int(row.deviation) == ((n * x[row.vec_id] - sums) ** 2).sum()
        assert np.allclose(row.explained, (variances / variances.sum())[::-1][:32])


def test_rare_and_common_vectors_are_both_joined_back(spark, points, monkeypatch):
    monkeypatch.setattr(whitening, "COMMON", 0.1)
    rows = whitening.whiten(vectors(spark, points)).collect()
    assert sorted(row.vec_id for row in rows) == list(range(len(points)))


def test_whitening_without_variance_or_rows(spark):
    same = whitening.whiten(vectors(spark, np.ones((5, 64), np.float32))).collect()
    assert [(row.deviation, row.whitened, row.identity_error) for row in same] == [(0, [], 0.0)] * 5
    assert whitening.whiten(vectors(spark, [], [None, []])).count() == 0
