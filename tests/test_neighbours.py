"""Nearest neighbours, outlier factors and synthetic rows against brute force."""

import numpy as np
import pytest

from tests.conftest import sf_dir
from txrisk.operators import neighbours
from txrisk.plans import outliers, training

SCHEMA = "transaction_id string, features array<double>, near int"


def brute_force(x, k):
    distance = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    np.fill_diagonal(distance, np.inf)
    order = np.argsort(distance, axis=1, kind="stable")[:, :k]
    return order, np.take_along_axis(distance, order, axis=1)


def plain_outlier_factor(x, k):
    near, distance = brute_force(x, k)
    density = 1 / (np.maximum(distance, distance[near, -1]).mean(axis=1) + 1e-10)
    return density[near].mean(axis=1) / density


def frame(spark, x):
    return spark.createDataFrame([(f"r{k:04d}", row.tolist(), 1) for k, row in enumerate(x)], SCHEMA)


@pytest.mark.parametrize("sizes", [(1024, 4096, 16_384), (100, 30, 200)])
def test_neighbours_equal_brute_force_within_the_probed_cells(spark, monkeypatch, sizes):
    for name, value in zip(("CELL_ROWS", "BLOCK_ROWS", "BLOCK_QUERIES"), sizes):
        monkeypatch.setattr(neighbours, name, value)
    x = np.random.default_rng(3).normal(size=(700, 6))
    found = {r.id: r.near for r in neighbours.nearest_neighbours(frame(spark, x), 7).collect()}
    near, distance = brute_force(x, 7)
    assert len(found) == len(x)
    for k in range(len(x)):
        assert [n.id for n in found[f"r{k:04d}"]] == [f"r{j:04d}" for j in near[k]]
        assert np.allclose([n.distance for n in found[f"r{k:04d}"]], distance[k])


def test_nearest_of_many_points():
    x = np.random.default_rng(5).normal(size=(3001, 8))
    x[7] = x[2999]
    places, distances = neighbours.nearest(x[:40], x, 6)
    expected = np.sort(np.sqrt(((x[:40, None] - x[None]) ** 2).sum(axis=2)), axis=1)[:, :6]
    assert np.allclose(distances, expected)
    assert all(len(set(p)) == 6 for p in places.tolist())


def test_a_row_is_sent_to_few_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 20)
    sent = spark.sparkContext.accumulator(0)
    search = neighbours._search_block

    def counted(k):
        def run(rows):
            sent.add(len(rows))
            return search(k)(rows)
        return run

    monkeypatch.setattr(neighbours, "_search_block", counted)
    x = np.random.default_rng(6).normal(size=(2000, 4))
    assert neighbours.nearest_neighbours(frame(spark, x), 5).count() == len(x)
    assert len(x) < sent.value <= 3 * len(x)


def test_many_cells_find_nearly_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 50)
    x = np.random.default_rng(4).normal(size=(2000, 4))
    near, _ = brute_force(x, 5)
    found = {r.id: {n.id for n in r.near} for r in neighbours.nearest_neighbours(frame(spark, x), 5).collect()}
    assert np.mean([f"r{j:04d}" in found[f"r{k:04d}"] for k in range(len(x)) for j in near[k]]) > 0.95


def test_copies_and_few_rows(spark):
    same = frame(spark, np.ones((30, 3)))
    assert all([n.distance for n in r.near] == [0.0] * 4 and r.id not in {n.id for n in r.near}
               for r in neighbours.nearest_neighbours(same, 4).collect())
    assert all(abs(r.lof - 1) < 1e-9 for r in neighbours.local_outlier_factor(same, 4).collect())
    assert [len(r.near) for r in neighbours.nearest_neighbours(same.limit(2), 4).collect()] == [1, 1]
    assert [r.lof for r in neighbours.local_outlier_factor(same.limit(1), 4).collect()] == [None]
    assert neighbours.interpolated_rows(same.limit(1)).count() == neighbours.interpolated_rows(same.limit(0)).count() == 0


def test_outlier_factors_of_transactions(spark):
    rows = training.model_input_matrix(spark, sf_dir()).toPandas()
    expected = dict(zip(rows.transaction_id, plain_outlier_factor(np.array(rows.features.tolist()), 20)))
    found = outliers.local_outlier_factor(spark, sf_dir()).toPandas()
    assert len(found) == len(expected)
    assert np.allclose(found.lof, found.transaction_id.map(expected))
    assert found[found.label == 1].lof.mean() > found[found.label == 0].lof.mean()


def test_synthetic_frauds(spark):
    rows = training.model_input_matrix(spark, sf_dir()).where("label = 1").toPandas()
    x = np.array(rows.features.tolist())
    near, _ = brute_force(x, 5)
    place = {t: k for k, t in enumerate(rows.transaction_id)}
    made = outliers.smote_oversample(spark, sf_dir()).collect()
    assert sorted(r.source_id for r in made) == sorted(rows.transaction_id)
    for r in made:
        a, b = place[r.source_id], place[r.neighbour_id]
        assert b in near[a] and 0 <= r.u <= 1 and r.label == 1
        assert np.allclose(r.features, x[a] + r.u * (x[b] - x[a]))
    assert len({round(r.u, 6) for r in made}) > len(made) / 2
