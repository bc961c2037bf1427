"""Permutation importance, retraining signals and model versions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from txrisk.operators import models as ml
from txrisk.operators.features import MODEL_INPUTS
from txrisk.plans import retraining as rt
from txrisk.plans import training as tr
from txrisk.plans.versions import model_versions, restore_version, use_version, version_in_use


def test_places_are_a_permutation_whatever_the_partitioning(spark):
    rows = spark.range(500).select(F.col("id").cast("string").alias("transaction_id"))
    a = {r.transaction_id: r._place for r in ml.random_places(rows, "s", buckets=16).collect()}
    b = {r.transaction_id: r._place for r in ml.random_places(rows.repartition(7), "s", buckets=16).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 501))
    assert a != {r.transaction_id: r._place for r in ml.random_places(rows, "t", buckets=16).collect()}


def test_importance_of_used_and_unused_inputs(spark):
    model = tr.trained_model(spark, sf_dir(), "logistic_regression")
    test = tr.prepared_inputs(spark, sf_dir()).where("split = 'test'")
    found = {r.feature: r for r in ml.permutation_importance(model, test).collect()}
    assert sorted(found) == sorted(MODEL_INPUTS) and sorted(r.rank for r in found.values()) == list(range(1, 46))
    unused = [c for c, k in zip(MODEL_INPUTS, model.stages[-1].coefficients.toArray()) if k == 0]
    assert unused and all(found[c].importance == 0 for c in unused)
    assert max(r.importance for r in found.values()) > 0
    assert len({r.base_auc for r in found.values()}) == 1


def _signals(spark, days, psi):
    """Made-up daily confusion counts (tp, fp, fn) of one model, and drift of two inputs."""
    health = spark.createDataFrame([("m", dt.date(2026, 3, 1 + k), *c) for k, c in enumerate(days)],
                                   "model_name string, day date, tp long, fp long, fn long")
    drift = spark.createDataFrame([("b", psi), ("a", psi), ("c", None)], "feature string, psi double")
    return rt.retraining_signals(health, drift).first()


@pytest.mark.parametrize("days,psi,earlier,recent,due", [
    ([(8, 1, 1), (4, 1, 1), (4, 1, 1), (4, 1, 1)], 0.1, 16 / 18, 24 / 30, 1),
    ([(8, 2, 2), (8, 2, 2), (8, 2, 2), (8, 2, 2)], 0.2, 0.8, 0.8, 0),
    ([(8, 2, 2), (8, 2, 2), (8, 2, 2), (8, 2, 2)], 0.3, 0.8, 0.8, 1),
    ([(0, 0, 0), (0, 3, 0)], None, None, 0.0, 0),
])
def test_signals(spark, days, psi, earlier, recent, due):
    row = _signals(spark, days, psi)
    assert row.f1_earlier == (earlier if earlier is None else pytest.approx(earlier))
    assert row.f1_recent == pytest.approx(recent)
    assert (row.retrain, row.drift_feature) == (due, None if psi is None else "a")


def test_scheduled_scores_follow_the_version_in_use(spark, tmp_path):
    versions, scores = str(tmp_path / "versions"), str(tmp_path / "scores")
    run = lambda folder: {r.transaction_id: r for r in rt.scheduled_scoring_job(spark, folder, versions, scores).collect()}
    first = run(sf_dir())
    best = {r.transaction_id: r.fraud_probability for r in tr.score_transactions(spark, sf_dir()).collect()}
    threshold = tr.saved_threshold(spark, sf_dir())
    assert {t: r.fraud_probability for t, r in first.items()} == best
    assert all(r.model_version == "v1" and r.is_fraud == (r.fraud_probability >= threshold) for r in first.values())
    assert run(sf_dir()) == first
    assert spark.read.parquet(f"{scores}/version=1").count() == len(first)  # the second run added none

    other = tr.saved_model_path(spark, sf_dir(), "logistic_regression" if version_in_use(spark, versions).model_name != "logistic_regression" else "random_forest")
    use_version(spark, versions, 2, "another", other, 0.5)
    second = run(sf_dir())
    assert {r.model_version for r in second.values()} == {"v2"} and second.keys() == first.keys()
    assert any(second[t].fraud_probability != first[t].fraud_probability for t in first)
    restore_version(spark, versions, 1)
    assert run(sf_dir()) == first
    more = run(sf_dir("odd"))  # other transactions, scored by the restored version
    assert more and {r.model_version for r in more.values()} == {"v1"}


def test_versions_stay_and_come_back(spark, tmp_path):
    folder = str(tmp_path / "versions")
    rt.retraining_job(spark, sf_dir(), max_drop=9.0, psi_limit=99.0, versions=folder)
    assert version_in_use(spark, folder) is None
    for expected in (1, 2):
        assert rt.retraining_job(spark, sf_dir(), psi_limit=-1.0, versions=folder).where("retrain = 1").count() == 3
        assert version_in_use(spark, folder).version == expected
    restore_version(spark, folder, 1)
    assert version_in_use(spark, folder).version == 1
    assert model_versions(spark, folder).where("version = 2").count() == 1
