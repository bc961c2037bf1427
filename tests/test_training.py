import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, same_rows
from tests.conftest import sf_dir
from txrisk.operators import evaluation as ev
from txrisk.operators import models as ml
from txrisk.operators.dependence import Trees, tree_sums, varied_scores
from txrisk.plans import training as tr

DATA = "sf0.01"


def test_class_weights_sql(spark, duck):
    assert_same(tr.class_weights(spark, sf_dir(DATA)), duck.sql(tr.CLASS_WEIGHTS_SQL), keys=["transaction_id"])


def test_split_is_reproducible_and_near_80_20(spark):
    a = tr.train_test_split(spark, sf_dir(DATA))
    b = tr.train_test_split(spark, sf_dir(DATA)).repartition(7)
    assert same_rows(a, b)
    n = a.count()
    share = a.filter(F.col("split") == "train").count() / n
    assert abs(share - 0.8) <= 4 * (0.16 / n) ** 0.5
    rates = {r.split: r for r in tr.split_fraud_rate(spark, sf_dir(DATA)).collect()}
    assert rates["train"].tx_count + rates["test"].tx_count == n


def test_undersample_balances(spark):
    out = tr.undersample(spark, sf_dir(DATA))
    f = out.filter("label = 1").count()
    kept = out.filter("label = 0").count()
    assert out.select("transaction_id").distinct().count() == out.count()
    assert abs(kept - f) <= 4 * f ** 0.5


def test_model_input_matrix_drops_incomplete_rows(spark):
    m = tr.model_input_matrix(spark, sf_dir(DATA))
    assert m.count() == m.select("transaction_id").distinct().count()
    assert m.select(F.size("features").alias("n")).distinct().collect()[0].n == 45


@pytest.mark.parametrize("job", [tr.train_logistic, tr.train_random_forest, tr.train_gbt])
def test_models_rank_well_and_reload_identically(spark, job):
    first = job(spark, sf_dir(DATA))
    again = job(spark, sf_dir(DATA))
    assert same_rows(first, again)
    assert first.filter((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1)).count() == 0
    auc = ev.roc_auc(ev.score_table(first.withColumn("model_name", F.lit("m")))).first().roc_auc
    assert auc >= 0.8


def test_training_job_picks_one_best_and_threshold(spark):
    out = tr.model_training_job(spark, sf_dir(DATA)).collect()
    assert sorted(r.model_name for r in out) == sorted(ml.MODEL_NAMES)
    assert sum(r.is_best for r in out) == 1
    assert all((r.threshold is not None) == r.is_best for r in out)
    assert all(r.roc_auc >= 0.8 for r in out)


def test_linear_contributions_add_up_to_log_odds(spark):
    contrib = tr.linear_contributions(spark, sf_dir(DATA))
    model = tr.trained_model(spark, sf_dir(DATA), "logistic_regression")
    rows = tr.prepared_inputs(spark, sf_dir(DATA))
    lr = model.stages[-1]
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array
    scaled = PipelineModel(stages=model.stages[:-1]).transform(rows).select(vector_to_array("scaled").alias("x"))
    means = scaled.agg(*[F.avg(F.col("x")[i]) for i in range(45)]).first()
    base = lr.intercept + sum(float(c) * m for c, m in zip(lr.coefficients.toArray(), means))
    total = contrib.groupBy("transaction_id").agg(F.sum("contribution").alias("s"))
    odds = ml.log_odds(model, rows)
    worst = total.join(odds, "transaction_id").select(F.max(F.abs(F.col("s") + F.lit(base) - F.col("log_odds")))).first()[0]
    assert worst < 1e-6


def test_partial_dependence_grid(spark):
    out = tr.partial_dependence(spark, sf_dir(DATA)).orderBy("grid_index").collect()
    assert [r.grid_index for r in out] == list(range(1, 20))
    assert all(0 <= r.mean_probability <= 1 for r in out)
    assert [r.value for r in out] == sorted(r.value for r in out)


def test_models_take_assembled_inputs_as_they_take_columns(spark):
    rows = tr.prepared_inputs(spark, sf_dir(DATA))
    vectors = ml.input_vectors(rows, ["transaction_id", "label", "split", "weight"])
    by_column = ml.fit(rows.where("split = 'train'"), "logistic_regression")
    by_vector = ml.fit(vectors.where("split = 'train'"), "logistic_regression")
    want = ml.score(by_column, rows).withColumnRenamed("fraud_probability", "want")
    for model, scored in ((by_column, vectors), (by_vector, rows), (by_vector, vectors)):
        both = ml.score(model, scored).join(want, "transaction_id")
        assert both.count() == rows.count() and both.where("abs(fraud_probability - want) > 1e-9").isEmpty()


@pytest.mark.parametrize("feature", ["amount", "v14", "risk_time_interaction"])
def test_varied_inputs_score_like_rows_with_the_value_replaced(spark, feature):
    model = tr.trained_model(spark, sf_dir(DATA), "random_forest")
    rows = tr.prepared_inputs(spark, sf_dir(DATA))
    values = spark.createDataFrame([(1, 0.5), (2, 90.0)], "grid_index int, value double")
    found = ml.score(model, ml.varied_vectors(rows, feature, values), keep=("grid_index",))
    found = {r.grid_index: (r.n, r.p) for r in found.groupBy("grid_index").agg(
        F.count("*").alias("n"), F.avg("fraud_probability").alias("p")).collect()}
    for at, value in ((1, 0.5), (2, 90.0)):
        want = ml.score(model, rows.withColumn(feature, F.lit(value))).agg(F.count("*"), F.avg("fraud_probability")).first()
        assert found[at] == (want[0], pytest.approx(want[1], abs=1e-12))


@pytest.mark.parametrize("name", ml.MODEL_NAMES)
@pytest.mark.parametrize("feature", ["amount", "v14"])
def test_scores_with_one_input_varied_equal_those_of_changed_rows(spark, name, feature):
    path = tr.saved_model_path(spark, sf_dir(DATA), name)
    rows = tr.prepared_inputs(spark, sf_dir(DATA))
    points = [(1, 90.0), (2, -2.5), (3, 0.5), (4, 0.5), (5, 700.0)]
    values = spark.createDataFrame(points, "point int, value double")
    found = varied_scores(path, rows, feature, values).groupBy("point", "value").agg(
        F.count("*").alias("n"), F.avg("fraud_probability").alias("p"), F.sum(F.col("fraud_probability") ** 2).alias("squares"))
    found = {(r.point, r.value): (r.n, r.p, r.squares) for r in found.collect()}
    assert set(found) == set(points)
    for point, value in points:
        want = ml.score(ml.load(path), rows.withColumn(feature, F.lit(value))).agg(
            F.count("*"), F.avg("fraud_probability"), F.sum(F.col("fraud_probability") ** 2)).first()
        assert found[point, value] == (want[0], pytest.approx(want[1], abs=1e-12), pytest.approx(want[2], rel=1e-9))


def test_each_tree_is_walked_once_for_all_values():
    """A row goes on alone until a split on the varied input parts the values, however many there are."""
    trees = Trees(roots=np.array([0]), feature=np.array([0, 1, -1, -1, -1]), threshold=np.array([1.0, 5.0, np.nan, np.nan, np.nan]),
                  left=np.array([1, 2, 2, 3, 4]), right=np.array([4, 3, 2, 3, 4]), value=np.array([0, 0, 0.25, 0.5, 1.0]))
    sums = tree_sums(trees, np.array([[1.0, 0.0], [2.0, 0.0]]), 1, np.array([4.0, 5.0, 5.5]))
    assert sums.tolist() == [[0.25, 0.25, 0.5], [1.0, 1.0, 1.0]]
