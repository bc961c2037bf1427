"""Sampling, training, scoring and model-explanation jobs.

Training reads the training feature table, keeps rows with every model input
present, splits them reproducibly (seed 42), weights classes on the training
split, and writes that model input table once below the job folder so the
iterative learners read Parquet instead of recomputing the feature windows.
Fitted pipelines, the comparison table and the chosen threshold are saved
next to it and reused by later jobs over the same data folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.hashing import uniform01
from txrisk.operators import evaluation as ev
from txrisk.operators import models as ml
from txrisk.operators import sampling as smp
from txrisk.operators.dependence import varied_scores
from txrisk.operators.features import MODEL_INPUTS
from txrisk.operators.quantiles import exact_quantiles
from txrisk.plans.features import training_feature_table
from txrisk.plans.versions import model_versions, use_version, versions_folder
from txrisk.session import job_folder
from txrisk.sources.tables import input_tag, published, read_card_tx

SEED = 42
_TX = "tx AS (SELECT DISTINCT * FROM card_tx)"


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """weight = N / (2 * rows with the same label) over all transactions."""
    tx = read_card_tx(spark, data_dir, ["label"])
    return smp.class_weights(tx).select("transaction_id", "label", "weight")


CLASS_WEIGHTS_SQL = f"""
WITH {_TX}
SELECT transaction_id, label, count(*) OVER () / (2.0 * count(*) OVER (PARTITION BY label)) AS weight FROM tx"""


def train_test_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    tx = read_card_tx(spark, data_dir, ["label"])
    return smp.train_test_split(tx, seed=seed).select("transaction_id", "label", "split")


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Reproducible random split with the same fraud share in both parts."""
    return smp.stratified_split(read_card_tx(spark, data_dir, ["label"]), seed=seed).select("transaction_id", "label", "split")


def split_fraud_rate(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    return smp.split_fraud_rate(smp.train_test_split(read_card_tx(spark, data_dir, ["label"]), seed=seed))


def undersample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """All frauds plus about as many normal rows, as unchanged card_tx rows."""
    return smp.undersample(read_card_tx(spark, data_dir), seed)


def model_input_rows(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Training feature rows with every model input present, with their split."""
    rows = ml.complete_inputs(training_feature_table(spark, data_dir))
    return smp.train_test_split(rows, seed=seed)


def model_input_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 45 inputs per kept transaction, each divided by its sample standard
    deviation over the kept rows."""
    return ml.scaled_input_matrix(ml.complete_inputs(training_feature_table(spark, data_dir)))


def models_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the models fitted to the present state of the extract are kept."""
    return job_folder(spark, "models", run_id=input_tag(spark, data_dir, "card_tx"))


def prepared_inputs(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The written model input table: inputs, label, split and training-split weights."""
    folder = folder or models_folder(spark, data_dir)

    def write(path: str) -> None:
        model_input_rows(spark, data_dir).select(*columns).write.parquet(f"{path}/rows")
        train = spark.read.parquet(f"{path}/rows").filter(F.col("split") == "train")
        smp.label_weights(train).withColumn("split", F.lit("train")).write.parquet(f"{path}/weights")

    columns = ["transaction_id", "label", "split", *MODEL_INPUTS]
    path = published(spark, f"{folder}/model_input", write)
    weights = F.broadcast(spark.read.parquet(f"{path}/weights"))  # one row per label
    return spark.read.parquet(f"{path}/rows").join(weights, ["label", "split"], "left").select(*columns, "weight")


def prepared_vectors(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The written model input table with the inputs as one vector, which fitting and scoring read."""
    folder = folder or models_folder(spark, data_dir)

    def write(path: str) -> None:
        rows = prepared_inputs(spark, data_dir, folder)
        ml.input_vectors(rows, ["transaction_id", "label", "split", "weight"]).write.parquet(f"{path}/rows")

    return spark.read.parquet(f"{published(spark, f'{folder}/input_vectors', write)}/rows")


def saved_model_path(spark: SparkSession, data_dir: str, name: str, folder: str | None = None) -> str:
    """Where ``name``, fitted once on the weighted training split, is saved."""
    folder = folder or models_folder(spark, data_dir)

    def write(path: str) -> None:
        train = prepared_vectors(spark, data_dir, folder).filter(F.col("split") == "train")
        ml.save(ml.fit(train, name, SEED), path)

    return published(spark, f"{folder}/{name}", write)


def trained_model(spark: SparkSession, data_dir: str, name: str, folder: str | None = None):
    return ml.load(saved_model_path(spark, data_dir, name, folder))


def _test_scores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    model = trained_model(spark, data_dir, name)
    test = prepared_vectors(spark, data_dir).filter(F.col("split") == "test")
    return ml.score(model, test)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted logistic regression: test-split scores from the saved model."""
    return _test_scores(spark, data_dir, "logistic_regression")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted random forest: test-split scores from the saved model."""
    return _test_scores(spark, data_dir, "random_forest")


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted gradient-boosted trees: test-split scores from the saved model."""
    return _test_scores(spark, data_dir, "gradient_boosted_trees")


def model_training_job(spark: SparkSession, data_dir: str, versions: str | None = None) -> DataFrame:
    """Fit the three models, compare them on the test split, mark the best
    (highest ROC AUC, earlier name on ties) and its cost-optimal threshold.

    Saves each pipeline, the comparison table and the threshold (with its
    comparison, flag when score >= threshold) below the models folder. A best
    model that was never in use becomes the version in use, in the table ``versions``.
    """
    summary = _summary(spark, data_dir)
    versions = versions or versions_folder(spark, data_dir)
    best = summary.where("is_best").first()
    path = saved_model_path(spark, data_dir, best.model_name)
    used = model_versions(spark, versions)
    if used.where(F.col("path") == path).isEmpty():
        use_version(spark, versions, (used.agg(F.max("version")).first()[0] or 0) + 1, best.model_name, path, best.threshold)
    return summary


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{_comparison(spark, data_dir, models_folder(spark, data_dir))}/summary")


def _comparison(spark: SparkSession, data_dir: str, folder: str) -> str:
    return published(spark, f"{folder}/comparison", lambda output: _compare(spark, data_dir, folder, output))


def _compare(spark: SparkSession, data_dir: str, folder: str, output: str) -> None:
    """Fit and compare the models; write test_scores, threshold and summary below ``output``."""
    prepared_vectors(spark, data_dir, folder)
    # The forest keeps about as much in memory as the other two together, so those are fitted after it, at the same time.
    saved_model_path(spark, data_dir, "random_forest", folder)
    with ThreadPoolExecutor(max_workers=len(ml.MODEL_NAMES)) as pool:
        list(pool.map(lambda name: saved_model_path(spark, data_dir, name, folder), ml.MODEL_NAMES))
    scored = None
    for name in ml.MODEL_NAMES:
        s = _test_scores(spark, data_dir, name).withColumn("model_name", F.lit(name))
        scored = s if scored is None else scored.unionByName(s)
    # Written once: the metrics, the choice of model and the sweep all read it.
    scored.write.mode("errorifexists").parquet(f"{output}/test_scores")
    scored = spark.read.parquet(f"{output}/test_scores")
    table = ev.score_table(scored)
    metrics = (ev.roc_auc(table).join(ev.average_precision(table), "model_name")
               .join(scored.groupBy("model_name").agg(F.count(F.lit(1)).alias("test_rows")), "model_name"))
    best_name = ev.best_model(ev.roc_auc(table)).first()["model_name"]
    threshold = ev.optimal_threshold(ev.threshold_sweep(scored.filter(F.col("model_name") == best_name)))
    threshold.select("model_name", "threshold", "cost", F.lit(">=").alias("comparison")).coalesce(1).write.mode(
        "errorifexists").json(f"{output}/threshold")
    out = metrics.join(threshold.select("model_name", "threshold"), "model_name", "left").select(
        "model_name", "test_rows", "roc_auc", "average_precision",
        (F.col("model_name") == F.lit(best_name)).alias("is_best"), "threshold")
    out.coalesce(1).write.mode("errorifexists").parquet(f"{output}/summary")


def best_model_name(spark: SparkSession, data_dir: str) -> str:
    return _summary(spark, data_dir).filter(F.col("is_best")).first()["model_name"]


def saved_threshold(spark: SparkSession, data_dir: str) -> float:
    folder = models_folder(spark, data_dir)
    return float(spark.read.json(f"{_comparison(spark, data_dir, folder)}/threshold").first()["threshold"])


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model-input row scored by the best saved model."""
    model = trained_model(spark, data_dir, best_model_name(spark, data_dir))
    return ml.score(model, prepared_vectors(spark, data_dir))


def linear_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction and input: the saved logistic model's coefficient times
    the input's deviation from its mean (inputs as the model sees them)."""
    model = trained_model(spark, data_dir, "logistic_regression")
    return ml.linear_contributions(model, prepared_inputs(spark, data_dir))


def partial_dependence(spark: SparkSession, data_dir: str, feature: str = "amount",
                       model_name: str | None = None) -> DataFrame:
    """Mean fraud probability with ``feature`` set to each of its 5th..95th
    percentiles (19 points) for every row, under a saved model."""
    name = model_name or best_model_name(spark, data_dir)
    rows = prepared_inputs(spark, data_dir)
    probs = [i / 20 for i in range(1, 20)]
    q = exact_quantiles(rows, [], feature, probs, [f"p{i}" for i in range(1, 20)])
    grid = q.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("grid_index"), F.col(f"p{i}").alias("value")) for i in range(1, 20)])).alias("g")
    ).select("g.*")
    scored = varied_scores(saved_model_path(spark, data_dir, name), rows, feature, grid)
    return scored.groupBy("grid_index", "value").agg(F.avg("fraud_probability").alias("mean_probability")).select(
        F.col("grid_index").cast("int"), "value", "mean_probability")


def permutation_importance(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """How much ranking quality the best saved model loses on the test split
    when one input's values are shuffled among the rows, for each input."""
    model = trained_model(spark, data_dir, best_model_name(spark, data_dir))
    return ml.permutation_importance(model, prepared_inputs(spark, data_dir).where("split = 'test'"), seed)


def cross_validate(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """k-fold cross-validation of the weighted logistic regression over a
    small grid of regularisation settings on the training split. Folds are a
    hash of transaction_id, so they do not depend on partitioning."""
    train = prepared_inputs(spark, data_dir).filter(F.col("split") == "train").withColumn(
        "fold", F.floor(uniform01(F.col("transaction_id"), "fold") * folds).cast("int"))
    pipe = ml.pipeline("logistic_regression")
    lr = pipe.getStages()[-1]
    grid = (ParamGridBuilder().addGrid(lr.regParam, [0.001, 0.01, 0.1])
            .addGrid(lr.elasticNetParam, [0.0, 0.5]).build())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                              metricName="areaUnderROC", numBins=0)
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=evaluator,
                        foldCol="fold", seed=SEED, parallelism=2)
    fitted = cv.fit(train)
    rows = [(float(m[lr.regParam]), float(m[lr.elasticNetParam]), float(a))
            for m, a in zip(grid, fitted.avgMetrics)]
    best = max(range(len(rows)), key=lambda i: rows[i][2])
    return spark.createDataFrame(
        [(r, e, a, i == best, folds) for i, (r, e, a) in enumerate(rows)],
        "reg_param double, elastic_net_param double, mean_roc_auc double, is_best boolean, folds int")
