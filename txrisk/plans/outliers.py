"""Outlier scores and synthetic frauds over the model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import anomaly, neighbours
from txrisk.operators import models as ml
from txrisk.operators.features import MODEL_INPUTS
from txrisk.plans.features import training_feature_table
from txrisk.plans.training import model_input_matrix
from txrisk.session import job_folder
from txrisk.sources.tables import materialize


def _complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.complete_inputs(training_feature_table(spark, data_dir))


def isolation_forest_scores(spark: SparkSession, data_dir: str, trees: int = 100,
                            sample_size: int = 256) -> DataFrame:
    """Isolation-forest anomaly score of each transaction over its 45 model inputs."""
    rows = materialize(_complete_rows(spark, data_dir).select(
        "transaction_id", "label", *[F.col(c).cast("double").alias(c) for c in MODEL_INPUTS]),
        f"{job_folder(spark, 'isolation_forest')}/inputs")
    return anomaly.isolation_forest(rows, "transaction_id", list(MODEL_INPUTS), trees, sample_size)


def _written_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(model_input_matrix(spark, data_dir), f"{job_folder(spark, 'input_matrix')}/rows")


def local_outlier_factor(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """How isolated each transaction is compared with its ``k`` most similar ones."""
    rows = _written_matrix(spark, data_dir)
    return neighbours.local_outlier_factor(rows, k).join(rows.select("transaction_id", "label"), "transaction_id").select(
        "transaction_id", "label", "lof")


def smote_oversample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """One synthetic fraud for each fraud, between it and one of its five most similar frauds."""
    frauds = _written_matrix(spark, data_dir).where("label = 1")
    return neighbours.interpolated_rows(frauds, 5, seed=seed).select("source_id", "neighbour_id", "u", F.lit(1).alias("label"), "features")
