"""When to retrain, and scoring on schedule with the model version in use."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.operators import models as ml
from txrisk.operators import monitoring as mon
from txrisk.plans.behaviour import drift_psi_kl
from txrisk.plans.training import best_model_name, model_training_job, prepared_vectors, saved_model_path, saved_threshold
from txrisk.plans.versions import model_versions, use_version, version_in_use, versions_folder
from txrisk.session import job_folder
from txrisk.sources.tables import materialize, read_scored_transactions
from txrisk.streaming.feed import path_exists


def retraining_signals(health: DataFrame, drift: DataFrame, recent_days: int = 3, max_drop: float = 0.05,
                       psi_limit: float = 0.2) -> DataFrame:
    """Per model: F1 of its latest days with rows and of the days before, the
    input that drifted most, and whether either calls for retraining.

    ``health`` has one row per model and day, ``drift`` one per input.
    """
    age = F.row_number().over(Window.partitionBy("model_name").orderBy(F.col("day").desc()))
    days = health.withColumn("_recent", age <= recent_days)

    def f1(recent: bool):
        tp, fp, fn = [F.sum(F.when(F.col("_recent") == recent, F.col(c))) for c in ("tp", "fp", "fn")]
        return F.when(tp == 0, 0.0).otherwise(2 * tp / (2 * tp + fp + fn))

    models = days.groupBy("model_name").agg(f1(False).alias("f1_earlier"), f1(True).alias("f1_recent"))
    most = drift.where("psi is not null").agg(
        F.max("psi").alias("max_psi"), F.min_by("feature", F.struct(-F.col("psi"), "feature")).alias("drift_feature"))
    due = (F.col("f1_earlier") - F.col("f1_recent") > max_drop) | (F.col("max_psi") > psi_limit)
    return models.crossJoin(F.broadcast(most)).withColumn("retrain", F.when(due, 1).otherwise(0))  # most: one row


def retraining_job(spark: SparkSession, data_dir: str, max_drop: float = 0.05, psi_limit: float = 0.2,
                   versions: str | None = None) -> DataFrame:
    """Retrain when a model's F1 fell by more than ``max_drop`` or an input's
    distribution moved by more than ``psi_limit``, and put the new best model
    to use as the next version. Returns the signals as they were before.
    """
    versions = versions or versions_folder(spark, data_dir)
    signals = retraining_signals(mon.model_health(read_scored_transactions(spark, data_dir)),
                                 drift_psi_kl(spark, data_dir), max_drop=max_drop, psi_limit=psi_limit)
    signals = materialize(signals, job_folder(spark, "retraining"))
    if not signals.where("retrain = 1").isEmpty():
        name = best_model_name(spark, data_dir)
        last = model_versions(spark, versions).agg(F.max("version")).first()[0] or 0
        use_version(spark, versions, last + 1, name, saved_model_path(spark, data_dir, name), saved_threshold(spark, data_dir))
    return signals


def scheduled_scoring_job(spark: SparkSession, data_dir: str, versions: str | None = None, scores: str | None = None) -> DataFrame:
    """Score the transactions that the model version in use has not scored yet, and return its scores of all.

    Scores are kept by version in the table at ``scores``, by default below
    ``spark.checkpoint.dir``, and never change: after an earlier version is
    restored its scores are there again, and only newer transactions are added.
    Where no model has been put to use yet, the training job provides the first.
    """
    versions = versions or versions_folder(spark, data_dir)
    scores = scores or job_folder(spark, "scheduled_scores", run_id=hashlib.sha256(data_dir.encode()).hexdigest()[:16])
    if version_in_use(spark, versions) is None:
        model_training_job(spark, data_dir, versions)
    version = version_in_use(spark, versions)
    table = f"{scores}/version={version.version}"
    rows = prepared_vectors(spark, data_dir)
    wanted = rows.select("transaction_id")
    if path_exists(spark, table):
        rows = rows.join(spark.read.parquet(table).select("transaction_id"), "transaction_id", "left_anti")
    new = ml.score(ml.load(version.path), rows, keep=("transaction_id",)).select("transaction_id", "fraud_probability")
    new.withColumn("is_fraud", (F.col("fraud_probability") >= version.threshold).cast("int")).write.mode("append").parquet(table)
    return spark.read.parquet(table).join(wanted, "transaction_id", "left_semi").select(
        "transaction_id", F.lit(f"v{version.version}").alias("model_version"), "fraud_probability", "is_fraud")
