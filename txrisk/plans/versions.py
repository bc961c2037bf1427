"""Versions of the saved model.

A versions table records each model put to use, by appending a row; restoring
an earlier version appends it again. Models themselves are never replaced.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import models as ml
from txrisk.session import job_folder
from txrisk.streaming.feed import path_exists

VERSIONS = "version int, model_name string, path string, threshold double, in_use_since timestamp"


def versions_folder(spark: SparkSession, data_dir: str) -> str:
    return job_folder(spark, "model_versions", run_id=hashlib.sha256(data_dir.encode()).hexdigest()[:16])


def model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every model put to use, by time."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], VERSIONS)
    return spark.read.schema(VERSIONS).parquet(folder)


def version_in_use(spark: SparkSession, folder: str) -> Row | None:
    return model_versions(spark, folder).orderBy(F.col("in_use_since").desc()).first()


def use_version(spark: SparkSession, folder: str, version: int, name: str, path: str, threshold: float) -> None:
    """Record that a model is put to use from now on."""
    row = (version, name, path, threshold, dt.datetime.now(dt.timezone.utc))
    spark.createDataFrame([row], VERSIONS).coalesce(1).write.mode("append").parquet(folder)


def restore_version(spark: SparkSession, folder: str, version: int) -> PipelineModel:
    """Put an earlier version back to use, and load it."""
    row = model_versions(spark, folder).where(F.col("version") == version).first()
    if row is None:
        raise ValueError(f"no model version {version} in {folder}")
    use_version(spark, folder, version, row.model_name, row.path, row.threshold)
    return ml.load(row.path)
