"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.session import job_folder
from txrisk.sources.tables import materialize, table_path

#: White space as the text operators split on it: space, tab and line ends.
SPACES = r"[\x20\x09-\x0D]+"


def read_texts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table with only the columns named."""
    return spark.read.parquet(table_path(data_dir, "documents")).select(*columns)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint storage and read it back."""
    return materialize(df, job_folder(df.sparkSession, name))
