"""Streaming sources and the end-of-input marker.

A bounded replay (a folder of feed files, or a topic read to its current
end) closes every event-time window and session only when the watermark
passes it. At the end of a replay, :func:`write_end_marker` adds one control
row whose event time is far in the future; the next micro-batch moves the
watermark past everything, so each window is emitted once, final. Pipelines
drop the marker with :func:`live`, a filter on the event-time column that
Spark evaluates after the watermark (filters on other columns may be pushed
below it, so the marker carries harmless values in every column).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.schema import FEED
from txrisk.sources.tables import table_path

END_OF_INPUT = dt.datetime(9999, 12, 30)
LIVE_BOUND = dt.datetime(9999, 1, 1)
END_TOPIC = "_end_of_input"
# Lateness that keeps every event of a bounded replay (no event is dropped).
REPLAY_LATENESS = "36500 days"


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Start streaming queries in here that keep state by key.

    Their state lies in RocksDB, on disk beside the executors, so it may outgrow their
    memory. Rows may be sorted within a task before they reach the state,
    which Spark otherwise takes for a sort of the endless stream and refuses.
    A query remembers the store it began with in its checkpoint.
    """
    settings = {"spark.sql.streaming.stateStore.providerClass":
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                "spark.sql.streaming.unsupportedOperationCheck": "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def live(time_col: str) -> Column:
    """True for real rows; false for the end-of-input marker."""
    return F.col(time_col) < F.lit(LIVE_BOUND)


def feed_stream(spark: SparkSession, data_dir: str, table: str = "tx_messages",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The message feed as a stream of files under the declared feed schema.

    The table may be one file or a folder of files, to which more may be added.
    """
    path = table_path(data_dir, table)
    if is_folder(spark, path):
        return table_stream(spark, path, FEED, max_files_per_trigger)
    reader = spark.readStream.schema(FEED).option("pathGlobFilter", f"{table}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(data_dir)


def kafka_feed_stream(spark: SparkSession, bootstrap_servers: str, topic: str = "transactions",
                      starting_offsets: str = "earliest") -> DataFrame:
    """The message feed from Kafka, renamed to the feed schema (needs the
    Spark Kafka connector on the classpath)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(
        F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"), "topic", F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"))


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _marker_value(field: T.StructField):
    t = field.dataType
    if isinstance(t, T.TimestampType):
        return END_OF_INPUT
    if isinstance(t, T.StringType):
        return END_TOPIC
    if isinstance(t, T.BinaryType):
        return bytearray(b'{"timestamp": "9999-12-30T00:00:00"}')
    if isinstance(t, T.BooleanType):
        return False
    if isinstance(t, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return -1
    if isinstance(t, (T.DoubleType, T.FloatType)):
        return 0.0
    if isinstance(t, T.DateType):
        return END_OF_INPUT.date()
    return None


def end_marker(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One control row: far-future times, placeholder values elsewhere."""
    return spark.createDataFrame([tuple(_marker_value(f) for f in schema.fields)], schema)


def write_end_marker(spark: SparkSession, control_dir: str, schema: T.StructType) -> None:
    end_marker(spark, schema).coalesce(1).write.mode("append").parquet(control_dir)


def with_control(spark: SparkSession, stream: DataFrame, control_dir: str,
                 schema: T.StructType) -> DataFrame:
    """``stream`` plus the rows of the control folder (the end marker, once written)."""
    control = spark.readStream.schema(schema).parquet(control_dir)
    return stream.unionByName(control)


def ensure_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(p) and store.getFileStatus(p).isDirectory()
