"""Table scans under declared schemas, and the copy-once rule for card rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.schema import CARD_TX, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """Jobs read and write times in UTC (minutes, days and hours are UTC)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def parquet_scan(spark: SparkSession, path: str,
                 schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table, under ``schema`` when given (columns pruned to it)."""
    use_utc(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the project tables under its declared schema."""
    return parquet_scan(spark, table_path(data_dir, name), TABLE_SCHEMAS.get(name))


def csv_scan(spark: SparkSession, path: str,
             schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV file with a header. Types are inferred only without a schema."""
    reader = spark.read.option("header", "true")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None,
                 mode: str = "errorifexists") -> None:
    """Write a table as Parquet. By default the path must not exist yet, so
    no earlier data is ever removed; :func:`replace_table` gives a table new content."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, sorted; none if there is no such folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in store.listStatus(folder)) if store.exists(folder) else []


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Make ``df`` the content of the table kept at ``path``, and return it as written.

    Every version has a folder of its own below ``path/versions``. It counts once its
    name stands in ``path/current``, so readers see the old table or the new one,
    never a part, and those at work on the old one can finish. Earlier versions stay.
    """
    spark = df.sparkSession
    names = _folder_names(spark, f"{path}/current")
    name = f"{int(names[-1].split('-')[0]) + 1 if names else 1:08d}-{uuid.uuid4().hex[:8]}"
    parquet_sink(df, f"{path}/versions/{name}", partition_by)
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/current/{name}")
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark, False).close()
    return spark.read.parquet(f"{path}/versions/{name}")


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest content of a table that :func:`replace_table` keeps at ``path``."""
    names = _folder_names(spark, f"{path}/current")
    if not names:
        raise FileNotFoundError(f"no table has been written at {path}")
    return spark.read.parquet(f"{path}/versions/{names[-1]}")


def distinct_transactions(df: DataFrame) -> DataFrame:
    """Card rows with equal transaction_id are re-sent copies: keep one."""
    return df.dropDuplicates(["transaction_id"])


def read_card_tx(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
                 distinct: bool = True) -> DataFrame:
    """card_tx under its declared schema, one row per transaction.

    ``columns`` prunes the scan; copies are identical rows, so de-duplicating
    a projection that keeps transaction_id is the same as de-duplicating rows.
    """
    df = parquet_scan(spark, table_path(data_dir, "card_tx"), CARD_TX)
    if columns is not None:
        keep = ["transaction_id"] + [c for c in columns if c != "transaction_id"]
        df = df.select(*keep)
    return distinct_transactions(df) if distinct else df


def distinct_scores(df: DataFrame) -> DataFrame:
    """Score rows with equal (transaction_id, model_name) are copies: keep one."""
    return df.dropDuplicates(["model_name", "transaction_id"])


def read_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_scores(read_table(spark, data_dir, "model_scores"))


def scored_transactions(scores: DataFrame, card_tx: DataFrame) -> DataFrame:
    """Model scores with the transaction's ts, user_id and amount.

    Both sides must already hold one row per key. The join is on
    transaction_id; Spark shuffles both sides on it (or broadcasts the score
    side when adaptive execution finds it small).
    """
    tx = card_tx.select("transaction_id", "ts", "user_id", "amount")
    return scores.join(tx, "transaction_id", "inner")


def read_scored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_transactions(read_model_scores(spark, data_dir),
                               read_card_tx(spark, data_dir))


def flagged(probability: str = "fraud_probability", threshold: float = 0.7):
    """Alert rule: a score strictly above the threshold."""
    return F.col(probability) > F.lit(threshold)


def input_tag(spark: SparkSession, data_dir: str, *names: str) -> str:
    """A name that changes with the tables' files: their paths, sizes and write times."""
    files = [table_path(data_dir, n) for n in names]
    seen = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(files)
            .select("path", "length", "modificationTime"))
    row = seen.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", F.unix_micros("modificationTime")))).first()
    return f"{row[0]}-{(row[1] or 0) & (1 << 64) - 1:016x}"


def single_csv(rows: DataFrame, folder: str, name: str) -> None:
    """Write ``rows`` as the one CSV file ``folder/name``, with a header; a file already there stays as it is.

    The file appears under its name once it is complete.
    """
    jvm, conf = rows.sparkSession.sparkContext._jvm, rows.sparkSession.sparkContext._jsc.hadoopConfiguration()
    path = lambda *parts: jvm.org.apache.hadoop.fs.Path("/".join(parts))
    target = path(folder, name)
    store = target.getFileSystem(conf)
    if store.exists(target):
        return
    aside = f"_{uuid.uuid4().hex}"  # readers pass over names that begin like this
    rows.repartition(1).write.option("header", "true").csv(f"{folder}/{aside}")
    part = next(n for n in _folder_names(rows.sparkSession, f"{folder}/{aside}") if n.startswith("part-"))
    store.rename(path(folder, aside, part), target)
    store.delete(path(folder, aside), True)


def published(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """The folder of a finished result below ``path``; ``write`` fills a new one if there is none.

    A result counts once its name stands in ``_done``, which is written last,
    so an interrupted attempt is left aside and made anew.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    done = jvm.org.apache.hadoop.fs.Path(f"{path}/_done")
    store = done.getFileSystem(conf)
    names = sorted(f.getPath().getName() for f in store.listStatus(done)) if store.exists(done) else []
    if not names:
        names = [uuid.uuid4().hex]
        write(f"{path}/{names[0]}")
        store.create(jvm.org.apache.hadoop.fs.Path(f"{path}/_done/{names[0]}"), False).close()
    return f"{path}/{names[0]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new ``path`` (Parquet) and read it back.

    Cuts lineage for results that later steps read several times; the path
    should be a new folder in the shared checkpoint folder.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
