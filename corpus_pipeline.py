"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes
every stage's result as Parquet to the shared checkpoint folder and hands what
it reads back to the next. All stages but the last return the columns of
``documents``, and keep one row or none per document.

Stages judge rows, not ids: a row without an id, or one that shares its id with
others, stays or goes by its own text. Of repeated rows one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import written
from txrisk.llm.decontaminate import find_leaks, read_benchmark
from txrisk.llm.language_id import identify, train
from txrisk.llm.packing import describe_packing, pack_documents, read_ranks
from txrisk.llm.simhash import near_duplicates
from txrisk.llm.substring_dedup import remove_repeats
from txrisk.sources.tables import table_path


#: More rows than any one file has.
FILE_ROWS = 1 << 40


def numbered(docs: DataFrame) -> DataFrame:
    """``docs``, read from files, with a number of its own for every row in ``__row``.

    A number says which file holds the row and where, so it is the same whenever
    ``docs`` is read again, however its files are dealt to tasks by then.
    """
    paths = sorted(row[0] for row in docs.select("_metadata.file_path").distinct().toLocalIterator())
    files = docs.sparkSession.createDataFrame([(p, k * FILE_ROWS) for k, p in enumerate(paths)], "__file string, __first long")
    placed = docs.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__index"))
    return placed.join(F.broadcast(files), "__file").select(*docs.columns, (F.col("__first") + F.col("__index")).alias("__row"))


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a known language; the others go."""
    rows = numbered(docs)
    labelled = rows.select(F.col("__row").alias("doc_id"), "text", F.col("lang").isNotNull().alias("labelled"))
    found = identify(labelled, train(docs.select("text", "lang")))
    rejected = found.where(~F.col("accepted")).select(F.col("doc_id").alias("__row"))
    return rows.join(rejected, "__row", "left_anti").select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the least id, of each group of near-duplicates."""
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text")).select(F.col("doc_id").alias("__row"), "component_id")
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))  # rows without an id come last
    kept = rows.select("__row", "doc_id").join(groups, "__row").groupBy("component_id").agg(least.alias("least"))
    return rows.join(kept.select(F.col("least.__row").alias("__row")), "__row", "left_semi").select(docs.columns)


def substring_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier place has; those with no word left go."""
    cut = written(remove_repeats(docs), "cut-texts")  # or the filter below would cut every text again for each of its terms
    gone = F.col("removed_spans").isNotNull() & (F.trim(F.regexp_replace("text", r"\s+", " ")) == "")
    return cut.where(~gone).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = numbered(docs)
    leaks = find_leaks(rows.select(F.col("__row").alias("doc_id"), "text"), read_benchmark(spark, data_dir))
    return rows.join(leaks.select(F.col("doc_id").alias("__row")).distinct(), "__row", "left_anti").select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 1,024 tokens."""
    return describe_packing(pack_documents(docs.select("doc_id", "text"), read_ranks()))


STAGES = [
    ("language ID", language_id),
    ("SimHash near-dedup", near_dedup),
    ("substring dedup", substring_dedup),
    ("benchmark decontamination", decontamination),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
