"""Class balance: weights, undersampling and a reproducible split.

Draws are a fixed function of transaction_id and a seed (see
:func:`txrisk.functions.hashing.uniform01`), so results do not depend on
partitioning or row order. Class counts are a two-row aggregate joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.hashing import uniform01


def _class_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("label").agg(F.count(F.lit(1)).alias("_class_n"))


def label_weights(df: DataFrame, weight_col: str = "weight") -> DataFrame:
    """Per label, N / (2 * rows of the label): each class carries half the weight."""
    counts = _class_counts(df)
    total = counts.agg(F.sum("_class_n").alias("_all"))
    return counts.crossJoin(total).select(
        "label", (F.col("_all") / (F.lit(2.0) * F.col("_class_n"))).alias(weight_col))


def class_weights(df: DataFrame, weight_col: str = "weight") -> DataFrame:
    """Add each row's class weight."""
    return df.join(F.broadcast(label_weights(df, weight_col)), "label", "left")  # one row per label value


def train_test_split(df: DataFrame, train_share: float = 0.8, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """'train' with probability ``train_share``, else 'test'; not stratified."""
    u = uniform01(F.col("transaction_id"), seed)
    return df.withColumn(split_col, F.when(u < F.lit(train_share), "train").otherwise("test"))


def stratified_split(df: DataFrame, train_share: float = 0.8, seed: int = 42, buckets: int = 65_536) -> DataFrame:
    """Add ``split``: of each label's n rows, the floor(train_share * n) with the lowest draws train, the others test.

    Draws are ranked inside narrow ranges of them; running totals over the
    ranges, at most ``buckets`` a label, complete the ranks.
    """
    drawn = df.withColumn("_u", uniform01(F.col("transaction_id"), seed)).withColumn("_b", F.floor(F.col("_u") * buckets))
    counts = drawn.groupBy("label", "_b").agg(F.count(F.lit(1)).alias("_n"))
    label = Window.partitionBy("label")
    counts = counts.select(
        "label", "_b", F.sum("_n").over(label).alias("_all"),
        (F.sum("_n").over(label.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_before"))
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("label", "_b").orderBy("_u", "transaction_id"))
    size = F.floor(F.col("_all") * train_share + 1e-9)  # 0.8 * n may fall just short of a whole number
    return (drawn.join(counts, ["label", "_b"]).withColumn("_rank", rank)
            .withColumn("split", F.when(F.col("_rank") <= size, "train").otherwise("test"))
            .drop("_u", "_b", "_all", "_before", "_rank"))


def split_fraud_rate(split: DataFrame, split_col: str = "split") -> DataFrame:
    return split.groupBy(split_col).agg(
        F.count(F.lit(1)).alias("tx_count"), F.avg(F.col("label").cast("double")).alias("fraud_rate"))


def undersample(df: DataFrame, seed: int = 42) -> DataFrame:
    """Every fraud row, plus each normal row kept with probability frauds / normals."""
    rates = df.agg(
        F.try_divide(F.count_if(F.col("label") == 1).cast("double"),
                     F.count_if(F.col("label") != 1).cast("double")).alias("_rate"))
    u = uniform01(F.col("transaction_id"), f"undersample-{seed}")
    kept = df.crossJoin(F.broadcast(rates)).filter(
        (F.col("label") == 1) | (u < F.coalesce(F.col("_rate"), F.lit(0.0))))
    return kept.drop("_rate")
