"""Profiling of the labelled extract: balance, amount statistics, histograms,
correlations with the label and box-plot statistics.

Every result is a small aggregate computed with partial (map-side)
aggregation; shared ranges are computed once and joined back as a one-row
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.operators.quantiles import exact_quantiles


def dataset_summary(df: DataFrame, column_count: int | None = None) -> DataFrame:
    """Rows, columns, frauds and fraud percentage of one-row-per-transaction ``df``."""
    ncols = column_count if column_count is not None else len(df.columns)
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(ncols).cast("int").alias("column_count"),
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("long").alias("fraud_count"),
    ).withColumn("fraud_pct", F.try_divide(F.col("fraud_count") * F.lit(100.0), F.col("row_count")))


def amount_stats_by_class(df: DataFrame) -> DataFrame:
    return df.groupBy("label").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.avg("amount").alias("mean_amount"),
        F.stddev_samp("amount").alias("std_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )


def approx_quartiles(df: DataFrame, value: str = "amount", accuracy: int = 10000) -> DataFrame:
    """Approximate Q1, median and Q3 (rank error <= n / accuracy) of ``value``."""
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return df.agg(q.alias("_q")).select(
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def _bin_index(x: Column, lo: Column, width: Column, bins: int) -> Column:
    """Bin b (1..bins) with lo + (b-1)w <= x < lo + bw; the maximum goes to the last bin."""
    raw = F.when(width > 0, F.floor((x - lo) / width) + 1).otherwise(F.lit(1))
    b = F.least(F.greatest(raw, F.lit(1)), F.lit(bins))
    # Correct a possible one-bin error of the floating division at the edges.
    b = F.when((b > 1) & (x < lo + (b - 1) * width), b - 1).otherwise(b)
    b = F.when((b < bins) & (x >= lo + b * width), b + 1).otherwise(b)
    return b.cast("int")


def shared_histogram(df: DataFrame, value: str, bins: int, labels=(0, 1)) -> DataFrame:
    """Counts per label in ``bins`` equal-width bins over the shared range of
    ``value``; every (label, bin) row is present, empty bins with 0."""
    x = df.select("label", F.col(value).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    rng = x.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    rng = rng.filter(F.col("lo").isNotNull())
    counts = (x.crossJoin(F.broadcast(rng))
              .withColumn("bin", _bin_index(F.col("_x"), F.col("lo"), F.col("w"), bins))
              .groupBy("label", "bin").agg(F.count(F.lit(1)).alias("tx_count")))
    grid = rng.select(
        "lo", "w", F.explode(F.array(*[F.lit(v) for v in labels])).alias("label")).select(
        "lo", "w", "label", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["label", "bin"], "left")
    return out.select(
        F.col("label").cast("int").alias("label"), F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_start"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_end"),
        F.coalesce(F.col("tx_count"), F.lit(0)).cast("long").alias("tx_count"))


def label_correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of each column with the label over rows where both
    are present; null when either has zero variance. Ranked descending."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        y = F.when(x.isNotNull(), F.col("label").cast("double"))
        cov = F.covar_samp(x, y)
        aggs.append(F.try_divide(cov, F.stddev_samp(x) * F.stddev_samp(y)).alias(c))
    wide = df.agg(*aggs)
    long = wide.unpivot([], cols, "feature", "correlation")
    # At most len(cols) rows: a single-partition window is fine here.
    rank = F.row_number().over(Window.orderBy(F.col("correlation").desc_nulls_last(), "feature"))
    return long.withColumn("rank", rank.cast("int"))


def amount_box_stats(df: DataFrame) -> DataFrame:
    """Per label: exact interpolated quartiles, IQR, whiskers at the furthest
    amounts within 1.5 IQR of the quartiles, and the outlier count."""
    q = exact_quantiles(df, ["label"], "amount", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    x = df.select("label", "amount").filter(F.col("amount").isNotNull())
    # One row per label on the small side: broadcast, so no label-keyed shuffle.
    j = x.join(F.broadcast(q), "label", "inner")
    low_fence = F.col("q1") - F.lit(1.5) * F.col("iqr")
    high_fence = F.col("q3") + F.lit(1.5) * F.col("iqr")
    whiskers = j.groupBy("label").agg(
        F.min(F.when(F.col("amount") >= low_fence, F.col("amount"))).alias("lower_whisker"),
        F.max(F.when(F.col("amount") <= high_fence, F.col("amount"))).alias("upper_whisker"))
    j2 = j.join(F.broadcast(whiskers), "label")
    outliers = j2.groupBy("label").agg(F.sum(F.when(
        (F.col("amount") < F.col("lower_whisker")) | (F.col("amount") > F.col("upper_whisker")), 1
    ).otherwise(0)).cast("long").alias("outlier_count"))
    return (q.join(whiskers, "label").join(outliers, "label")
            .select(F.col("label").cast("int"), "q1", "median", "q3", "iqr", "lower_whisker",
                    "upper_whisker", "outlier_count"))
