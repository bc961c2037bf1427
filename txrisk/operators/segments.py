"""Per-card, per-segment and per-merchant profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.timeparts import relative_time_columns


def user_baseline(tx: DataFrame) -> DataFrame:
    """Spending and timing profile per card over the whole extract.

    Both aggregations are keyed by card and combine partial results map-side,
    so a hot card costs no more than its share of the scan.
    """
    parts = relative_time_columns("time_s")
    t = tx.withColumns({"_night": parts["is_night"], "_weekend": parts["is_weekend"],
                        "_hour": F.hour("ts")})
    main = t.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("tx_count"), F.count_if(F.col("label") == 1).alias("fraud_count"),
        F.sum("amount").alias("total_amount"), F.avg("amount").alias("mean_amount"),
        F.stddev_samp("amount").alias("std_amount"), F.max("amount").alias("max_amount"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.avg(F.col("_night").cast("double")).alias("night_share"),
        F.avg(F.col("_weekend").cast("double")).alias("weekend_share"))
    hours = t.groupBy("user_id", "_hour").agg(F.count(F.lit(1)).alias("_n"))
    peak = hours.groupBy("user_id").agg(F.max(F.struct("_n", (-F.col("_hour")).alias("_neg"))).alias("_p"))
    peak = peak.select("user_id", (-F.col("_p._neg")).cast("int").alias("peak_hour"))
    return main.join(peak, "user_id")


def normalised_segment(segment) -> F.Column:
    """Trimmed, lower-case segment; 'unknown' when missing."""
    return F.coalesce(F.lower(F.regexp_replace(segment, r"^\s+|\s+$", "")), F.lit("unknown"))


def peer_group_zscore(tx: DataFrame, holders: DataFrame) -> DataFrame:
    """Deviation of each amount from its card holder's peer segment."""
    seg = holders.select("user_id", normalised_segment(F.col("segment")).alias("segment"))
    t = tx.join(seg, "user_id", "left").withColumn("segment", F.coalesce("segment", F.lit("unknown")))
    stats = t.groupBy("segment").agg(F.avg("amount").alias("peer_mean"),
                                     F.stddev_samp("amount").alias("peer_std"))
    out = t.join(F.broadcast(stats), "segment")  # one row per peer group
    z = F.when(F.col("peer_std") > 0, (F.col("amount") - F.col("peer_mean")) / F.col("peer_std")).otherwise(F.lit(0.0))
    return out.select("transaction_id", "user_id", "segment", "peer_mean", "peer_std", z.alias("peer_zscore"))


def earlier_fraud_rate(tx: DataFrame, key: str, prior_rate: float = 0.01, prior_weight: float = 100.0) -> DataFrame:
    """Add tx_before, fraud_before and the smoothed fraud rate ``risk`` of ``key`` on earlier UTC days.

    Counts are aggregated per (key, day) first; the running totals over
    earlier days run on that small table and are joined back by (key, day).
    Rows without a key are left out.
    """
    t = tx.filter(F.col(key).isNotNull()).withColumn("_day", F.to_date("ts"))
    daily = t.groupBy(key, "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("label") == 1).alias("_f"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.select(key, "_day",
                         F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("long").alias("tx_before"),
                         F.coalesce(F.sum("_f").over(earlier), F.lit(0)).cast("long").alias("fraud_before"))
    out = t.join(daily, [key, "_day"])
    risk = (F.col("fraud_before") + F.lit(prior_rate * prior_weight)) / (F.col("tx_before") + F.lit(prior_weight))
    return out.withColumn("risk", risk).drop("_day")


def merchant_risk(tx: DataFrame) -> DataFrame:
    """Smoothed fraud rate of each transaction's merchant."""
    return earlier_fraud_rate(tx, "merchant_id").select(
        "transaction_id", "merchant_id", "tx_before", "fraud_before", F.col("risk").alias("merchant_risk"))
