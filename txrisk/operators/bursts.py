"""Rapid-fire runs on one card: consecutive transactions at most ``gap``
apart. Uses the sliced history layout (see :mod:`txrisk.operators.history`)
so a hot card's runs are found without sorting all its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.operators.history import CTX, history_window, with_context
from txrisk.operators.skew import SLICE, SliceSpec, assign_slices

_T = "_t_us"


def with_run_start(df: DataFrame, gap_seconds: float = 2.0, key: str = "user_id",
                   rows_per_slice: int = 1_000_000) -> DataFrame:
    """Add ``run_start_us``: event time (microseconds) of the first row of the
    run each row belongs to. A run breaks where consecutive times (ordered by
    ts, then transaction_id) differ by more than ``gap_seconds``."""
    spec = SliceSpec(key=key, time=_T, tiebreak="transaction_id", rows_per_slice=rows_per_slice)
    cols = df.columns
    base = df.withColumn(_T, F.unix_micros("ts"))
    rows = with_context(assign_slices(base, spec), spec, 1)
    w = history_window(spec)
    prev = F.lag(_T).over(w)
    brk = prev.isNull() | (F.col(_T) - prev > F.lit(int(gap_seconds * 1_000_000)))
    rows = rows.withColumn("_start", F.when(brk, F.col(_T)))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_run", F.max(F.when(~F.col(CTX), F.col("_start"))).over(running))
    per_slice = (rows.filter((F.col(SLICE) > 0) & ~F.col(CTX)).groupBy(key, SLICE)
                 .agg(F.max("_start").alias("_m")))
    before = Window.partitionBy(key).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.select(key, SLICE, F.max("_m").over(before).alias("_carry"))
    rows = rows.filter(~F.col(CTX)).join(carried, [key, SLICE], "left")
    start = F.greatest(F.col("_run"), F.col("_carry"))
    return rows.select(*cols, start.alias("run_start_us"))


def attack_bursts(df: DataFrame, gap_seconds: float = 2.0, min_size: int = 5,
                  rows_per_slice: int = 1_000_000) -> DataFrame:
    """One row per run of at least ``min_size`` transactions."""
    runs = with_run_start(df, gap_seconds, rows_per_slice=rows_per_slice)
    agg = runs.groupBy("user_id", "run_start_us").agg(
        F.min("ts").alias("burst_start"), F.max("ts").alias("burst_end"),
        F.count(F.lit(1)).alias("tx_count"), F.sum("amount").alias("total_amount"),
        F.count_if(F.col("label") == 1).alias("fraud_count"))
    return agg.filter(F.col("tx_count") >= min_size).select(
        "user_id", "burst_start", "burst_end", "tx_count", "total_amount", "fraud_count")


def in_burst_flag(df: DataFrame, gap_seconds: float = 2.0, min_size: int = 5,
                  rows_per_slice: int = 1_000_000) -> DataFrame:
    """Add ``in_burst`` (1 when the row belongs to a run of at least ``min_size``)."""
    runs = with_run_start(df, gap_seconds, rows_per_slice=rows_per_slice)
    sizes = runs.groupBy("user_id", "run_start_us").agg(F.count(F.lit(1)).alias("_size"))
    out = runs.join(sizes, ["user_id", "run_start_us"], "inner")
    return out.withColumn("in_burst", F.when(F.col("_size") >= min_size, 1).otherwise(0)).drop(
        "_size", "run_start_us")
