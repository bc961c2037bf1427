"""Splitting hot keys so that no key's rows must sit in one task.

Per-card history features are window functions partitioned by card. One
corporate card can hold a large share of all rows, so a plain
``Window.partitionBy("user_id")`` would sort that share in a single task.
``assign_slices`` gives every row a ``_slice``: 0 for ordinary keys (their
whole history stays together) and rising positive numbers for consecutive
time slices of a hot key, cut so that none holds more than ``rows_per_slice``
rows plus those of one instant. Rows at the same time always share a slice,
so RANGE frames over time stay exact inside a slice.

The tables of hot keys and cuts have about one row per ``rows_per_slice``
input rows. Spark broadcasts them when it measures them small, and otherwise
joins by key and splits skewed partitions. Keys are counted first: where none
is hot, no row has to be looked up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.session import job_folder
from txrisk.sources.tables import materialize

SLICE = "_slice"


@dataclass(frozen=True)
class SliceSpec:
    """How per-key histories are split.

    key: the entity whose history is ordered (a card).
    time: an integral, ascending event-time column (seconds or microseconds).
    tiebreak: makes the order total among rows at equal time.
    rows_per_slice: most rows in a slice of a hot key, short of the rows of its
        last instant; keys with more rows than this are split.
    """

    key: str = "user_id"
    time: str = "time_s"
    tiebreak: str = "transaction_id"
    rows_per_slice: int = 1_000_000


def hot_keys(df: DataFrame, spec: SliceSpec) -> DataFrame:
    """Keys with more than ``rows_per_slice`` rows: first time (_t0) and the
    width of equal time spans that hold ``rows_per_slice`` rows on average (_width)."""
    counts = (
        df.groupBy(spec.key)
        .agg(F.count(F.lit(1)).alias("_n"),
             F.min(spec.time).alias("_t0"),
             F.max(spec.time).alias("_t1"))
        .filter(F.col("_n") > F.lit(spec.rows_per_slice))
    )
    span = (F.col("_t1") - F.col("_t0") + F.lit(1)).cast("double")
    width = F.greatest(F.lit(1), F.ceil(span / (F.col("_n") / F.lit(spec.rows_per_slice))))
    return counts.select(spec.key, "_t0", width.cast("long").alias("_width"))


def _span(spec: SliceSpec):
    return F.floor((F.col(spec.time) - F.col("_t0")) / F.col("_width")).cast("long")


def busy_spans(df: DataFrame, hot: DataFrame, spec: SliceSpec) -> DataFrame:
    """Further cuts (_cuts, times) inside the spans of hot keys that hold more
    than ``rows_per_slice`` rows. Works on one count per key and time."""
    times = (df.select(spec.key, spec.time).join(hot, spec.key)
             .groupBy(spec.key, _span(spec).alias("_span"), spec.time).agg(F.count(F.lit(1)).alias("_n")))
    earlier = Window.partitionBy(spec.key, "_span").orderBy(spec.time).rowsBetween(Window.unboundedPreceding, -1)
    piece = F.floor(F.sum("_n").over(earlier) / F.lit(spec.rows_per_slice))
    cuts = times.withColumn("_piece", piece).filter(F.col("_piece") > 0).groupBy(spec.key, "_span", "_piece").agg(
        F.min(spec.time).alias("_cut"))
    return cuts.groupBy(spec.key, "_span").agg(F.collect_list("_cut").alias("_cuts"))


def assign_slices(df: DataFrame, spec: SliceSpec, rows: DataFrame | None = None) -> DataFrame:
    """Add ``_slice`` to ``df``: 0 for ordinary keys, else 1 + the start of the
    row's slice, counted from the key's first time.

    ``rows`` holds the rows that the slices are balanced over, where ``df``
    has other points in time as well; a point before a hot key's first row
    gets a null slice.
    """
    rows = df if rows is None else rows
    hot = materialize(hot_keys(rows, spec), job_folder(df.sparkSession, "hot_keys"))
    if hot.isEmpty():
        return df.withColumn(SLICE, F.lit(0).cast("long"))
    out = df.join(hot, spec.key, "left").withColumn("_span", _span(spec))
    out = out.join(busy_spans(rows, hot, spec), [spec.key, "_span"], "left")
    t = F.col(spec.time)
    start = F.greatest(F.col("_t0") + F.col("_span") * F.col("_width"),
                       F.array_max(F.filter("_cuts", lambda cut: cut <= t)))
    slice_ = F.when(F.col("_t0").isNull(), 0).when(t >= F.col("_t0"), start - F.col("_t0") + 1)
    return out.select(*df.columns, slice_.cast("long").alias(SLICE))
