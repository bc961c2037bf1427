"""Exact quantiles without gathering a group into one task.

Spark's exact ``percentile`` keeps every value of a group in one buffer, so
the normal class (almost all rows) would sit in one task. Here equal values
are counted first and fall into narrow ranges of values. Running totals over
the ranges tell which of them hold the wanted ranks, and only the values of
those ranges are ranked.

Quantiles use linear interpolation at 0-based position p * (n - 1).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges per e-fold of 1 + |value|: each spans about 1 / 30,000 of its values' size.
RANGES = 30_000


def _range_of(value: Column, ranges: int) -> Column:
    """The number of a value's range; rises with the value, NaN last."""
    at = F.floor(F.signum(value) * F.log1p(F.abs(value)) * ranges)
    return F.when(F.isnan(value), F.lit((1 << 63) - 1)).otherwise(at)


def exact_quantiles(df: DataFrame, group_cols: list[str], value: str, probs: list[float],
                    names: list[str] | None = None, ranges: int = RANGES) -> DataFrame:
    """One row per group with at least one non-null ``value``: group columns,
    ``n`` and one column per probability (named by ``names``)."""
    names = names or [f"q{int(round(p * 1000))}" for p in probs]
    if not group_cols:
        return exact_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], value, probs, names, ranges).drop("_all")
    values = df.select(*group_cols, F.col(value).cast("double").alias("_x")).where("_x is not null")
    counts = values.groupBy(*group_cols, _range_of(F.col("_x"), ranges).alias("_range"), "_x").agg(F.count(F.lit(1)).alias("_c"))

    group = Window.partitionBy(*group_cols)
    sizes = counts.groupBy(*group_cols, "_range").agg(F.sum("_c").alias("_size")).select(
        *group_cols, "_range", "_size", F.sum("_size").over(group).alias("n"),
        (F.sum("_size").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size")).alias("_before"))
    # interpolation needs the values at the ranks below and above each position
    positions = [F.lit(p) * (F.col("n") - 1) for p in probs]
    ranks = [rank for at in positions for rank in (F.floor(at), F.ceil(at))]
    holds = F.exists(F.array(*ranks), lambda r: (r >= F.col("_before")) & (r < F.col("_before") + F.col("_size")))

    in_range = Window.partitionBy(*group_cols, "_range").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (counts.join(sizes.where(holds), [*group_cols, "_range"])
              .withColumn("_end", F.col("_before") + F.sum("_c").over(in_range)))
    at_rank = lambda r: F.max(F.when((r >= F.col("_end") - F.col("_c")) & (r < F.col("_end")), F.col("_x")))
    found = ranked.groupBy(*group_cols, "n").agg(*[at_rank(r).alias(f"_v{k}") for k, r in enumerate(ranks)])
    return found.select(*group_cols, "n", *[
        (F.col(f"_v{2 * j}") + (F.col(f"_v{2 * j + 1}") - F.col(f"_v{2 * j}")) * (at - F.floor(at))).alias(name)
        for j, (at, name) in enumerate(zip(positions, names))])
