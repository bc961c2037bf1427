"""Distribution drift between periods, and distance from the normal class."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.session import ship_package


def psi_kl(rows: DataFrame, base: Column, current: Column, features: list[str], bins: int = 10,
           floor: float = 0.0001) -> DataFrame:
    """Population stability index and KL divergence per feature between the
    rows where ``base`` holds and those where ``current`` does, on ``bins``
    equal-width bins of the base rows' range (shares floored at ``floor``).

    One pass finds the ranges, one counts the bins; features without a base
    value are left out. A bin empty in both periods adds nothing.
    """
    rows = rows.where(base | current)
    ranges = rows.where(base).agg(*[f(F.col(c).cast("double")).alias(f"_{n}_{c}")
                                    for c in features for n, f in (("lo", F.min), ("hi", F.max))])

    def bin_of(c: str) -> Column:
        x, lo, hi = F.col(c).cast("double"), F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        raw = F.when(hi > lo, F.floor(F.lit(float(bins)) * (x - lo) / (hi - lo)) + 1).otherwise(F.lit(1))
        return F.when(x.isNotNull() & lo.isNotNull(), F.least(F.greatest(raw, F.lit(1)), F.lit(bins)).cast("int"))

    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), bin_of(c).alias("bin")) for c in features]))
    counts = rows.crossJoin(F.broadcast(ranges)).select(  # ranges: one row
        base.alias("_base"), current.alias("_current"), cells.alias("c")).where("c.bin is not null").groupBy(
        "c.feature", "c.bin").agg(F.count_if("_base").alias("_nb"), F.count_if("_current").alias("_nc"))
    of_feature = Window.partitionBy("feature")
    counts = counts.withColumns({"_tb": F.sum("_nb").over(of_feature), "_tc": F.sum("_nc").over(of_feature)})

    def share(n: str, total: str) -> Column:
        return F.greatest(F.when(F.col(total) > 0, F.col(n) / F.col(total)).otherwise(0.0), F.lit(floor))

    pb, pc = share("_nb", "_tb"), share("_nc", "_tc")
    return counts.groupBy("feature").agg(
        F.sum("_nb").alias("base_rows"), F.sum("_nc").alias("current_rows"),
        F.sum((pc - pb) * F.log(pc / pb)).alias("psi"), F.sum(pc * F.log(pc / pb)).alias("kl"))


def _moments(ref: DataFrame, cols: list[str], mu: np.ndarray) -> tuple[int, np.ndarray]:
    """Row count and the cross-product matrix of (x - mu) over ``ref``.

    Each task sums its rows' outer products with numpy; Spark adds the
    d x d partial matrices (one row per task) in a single aggregation.
    """
    d = len(cols)

    def partial(batches):
        n, acc = 0, np.zeros((d, d))
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float) - mu
            n += len(x)
            acc += x.T @ x
        yield pd.DataFrame({"n": [n], "m": [acc.ravel().tolist()]})

    parts = ref.select(*cols).mapInPandas(partial, "n long, m array<double>")
    cells = (parts.select(F.posexplode(F.array_insert("m", 1, F.col("n").cast("double"))))
             .groupBy("pos").agg(F.sum("col").alias("v")).collect())
    flat = np.zeros(d * d + 1)
    for r in cells:
        flat[r["pos"]] = r["v"]
    return int(round(flat[0])), flat[1:].reshape(d, d)


def mahalanobis_distance(df: DataFrame, cols: list[str], reference: DataFrame) -> DataFrame:
    """sqrt((x - mu)' S^-1 (x - mu)) with mu and S (sample covariance) from
    ``reference``; rows with a missing component are left out.

    The mean is one aggregation; the centred cross-products are summed per
    task and merged by Spark (two passes, numerically stable). The d x d
    inverse is taken on the driver and applied to Arrow batches as one
    matrix product per batch.
    """
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    ref = reference.filter(complete)
    means = ref.agg(*[F.avg(c).alias(c) for c in cols]).first()
    mu = np.array([means[c] for c in cols], dtype=float)
    n, cross = _moments(ref, cols, mu)
    precision = np.linalg.inv(cross / (n - 1))
    chol = np.linalg.cholesky((precision + precision.T) / 2.0)
    ship_package(df.sparkSession)

    def score(batches):
        for pdf in batches:
            y = (pdf[cols].to_numpy(dtype=float) - mu) @ chol
            yield pd.DataFrame({"transaction_id": pdf["transaction_id"], "label": pdf["label"].astype("int32"),
                                "distance": np.sqrt((y * y).sum(axis=1))})

    rows = df.filter(complete).select("transaction_id", "label", *cols)
    return rows.mapInPandas(score, "transaction_id string, label int, distance double")
