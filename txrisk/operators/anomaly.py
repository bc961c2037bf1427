"""Unsupervised anomaly scores by isolation forest.

Isolation forest (Liu, Ting and Zhou, 2008): each tree is grown in its own
task from a small hash-chosen sample (``sample_size`` rows), the fitted
trees (at most ``trees * 2 * sample_size`` nodes) are broadcast, and every
row is scored in Arrow batches.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.functions.hashing import uniform01
from txrisk.session import ship_package

EULER = 0.5772156649015329


def average_path(n: float) -> float:
    """Expected path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


def _grow(x: np.ndarray, rng: np.random.Generator, limit: int):
    """Nodes of one isolation tree as parallel lists."""
    feature, threshold, left, right, size, depth = [], [], [], [], [], []

    def node(rows: np.ndarray, d: int) -> int:
        idx = len(feature)
        feature.append(-1), threshold.append(0.0), left.append(-1), right.append(-1)
        size.append(len(rows)), depth.append(d)
        if d >= limit or len(rows) <= 1:
            return idx
        lo, hi = rows.min(axis=0), rows.max(axis=0)
        usable = np.nonzero(hi > lo)[0]
        if len(usable) == 0:
            return idx
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = rows[:, f] < t
        feature[idx], threshold[idx] = f, t
        left[idx] = node(rows[go_left], d + 1)
        right[idx] = node(rows[~go_left], d + 1)
        return idx

    node(x, 0)
    return feature, threshold, left, right, size, depth


def _fit_tree(cols: list[str], sample_size: int, seed: int):
    limit = int(math.ceil(math.log2(max(sample_size, 2))))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["_tree"].iloc[0])
        x = pdf.sort_values("_order")[cols].to_numpy(dtype=float)
        f, t, lft, rgt, s, d = _grow(x, np.random.default_rng(seed + tree), limit)
        return pd.DataFrame({"tree": tree, "node": np.arange(len(f)), "feature": f, "threshold": t,
                             "left": lft, "right": rgt, "size": s, "depth": d})
    return fit


def isolation_forest(df: DataFrame, id_col: str, cols: list[str], trees: int = 100,
                     sample_size: int = 256, seed: int = 42, keep=("label",)) -> DataFrame:
    """anomaly_score in (0, 1] (higher is more isolated) and mean_path_length per row."""
    ship_package(df.sparkSession)
    n = df.count()
    per_tree = max(1, n // trees)
    rate = min(1.0, sample_size / per_tree)
    sample = (df.withColumn("_tree", F.floor(uniform01(F.col(id_col), f"iforest-tree-{seed}") * trees).cast("int"))
              .withColumn("_order", uniform01(F.col(id_col), f"iforest-keep-{seed}"))
              .filter(F.col("_order") < F.lit(rate)))
    schema = "tree int, node long, feature long, threshold double, left long, right long, size long, depth long"
    nodes = sample.select("_tree", "_order", *cols).groupBy("_tree").applyInPandas(
        _fit_tree(cols, sample_size, seed), schema).toPandas()
    # The forest is bounded by trees * 2 * sample_size nodes: safe to broadcast.
    forest = []
    for _, g in nodes.groupby("tree"):
        g = g.sort_values("node")
        leaf_len = g["depth"].to_numpy() + np.array([average_path(s) for s in g["size"].to_numpy()])
        forest.append((g["feature"].to_numpy(), g["threshold"].to_numpy(), g["left"].to_numpy(),
                       g["right"].to_numpy(), leaf_len))
    norm = average_path(min(sample_size, per_tree))
    forest_b = df.sparkSession.sparkContext.broadcast(forest)
    keep = [c for c in keep if c in df.columns]

    def score(batches):
        trees_local = forest_b.value
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            total = np.zeros(len(x))
            rows = np.arange(len(x))
            for feat, thr, lft, rgt, leaf_len in trees_local:
                at = np.zeros(len(x), dtype=np.int64)
                while True:
                    inner = feat[at] >= 0
                    if not inner.any():
                        break
                    r = rows[inner]
                    cur = at[r]
                    go_left = x[r, feat[cur]] < thr[cur]
                    at[r] = np.where(go_left, lft[cur], rgt[cur])
                total += leaf_len[at]
            mean_len = total / max(len(trees_local), 1)
            out = pdf[[id_col, *keep]].copy()
            out["mean_path_length"] = mean_len
            out["anomaly_score"] = np.power(2.0, -mean_len / norm) if norm > 0 else 0.5
            yield out

    out_schema = T.StructType(df.select(id_col, *keep).schema.fields + [
        T.StructField("mean_path_length", T.DoubleType()), T.StructField("anomaly_score", T.DoubleType())])
    return df.select(id_col, *keep, *cols).mapInPandas(score, out_schema)
