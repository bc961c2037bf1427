"""Scores of every row with one input set to each of a few values.

A tree tells two values of an input apart only where it splits between them.
So each row walks each tree once, with the range of values that take the same
way, instead of being scored anew for every value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators import models as ml
from txrisk.operators.features import MODEL_INPUTS
from txrisk.session import ship_package

#: Rows that walk the trees together; their places in all trees fit a processor's cache.
ROWS_AT_ONCE = 300


class Trees(NamedTuple):
    """The nodes of all trees, numbered through. A row goes left if its input ``feature`` is at most ``threshold``.

    Leaves have the feature -1 and themselves as children.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray


def varied_scores(path: str, rows: DataFrame, feature: str, values: DataFrame, inputs=MODEL_INPUTS) -> DataFrame:
    """The columns of the short table ``values`` and ``fraud_probability``, for every row with ``feature`` set to each ``value``.

    The same as scoring :func:`models.varied_vectors` with the pipeline saved at ``path``.
    """
    model = ml.load(path)
    if not isinstance(model.stages[-1], (RandomForestClassificationModel, GBTClassificationModel)):
        return ml.score(model, ml.varied_vectors(rows, feature, values, inputs), keep=values.columns).drop("prediction")
    spark = rows.sparkSession
    ship_package(spark)
    wanted = sorted(values.na.drop(subset=["value"]).collect(), key=lambda r: r.value)
    others = [c for c in inputs if c != feature]
    walk = _walk_batches(saved_trees(model, path, rows), model, list(inputs).index(feature), [r.value for r in wanted])
    scored = rows.na.drop(subset=others).select(
        *[(F.lit(0.0) if c == feature else F.col(c).cast("double")).alias(c) for c in inputs]).mapInArrow(
        walk, "_at int, fraud_probability double")
    numbered = spark.createDataFrame([(i, *r) for i, r in enumerate(wanted)], f"_at int, {_fields(values)}")
    return scored.join(F.broadcast(numbered), "_at").select(*values.columns, "fraud_probability")


def _fields(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def saved_trees(model: PipelineModel, path: str, rows: DataFrame) -> Trees:
    """The trees saved with ``model`` at ``path``. Leaves hold what they add to the forest's
    probability, or to half the log-odds of boosted trees."""
    ensemble = model.stages[-1]
    nodes = rows.sparkSession.read.parquet(f"{path}/stages/*_{ensemble.uid}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats", "nodeData.leftChild", "nodeData.rightChild",
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold")).toPandas().sort_values(["treeID", "id"])
    tree, left, right = (nodes[c].to_numpy(np.int64) for c in ("treeID", "leftChild", "rightChild"))
    roots = np.searchsorted(tree, np.arange(ensemble.getNumTrees))
    weight = np.asarray(ensemble.treeWeights)[tree]
    if isinstance(ensemble, GBTClassificationModel):
        value = nodes["prediction"].to_numpy() * weight
    else:
        counts = np.stack(nodes["impurityStats"].to_numpy())
        value = counts[:, 1] / counts.sum(axis=1) / len(roots)
    own = np.arange(len(tree))
    return Trees(roots, np.where(left < 0, -1, nodes["feature"].to_numpy(np.int64)), nodes["threshold"].to_numpy(np.float64),
                 np.where(left < 0, own, left + roots[tree]), np.where(left < 0, own, right + roots[tree]), value)


def _walk_batches(trees: Trees, model: PipelineModel, at: int, values: list[float]) -> Callable:
    """Score Arrow batches of the inputs: one row per input row and place in ``values`` (ascending)."""
    std = model.stages[1].std.toArray()
    scale = np.divide(1.0, std, out=np.zeros_like(std), where=std != 0)
    scaled = np.asarray(values, dtype=np.float64) * scale[at]
    boosted = isinstance(model.stages[-1], GBTClassificationModel)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) * scale
            for first in range(0, len(x), ROWS_AT_ONCE):
                sums = tree_sums(trees, x[first:first + ROWS_AT_ONCE], at, scaled)
                p = 1 / (1 + np.exp(-2 * sums)) if boosted else sums
                places = np.tile(np.arange(len(scaled), dtype=np.int32), len(p))
                yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(p.ravel())], ["_at", "fraud_probability"])

    return walk


def tree_sums(trees: Trees, x: np.ndarray, at: int, values: np.ndarray) -> np.ndarray:
    """For each row of ``x`` and each of the ascending ``values`` in its column ``at``: the sum of the leaves it reaches."""
    cuts = np.searchsorted(values, trees.threshold, side="right")  # so many values go left
    children = np.column_stack([trees.right, trees.left]).ravel()
    cells, columns, width = x.ravel(), x.shape[1], len(values) + 1
    steps = np.zeros(len(x) * width)  # by how much the sum changes from one value to the next
    node, row = np.repeat(trees.roots, len(x)), np.tile(np.arange(len(x)), len(trees.roots))
    low, high = np.zeros_like(node), np.full_like(node, len(values))  # the values low..high-1 came this way
    while len(node):
        parted = []
        feature = trees.feature.take(node)
        while feature.max() >= 0:  # leaves stay where they are
            goes_left = cells.take(row * columns + feature, mode="wrap") <= trees.threshold.take(node)
            split = np.flatnonzero(feature == at)
            cut = np.clip(cuts[node[split]], low[split], high[split])
            goes_left[split] = low[split] < cut
            both = goes_left[split] & (cut < high[split])
            split, cut = split[both], cut[both]
            parted.append((trees.right[node[split]], row[split], cut, high[split]))
            high[split] = cut
            node = children.take(2 * node + goes_left)
            feature = trees.feature.take(node)
        value = trees.value.take(node)
        steps += np.bincount(row * width + low, value, len(steps)) - np.bincount(row * width + high, value, len(steps))
        node, row, low, high = (np.concatenate(a) for a in zip(*parted)) if parted else (node[:0],) * 4
    return steps.reshape(len(x), width).cumsum(axis=1)[:, :-1]
