"""Nearest neighbours by cells, and what builds on them: local outlier factor and synthetic minority rows.

Some rows serve as pivots, and every row lies in the cell of its nearest pivot.
A row is compared with the rows of the ``VISITS`` cells whose pivots are nearest
to it, so each row meets a bounded number of others, not all. Few large cells
find more than many small ones for the same data sent, as a row travels once to
each cell. Up to ``VISITS`` cells of rows the result is exact. Beyond that a neighbour in a
farther cell can be missed; raising ``probes`` makes cells larger and finds more of them. Bounds from the
triangle inequality would not help to leave cells out: with dozens of
independent inputs, distances differ too little.

Cells and the rows that look into them are dealt into blocks of bounded size, so
a crowded cell is the work of many tasks. Rows go by numbers on the way, which
are shorter than ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.functions.hashing import uniform01
from txrisk.session import job_folder, ship_package
from txrisk.sources.tables import materialize

#: A cell has about ``CELL_ROWS * probes`` rows.
CELL_ROWS = 2048
PROBES = 8
#: Cells that a row is compared with, its own included.
VISITS = 2
#: Pivots are broadcast: 24 MB at 45 inputs. Cells grow once there are so many.
MAX_CELLS = 65_536
#: Rows of a cell, and rows looking into it, that one group of a task holds.
BLOCK_ROWS, BLOCK_QUERIES = 65_536, 32_768
#: Distances held at once.
DISTANCES = 2_000_000


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _smallest(values: np.ndarray, k: int, width: int = 32) -> np.ndarray:
    """Places of the ``k`` smallest values of each row.

    They lie in the ``k`` groups of columns with the smallest minima, so only those groups are searched.
    """
    groups = values.shape[1] // width
    if groups <= k:
        return np.argpartition(values, k - 1, axis=1)[:, :k]
    least = values[:, :groups * width].reshape(len(values), width, groups).min(axis=1)
    best = np.argpartition(least, k - 1, axis=1)[:, :k]
    places = (best[:, :, None] + np.arange(width) * groups).reshape(len(values), -1)
    left = np.broadcast_to(np.arange(groups * width, values.shape[1]), (len(values), values.shape[1] - groups * width))
    places = np.concatenate([places, left], axis=1)
    chosen = np.argpartition(np.take_along_axis(values, places, axis=1), k - 1, axis=1)[:, :k]
    return np.take_along_axis(places, chosen, axis=1)


def nearest(queries: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest points of each query, nearest first: their places and distances.

    Candidates come from one matrix product; their distances are then taken from the differences, to full precision.
    """
    k = min(k, len(points))
    norms, turned = (points ** 2).sum(axis=1), np.ascontiguousarray(-2 * points.T)
    places, distances = [], []
    for at in range(0, len(queries), max(1, DISTANCES // len(points))):
        part = queries[at:at + max(1, DISTANCES // len(points))]
        near = _smallest(part @ turned + norms, k)
        distance = np.sqrt(((part[:, None, :] - points[near]) ** 2).sum(axis=2))
        order = np.argsort(distance, axis=1, kind="stable")
        places.append(np.take_along_axis(near, order, axis=1))
        distances.append(np.take_along_axis(distance, order, axis=1))
    return np.concatenate(places), np.concatenate(distances)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """Values as lists that end at ``ends``."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values))


def _deal_to_cells(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells, _ = nearest(matrix(batch.column("features")), pivots, VISITS)
                lists = _lists(cells.ravel().astype("int32"), np.arange(1, len(cells) + 1) * cells.shape[1])
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "cells"])
    return run


def _search_block(k: int):
    def run(rows: pa.Table) -> pa.Table:
        points, queries = rows.filter(rows["is_point"]), rows.filter(rows["is_query"])
        if not len(points) or not len(queries):
            return pa.table({"number": pa.array([], pa.int64()), "others": pa.array([], pa.list_(pa.int64())), "distances": pa.array([], pa.list_(pa.float64()))})
        places, distances = nearest(matrix(queries["features"]), matrix(points["features"]), k + 1)
        ends = np.arange(1, len(places) + 1) * places.shape[1]
        return pa.table({"number": queries["number"], "others": _lists(points["number"].to_numpy()[places.ravel()], ends), "distances": _lists(distances.ravel(), ends)})
    return run


def _merge_found(k: int):
    """Of what the cells found for a row, the ``k`` nearest; rows come sorted by number."""
    def merged(found: pa.Table) -> pa.RecordBatch:
        numbers = found["number"].to_numpy()
        others, distances = found["others"].combine_chunks(), found["distances"].combine_chunks()
        owner = np.repeat(numbers, others.value_lengths().to_numpy())
        other, distance = others.flatten().to_numpy(), distances.flatten().to_numpy()
        order = np.lexsort((other, distance, owner))
        order = order[other[order] != owner[order]]
        sorted_owner = owner[order]
        order = order[np.arange(len(order)) - np.searchsorted(sorted_owner, sorted_owner) < k]
        distinct = np.unique(numbers)
        ends = np.searchsorted(owner[order], distinct, side="right")
        return pa.RecordBatch.from_arrays([pa.array(distinct), _lists(other[order], ends), _lists(distance[order], ends)], names=["number", "others", "distances"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            rest = pa.concat_tables([rest, table]) if rest is not None else table
            numbers = rest["number"].to_numpy()
            whole = int(np.searchsorted(numbers, numbers[-1]))  # the last row may go on in the next batch
            if whole:
                yield merged(rest.slice(0, whole))
                rest = rest.slice(whole)
        if rest is not None:
            yield merged(rest)
    return run


def _numbered_neighbours(rows: DataFrame, k: int, id_col: str, probes: int) -> DataFrame:
    """(number, id, others, distances): each row's number, and the numbers and distances of its neighbours, nearest first."""
    spark = rows.sparkSession
    ship_package(spark)
    folder = job_folder(spark, "neighbours")
    rows = rows.select(F.col(id_col).alias("id"), F.col("features").cast("array<double>").alias("features"))
    count = rows.count()
    result = "number long, others array<long>, distances array<double>"
    if not count:
        return spark.createDataFrame([], result).select("number", F.lit(None).cast(rows.schema["id"].dataType).alias("id"), "others", "distances")
    chosen = rows.orderBy(F.xxhash64("id"), "id").select("features").limit(min(MAX_CELLS, math.ceil(count / (CELL_ROWS * probes))))
    pivots = np.unique(np.array([r.features for r in chosen.toLocalIterator()]), axis=0)
    numbered = rows.withColumn("number", F.monotonically_increasing_id())
    cells = materialize(numbered.mapInArrow(_deal_to_cells(pivots), T.StructType([*numbered.schema.fields, T.StructField("cells", T.ArrayType(T.IntegerType()))])),
                        f"{folder}/cells")

    own = cells.groupBy(F.col("cells")[0].alias("cell")).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    looking = cells.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("parts"))
    sizes = F.broadcast(materialize(own.join(looking, "cell"), f"{folder}/sizes"))  # a row a cell, at most MAX_CELLS
    # A group compares one block of a cell's rows with one part of those looking into it. A row in both roles is sent once.
    block, part, parts = F.pmod(F.xxhash64("number"), "blocks"), F.pmod(F.xxhash64("number"), "parts"), F.col("parts")
    looks = F.sequence(part, F.col("blocks") * parts - 1, parts)
    lies = F.sequence(block * parts, block * parts + parts - 1)
    sent = (cells.select("number", "features", F.posexplode("cells").alias("visit", "cell")).join(sizes, "cell")
            .withColumn("group", F.explode(F.when(F.col("visit") == 0, F.array_union(looks, lies)).otherwise(looks)))
            .select("number", "features", "cell", "group", (F.pmod("group", parts) == part).alias("is_query"),
                    ((F.col("visit") == 0) & (F.floor(F.col("group") / parts) == block)).alias("is_point")))
    found = sent.groupBy("cell", "group").applyInArrow(_search_block(k), result)
    near = found.repartition("number").sortWithinPartitions("number").mapInArrow(_merge_found(k), result)
    return near.join(cells.select("number", "id"), "number").select("number", "id", "others", "distances")


def nearest_neighbours(rows: DataFrame, k: int, id_col: str = "transaction_id", probes: int = PROBES) -> DataFrame:
    """(id, near): the ``k`` nearest other rows by Euclidean distance on ``features``, nearest first.

    ``near`` is an array of (distance, id), equal distances by id; it is shorter
    where there are not enough rows. Ids must be distinct and not null, arrays complete.
    ``rows`` are read several times, so write them first if they take long to compute.
    """
    near = materialize(_numbered_neighbours(rows, k, id_col, probes), f"{job_folder(rows.sparkSession, 'neighbours')}/near")
    names = near.select(F.col("number").alias("other"), F.col("id").alias("other_id"))
    pairs = _pairs(near).join(names, "other").groupBy("number").agg(
        F.array_sort(F.collect_list(F.struct("distance", F.col("other_id").alias("id")))).alias("near"))
    none = F.array().cast(pairs.schema["near"].dataType)
    return near.select("number", "id").join(pairs, "number", "left").select("id", F.coalesce("near", none).alias("near"))


def _pairs(near: DataFrame) -> DataFrame:
    return near.select("number", F.explode(F.arrays_zip("others", "distances")).alias("n")).select(
        "number", F.col("n.others").alias("other"), F.col("n.distances").alias("distance"))


def local_outlier_factor(rows: DataFrame, k: int = 20, id_col: str = "transaction_id", probes: int = PROBES) -> DataFrame:
    """(id, lof): how much thinner a row's surroundings are than those of its ``k`` neighbours; about 1 is normal.

    A row's density is the inverse mean of its distances to the neighbours, none
    taken as shorter than the neighbour's own ``k``-th. A row without others gets null.
    ``rows`` are read several times, as by :func:`nearest_neighbours`.
    """
    folder = job_folder(rows.sparkSession, "outlier_factor")
    near = materialize(_numbered_neighbours(rows, k, id_col, probes), f"{folder}/near")
    reach = near.select(F.col("number").alias("other"), F.get("distances", F.size("distances") - 1).alias("reach"))
    density = materialize(_pairs(near).join(reach, "other").groupBy("number").agg((1 / (F.avg(F.greatest("distance", "reach")) + 1e-10)).alias("density")),
                          f"{folder}/density")
    around = (_pairs(near).select("number", "other").join(density.select(F.col("number").alias("other"), F.col("density").alias("near_density")), "other")
              .groupBy("number").agg(F.avg("near_density").alias("around")))
    return (near.select("number", "id").join(density, "number", "left").join(around, "number", "left")
            .select(F.col("id").alias(id_col), (F.col("around") / F.col("density")).alias("lof")))


def interpolated_rows(rows: DataFrame, k: int = 5, id_col: str = "transaction_id", seed: int = 42, probes: int = 4 * PROBES) -> DataFrame:
    """One synthetic row for each of ``rows``, somewhere on the line to one of its ``k`` nearest others.

    Which neighbour and how far (``u``) follow from the row's id and ``seed``.
    A row without others has no synthetic row.
    """
    near = nearest_neighbours(rows, k, id_col, probes).where(F.size("near") > 0)
    pick = F.floor(uniform01(F.col("id"), f"neighbour-{seed}") * F.size("near")).cast("int")
    pairs = near.select(F.col("id").alias("source_id"), F.get("near", pick)["id"].alias("neighbour_id"), uniform01(F.col("id"), f"place-{seed}").alias("u"))
    side = lambda name, features: rows.select(F.col(id_col).alias(name), F.col("features").alias(features))
    return (pairs.join(side("source_id", "x"), "source_id").join(side("neighbour_id", "y"), "neighbour_id")
            .select("source_id", "neighbour_id", "u", F.zip_with("x", "y", lambda x, y: x + F.col("u") * (y - x)).alias("features")))
