"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.session import job_folder
from txrisk.sources.tables import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or other) neighbours to its smallest one."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    joined = both.join(least, "a")
    moved = (joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if large
             else joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
                 least.select("a", F.col("least").alias("b"))))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its least node.

    Nodes are integers. Each round is written to the checkpoint folder; the
    number of rounds grows with the logarithm of the longest chain.
    """
    spark = links.sparkSession
    written = lambda df: materialize(df, job_folder(spark, "components"))
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    state, before = written(ordered), None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        state = written(_star(_star(state, large=True), large=False))
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
