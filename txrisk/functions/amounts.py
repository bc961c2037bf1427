"""Amount bands and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper edges (exclusive) of the amount bands and their names, lowest first.
AMOUNT_BIN_EDGES = (10.0, 50.0, 200.0, 500.0)
AMOUNT_BIN_NAMES = ("very_low", "low", "medium", "high", "very_high")


def amount_bin(amount: Column, edges=AMOUNT_BIN_EDGES, names=AMOUNT_BIN_NAMES) -> Column:
    """Band name; a null amount falls into the top band."""
    expr = None
    for edge, name in zip(edges, names):
        cond = amount < F.lit(edge)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(names[len(edges)])


def high_amount_flag(amount: Column, high: float = 500.0) -> Column:
    return F.when(amount > F.lit(high), 1).otherwise(0).cast("int")


def very_low_amount_flag(amount: Column, low: float = 1.0) -> Column:
    return F.when(amount < F.lit(low), 1).otherwise(0).cast("int")


def amount_columns(amount_col: str = "amount") -> dict[str, Column]:
    a = F.col(amount_col)
    return {
        "amount_bin": amount_bin(a),
        "high_amount_flag": high_amount_flag(a),
        "very_low_amount_flag": very_low_amount_flag(a),
    }
