"""Risk proxies built from the anonymised components v1..v28."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from txrisk.schema import V_COLS


def merchant_risk_score(v1: Column, v2: Column) -> Column:
    return F.abs(v1 + v2) / F.lit(2.0)


def location_risk_score(v3: Column, v4: Column) -> Column:
    return F.abs(v3 + v4) / F.lit(2.0)


def pca_magnitude(cols=V_COLS) -> Column:
    """Euclidean norm of the components; null when any component is null."""
    return F.sqrt(reduce(lambda acc, c: acc + F.col(c) * F.col(c),
                         cols[1:], F.col(cols[0]) * F.col(cols[0])))


def proxy_columns() -> dict[str, Column]:
    return {
        "merchant_risk_score": merchant_risk_score(F.col("v1"), F.col("v2")),
        "location_risk_score": location_risk_score(F.col("v3"), F.col("v4")),
        "pca_magnitude": pca_magnitude(),
    }


def interaction_columns() -> dict[str, Column]:
    """amount x recent short-gap count, and unusual hour x high amount."""
    return {
        "amount_velocity_interaction": F.col("amount") * F.col("trans_in_last_hour"),
        "risk_time_interaction": (F.col("unusual_hour") * F.col("high_amount_flag")).cast("int"),
    }
