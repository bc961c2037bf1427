"""Time-of-day and weekday parts.

Two conventions exist: the training features count from the data set's start
(``time_s``, day 0 a Monday, fractional hours), while the stream detector uses
calendar parts of the event timestamp (integer hour, Sunday = 1).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
WEEKEND_DAYS = (5, 6)  # Saturday and Sunday when day 0 is a Monday


def hour_of_day(time_s: Column) -> Column:
    """Fractional hour: (time_s mod 86400) / 3600."""
    return (F.pmod(time_s, F.lit(SECONDS_PER_DAY)) / F.lit(3600.0)).cast("double")


def day_of_week(time_s: Column) -> Column:
    """floor(time_s / 86400) mod 7, 0 being the first day of the data set."""
    return F.pmod(F.floor(time_s / F.lit(SECONDS_PER_DAY)), F.lit(7)).cast("long")


def weekend_flag(day: Column, days=WEEKEND_DAYS) -> Column:
    return F.when(day.isin(list(days)), 1).otherwise(0).cast("int")


def night_flag(hour: Column) -> Column:
    """1 when hour < 6 or hour > 22."""
    return _outside(hour, 6, 22)


def unusual_hour_flag(hour: Column) -> Column:
    """1 when hour < 6 or hour > 23."""
    return _outside(hour, 6, 23)


def _outside(hour: Column, low: float, high: float) -> Column:
    return F.when((hour < low) | (hour > high), 1).otherwise(0).cast("int")


def calendar_hour(ts: Column) -> Column:
    """Integer hour 0-23 of a timestamp in the session zone (UTC)."""
    return F.hour(ts).cast("int")


def calendar_day_of_week(ts: Column) -> Column:
    """1-7 with Sunday = 1."""
    return F.dayofweek(ts).cast("int")


def relative_time_columns(time_col: str = "time_s") -> dict[str, Column]:
    """hour_of_day, day_of_week, is_weekend, is_night, unusual_hour."""
    t = F.col(time_col)
    hour = hour_of_day(t)
    day = day_of_week(t)
    return {
        "hour_of_day": hour,
        "day_of_week": day,
        "is_weekend": weekend_flag(day),
        "is_night": night_flag(hour),
        "unusual_hour": unusual_hour_flag(hour),
    }


def cyclical_columns(hour: Column, day: Column) -> dict[str, Column]:
    """Sine and cosine of hour (period 24) and weekday (period 7)."""
    two_pi = 2.0 * math.pi
    return {
        "hour_sin": F.sin(hour * F.lit(two_pi / 24.0)),
        "hour_cos": F.cos(hour * F.lit(two_pi / 24.0)),
        "dow_sin": F.sin(day * F.lit(two_pi / 7.0)),
        "dow_cos": F.cos(day * F.lit(two_pi / 7.0)),
    }
