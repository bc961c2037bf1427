"""The detector's text alert log: '<wall clock>: <transaction id> - Risk: <pct>%'."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
#: Wall clock, transaction id and per cent of a well-formed line.
LINE = rf"^(\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}(?:\.\d{{1,6}})?): (.*?) - Risk: ({_NUMBER})%$"


def parse_alert_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Well-formed lines only (after trimming white space and carriage
    returns); empty, truncated and non-finite ('nan') lines are left out."""
    text = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    parsed = lines.select(text.alias("_t")).filter(F.col("_t").rlike(LINE))
    clock = F.regexp_extract("_t", LINE, 1)
    pct = F.regexp_extract("_t", LINE, 3).cast("double")
    out = parsed.select(
        F.try_to_timestamp(F.concat(clock, F.lit("Z"))).alias("alert_time"),
        F.regexp_extract("_t", LINE, 2).alias("transaction_id"),
        pct.alias("risk_pct"))
    out = out.filter(F.col("alert_time").isNotNull())
    return out.withColumn("risk", F.col("risk_pct") / F.lit(100.0))


def alert_log_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a text alert log (one alert per line) and parse it."""
    return parse_alert_lines(spark.read.text(path).withColumnRenamed("value", "line"))
