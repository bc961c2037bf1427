"""Exploration of the labelled extract: balance, amounts, histograms,
correlations and box statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import profiling as prof
from txrisk.schema import CARD_TX_COLS, V_COLS
from txrisk.sources.tables import read_card_tx

_TX = "tx AS (SELECT DISTINCT * FROM card_tx)"
CORRELATED_COLUMNS = ["time_s"] + V_COLS + ["amount"]


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and class balance of the extract (column_count is card_tx's width)."""
    return prof.dataset_summary(read_card_tx(spark, data_dir, ["label"]), len(CARD_TX_COLS))


DATASET_SUMMARY_SQL = f"""
WITH {_TX}
SELECT count(*) AS row_count, CAST({len(CARD_TX_COLS)} AS INTEGER) AS column_count,
  sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS fraud_count,
  100.0 * sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) / count(*) AS fraud_pct
FROM tx"""


def amount_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.amount_stats_by_class(read_card_tx(spark, data_dir, ["amount", "label"]))


AMOUNT_STATS_BY_CLASS_SQL = f"""
WITH {_TX}
SELECT label, count(*) AS tx_count, avg(amount) AS mean_amount, stddev_samp(amount) AS std_amount,
  min(amount) AS min_amount, max(amount) AS max_amount
FROM tx GROUP BY label"""


def fraud_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of fraud amounts (rank error well under 1%)."""
    tx = read_card_tx(spark, data_dir, ["amount", "label"])
    return prof.approx_quartiles(tx.filter((F.col("label") == 1) & F.col("amount").isNotNull()))


def _histogram_sql(col: str, bins: int) -> str:
    return f"""
WITH {_TX}, x AS (SELECT label, CAST({col} AS DOUBLE) AS v FROM tx WHERE {col} IS NOT NULL),
r AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / {bins}.0 AS w FROM x HAVING count(*) > 0),
grid AS (SELECT l.label, b.bin, r.lo + (b.bin - 1) * r.w AS bin_start, r.lo + b.bin * r.w AS bin_end, r.hi, r.w
         FROM r, (SELECT unnest([0, 1]) AS label) l, (SELECT unnest(range(1, {bins + 1})) AS bin) b)
SELECT g.label::INTEGER AS label, g.bin::INTEGER AS bin, g.bin_start, g.bin_end,
  count(x.v) AS tx_count
FROM grid g LEFT JOIN x ON x.label = g.label AND (
  (g.w = 0 AND g.bin = 1) OR
  (g.w > 0 AND x.v >= g.bin_start AND (x.v < g.bin_end OR (g.bin = {bins} AND x.v <= g.hi))))
GROUP BY ALL"""


def amount_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    return prof.shared_histogram(read_card_tx(spark, data_dir, ["amount", "label"]), "amount", bins)


AMOUNT_HISTOGRAM_SQL = _histogram_sql("amount", 30)


def time_histogram(spark: SparkSession, data_dir: str, bins: int = 48) -> DataFrame:
    return prof.shared_histogram(read_card_tx(spark, data_dir, ["time_s", "label"]), "time_s", bins)


TIME_HISTOGRAM_SQL = _histogram_sql("time_s", 48)


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = read_card_tx(spark, data_dir, CORRELATED_COLUMNS + ["label"])
    return prof.label_correlations(tx, CORRELATED_COLUMNS)


def _corr_sql(c: str) -> str:
    y = f"CASE WHEN {c} IS NOT NULL THEN CAST(label AS DOUBLE) END"
    return (f"SELECT '{c}' AS feature, covar_samp({c}, {y}) / "
            f"nullif(stddev_samp({c}) * stddev_samp({y}), 0) AS correlation FROM tx")


LABEL_CORRELATIONS_SQL = f"""
WITH {_TX}, c AS ({' UNION ALL '.join(_corr_sql(c) for c in CORRELATED_COLUMNS)})
SELECT feature, correlation,
  CAST(row_number() OVER (ORDER BY correlation DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM c"""


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.amount_box_stats(read_card_tx(spark, data_dir, ["amount", "label"]))


AMOUNT_BOX_STATS_SQL = f"""
WITH {_TX}, q AS (
  SELECT label, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
         quantile_cont(amount, 0.75) AS q3
  FROM tx WHERE amount IS NOT NULL GROUP BY label),
w AS (
  SELECT q.label, q1, median, q3, q3 - q1 AS iqr,
    min(CASE WHEN amount >= q1 - 1.5 * (q3 - q1) THEN amount END) AS lower_whisker,
    max(CASE WHEN amount <= q3 + 1.5 * (q3 - q1) THEN amount END) AS upper_whisker
  FROM q JOIN tx ON tx.label = q.label AND tx.amount IS NOT NULL GROUP BY ALL)
SELECT w.label, q1, median, q3, iqr, lower_whisker, upper_whisker,
  sum(CASE WHEN amount < lower_whisker OR amount > upper_whisker THEN 1 ELSE 0 END) AS outlier_count
FROM w JOIN tx ON tx.label = w.label AND tx.amount IS NOT NULL GROUP BY ALL"""


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole profile as one long table: section, label, item, value.

    Sections: summary, amount_stats, fraud_quartiles, box_stats,
    correlation, amount_histogram, time_histogram.
    """
    d = data_dir

    def long(df: DataFrame, section: str, label_col: str | None, item_cols: list[str],
             value_cols: list[str]) -> DataFrame:
        label = F.col(label_col).cast("int") if label_col else F.lit(None).cast("int")
        item = (F.concat_ws(":", *[F.col(c).cast("string") for c in item_cols])
                if item_cols else F.lit(""))
        parts = [df.select(F.lit(section).alias("section"), label.alias("label"),
                           F.concat_ws(":", F.lit(v), item).alias("item") if item_cols else F.lit(v).alias("item"),
                           F.col(v).cast("double").alias("value")) for v in value_cols]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    sections = [
        long(dataset_summary(spark, d), "summary", None, [],
             ["row_count", "column_count", "fraud_count", "fraud_pct"]),
        long(amount_stats_by_class(spark, d), "amount_stats", "label", [],
             ["tx_count", "mean_amount", "std_amount", "min_amount", "max_amount"]),
        long(fraud_amount_quartiles(spark, d), "fraud_quartiles", None, [], ["q1", "median", "q3"]),
        long(amount_box_stats(spark, d), "box_stats", "label", [],
             ["q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outlier_count"]),
        long(label_correlations(spark, d), "correlation", None, ["feature"], ["correlation"]),
        long(amount_histogram(spark, d), "amount_histogram", "label", ["bin"], ["tx_count"]),
        long(time_histogram(spark, d), "time_histogram", "label", ["bin"], ["tx_count"]),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out
