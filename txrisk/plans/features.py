"""Feature jobs over the labelled transaction extract.

Each function takes a session and the folder holding the tables and returns
a DataFrame. The ``*_SQL`` constants state the same result in plain SQL over
the raw tables (used by the test-suite as an independent check).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.hashing import pseudo_user_id as pseudo_user_id_col
from txrisk.operators import features as feat
from txrisk.operators.history import per_card_history, trailing_window_totals
from txrisk.operators.skew import SliceSpec
from txrisk.schema import V_COLS
from txrisk.session import job_folder
from txrisk.sources.tables import csv_scan, read_card_tx, replace_table

HISTORY_KEYS = ["transaction_id", "user_id", "time_s"]

# Shared SQL prelude: one row per transaction, and the per-card gap.
_TX = "tx AS (SELECT DISTINCT * FROM card_tx)"
_GAPS = """g AS (
  SELECT *, lag(time_s) OVER w AS prev_trans_time,
         coalesce(time_s - lag(time_s) OVER w, 999999) AS time_since_last_trans
  FROM tx WINDOW w AS (PARTITION BY user_id ORDER BY time_s, transaction_id))"""


def inter_arrival_gaps(spark: SparkSession, data_dir: str, spec: SliceSpec = SliceSpec()) -> DataFrame:
    """Seconds since each card's previous transaction (999999 on its first)."""
    tx = read_card_tx(spark, data_dir, HISTORY_KEYS, distinct=False)
    return per_card_history(tx, spec, dedupe=True)


INTER_ARRIVAL_GAPS_SQL = f"""
WITH {_TX}, {_GAPS}
SELECT transaction_id, user_id, time_s, prev_trans_time, time_since_last_trans FROM g"""


def cumulative_short_gaps(spark: SparkSession, data_dir: str, spec: SliceSpec = SliceSpec()) -> DataFrame:
    """Lifetime running count of a card's rows with gap <= 1, 6, 24 hours."""
    tx = read_card_tx(spark, data_dir, HISTORY_KEYS, distinct=False)
    out = per_card_history(tx, spec, short_gap_hours=feat.SHORT_GAP_HOURS, dedupe=True)
    return out.select(*HISTORY_KEYS, *[f"trans_in_last_{h}h" for h in feat.SHORT_GAP_HOURS])


CUMULATIVE_SHORT_GAPS_SQL = f"""
WITH {_TX}, {_GAPS}
SELECT transaction_id, user_id, time_s,
  sum(CASE WHEN time_since_last_trans <= 3600 THEN 1 ELSE 0 END) OVER c AS trans_in_last_1h,
  sum(CASE WHEN time_since_last_trans <= 21600 THEN 1 ELSE 0 END) OVER c AS trans_in_last_6h,
  sum(CASE WHEN time_since_last_trans <= 86400 THEN 1 ELSE 0 END) OVER c AS trans_in_last_24h
FROM g WINDOW c AS (PARTITION BY user_id ORDER BY time_s
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def recent_short_gaps(spark: SparkSession, data_dir: str, spec: SliceSpec = SliceSpec()) -> DataFrame:
    """How many of the previous five rows followed their predecessor within an hour."""
    tx = read_card_tx(spark, data_dir, HISTORY_KEYS, distinct=False)
    out = per_card_history(tx, spec, recent_short_gap_rows=5, dedupe=True)
    return out.select(*HISTORY_KEYS, "trans_in_last_hour")


RECENT_SHORT_GAPS_SQL = f"""
WITH {_TX}, {_GAPS}
SELECT transaction_id, user_id, time_s,
  sum(CASE WHEN time_since_last_trans < 3600 THEN 1 ELSE 0 END) OVER (
    PARTITION BY user_id ORDER BY time_s, transaction_id
    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS trans_in_last_hour
FROM g"""


def rolling_amount_stats(spark: SparkSession, data_dir: str, spec: SliceSpec = SliceSpec()) -> DataFrame:
    """Mean, deviation, maximum and z-score over the previous 5, 10, 30 amounts."""
    tx = read_card_tx(spark, data_dir, HISTORY_KEYS + ["amount"], distinct=False)
    out = per_card_history(tx, spec, lookbacks=feat.LOOKBACKS, dedupe=True)
    stats = [f"{s}_{n}" for n in feat.LOOKBACKS for s in
             ("mean_amount_last", "std_amount_last", "max_amount_last", "amount_zscore")]
    return out.select("transaction_id", "user_id", "amount", *stats)


def _rolling_sql(n: int) -> str:
    frame = f"(PARTITION BY user_id ORDER BY time_s, transaction_id ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    return (f"avg(amount) OVER {frame} AS mean_amount_last_{n}, "
            f"stddev_samp(amount) OVER {frame} AS std_amount_last_{n}, "
            f"max(amount) OVER {frame} AS max_amount_last_{n}")


ROLLING_AMOUNT_STATS_SQL = f"""
WITH {_TX}, r AS (
  SELECT transaction_id, user_id, amount, {_rolling_sql(5)}, {_rolling_sql(10)}, {_rolling_sql(30)}
  FROM tx)
SELECT transaction_id, user_id, amount,
  mean_amount_last_5, std_amount_last_5, max_amount_last_5,
  CASE WHEN std_amount_last_5 > 0 THEN (amount - mean_amount_last_5) / std_amount_last_5 ELSE 0.0 END AS amount_zscore_5,
  mean_amount_last_10, std_amount_last_10, max_amount_last_10,
  CASE WHEN std_amount_last_10 > 0 THEN (amount - mean_amount_last_10) / std_amount_last_10 ELSE 0.0 END AS amount_zscore_10,
  mean_amount_last_30, std_amount_last_30, max_amount_last_30,
  CASE WHEN std_amount_last_30 > 0 THEN (amount - mean_amount_last_30) / std_amount_last_30 ELSE 0.0 END AS amount_zscore_30
FROM r"""


def rolling_profile_zscore(spark: SparkSession, data_dir: str, spec: SliceSpec = SliceSpec()) -> DataFrame:
    """Profile of the previous five amounts and the current amount's z-score."""
    tx = read_card_tx(spark, data_dir, HISTORY_KEYS + ["amount"], distinct=False)
    out = per_card_history(tx, spec, profile_rows=5, dedupe=True)
    return out.select("transaction_id", "user_id", "amount", "rolling_mean_amount",
                      "rolling_std_amount", "rolling_count_trans", "amount_zscore")


_PROFILE = """p AS (
  SELECT *, avg(amount) OVER f AS rolling_mean_amount, stddev_samp(amount) OVER f AS rolling_std_amount,
         count(*) OVER f AS rolling_count_trans
  FROM g WINDOW f AS (PARTITION BY user_id ORDER BY time_s, transaction_id
                      ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))"""
_ZSCORE = ("CASE WHEN rolling_std_amount > 0 THEN (amount - rolling_mean_amount) / rolling_std_amount "
           "ELSE 0.0 END")

ROLLING_PROFILE_ZSCORE_SQL = f"""
WITH {_TX}, {_GAPS}, {_PROFILE}
SELECT transaction_id, user_id, amount, rolling_mean_amount, rolling_std_amount,
       rolling_count_trans, {_ZSCORE} AS amount_zscore
FROM p"""


def trailing_velocity(spark: SparkSession, data_dir: str, spec: SliceSpec = SliceSpec()) -> DataFrame:
    """Count and spend of a card's rows in (t - h, t] for h = 1, 6, 24 hours."""
    tx = read_card_tx(spark, data_dir, HISTORY_KEYS + ["amount"])
    horizons = {f"{h}h": 3600 * h for h in feat.SHORT_GAP_HOURS}
    out = trailing_window_totals(tx, spec, horizons)
    return out.select(*HISTORY_KEYS, *[f"tx_count_{s}" for s in horizons],
                      *[f"amount_sum_{s}" for s in horizons])


TRAILING_VELOCITY_SQL = f"""
WITH {_TX}
SELECT transaction_id, user_id, time_s,
  count(*) OVER h1 AS tx_count_1h, count(*) OVER h6 AS tx_count_6h, count(*) OVER h24 AS tx_count_24h,
  sum(amount) OVER h1 AS amount_sum_1h, sum(amount) OVER h6 AS amount_sum_6h,
  sum(amount) OVER h24 AS amount_sum_24h
FROM tx WINDOW
  h1 AS (PARTITION BY user_id ORDER BY time_s RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW),
  h6 AS (PARTITION BY user_id ORDER BY time_s RANGE BETWEEN 21599 PRECEDING AND CURRENT ROW),
  h24 AS (PARTITION BY user_id ORDER BY time_s RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)"""


def rolling_percentiles(spark: SparkSession, data_dir: str, spec: SliceSpec = SliceSpec()) -> DataFrame:
    """Median and 95th percentile of the previous 30 amounts."""
    tx = read_card_tx(spark, data_dir, HISTORY_KEYS + ["amount"], distinct=False)
    out = per_card_history(tx, spec, percentile_rows=30, dedupe=True)
    return out.select("transaction_id", "user_id", "p50_amount_last_30", "p95_amount_last_30")


ROLLING_PERCENTILES_SQL = f"""
WITH {_TX}
SELECT transaction_id, user_id,
  quantile_cont(amount, 0.5) OVER f AS p50_amount_last_30,
  quantile_cont(amount, 0.95) OVER f AS p95_amount_last_30
FROM tx WINDOW f AS (PARTITION BY user_id ORDER BY time_s, transaction_id
                     ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)"""


def relative_time_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day, weekday and weekend/night/unusual-hour flags from time_s."""
    tx = read_card_tx(spark, data_dir, ["time_s"])
    return feat.relative_time_flags(tx).select(
        "transaction_id", "time_s", "hour_of_day", "day_of_week", "is_weekend", "is_night",
        "unusual_hour")


_TIME_PARTS = """
  (time_s % 86400) / 3600.0 AS hour_of_day,
  CAST(floor(time_s / 86400) AS BIGINT) % 7 AS day_of_week"""

RELATIVE_TIME_FLAGS_SQL = f"""
WITH {_TX}, t AS (SELECT transaction_id, time_s, {_TIME_PARTS} FROM tx)
SELECT transaction_id, time_s, hour_of_day, day_of_week,
  CASE WHEN day_of_week IN (5, 6) THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN hour_of_day < 6 OR hour_of_day > 22 THEN 1 ELSE 0 END AS is_night,
  CASE WHEN hour_of_day < 6 OR hour_of_day > 23 THEN 1 ELSE 0 END AS unusual_hour
FROM t"""


def amount_bins_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount band and high / very-low amount flags."""
    tx = read_card_tx(spark, data_dir, ["amount"])
    return feat.amount_bins_flags(tx).select(
        "transaction_id", "amount", "amount_bin", "high_amount_flag", "very_low_amount_flag")


AMOUNT_BINS_FLAGS_SQL = f"""
WITH {_TX}
SELECT transaction_id, amount,
  CASE WHEN amount < 10 THEN 'very_low' WHEN amount < 50 THEN 'low' WHEN amount < 200 THEN 'medium'
       WHEN amount < 500 THEN 'high' ELSE 'very_high' END AS amount_bin,
  CASE WHEN amount > 500 THEN 1 ELSE 0 END AS high_amount_flag,
  CASE WHEN amount < 1 THEN 1 ELSE 0 END AS very_low_amount_flag
FROM tx"""


def pca_risk_proxies(spark: SparkSession, data_dir: str, spec: SliceSpec = SliceSpec()) -> DataFrame:
    """Component risk proxies, component magnitude and interaction features."""
    out = feat.training_features(read_card_tx(spark, data_dir, distinct=False), spec, dedupe=True)
    return out.select("transaction_id", "merchant_risk_score", "location_risk_score",
                      "pca_magnitude", "amount_velocity_interaction", "risk_time_interaction")


_MAGNITUDE = "sqrt(" + " + ".join(f"v{i} * v{i}" for i in range(1, 29)) + ")"

PCA_RISK_PROXIES_SQL = f"""
WITH {_TX}, {_GAPS}, s AS (
  SELECT *, sum(CASE WHEN time_since_last_trans < 3600 THEN 1 ELSE 0 END) OVER (
      PARTITION BY user_id ORDER BY time_s, transaction_id
      ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS trans_in_last_hour,
    CASE WHEN (time_s % 86400) / 3600.0 < 6 OR (time_s % 86400) / 3600.0 > 23 THEN 1 ELSE 0 END AS unusual_hour,
    CASE WHEN amount > 500 THEN 1 ELSE 0 END AS high_amount_flag
  FROM g)
SELECT transaction_id, abs(v1 + v2) / 2 AS merchant_risk_score, abs(v3 + v4) / 2 AS location_risk_score,
  {_MAGNITUDE} AS pca_magnitude, amount * trans_in_last_hour AS amount_velocity_interaction,
  unusual_hour * high_amount_flag AS risk_time_interaction
FROM s"""


def cyclical_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine of hour of day and day of week."""
    tx = read_card_tx(spark, data_dir, ["time_s"])
    return feat.cyclical_encoding(tx).select(
        "transaction_id", "hour_sin", "hour_cos", "dow_sin", "dow_cos")


CYCLICAL_ENCODING_SQL = f"""
WITH {_TX}, t AS (SELECT transaction_id, {_TIME_PARTS} FROM tx)
SELECT transaction_id, sin(2 * pi() * hour_of_day / 24) AS hour_sin, cos(2 * pi() * hour_of_day / 24) AS hour_cos,
  sin(2 * pi() * day_of_week / 7) AS dow_sin, cos(2 * pi() * day_of_week / 7) AS dow_cos
FROM t"""


def deviation_by_label(spark: SparkSession, data_dir: str, spec: SliceSpec = SliceSpec()) -> DataFrame:
    """Do frauds deviate more from the card's recent spending? Mean gap,
    mean rolling mean and mean z-score per label."""
    tx = read_card_tx(spark, data_dir, HISTORY_KEYS + ["amount", "label"], distinct=False)
    hist = per_card_history(tx, spec, profile_rows=5, dedupe=True)
    return feat.deviation_by_label(hist)


DEVIATION_BY_LABEL_SQL = f"""
WITH {_TX}, {_GAPS}, {_PROFILE}
SELECT label, count(*) AS tx_count, avg(time_since_last_trans) AS mean_gap,
  avg(rolling_mean_amount) AS mean_rolling_mean, avg({_ZSCORE}) AS mean_zscore
FROM p GROUP BY label"""


def training_feature_table(spark: SparkSession, data_dir: str, spec: SliceSpec = SliceSpec()) -> DataFrame:
    """The training feature table as a lazy DataFrame (not written)."""
    return feat.training_features(read_card_tx(spark, data_dir, distinct=False), spec, dedupe=True)


def training_feature_job(spark: SparkSession, data_dir: str, output: str | None = None,
                         spec: SliceSpec = SliceSpec()) -> DataFrame:
    """Build the training feature table, write it as Parquet with the
    per-class means of the headline features as a side output, and return
    the table as written.

    Both are kept below ``output`` (by default a fresh folder below
    ``spark.checkpoint.dir``) and replace those of an earlier run there; read
    them with :func:`txrisk.sources.tables.current_table`.
    """
    return _write_features(training_feature_table(spark, data_dir, spec), output or job_folder(spark, "training_features"))


def _write_features(table: DataFrame, output: str) -> DataFrame:
    written = replace_table(table, f"{output}/features")
    replace_table(feat.means_by_label(written, feat.HEADLINE_FEATURES).coalesce(1), f"{output}/class_means")
    return written


CSV_EXTRACT = ", ".join(["Time decimal(20,3)", *(f"{c.upper()} double" for c in V_COLS), "Amount double", "Class int"])


def csv_feature_table(spark: SparkSession, extract: str, output: str | None = None, spec: SliceSpec = SliceSpec()) -> DataFrame:
    """The training feature table of a CSV extract (Time, V1..V28, Amount, Class) without card ids.

    Lines with equal V1..V3 count as one card. A card's lines are ordered by
    time, then by their values; equal lines are separate transactions. Writes
    and returns as :func:`training_feature_job` does.
    """
    lines = csv_scan(spark, extract, CSV_EXTRACT).select(
        F.col("Time").cast("long").alias("time_s"), *[F.col(c.upper()).alias(c) for c in V_COLS],
        F.col("Amount").alias("amount"), F.col("Class").alias("label"))
    cards = lines.withColumns({
        "user_id": pseudo_user_id_col(["v1", "v2", "v3"]), "transaction_id": F.struct(*V_COLS, "amount", "label"),
        "merchant_id": F.lit(None).cast("long"), "ts": F.lit(None).cast("timestamp")})
    table = feat.training_features(cards, spec).drop("transaction_id", "merchant_id", "ts")
    return _write_features(table, output or job_folder(spark, "csv_features"))


def card_history_snapshot(spark: SparkSession, data_dir: str, output: str | None = None, spec: SliceSpec = SliceSpec(),
                          before: str | None = None) -> DataFrame:
    """Each card's last five rows and the history features that its next transaction will get.

    ``before`` leaves out transactions from that time on (UTC).

    The table kept at ``output``, by default in a fresh folder below
    ``spark.checkpoint.dir``, gets this content; live scoring can start from it.
    """
    tx = read_card_tx(spark, data_dir, HISTORY_KEYS + ["amount", "ts"], distinct=False)
    if before is not None:
        tx = tx.where(F.col("ts") < F.to_timestamp(F.lit(before)))
    tx = tx.drop("ts")
    output = output or f"{job_folder(spark, 'card_history')}/snapshot"
    return replace_table(feat.history_snapshot(per_card_history(tx, spec, dedupe=True)), output)


def feature_means_by_class(spark: SparkSession, data_dir: str, spec: SliceSpec = SliceSpec()) -> DataFrame:
    """Mean of the nine headline training features per class, one feature per row."""
    return feat.means_by_label(training_feature_table(spark, data_dir, spec), feat.HEADLINE_FEATURES)


def behaviour_feature_job(spark: SparkSession, data_dir: str, spec: SliceSpec = SliceSpec()) -> DataFrame:
    """The library behaviour profile for every transaction."""
    return feat.behaviour_features(read_card_tx(spark, data_dir, distinct=False), spec, dedupe=True)


def pseudo_user_id(spark: SparkSession, data_dir: str, buckets: int = 1000) -> DataFrame:
    """A stand-in card id from v1..v3 for extracts without a user id.

    ``pseudo_user_id`` is Spark's signed hash remainder; ``pseudo_user_id_md5``
    a portable non-negative form. ``user_id`` is kept to judge how well the
    stand-in separates real cards.
    """
    tx = read_card_tx(spark, data_dir, ["user_id", "v1", "v2", "v3"])
    return tx.select(
        "transaction_id", "user_id",
        pseudo_user_id_col(["v1", "v2", "v3"], buckets).alias("pseudo_user_id"),
        pseudo_user_id_col(["v1", "v2", "v3"], buckets, method="md5").alias("pseudo_user_id_md5"))


def feature_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The label and the nine headline training features of the first ``n``
    transactions by id (a bounded preview; Spark keeps a top-n per task)."""
    table = training_feature_table(spark, data_dir)
    return table.select("transaction_id", "label", *feat.HEADLINE_FEATURES).orderBy("transaction_id").limit(n)
