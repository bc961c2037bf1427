"""Behaviour analytics: bursts, pattern tags, card baselines, peer segments,
merchant risk, drift between weeks and distance from the normal class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.amounts import high_amount_flag
from txrisk.functions.timeparts import relative_time_columns
from txrisk.operators import bursts, drift, segments
from txrisk.schema import V_COLS
from txrisk.sources.tables import read_card_tx, read_table

_TX = "tx AS (SELECT DISTINCT * FROM card_tx)"
BASE_WEEK = ("2026-03-02 00:00:00", "2026-03-09 00:00:00")
LAST_WEEK = ("2026-03-25 00:00:00", "2026-04-01 00:00:00")
DRIFT_FEATURES = ["amount"] + V_COLS


def attack_bursts(spark: SparkSession, data_dir: str, gap_seconds: float = 2.0, min_size: int = 5,
                  rows_per_slice: int = 1_000_000) -> DataFrame:
    """Runs of at least five transactions on one card, each within two seconds of the previous."""
    tx = read_card_tx(spark, data_dir, ["user_id", "ts", "amount", "label"])
    return bursts.attack_bursts(tx, gap_seconds, min_size, rows_per_slice)


_RUNS = """r AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 2000000 THEN 1 ELSE 0 END AS brk
  FROM tx WINDOW w AS (PARTITION BY user_id ORDER BY ts, transaction_id)),
g AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts, transaction_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM r),
b AS (SELECT user_id, run, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS tx_count,
        sum(amount) AS total_amount, count(*) FILTER (WHERE label = 1) AS fraud_count
      FROM g GROUP BY user_id, run)"""

ATTACK_BURSTS_SQL = f"""
WITH {_TX}, {_RUNS}
SELECT user_id, burst_start, burst_end, tx_count, total_amount, fraud_count FROM b WHERE tx_count >= 5"""


def pattern_tags(spark: SparkSession, data_dir: str, rows_per_slice: int = 1_000_000) -> DataFrame:
    """Three 0/1 tags: high amount, part of a rapid-fire burst, unusual hour."""
    tx = read_card_tx(spark, data_dir, ["user_id", "ts", "time_s", "amount", "label"])
    tagged = bursts.in_burst_flag(tx, rows_per_slice=rows_per_slice)
    return tagged.select(
        "transaction_id", "user_id", high_amount_flag(F.col("amount")).alias("tag_high_amount"),
        F.col("in_burst").cast("int").alias("tag_velocity"),
        relative_time_columns("time_s")["unusual_hour"].alias("tag_unusual_time"))


PATTERN_TAGS_SQL = f"""
WITH {_TX}, {_RUNS}
SELECT g.transaction_id, g.user_id, CASE WHEN g.amount > 500 THEN 1 ELSE 0 END AS tag_high_amount,
  CASE WHEN b.tx_count >= 5 THEN 1 ELSE 0 END AS tag_velocity,
  CASE WHEN (g.time_s % 86400) / 3600.0 < 6 OR (g.time_s % 86400) / 3600.0 > 23 THEN 1 ELSE 0 END AS tag_unusual_time
FROM g JOIN b USING (user_id, run)"""


def user_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-card spend and timing profile."""
    tx = read_card_tx(spark, data_dir, ["user_id", "ts", "time_s", "amount", "label"])
    return segments.user_baseline(tx)


USER_BASELINE_SQL = f"""
WITH {_TX}, t AS (
  SELECT *, (time_s % 86400) / 3600.0 AS hod, CAST(floor(time_s / 86400) AS BIGINT) % 7 AS dow FROM tx),
h AS (SELECT user_id, hour(ts) AS hr, count(*) AS n FROM tx GROUP BY ALL),
p AS (SELECT user_id, CAST(arg_max(hr, (n, -hr)) AS INTEGER) AS peak_hour FROM h GROUP BY user_id)
SELECT t.user_id, count(*) AS tx_count, count(*) FILTER (WHERE label = 1) AS fraud_count,
  sum(amount) AS total_amount, avg(amount) AS mean_amount, stddev_samp(amount) AS std_amount,
  max(amount) AS max_amount, min(ts) AS first_ts, max(ts) AS last_ts,
  avg(CASE WHEN hod < 6 OR hod > 22 THEN 1.0 ELSE 0.0 END) AS night_share,
  avg(CASE WHEN dow IN (5, 6) THEN 1.0 ELSE 0.0 END) AS weekend_share, p.peak_hour
FROM t JOIN p USING (user_id) GROUP BY t.user_id, p.peak_hour"""


def peer_group_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each amount's deviation from its card holder's (normalised) peer segment."""
    tx = read_card_tx(spark, data_dir, ["user_id", "amount"])
    return segments.peer_group_zscore(tx, read_table(spark, data_dir, "cardholders"))


PEER_GROUP_ZSCORE_SQL = f"""
WITH {_TX}, s AS (
  SELECT tx.transaction_id, tx.user_id, tx.amount,
    coalesce(lower(trim(c.segment)), 'unknown') AS segment
  FROM tx LEFT JOIN cardholders c USING (user_id)),
st AS (SELECT segment, avg(amount) AS peer_mean, stddev_samp(amount) AS peer_std FROM s GROUP BY segment)
SELECT transaction_id, user_id, segment, peer_mean, peer_std,
  CASE WHEN peer_std > 0 THEN (amount - peer_mean) / peer_std ELSE 0.0 END AS peer_zscore
FROM s JOIN st USING (segment)"""


def merchant_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed fraud rate of each transaction's merchant from earlier days."""
    return segments.merchant_risk(read_card_tx(spark, data_dir, ["merchant_id", "ts", "label"]))


MERCHANT_RISK_SQL = f"""
WITH {_TX}, t AS (SELECT *, CAST(ts AS DATE) AS d FROM tx WHERE merchant_id IS NOT NULL)
SELECT a.transaction_id, a.merchant_id,
  count(b.transaction_id) AS tx_before, count(b.transaction_id) FILTER (WHERE b.label = 1) AS fraud_before,
  (count(b.transaction_id) FILTER (WHERE b.label = 1) + 1.0) / (count(b.transaction_id) + 100.0) AS merchant_risk
FROM t a LEFT JOIN t b ON b.merchant_id = a.merchant_id AND b.d < a.d
GROUP BY a.transaction_id, a.merchant_id"""


def drift_psi_kl(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI and KL divergence of amount and v1..v28 between the first and last week."""
    tx = read_card_tx(spark, data_dir, ["ts"] + DRIFT_FEATURES)

    def period(bounds):
        return (F.col("ts") >= F.to_timestamp(F.lit(bounds[0]))) & (F.col("ts") < F.to_timestamp(F.lit(bounds[1])))

    return drift.psi_kl(tx, period(BASE_WEEK), period(LAST_WEEK), DRIFT_FEATURES)


def _drift_sql() -> str:
    unpivot = " UNION ALL ".join(
        f"SELECT '{f}' AS feature, period, CAST({f} AS DOUBLE) AS x FROM p WHERE {f} IS NOT NULL"
        for f in DRIFT_FEATURES)
    return f"""
WITH {_TX}, p AS (
  SELECT *, CASE WHEN ts >= TIMESTAMPTZ '{BASE_WEEK[0]}+00' AND ts < TIMESTAMPTZ '{BASE_WEEK[1]}+00' THEN 'base'
                 WHEN ts >= TIMESTAMPTZ '{LAST_WEEK[0]}+00' AND ts < TIMESTAMPTZ '{LAST_WEEK[1]}+00' THEN 'current' END AS period
  FROM tx),
l AS ({unpivot}),
r AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM l WHERE period = 'base' GROUP BY feature),
c AS (SELECT l.feature, period,
        CAST(least(greatest(CASE WHEN hi > lo THEN floor(10 * (x - lo) / (hi - lo)) + 1 ELSE 1 END, 1), 10) AS INTEGER) AS bin,
        count(*) AS n
      FROM l JOIN r USING (feature) WHERE period IS NOT NULL GROUP BY ALL),
t AS (SELECT feature, period, sum(n) AS total FROM c GROUP BY ALL),
g AS (SELECT feature, CAST(b AS INTEGER) AS bin FROM r, range(1, 11) x(b)),
s AS (SELECT g.feature, g.bin,
        greatest(coalesce((SELECT c.n FROM c WHERE c.feature = g.feature AND c.bin = g.bin AND c.period = 'base')
                 / (SELECT total FROM t WHERE t.feature = g.feature AND t.period = 'base'), 0), 0.0001) AS pb,
        greatest(coalesce((SELECT c.n FROM c WHERE c.feature = g.feature AND c.bin = g.bin AND c.period = 'current')
                 / (SELECT total FROM t WHERE t.feature = g.feature AND t.period = 'current'), 0), 0.0001) AS pc
      FROM g)
SELECT feature,
  coalesce((SELECT total FROM t WHERE t.feature = s.feature AND period = 'base'), 0) AS base_rows,
  coalesce((SELECT total FROM t WHERE t.feature = s.feature AND period = 'current'), 0) AS current_rows,
  sum((pc - pb) * ln(pc / pb)) AS psi, sum(pc * ln(pc / pb)) AS kl
FROM s GROUP BY feature"""


DRIFT_PSI_KL_SQL = _drift_sql()


def mahalanobis_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each complete transaction's components from the normal class."""
    tx = read_card_tx(spark, data_dir, ["label"] + V_COLS)
    return drift.mahalanobis_distance(tx, V_COLS, tx.filter(F.col("label") == 0))
