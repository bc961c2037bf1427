"""Investigators' jobs: risky places and categories, linked cards, and how alerts turned out.

The ``*_SQL`` constants state the same results over the raw tables for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import investigation as inv
from txrisk.plans.feed import DECODE_MESSAGES_SQL
from txrisk.sources.alert_log import LINE, parse_alert_lines
from txrisk.sources.messages import decode_messages, first_records
from txrisk.sources.tables import read_card_tx, read_table

_TX = "tx AS (SELECT DISTINCT * FROM card_tx)"
_CODE = r"nullif(upper(regexp_replace({}, '^\s+|\s+$', '', 'g')), '')"


def merchant_category_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed fraud rate of each transaction's merchant category from earlier days."""
    return inv.merchant_category_risk(read_card_tx(spark, data_dir, ["merchant_id", "ts", "label"]), read_table(spark, data_dir, "merchants"))


MERCHANT_CATEGORY_RISK_SQL = f"""
WITH {_TX}, t AS (SELECT tx.*, mcc, CAST(ts AS DATE) AS d FROM tx JOIN merchants USING (merchant_id) WHERE mcc IS NOT NULL),
c AS (SELECT mcc, d, count(*) AS n, count(*) FILTER (WHERE label = 1) AS f FROM t GROUP BY ALL)
SELECT transaction_id, merchant_id, t.mcc, coalesce(sum(n), 0) AS tx_before, coalesce(sum(f), 0) AS fraud_before,
  (coalesce(sum(f), 0) + 1.0) / (coalesce(sum(n), 0) + 100.0) AS category_risk
FROM t LEFT JOIN c ON c.mcc = t.mcc AND c.d < t.d GROUP BY ALL"""


def cross_border_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions outside the card's home country, and each card's share of them."""
    return inv.cross_border_share(read_card_tx(spark, data_dir, ["user_id", "merchant_id"]),
                                  read_table(spark, data_dir, "cardholders"), read_table(spark, data_dir, "merchants"))


CROSS_BORDER_SHARE_SQL = f"""
WITH {_TX}, p AS (
  SELECT transaction_id, user_id, {_CODE.format('home_country')} AS home_country, {_CODE.format('country')} AS merchant_country
  FROM tx LEFT JOIN cardholders USING (user_id) LEFT JOIN merchants USING (merchant_id)),
x AS (SELECT *, CAST(home_country <> merchant_country AS INTEGER) AS is_cross_border FROM p)
SELECT *, avg(is_cross_border) OVER (PARTITION BY user_id) AS cross_border_share FROM x"""


def credit_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend of each card as a share of its credit limit."""
    return inv.credit_utilisation(read_card_tx(spark, data_dir, ["user_id", "ts", "amount"]), read_table(spark, data_dir, "cardholders"))


CREDIT_UTILISATION_SQL = f"""
WITH {_TX}, d AS (
  SELECT user_id, CAST(ts AS DATE) AS day, count(*) AS tx_count, coalesce(sum(amount), 0) AS spend FROM tx GROUP BY ALL)
SELECT user_id, day, tx_count, spend, credit_limit, CASE WHEN credit_limit > 0 THEN spend / credit_limit END AS utilisation,
  CASE WHEN credit_limit > 0 AND spend / credit_limit > 1 THEN 1 ELSE 0 END AS over_limit
FROM d LEFT JOIN cardholders USING (user_id)"""


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards used in two countries within an hour."""
    return inv.impossible_travel(read_card_tx(spark, data_dir, ["user_id", "merchant_id", "ts"]), read_table(spark, data_dir, "merchants"))


IMPOSSIBLE_TRAVEL_SQL = f"""
WITH {_TX}, p AS (
  SELECT transaction_id, user_id, ts, {_CODE.format('country')} AS country FROM tx JOIN merchants USING (merchant_id)),
l AS (SELECT *, lag(transaction_id) OVER w AS prev_transaction_id, lag(country) OVER w AS prev_country,
        (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6 AS gap_s
      FROM p WHERE country IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts, transaction_id))
SELECT * FROM l WHERE country <> prev_country AND gap_s <= 3600"""


def compromise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants where unusually many cards shopped shortly before their first fraud."""
    return inv.compromise_points(read_card_tx(spark, data_dir, ["user_id", "merchant_id", "ts", "label"]))


COMPROMISE_POINTS_SQL = f"""
WITH {_TX}, f AS (SELECT user_id, min(ts) AS first_fraud FROM tx WHERE label = 1 GROUP BY user_id),
v AS (SELECT merchant_id, user_id, coalesce(bool_or(first_fraud - ts <= INTERVAL 336 HOUR), false) AS hit
      FROM tx LEFT JOIN f USING (user_id)
      WHERE label = 0 AND merchant_id IS NOT NULL AND (first_fraud IS NULL OR ts < first_fraud) GROUP BY ALL),
m AS (SELECT merchant_id, count(*) AS exposed_cards, count(*) FILTER (WHERE hit) AS compromised_cards FROM v GROUP BY ALL)
SELECT *, compromised_cards / exposed_cards AS compromise_rate,
  compromised_cards / exposed_cards / nullif((SELECT sum(compromised_cards) / sum(exposed_cards) FROM m), 0) AS lift
FROM m"""


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of cards tied together by frauds at the same merchants within a day."""
    return inv.fraud_rings(read_card_tx(spark, data_dir, ["user_id", "merchant_id", "ts", "amount", "label"]))


FRAUD_RINGS_SQL = f"""
WITH RECURSIVE {_TX}, f AS (SELECT * FROM tx WHERE label = 1 AND merchant_id IS NOT NULL),
l AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM f a JOIN f b ON a.merchant_id = b.merchant_id AND a.user_id <> b.user_id
      AND abs(epoch_us(a.ts) - epoch_us(b.ts)) <= 86400000000),
r AS (SELECT a AS user_id, a AS other FROM l UNION SELECT r.user_id, l.b FROM r JOIN l ON l.a = r.other),
g AS (SELECT user_id, min(other) AS ring_id FROM r GROUP BY user_id)
SELECT user_id, ring_id, (SELECT count(*) FROM g o WHERE o.ring_id = g.ring_id) AS ring_size, count(*) AS fraud_count,
  coalesce(sum(amount), 0) AS fraud_amount
FROM g JOIN f USING (user_id) GROUP BY ALL"""


def alert_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged alerts with and without a message behind them, per log and day."""
    def alerts(log: str) -> DataFrame:
        line = F.regexp_replace("line", r"^\s+|\s+$", "").alias("line")
        return (parse_alert_lines(read_table(spark, data_dir, log).select(line).distinct())
                .groupBy("alert_time", "transaction_id").agg(F.count(F.lit(1)).alias("copies")).withColumn("log", F.lit(log)))

    messages = decode_messages(read_table(spark, data_dir, "tx_messages"))
    return inv.reconcile_alerts(alerts("alert_log").unionByName(alerts("detector_log")), messages)


_TRIMMED = "SELECT DISTINCT '{0}' AS log, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM {0}"
_ALERTS = f"""p AS ({_TRIMMED.format('alert_log')} UNION ALL {_TRIMMED.format('detector_log')}),
e AS (SELECT log, t, regexp_extract(t, '{LINE}', ['clock', 'tid', 'pct']) AS r FROM p),
a AS (SELECT log, t, CAST(r.clock || '+00' AS TIMESTAMPTZ) AS alert_time, r.tid AS transaction_id FROM e WHERE r.clock <> '')"""

ALERT_LOG_RECONCILIATION_SQL = f"""
WITH {_ALERTS}, dec AS ({DECODE_MESSAGES_SQL}),
j AS (SELECT log, t, alert_time, count(dec.msg_ts) > 0 AS known,
        coalesce(bool_or(dec.msg_ts BETWEEN alert_time - INTERVAL 1 HOUR AND alert_time), false) AS matched
      FROM a LEFT JOIN dec USING (transaction_id) GROUP BY ALL)
SELECT log, CAST(alert_time AS DATE) AS day, count(*) AS alerts, count(*) FILTER (WHERE matched) AS matched,
  count(*) FILTER (WHERE known AND NOT matched) AS wrong_time, count(*) FILTER (WHERE NOT known) AS unknown_id
FROM j GROUP BY ALL"""


def alert_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector's alerts against the investigators' verdicts, per day."""
    events = decode_messages(first_records(read_table(spark, data_dir, "tx_messages")))
    return inv.alert_outcomes(events, parse_alert_lines(read_table(spark, data_dir, "detector_log")), read_table(spark, data_dir, "feed_labels"))


ALERT_OUTCOME_REPORT_SQL = f"""
WITH {_ALERTS}, dec AS ({DECODE_MESSAGES_SQL}),
kept AS (SELECT min({{'ts': msg_ts, 'p': msg_partition, 'o': msg_offset}}) AS f FROM tx_messages WHERE msg_value IS NOT NULL GROUP BY msg_value),
v AS (SELECT transaction_id, user_id, arg_max(label, (labelled_at, label_id)) AS label FROM feed_labels GROUP BY ALL),
j AS (SELECT dec.msg_ts, dec.amount, v.label = 1 AS fraud,
        transaction_id IN (SELECT transaction_id FROM a WHERE log = 'detector_log') AS alert
      FROM dec JOIN kept ON dec.msg_partition = kept.f.p AND dec.msg_offset = kept.f.o JOIN v USING (transaction_id, user_id)),
d AS (SELECT CAST(msg_ts AS DATE) AS day, count(*) AS labelled, count(*) FILTER (WHERE fraud) AS frauds, count(*) FILTER (WHERE alert) AS alerted,
        count(*) FILTER (WHERE fraud AND alert) AS caught, coalesce(sum(amount) FILTER (WHERE fraud AND NOT alert), 0) AS missed_amount
      FROM j GROUP BY ALL)
SELECT day, labelled, frauds, alerted, caught, coalesce(caught / nullif(alerted, 0), 0) AS precision,
  coalesce(caught / nullif(frauds, 0), 0) AS recall, missed_amount
FROM d"""
