"""Monitoring jobs: stored model scores joined to the transactions they score,
the detector's alert log, and the labelled extract's hourly volume."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import evaluation as ev
from txrisk.operators import monitoring as mon
from txrisk.session import job_folder
from txrisk.sources.alert_log import parse_alert_lines
from txrisk.sources.tables import (
    input_tag, read_card_tx, read_model_scores, read_scored_transactions, read_table, single_csv)
from txrisk.streaming.feed import ensure_folder, path_exists

SPAN_START = "2026-03-02 00:00:00"
SPAN_HOURS = 720

_J = """s AS (SELECT DISTINCT * FROM model_scores),
tx AS (SELECT DISTINCT transaction_id, ts, user_id, amount FROM card_tx),
j AS (SELECT s.*, tx.ts, tx.user_id, tx.amount FROM s JOIN tx USING (transaction_id))"""


def minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and UTC minute: volume, flagged frauds, mean risk, total and flagged amount."""
    return mon.minute_stats(read_scored_transactions(spark, data_dir))


MINUTE_STATS_SQL = f"""
WITH {_J}
SELECT model_name, date_trunc('minute', ts) AS window_start, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end,
  count(*) AS total_transactions, count(*) FILTER (WHERE fraud_probability > 0.7) AS fraud_count,
  avg(fraud_probability) AS avg_risk_score, sum(amount) AS total_amount,
  coalesce(sum(amount) FILTER (WHERE fraud_probability > 0.7), 0.0) AS fraud_amount
FROM j GROUP BY ALL"""


def kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute KPIs per model with their change from the previous minute."""
    return mon.kpi_snapshot(read_scored_transactions(spark, data_dir))


KPI_SNAPSHOT_SQL = f"""
WITH {_J}, m AS (
  SELECT model_name, date_trunc('minute', ts) AS minute_start, count(*) AS volume,
    count(*) FILTER (WHERE fraud_probability > 0.7) / count(*) AS fraud_rate,
    avg(fraud_probability) AS avg_risk,
    coalesce(sum(amount) FILTER (WHERE fraud_probability > 0.7), 0.0) AS flagged_amount
  FROM j GROUP BY ALL)
SELECT c.model_name, c.minute_start, c.volume, c.fraud_rate, c.avg_risk, c.flagged_amount,
  c.volume - p.volume AS volume_change, c.fraud_rate - p.fraud_rate AS fraud_rate_change,
  c.avg_risk - p.avg_risk AS avg_risk_change, c.flagged_amount - p.flagged_amount AS flagged_amount_change
FROM m c LEFT JOIN m p ON p.model_name = c.model_name AND p.minute_start = c.minute_start - INTERVAL 1 MINUTE"""


def flow_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: the last hour of scored traffic minute by minute, empty minutes as zero."""
    return mon.flow_series(read_scored_transactions(spark, data_dir))


FLOW_SERIES_SQL = f"""
WITH {_J}, e AS (SELECT model_name, date_trunc('minute', max(ts)) AS last_minute FROM j GROUP BY model_name),
g AS (SELECT model_name, last_minute - to_minutes(CAST(k AS BIGINT)) AS minute_start FROM e, range(0, 60) r(k))
SELECT g.model_name, g.minute_start, count(j.transaction_id) AS transactions,
  count(j.transaction_id) FILTER (WHERE j.fraud_probability > 0.7) AS frauds
FROM g LEFT JOIN j ON j.model_name = g.model_name AND date_trunc('minute', j.ts) = g.minute_start
GROUP BY ALL"""


def risk_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score histogram per model: 50 bins on [0, 1], bins from 0.7 up marked."""
    return mon.risk_histogram(read_model_scores(spark, data_dir))


RISK_HISTOGRAM_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores),
g AS (SELECT DISTINCT model_name, CAST(b AS INTEGER) AS bin FROM s, range(1, 51) r(b)),
c AS (SELECT model_name, CAST(least(floor(50 * fraud_probability) + 1, 50) AS INTEGER) AS bin, count(*) AS n
      FROM s GROUP BY ALL)
SELECT g.model_name, g.bin, (g.bin - 1) / 50.0 AS bin_start, g.bin / 50.0 AS bin_end,
  coalesce(c.n, 0) AS tx_count, (g.bin - 1) / 50.0 >= 0.7 AS high_risk
FROM g LEFT JOIN c USING (model_name, bin)"""


def model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily confusion counts, precision, recall, F1 and cost per model."""
    return mon.model_health(read_scored_transactions(spark, data_dir))


MODEL_HEALTH_SQL = f"""
WITH {_J}, c AS (
  SELECT model_name, CAST(ts AS DATE) AS day,
    count(*) FILTER (WHERE prediction = 1.0 AND label = 1) AS tp,
    count(*) FILTER (WHERE prediction = 1.0 AND label <> 1) AS fp,
    count(*) FILTER (WHERE prediction <> 1.0 AND label = 1) AS fn,
    count(*) FILTER (WHERE prediction <> 1.0 AND label <> 1) AS tn
  FROM j GROUP BY ALL),
p AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c)
SELECT model_name, day, tp, fp, fn, tn, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
  100 * fn + fp AS cost
FROM p"""


def threshold_alerts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Scores strictly above 0.7 with their alert text.

    Also delivers them: one CSV file a run (all columns but the message) and
    alert log lines, below ``output`` (default: a fresh job folder).
    """
    alerts = mon.threshold_alerts(read_scored_transactions(spark, data_dir))
    output = output or job_folder(spark, "threshold_alerts")
    deliver_alerts(alerts.drop("message"), f"{output}/alerts_csv", f"{output}/alert_log")
    return alerts


def deliver_alerts(alerts: DataFrame, csv_dir: str, log_dir: str) -> None:
    """Add an alert batch as one CSV file with a header, and its log lines."""
    single_csv(alerts, csv_dir, f"alerts-{uuid.uuid4().hex[:12]}.csv")
    mon.alert_log_lines(alerts).write.mode("append").text(log_dir)


THRESHOLD_ALERTS_SQL = f"""
WITH {_J}
SELECT transaction_id, model_name, user_id, amount, fraud_probability, ts,
  'FRAUD ALERT' || chr(10) || 'Transaction ID: ' || transaction_id || chr(10) || 'User ID: ' || user_id
  || chr(10) || 'Amount: $' || coalesce(printf('%.2f', round(CAST(amount AS DECIMAL(38, 10)), 2)), 'nan')
  || chr(10) || 'Fraud Probability: ' || printf('%.2f', round(CAST(fraud_probability * 100 AS DECIMAL(38, 10)), 2)) || '%'
  || chr(10) || 'Time: ' || strftime(ts, '%Y-%m-%d %H:%M:%S.%f') AS message
FROM j WHERE fraud_probability > 0.7"""


def decision_audit(spark: SparkSession, data_dir: str, table: str | None = None,
                   salt: str = "audit-salt") -> DataFrame:
    """Append this input's scoring decisions to the audit table (rows already
    there are not added again) and return the audit table.

    The default table lives below ``spark.checkpoint.dir`` and is named after
    ``data_dir``. Inputs that were taken in whole stand in a ledger beside the table,
    so a run over the same files reads no row of either.
    """
    if table is None:
        tag = hashlib.sha256(data_dir.encode()).hexdigest()[:16]
        table = f"{job_folder(spark, 'decision_audit', run_id=tag)}/audit"
    files = input_tag(spark, data_dir, "model_scores", "card_tx")
    taken = f"{table}_inputs/{files}-{hashlib.sha256(salt.encode()).hexdigest()[:8]}"
    if not path_exists(spark, taken):
        append_new_decisions(spark, mon.audit_decisions(read_scored_transactions(spark, data_dir), salt), table)
        ensure_folder(spark, taken)
    return spark.read.parquet(table).drop("day")


def append_new_decisions(spark: SparkSession, decisions: DataFrame, table: str) -> None:
    """Append the decisions whose (transaction_id, model_name) is not in the table yet.

    The table has a folder for each day of transactions; only the days that ``decisions`` touch are read.
    """
    if path_exists(spark, table):
        days = [row.day for row in decisions.select("day").distinct().toLocalIterator()]
        existing = spark.read.parquet(table).where(F.col("day").isin(days)).select("day", "transaction_id", "model_name")
        decisions = decisions.join(existing, ["day", "transaction_id", "model_name"], "left_anti")
    decisions.hint("rebalance", F.col("day")).write.partitionBy("day").mode("append").parquet(table)


DECISION_AUDIT_SQL = f"""
WITH {_J}
SELECT transaction_id, model_name, scored_at, sha256('audit-salt:' || CAST(user_id AS VARCHAR)) AS user_ref,
  fraud_probability, CASE WHEN fraud_probability > 0.7 THEN 'alert' ELSE 'pass' END AS decision
FROM j"""


def control_chart(spark: SparkSession, data_dir: str, start: str = SPAN_START,
                  hours: int = SPAN_HOURS) -> DataFrame:
    """Hourly volume against its trailing 24-hour mean +/- 3 standard deviations."""
    tx = read_card_tx(spark, data_dir, ["ts", "label"])
    return mon.hourly_control_chart(tx, start, hours)


CONTROL_CHART_SQL = f"""
WITH tx AS (SELECT DISTINCT transaction_id, ts, label FROM card_tx),
g AS (SELECT TIMESTAMPTZ '{SPAN_START}+00' + to_hours(CAST(h AS BIGINT)) AS hour_start FROM range(0, {SPAN_HOURS}) r(h)),
c AS (SELECT g.hour_start, count(tx.transaction_id) AS tx_count,
        count(tx.transaction_id) FILTER (WHERE tx.label = 1) AS fraud_count
      FROM g LEFT JOIN tx ON date_trunc('hour', tx.ts) = g.hour_start GROUP BY ALL),
w AS (SELECT *, count(*) OVER f AS n, avg(tx_count) OVER f AS m, stddev_samp(tx_count) OVER f AS sd
      FROM c WINDOW f AS (ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)),
b AS (SELECT hour_start, tx_count, fraud_count, CASE WHEN n >= 2 THEN m END AS mean_prev,
        CASE WHEN n >= 2 THEN sd END AS sd_prev FROM w)
SELECT *, mean_prev - 3 * sd_prev AS lower, mean_prev + 3 * sd_prev AS upper,
  coalesce(tx_count < mean_prev - 3 * sd_prev OR tx_count > mean_prev + 3 * sd_prev, false) AS out_of_control
FROM b"""


def alert_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert log as alert time, transaction id and risk."""
    return parse_alert_lines(read_table(spark, data_dir, "alert_log"))


_PARSE = r"""p AS (
  SELECT trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM alert_log),
m AS (SELECT regexp_extract(t, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d{1,6})?): (.*?) - Risk: ([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)%$', ['clock', 'tid', 'pct']) AS r
      FROM p),
a AS (SELECT CAST(r.clock || '+00' AS TIMESTAMPTZ) AS alert_time, r.tid AS transaction_id,
        CAST(r.pct AS DOUBLE) AS risk_pct FROM m WHERE r.clock <> '')"""

ALERT_LOG_PARSE_SQL = f"""
WITH {_PARSE}
SELECT alert_time, transaction_id, risk_pct, risk_pct / 100 AS risk FROM a"""


def recent_alerts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten latest distinct alerts of the log with their review status."""
    lines = read_table(spark, data_dir, "alert_log").dropDuplicates(["line"])
    parsed = parse_alert_lines(lines).drop("risk")
    return mon.recent_alerts(parsed, k)


RECENT_ALERTS_SQL = f"""
WITH {_PARSE.replace("FROM alert_log", "FROM (SELECT DISTINCT line FROM alert_log)")}, d AS (SELECT * FROM a)
SELECT CAST(row_number() OVER (ORDER BY alert_time DESC, transaction_id) AS INTEGER) AS rank,
  alert_time, transaction_id, risk_pct,
  CASE WHEN risk_pct >= 90 THEN 'Blocked' WHEN risk_pct >= 80 THEN 'Under Review' ELSE 'Flagged' END AS status
FROM d ORDER BY alert_time DESC, transaction_id LIMIT 10"""


def monitoring_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything the monitoring page shows, as one long table:
    panel, model_name, item, value, detail.

    Panels: kpi (latest minute per model with changes), flow (last hour per
    minute), risk_histogram, recent_alerts (from the alert log) and
    model_metrics (classification report of each model's predictions).
    """
    scored = read_scored_transactions(spark, data_dir)
    kpi = mon.kpi_snapshot(scored)
    latest = kpi.groupBy("model_name").agg(F.max("minute_start").alias("minute_start"))
    kpi = kpi.join(latest, ["model_name", "minute_start"])
    metrics = ["volume", "fraud_rate", "avg_risk", "flagged_amount"]
    kpi_long = kpi.select(
        F.lit("kpi").alias("panel"), "model_name",
        F.explode(F.array(*[F.struct(F.lit(m).alias("item"), F.col(m).cast("double").alias("value"),
                                     F.col(f"{m}_change").cast("string").alias("detail"))
                            for m in metrics])).alias("r")).select("panel", "model_name", "r.*")
    flow = mon.flow_series(scored).select(
        F.lit("flow").alias("panel"), "model_name",
        F.date_format("minute_start", "yyyy-MM-dd HH:mm").alias("item"),
        F.col("transactions").cast("double").alias("value"), F.col("frauds").cast("string").alias("detail"))
    hist = mon.risk_histogram(read_model_scores(spark, data_dir)).select(
        F.lit("risk_histogram").alias("panel"), "model_name", F.col("bin").cast("string").alias("item"),
        F.col("tx_count").cast("double").alias("value"),
        F.when(F.col("high_risk"), "high_risk").otherwise("").alias("detail"))
    alerts = recent_alerts(spark, data_dir).select(
        F.lit("recent_alerts").alias("panel"), F.lit(None).cast("string").alias("model_name"),
        F.col("transaction_id").alias("item"), F.col("risk_pct").alias("value"),
        F.concat_ws(" | ", F.col("rank").cast("string"), F.col("status"),
                    F.date_format("alert_time", "yyyy-MM-dd HH:mm:ss")).alias("detail"))
    report = ev.classification_report(ev.confusion_matrix(read_model_scores(spark, data_dir)))
    model_metrics = report.select(
        F.lit("model_metrics").alias("panel"), "model_name", "row_name",
        F.explode(F.array(*[F.struct(F.lit(m).alias("m"), F.col(m).cast("double").alias("value"))
                            for m in ("precision", "recall", "f1", "accuracy")])).alias("r")
    ).select("panel", "model_name", F.concat_ws(":", "row_name", "r.m").alias("item"),
             F.col("r.value").alias("value"), F.lit("").alias("detail"))
    out = kpi_long
    for part in (flow, hist, alerts, model_metrics):
        out = out.unionByName(part)
    return out
