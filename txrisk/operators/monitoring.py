"""Monitoring tables over scored transactions: per-minute statistics, KPI
tiles with their change, the per-minute flow, score histograms, daily model
health, alerts with their message text, the audit trail and a control chart.

Inputs are one row per (model, transaction) with ``model_name``, ``ts``,
``user_id``, ``amount``, ``fraud_probability``, ``label`` and ``prediction``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.hashing import user_ref
from txrisk.sources.tables import flagged

MODEL = "model_name"
ALERT_THRESHOLD = 0.7


def minute_stats(scored: DataFrame, threshold: float = ALERT_THRESHOLD,
                 group: list[str] | None = None, ts: str = "ts") -> DataFrame:
    """Tumbling one-minute windows of ``ts``: volume, flagged count, mean
    risk, total and flagged amount. Works on batch and streaming frames."""
    group = [MODEL] if group is None else group
    hit = flagged(threshold=threshold)
    out = scored.groupBy(*group, F.window(ts, "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(hit).alias("fraud_count"),
        F.avg("fraud_probability").alias("avg_risk_score"),
        F.sum("amount").alias("total_amount"),
        F.coalesce(F.sum(F.when(hit, F.col("amount"))), F.lit(0.0)).alias("fraud_amount"))
    return out.select(*group, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "total_transactions", "fraud_count", "avg_risk_score", "total_amount", "fraud_amount")


def kpi_snapshot(scored: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Per model and minute: volume, fraud rate, mean risk, flagged amount and
    each one's change from the calendar minute before (null when empty).

    The previous minute is found by an equi-join on (model, minute), so the
    work spreads over all minutes instead of one ordered pass per model.
    """
    hit = flagged(threshold=threshold)
    cur = scored.groupBy(MODEL, F.date_trunc("minute", "ts").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("volume"),
        (F.count_if(hit) / F.count(F.lit(1))).alias("fraud_rate"),
        F.avg("fraud_probability").alias("avg_risk"),
        F.coalesce(F.sum(F.when(hit, F.col("amount"))), F.lit(0.0)).alias("flagged_amount"))
    metrics = ["volume", "fraud_rate", "avg_risk", "flagged_amount"]
    prev = cur.select(MODEL, (F.col("minute_start") + F.expr("INTERVAL 1 MINUTE")).alias("minute_start"),
                      *[F.col(m).alias(f"_p_{m}") for m in metrics])
    j = cur.join(prev, [MODEL, "minute_start"], "left")
    return j.select(MODEL, "minute_start", *metrics,
                    *[(F.col(m) - F.col(f"_p_{m}")).alias(f"{m}_change") for m in metrics])


def flow_series(scored: DataFrame, minutes: int = 60, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Per model, the ``minutes`` minutes ending with the minute of its latest
    event: transactions and flagged rows, empty minutes as zero."""
    hit = flagged(threshold=threshold)
    last = scored.groupBy(MODEL).agg(F.date_trunc("minute", F.max("ts")).alias("_end"))
    grid = last.select(MODEL, F.explode(F.sequence(
        F.col("_end") - F.make_interval(mins=F.lit(minutes - 1)), F.col("_end"),
        F.expr("INTERVAL 1 MINUTE"))).alias("minute_start"))
    # One row per model on the small side: broadcast.
    recent = scored.join(F.broadcast(last), MODEL).filter(
        F.col("ts") >= F.col("_end") - F.make_interval(mins=F.lit(minutes - 1)))
    counts = recent.groupBy(MODEL, F.date_trunc("minute", "ts").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(hit).alias("frauds"))
    out = grid.join(counts, [MODEL, "minute_start"], "left")
    return out.select(MODEL, "minute_start",
                      F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
                      F.coalesce("frauds", F.lit(0)).cast("long").alias("frauds"))


def risk_histogram(scores: DataFrame, bins: int = 50, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Fixed bins on [0, 1] per model, all present; bins starting at or above
    the alert threshold are marked."""
    b = F.least(F.floor(F.col("fraud_probability") * bins) + 1, F.lit(bins)).cast("int")
    counts = scores.groupBy(MODEL, b.alias("bin")).agg(F.count(F.lit(1)).alias("tx_count"))
    grid = scores.select(MODEL).distinct().withColumn(
        "bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    out = grid.join(counts, [MODEL, "bin"], "left")
    start = (F.col("bin") - 1) / F.lit(float(bins))
    return out.select(MODEL, F.col("bin").cast("int"), start.alias("bin_start"),
                      (F.col("bin") / F.lit(float(bins))).alias("bin_end"),
                      F.coalesce("tx_count", F.lit(0)).cast("long").alias("tx_count"),
                      (start >= F.lit(threshold)).alias("high_risk"))


def _div0(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def model_health(scored: DataFrame, cost_fn: int = 100, cost_fp: int = 1) -> DataFrame:
    """Per model and UTC day: confusion counts of the model's own predictions,
    precision, recall, F1 (0 on zero denominators) and business cost."""
    flag = F.col("prediction") == 1.0
    pos = F.col("label") == 1
    c = scored.groupBy(MODEL, F.to_date("ts").alias("day")).agg(
        F.count_if(flag & pos).alias("tp"), F.count_if(flag & ~pos).alias("fp"),
        F.count_if(~flag & pos).alias("fn"), F.count_if(~flag & ~pos).alias("tn"))
    p = _div0(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _div0(F.col("tp"), F.col("tp") + F.col("fn"))
    c = c.withColumns({"precision": p, "recall": r})
    return c.select(MODEL, "day", "tp", "fp", "fn", "tn", "precision", "recall",
                    _div0(2 * F.col("precision") * F.col("recall"),
                          F.col("precision") + F.col("recall")).alias("f1"),
                    (F.lit(cost_fn) * F.col("fn") + F.lit(cost_fp) * F.col("fp")).cast("long").alias("cost"))


def _two_places(x: Column) -> Column:
    """Text with two decimals, rounding half up; 'nan' for a missing value."""
    return F.when(x.isNotNull(), F.format_string("%.2f", F.round(x, 2))).otherwise(F.lit("nan"))


def micros_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def alert_message(alerts: DataFrame, ts: str = "ts") -> Column:
    """Six-line alert text: id, user, amount, probability (percent) and time."""
    return F.concat_ws(
        "\n",
        F.lit("FRAUD ALERT"),
        F.concat(F.lit("Transaction ID: "), F.col("transaction_id")),
        F.concat(F.lit("User ID: "), F.coalesce(F.col("user_id").cast("string"), F.lit("n/a"))),
        F.concat(F.lit("Amount: $"), _two_places(F.col("amount"))),
        F.concat(F.lit("Fraud Probability: "), _two_places(F.col("fraud_probability") * 100), F.lit("%")),
        F.concat(F.lit("Time: "), micros_text(F.col(ts))))


def threshold_alerts(scored: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    alerts = scored.filter(flagged(threshold=threshold))
    return alerts.select("transaction_id", MODEL, "user_id", "amount", "fraud_probability", "ts",
                         alert_message(alerts).alias("message"))


def alert_log_lines(alerts: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    """One text line per alert: '<wall clock>: <id> - Risk: <pct>%'."""
    line = F.concat(micros_text(F.current_timestamp()), F.lit(": "), F.col(id_col),
                    F.lit(" - Risk: "), _two_places(F.col("fraud_probability") * 100), F.lit("%"))
    return alerts.select(line.alias("value"))


def audit_decisions(scored: DataFrame, salt: str = "audit-salt",
                    threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Scoring decisions with the card holder replaced by a salted SHA-256, and the day of the transaction."""
    return scored.select(
        "transaction_id", MODEL, "scored_at", user_ref(F.col("user_id"), salt).alias("user_ref"),
        "fraud_probability",
        F.when(flagged(threshold=threshold), "alert").otherwise("pass").alias("decision"), F.to_date("ts").alias("day"))


def hourly_control_chart(df: DataFrame, start: str, hours: int, lookback: int = 24,
                         sigmas: float = 3.0) -> DataFrame:
    """Hourly volume against the trailing mean +/- ``sigmas`` standard
    deviations of the previous ``lookback`` hours (bounds null with fewer
    than two previous hours).

    The hourly counts are a fixed grid of ``hours`` rows, so the trailing
    window runs on that small table.
    """
    t0 = F.to_timestamp(F.lit(start))
    counts = df.groupBy(F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("tx_count"), F.count_if(F.col("label") == 1).alias("fraud_count"))
    spark = df.sparkSession
    grid = spark.range(hours).select(
        (t0 + F.make_interval(hours=F.col("id").cast("int"))).alias("hour_start"))
    g = grid.join(counts, "hour_start", "left").fillna(0, ["tx_count", "fraud_count"])
    frame = Window.orderBy("hour_start").rowsBetween(-lookback, -1)
    n = F.count(F.lit(1)).over(frame)
    g = g.withColumns({
        "mean_prev": F.when(n >= 2, F.avg("tx_count").over(frame)),
        "sd_prev": F.when(n >= 2, F.stddev_samp("tx_count").over(frame))})
    g = g.withColumns({"lower": F.col("mean_prev") - sigmas * F.col("sd_prev"),
                       "upper": F.col("mean_prev") + sigmas * F.col("sd_prev")})
    out_of = F.coalesce((F.col("tx_count") < F.col("lower")) | (F.col("tx_count") > F.col("upper")),
                        F.lit(False))
    return g.select("hour_start", F.col("tx_count").cast("long"), F.col("fraud_count").cast("long"),
                    "mean_prev", "sd_prev", "lower", "upper", out_of.alias("out_of_control"))


def review_status(risk_pct: Column) -> Column:
    """Review band of a logged risk percentage."""
    return (F.when(risk_pct >= 90, "Blocked").when(risk_pct >= 80, "Under Review")
            .otherwise("Flagged"))


def recent_alerts(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` latest alerts (ties by transaction id) with a review
    status. Spark keeps a top-k per partition, so only k rows per task move."""
    top = parsed.orderBy(F.col("alert_time").desc(), F.col("transaction_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("alert_time").desc(), F.col("transaction_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "alert_time", "transaction_id", "risk_pct",
                      review_status(F.col("risk_pct")).alias("status"))
