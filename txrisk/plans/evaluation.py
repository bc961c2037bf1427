"""Evaluation jobs over the stored model scores (one row per model and
transaction once copies are removed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import evaluation as ev
from txrisk.sources.tables import read_model_scores

_S = "s AS (SELECT DISTINCT * FROM model_scores)"
_CURVE = f"""{_S}, per AS (
  SELECT model_name, fraud_probability AS s,
    sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
  FROM s GROUP BY ALL),
t AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
    sum(pos) OVER (PARTITION BY model_name) AS P, sum(neg) OVER (PARTITION BY model_name) AS N
  FROM per WINDOW w AS (PARTITION BY model_name ORDER BY s DESC
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""
_CONFUSION = f"""{_S}, c AS (
  SELECT model_name,
    count(*) FILTER (WHERE prediction <> 1.0 AND label <> 1) AS tn,
    count(*) FILTER (WHERE prediction = 1.0 AND label <> 1) AS fp,
    count(*) FILTER (WHERE prediction <> 1.0 AND label = 1) AS fn,
    count(*) FILTER (WHERE prediction = 1.0 AND label = 1) AS tp
  FROM s GROUP BY model_name)"""


def _scores(spark, data_dir):
    return read_model_scores(spark, data_dir)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(_scores(spark, data_dir))


CONFUSION_MATRIX_SQL = f"WITH {_CONFUSION} SELECT model_name, tn, fp, fn, tp FROM c"


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_report(ev.confusion_matrix(_scores(spark, data_dir)))


CLASSIFICATION_REPORT_SQL = f"""
WITH {_CONFUSION}, m AS (
  SELECT model_name, tn + fp AS s0, tp + fn AS s1, tn + fp + fn + tp AS n,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
    CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
    CASE WHEN tn + fp + fn + tp > 0 THEN (tp + tn) / (tn + fp + fn + tp) ELSE 0 END AS accuracy
  FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
                CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1 FROM m)
SELECT model_name, '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support, accuracy FROM f
UNION ALL SELECT model_name, '1', p1, r1, f1, s1, accuracy FROM f
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n, accuracy FROM f
UNION ALL SELECT model_name, 'weighted avg',
  CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0 END, CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0 END,
  CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n ELSE 0 END, n, accuracy FROM f"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_curve(ev.score_table(_scores(spark, data_dir)))


ROC_CURVE_SQL = f"""
WITH {_CURVE}
SELECT model_name, s AS threshold, CASE WHEN N > 0 THEN fp / N END AS fpr,
  CASE WHEN P > 0 THEN tp / P END AS tpr FROM t
UNION ALL SELECT DISTINCT model_name, NULL, 0.0, 0.0 FROM t"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.pr_curve(ev.score_table(_scores(spark, data_dir)))


PR_CURVE_SQL = f"""
WITH {_CURVE}
SELECT model_name, s AS threshold, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall FROM t
UNION ALL SELECT DISTINCT model_name, NULL, 1.0, 0.0 FROM t"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(ev.score_table(_scores(spark, data_dir)))


ROC_AUC_SQL = f"""
WITH {_CURVE}
SELECT model_name, CASE WHEN max(P) > 0 AND max(N) > 0
  THEN sum(pos * ((N - fp) + neg / 2.0)) / (max(P) * max(N)) END AS roc_auc
FROM t GROUP BY model_name"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.average_precision(ev.score_table(_scores(spark, data_dir)))


AVERAGE_PRECISION_SQL = f"""
WITH {_CURVE}
SELECT model_name, CASE WHEN max(P) > 0 THEN sum(pos / P * (tp / (tp + fp))) END AS average_precision
FROM t GROUP BY model_name"""


def business_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.business_cost(ev.confusion_matrix(_scores(spark, data_dir)))


BUSINESS_COST_SQL = f"""
WITH {_CONFUSION}
SELECT model_name, 100 * fn + fp AS cost, tp AS frauds_caught,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS catch_rate FROM c"""


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.score_density(_scores(spark, data_dir))


SCORE_DENSITY_SQL = f"""
WITH {_S}, r0 AS (
  SELECT model_name, label, count(*) AS n, min(fraud_probability) AS mn, max(fraud_probability) AS mx
  FROM s GROUP BY ALL),
r AS (SELECT model_name, label, n,
        CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi
      FROM r0),
g AS (SELECT r.*, (hi - lo) / 50.0 AS w, b.bin FROM r, (SELECT unnest(range(1, 51)) AS bin) b),
c AS (
  SELECT g.model_name, g.label, g.bin, g.lo + (g.bin - 1) * g.w AS bin_start, g.lo + g.bin * g.w AS bin_end,
    g.n, g.w, count(s.fraud_probability) AS tx_count
  FROM g LEFT JOIN s ON s.model_name = g.model_name AND s.label = g.label
    AND s.fraud_probability >= g.lo + (g.bin - 1) * g.w
    AND (s.fraud_probability < g.lo + g.bin * g.w OR (g.bin = 50 AND s.fraud_probability <= g.hi))
  GROUP BY ALL)
SELECT model_name, label, CAST(bin AS INTEGER) AS bin, bin_start, bin_end, tx_count, tx_count / (n * w) AS density
FROM c"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.threshold_sweep(_scores(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
WITH {_S}, g AS (SELECT DISTINCT model_name, i, i / 99.0 AS threshold FROM s, range(0, 100) r(i)),
c AS (
  SELECT g.model_name, CAST(g.i AS INTEGER) AS i, g.threshold,
    count(*) FILTER (WHERE s.fraud_probability >= g.threshold AND s.label = 1) AS tp,
    count(*) FILTER (WHERE s.fraud_probability >= g.threshold AND s.label <> 1) AS fp,
    count(*) FILTER (WHERE s.fraud_probability < g.threshold AND s.label = 1) AS fn,
    count(*) FILTER (WHERE s.fraud_probability < g.threshold AND s.label <> 1) AS tn
  FROM g JOIN s ON s.model_name = g.model_name GROUP BY ALL)
SELECT model_name, i, threshold, tp, fp, fn, tn, 100 * fn + fp AS cost FROM c"""


def optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.optimal_threshold(ev.threshold_sweep(_scores(spark, data_dir)))


OPTIMAL_THRESHOLD_SQL = f"""
WITH sweep AS ({THRESHOLD_SWEEP_SQL})
SELECT model_name, arg_min(threshold, (cost, threshold)) AS threshold, min(cost) AS cost,
  arg_min(tp, (cost, threshold)) AS tp, arg_min(fp, (cost, threshold)) AS fp
FROM sweep GROUP BY model_name"""


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.best_model(ev.roc_auc(ev.score_table(_scores(spark, data_dir))))


BEST_MODEL_SQL = f"""
WITH a AS ({ROC_AUC_SQL})
SELECT model_name, roc_auc FROM a
ORDER BY roc_auc DESC NULLS LAST,
  CASE model_name WHEN 'logistic_regression' THEN 0 WHEN 'random_forest' THEN 1
                  WHEN 'gradient_boosted_trees' THEN 2 ELSE 3 END, model_name
LIMIT 1"""


def voting_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.voting_ensemble(_scores(spark, data_dir))


VOTING_ENSEMBLE_SQL = f"""
WITH {_S}
SELECT transaction_id, CAST(min(label) AS INTEGER) AS label, avg(fraud_probability) AS ensemble_probability,
  CASE WHEN avg(fraud_probability) > 0.5 THEN 1.0 ELSE 0.0 END AS ensemble_prediction
FROM s WHERE model_name IN ('logistic_regression', 'random_forest', 'gradient_boosted_trees')
GROUP BY transaction_id HAVING count(DISTINCT model_name) = 3"""


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do predicted probabilities match observed fraud rates?"""
    return ev.calibration_curve(_scores(spark, data_dir))


CALIBRATION_CURVE_SQL = f"""
WITH {_S}, c AS (
  SELECT model_name, CAST((SELECT count(*) FROM range(1, 10) r(b) WHERE b / 10.0::DOUBLE <= fraud_probability) AS INTEGER) AS bin,
    fraud_probability, label FROM s),
g AS (SELECT model_name, bin, count(*) AS tx_count, avg(fraud_probability) AS mean_probability,
        avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS fraud_rate FROM c GROUP BY ALL)
SELECT *, sum(tx_count * abs(mean_probability - fraud_rate)) OVER m / sum(tx_count) OVER m AS calibration_error
FROM g WINDOW m AS (PARTITION BY model_name)"""


def model_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is one of two models really cheaper on the transactions both scored?"""
    return ev.model_ab_test(_scores(spark, data_dir))


MODEL_AB_TEST_SQL = f"""
WITH {_S}, c AS (
  SELECT transaction_id, model_name, CASE WHEN label = 1 AND prediction = 0 THEN 100 WHEN label = 0 AND prediction = 1 THEN 1 ELSE 0 END AS cost
  FROM s),
p AS (SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS transactions, sum(a.cost) AS cost_a, sum(b.cost) AS cost_b,
        avg(a.cost - b.cost) AS mean_diff, stddev_samp(a.cost - b.cost) / sqrt(count(*)) AS std_error
      FROM c a JOIN c b ON a.transaction_id = b.transaction_id AND a.model_name < b.model_name GROUP BY ALL)
SELECT *, CASE WHEN abs(mean_diff) > 1.96 * std_error THEN CASE WHEN cost_a < cost_b THEN model_a ELSE model_b END END AS winner FROM p"""
