import pytest

from tests.compare import assert_same
from tests.conftest import sf_dir
from txrisk.plans import evaluation as ev
from txrisk.plans import exploration as ex

CASES = [
    (ex.dataset_summary, ex.DATASET_SUMMARY_SQL, None),
    (ex.amount_stats_by_class, ex.AMOUNT_STATS_BY_CLASS_SQL, ["label"]),
    (ex.amount_histogram, ex.AMOUNT_HISTOGRAM_SQL, ["label", "bin"]),
    (ex.time_histogram, ex.TIME_HISTOGRAM_SQL, ["label", "bin"]),
    (ex.label_correlations, ex.LABEL_CORRELATIONS_SQL, ["feature"]),
    (ex.amount_box_stats, ex.AMOUNT_BOX_STATS_SQL, ["label"]),
    (ev.calibration_curve, ev.CALIBRATION_CURVE_SQL, ["model_name", "bin"]),
    (ev.model_ab_test, ev.MODEL_AB_TEST_SQL, ["model_a", "model_b"]),
    (ev.confusion_matrix, ev.CONFUSION_MATRIX_SQL, ["model_name"]),
    (ev.classification_report, ev.CLASSIFICATION_REPORT_SQL, ["model_name", "row_name"]),
    (ev.roc_curve, ev.ROC_CURVE_SQL, ["model_name", "threshold"]),
    (ev.pr_curve, ev.PR_CURVE_SQL, ["model_name", "threshold"]),
    (ev.roc_auc, ev.ROC_AUC_SQL, ["model_name"]),
    (ev.average_precision, ev.AVERAGE_PRECISION_SQL, ["model_name"]),
    (ev.business_cost, ev.BUSINESS_COST_SQL, ["model_name"]),
    (ev.score_density, ev.SCORE_DENSITY_SQL, ["model_name", "label", "bin"]),
    (ev.threshold_sweep, ev.THRESHOLD_SWEEP_SQL, ["model_name", "i"]),
    (ev.optimal_threshold, ev.OPTIMAL_THRESHOLD_SQL, ["model_name"]),
    (ev.best_model, ev.BEST_MODEL_SQL, None),
    (ev.voting_ensemble, ev.VOTING_ENSEMBLE_SQL, ["transaction_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, duck_odd, folder, job, sql, keys):
    con = duck if folder == "sf0.01" else duck_odd
    assert_same(job(spark, sf_dir(folder)), con.sql(sql), keys=keys)


def test_fraud_quartiles_within_rank_error(spark, duck):
    row = ex.fraud_amount_quartiles(spark, sf_dir()).collect()[0]
    vals = sorted(v for (v,) in duck.sql(
        "SELECT amount FROM (SELECT DISTINCT * FROM card_tx) WHERE label = 1 AND amount IS NOT NULL").fetchall())
    n = len(vals)
    for p, got in zip((0.25, 0.5, 0.75), (row.q1, row.median, row.q3)):
        assert got in vals
        ranks = [i for i, v in enumerate(vals) if v == got]
        assert min(abs(r - p * n) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("ranges", [1, 30_000])
def test_exact_quantiles_against_sorted_values(spark, ranges):
    from txrisk.operators.quantiles import exact_quantiles
    rows = [(g, float(v)) for g in (0, 1) for v in ([5, 1, 3, 3, 3, 9, 2] if g else range(1000))]
    rows += [(1, None), (2, -3.0), (2, 2.0), (2, -1.5), (2, 0.0)]
    df = spark.createDataFrame(rows, "g int, x double")
    out = {r.g: r for r in exact_quantiles(df, ["g"], "x", [0.0, 0.25, 0.5, 0.95, 1.0], ranges=ranges).collect()}
    assert out[0].n == 1000 and out[0].q250 == pytest.approx(249.75) and out[0].q950 == pytest.approx(949.05)
    assert out[1].n == 7 and out[1].q0 == 1 and out[1].q500 == 3 and out[1].q1000 == 9
    assert (out[2].q0, out[2].q500, out[2].q1000) == (-3, -0.75, 2)
