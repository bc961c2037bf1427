from tests.conftest import sf_dir
from txrisk.plans import outliers


def test_isolation_forest_scores(spark):
    out = outliers.isolation_forest_scores(spark, sf_dir()).toPandas()
    assert out.transaction_id.is_unique
    assert ((out.anomaly_score > 0) & (out.anomaly_score <= 1)).all()
    # Frauds are shifted away from normal rows, so they isolate sooner on average.
    assert out[out.label == 1].anomaly_score.mean() > out[out.label == 0].anomaly_score.mean()
