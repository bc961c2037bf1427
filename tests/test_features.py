import pytest

from tests.compare import assert_same, same_rows
from tests.conftest import sf_dir
from txrisk.operators.skew import SliceSpec
from txrisk.plans import features as jobs
from txrisk.sources.tables import current_table

SMALL_SLICES = SliceSpec(rows_per_slice=40)

CASES = [
    ("inter_arrival_gaps", jobs.inter_arrival_gaps, jobs.INTER_ARRIVAL_GAPS_SQL),
    ("cumulative_short_gaps", jobs.cumulative_short_gaps, jobs.CUMULATIVE_SHORT_GAPS_SQL),
    ("recent_short_gaps", jobs.recent_short_gaps, jobs.RECENT_SHORT_GAPS_SQL),
    ("rolling_amount_stats", jobs.rolling_amount_stats, jobs.ROLLING_AMOUNT_STATS_SQL),
    ("rolling_profile_zscore", jobs.rolling_profile_zscore, jobs.ROLLING_PROFILE_ZSCORE_SQL),
    ("trailing_velocity", jobs.trailing_velocity, jobs.TRAILING_VELOCITY_SQL),
    ("rolling_percentiles", jobs.rolling_percentiles, jobs.ROLLING_PERCENTILES_SQL),
    ("pca_risk_proxies", jobs.pca_risk_proxies, jobs.PCA_RISK_PROXIES_SQL),
    ("deviation_by_label", jobs.deviation_by_label, jobs.DEVIATION_BY_LABEL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("spec", [SliceSpec(), SMALL_SLICES], ids=["whole", "sliced"])
def test_history_matches_sql(spark, duck, name, job, sql, spec):
    assert_same(job(spark, sf_dir(), spec), duck.sql(sql), keys=[job(spark, sf_dir()).columns[0]])


@pytest.mark.parametrize("name,job,sql", [
    ("relative_time_flags", jobs.relative_time_flags, jobs.RELATIVE_TIME_FLAGS_SQL),
    ("amount_bins_flags", jobs.amount_bins_flags, jobs.AMOUNT_BINS_FLAGS_SQL),
    ("cyclical_encoding", jobs.cyclical_encoding, jobs.CYCLICAL_ENCODING_SQL),
])
def test_stateless_matches_sql(spark, duck, name, job, sql):
    assert_same(job(spark, sf_dir()), duck.sql(sql), keys=["transaction_id"])


def test_odd_rows_history(spark, duck_odd):
    """Nulls, repeated rows and repeated keys: sliced and whole agree with SQL."""
    for spec in (SliceSpec(), SMALL_SLICES):
        assert_same(jobs.rolling_profile_zscore(spark, sf_dir("odd"), spec),
                    duck_odd.sql(jobs.ROLLING_PROFILE_ZSCORE_SQL), keys=["transaction_id"])
        assert_same(jobs.cumulative_short_gaps(spark, sf_dir("odd"), spec),
                    duck_odd.sql(jobs.CUMULATIVE_SHORT_GAPS_SQL), keys=["transaction_id"])


def test_training_feature_job_writes_what_it_returns(spark):
    out = jobs.training_feature_job(spark, sf_dir("sf0.001"))
    lazy = jobs.training_feature_table(spark, sf_dir("sf0.001"))
    assert out.columns == lazy.columns
    assert out.count() == lazy.count() == out.select("transaction_id").distinct().count()
    assert same_rows(out, lazy)


def test_a_second_run_replaces_the_table(spark, tmp_path):
    out = str(tmp_path / "features")
    first = jobs.training_feature_job(spark, sf_dir("sf0.001"), out)
    rows = first.count()
    second = jobs.training_feature_job(spark, sf_dir("odd"), out)
    assert same_rows(current_table(spark, f"{out}/features"), second) and second.count() != rows
    assert first.count() == rows  # whoever reads the old table can finish
    assert current_table(spark, f"{out}/class_means").count() == 9


def test_feature_means_by_class_shape(spark):
    out = jobs.feature_means_by_class(spark, sf_dir("sf0.001")).collect()
    assert [r.feature for r in out][:2] == ["time_since_last_trans", "rolling_mean_amount"]
    assert len(out) == 9
