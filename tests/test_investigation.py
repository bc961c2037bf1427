import datetime as dt

import pytest

from tests.compare import assert_same
from tests.conftest import sf_dir
from txrisk.operators import investigation as inv
from txrisk.plans import investigation as jobs

CASES = [
    (jobs.merchant_category_risk, jobs.MERCHANT_CATEGORY_RISK_SQL, ["transaction_id"]),
    (jobs.cross_border_share, jobs.CROSS_BORDER_SHARE_SQL, ["transaction_id"]),
    (jobs.credit_utilisation, jobs.CREDIT_UTILISATION_SQL, ["user_id", "day"]),
    (jobs.impossible_travel, jobs.IMPOSSIBLE_TRAVEL_SQL, ["transaction_id"]),
    (jobs.compromise_points, jobs.COMPROMISE_POINTS_SQL, ["merchant_id"]),
    (jobs.fraud_rings, jobs.FRAUD_RINGS_SQL, ["user_id"]),
    (jobs.alert_log_reconciliation, jobs.ALERT_LOG_RECONCILIATION_SQL, ["log", "day"]),
    (jobs.alert_outcome_report, jobs.ALERT_OUTCOME_REPORT_SQL, ["day"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, duck_odd, folder, job, sql, keys):
    con = duck if folder == "sf0.01" else duck_odd
    assert_same(job(spark, sf_dir(folder)), con.sql(sql), keys=keys, rtol=1e-7, atol=1e-7)


def test_near_predecessors_across_slots(spark):
    """Made-up times around the borders of one-hour slots."""
    at = lambda s: dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    times = [0, 3599, 3600, 7200, 10801, 14400, 14400]
    rows = spark.createDataFrame([(f"T{k}", 1, at(s)) for k, s in enumerate(times)], "transaction_id string, user_id long, ts timestamp")
    found = {(r.prev.transaction_id, r.row.transaction_id) for r in inv.previous_within(rows, "user_id", 3600, []).collect()}
    assert found == {("T0", "T1"), ("T1", "T2"), ("T2", "T3"), ("T4", "T5"), ("T5", "T6")}
