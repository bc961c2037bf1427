import numpy as np
import pytest

from tests.compare import assert_same
from tests.conftest import sf_dir
from txrisk.plans import behaviour as bh

CASES = [
    (bh.attack_bursts, bh.ATTACK_BURSTS_SQL, ["user_id", "burst_start"]),
    (bh.pattern_tags, bh.PATTERN_TAGS_SQL, ["transaction_id"]),
    (bh.user_baseline, bh.USER_BASELINE_SQL, ["user_id"]),
    (bh.peer_group_zscore, bh.PEER_GROUP_ZSCORE_SQL, ["transaction_id"]),
    (bh.merchant_risk, bh.MERCHANT_RISK_SQL, ["transaction_id"]),
    (bh.drift_psi_kl, bh.DRIFT_PSI_KL_SQL, ["feature"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, duck_odd, folder, job, sql, keys):
    con = duck if folder == "sf0.01" else duck_odd
    assert_same(job(spark, sf_dir(folder)), con.sql(sql), keys=keys, rtol=1e-7, atol=1e-9)


@pytest.mark.parametrize("job,sql,keys", CASES[:2], ids=["bursts", "tags"])
def test_bursts_with_split_hot_cards(spark, duck, job, sql, keys):
    assert_same(job(spark, sf_dir(), rows_per_slice=30), duck.sql(sql), keys=keys)


def test_mahalanobis_against_numpy(spark, duck):
    cols = [f"v{i}" for i in range(1, 29)]
    pdf = duck.sql("SELECT DISTINCT * FROM card_tx").df()
    ref = pdf[(pdf.label == 0)].dropna(subset=cols)[cols].to_numpy()
    mu, prec = ref.mean(axis=0), np.linalg.inv(np.cov(ref, rowvar=False))
    full = pdf.dropna(subset=cols)
    x = full[cols].to_numpy() - mu
    expected = dict(zip(full.transaction_id, np.sqrt(np.einsum("ij,jk,ik->i", x, prec, x))))
    got = {r.transaction_id: r.distance for r in bh.mahalanobis_distance(spark, sf_dir()).collect()}
    assert set(got) == set(expected)
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-6
