import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import sf_dir
from txrisk.schema import FEED
from txrisk.session import ship_package
from txrisk.streaming import jobs
from txrisk.streaming.detector import current_minute_stats

CASES = [
    (jobs.feed_ingest_job, jobs.FEED_INGEST_JOB_SQL, ["msg_partition", "msg_offset"]),
    (jobs.dedup_messages, jobs.DEDUP_MESSAGES_SQL, ["msg_partition", "msg_offset"]),
    (jobs.sliding_velocity, jobs.SLIDING_VELOCITY_SQL, ["user_id", "window_start"]),
    (jobs.velocity_join, jobs.VELOCITY_JOIN_SQL, ["msg_partition", "msg_offset"]),
    (jobs.stream_velocity_features, jobs.STREAM_VELOCITY_FEATURES_SQL, ["msg_partition", "msg_offset"]),
    (jobs.multi_horizon_velocity, jobs.MULTI_HORIZON_VELOCITY_SQL, ["msg_partition", "msg_offset"]),
    (jobs.late_events, jobs.LATE_EVENTS_SQL, ["msg_partition", "msg_offset"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, duck_odd, folder, job, sql, keys):
    con = duck if folder == "sf0.01" else duck_odd
    assert_same(job(spark, sf_dir(folder)), con.sql(sql), keys=keys, rtol=1e-9, atol=1e-6)


def test_ingest_puts_each_record_in_one_place(spark, tmp_path):
    out = str(tmp_path / "feed")
    counts = {r["status"]: r["count"] for r in jobs.feed_ingest_job(spark, sf_dir(), out).groupBy("status").count().collect()}
    clean, aside = spark.read.parquet(f"{out}/clean"), spark.read.parquet(f"{out}/quarantine")
    assert set(counts) == {"clean", "corrupt", "incomplete", "retry"}
    assert clean.count() == counts["clean"] and aside.count() == counts["corrupt"] + counts["incomplete"]
    assert clean.join(aside, ["msg_partition", "msg_offset"]).isEmpty()
    assert clean.where("day != to_date(event_ts)").isEmpty()


def test_stage_rerun_adds_nothing(spark):
    first = jobs.sliding_velocity(spark, sf_dir()).count()
    folder = jobs.replay_folder(spark, sf_dir())
    # Resume the finished stage from its checkpoint: no new rows may appear.
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{folder}/windows/_DONE")
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, False)
    assert jobs.sliding_velocity(spark, sf_dir()).count() == first


def test_stream_percentiles_within_rank_error(spark, duck):
    got = {r.window_start: r for r in jobs.stream_percentiles(spark, sf_dir()).collect()}
    ev = duck.sql(f"WITH {jobs._EVENTS} SELECT event_ts, amount FROM ev WHERE amount IS NOT NULL").df()
    ev["hour"] = ev.event_ts.dt.tz_convert("UTC").dt.tz_localize(None).dt.floor("h")
    assert len(got) == ev.hour.nunique()
    for hour, grp in ev.groupby("hour"):
        vals = np.sort(grp.amount.to_numpy())
        row = got[hour.to_pydatetime()]
        assert row.tx_count == len(vals)
        for p, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            ranks = np.nonzero(vals == v)[0]
            assert len(ranks) and min(abs(ranks + 1 - p * len(vals))) <= max(1.0, 0.01 * len(vals)) + 1


def _brute_profile(pdf, known=None):
    """Plain-Python restatement of the per-card history rules, for the test.
    ``known`` has (time, amount, gap) of earlier events by card."""
    out = {}
    for card, g in pdf.sort_values(["msg_ts", "msg_partition", "msg_offset"]).groupby("user_id"):
        hist = list((known or {}).get(card, []))
        for r in g.itertuples():
            latest = hist[-1][0] if hist else None
            late = latest is not None and r.event_ts < latest
            last5 = hist[-5:]
            amts = [a for _, a, _ in last5 if a == a and a is not None]
            mean = float(np.mean(amts)) if amts else None
            std = float(np.std(amts, ddof=1)) if len(amts) >= 2 else None
            out[(r.msg_partition, r.msg_offset)] = (
                late, len(last5), mean, std, sum(1 for _, _, gp in last5 if gp < 3600) if hist else None)
            if not late:
                gap = 999999.0 if latest is None else (r.event_ts - latest).total_seconds()
                hist.append((r.event_ts, r.amount, gap))
    return out


def _assert_profiles(got, want):
    assert len(got) == len(want)
    for r in got.itertuples():
        late, n, mean, std, short = want[(r.msg_partition, r.msg_offset)]
        assert r.is_late == late and r.rolling_count_trans == n
        assert (mean is None and np.isnan(r.rolling_mean_amount)) or abs(r.rolling_mean_amount - mean) < 1e-9
        assert (std is None and np.isnan(r.rolling_std_amount)) or abs(r.rolling_std_amount - std) < 1e-9
        assert (short is None and r.trans_in_last_hour is None) or r.trans_in_last_hour == short or (
            short is None and np.isnan(r.trans_in_last_hour))


def test_stateful_profile_matches_brute_force(spark, duck):
    ev = duck.sql(f"WITH {jobs._EVENTS} SELECT msg_partition, msg_offset, msg_ts, user_id, event_ts, amount FROM ev").df()
    _assert_profiles(jobs.stateful_user_profile(spark, sf_dir()).toPandas(), _brute_profile(ev))


def test_known_cards_begin_with_their_batch_history(spark, duck):
    cutover = "2026-03-25 00:00:00"
    ev = duck.sql(f"""WITH {jobs._EVENTS} SELECT msg_partition, msg_offset, msg_ts, user_id, event_ts, amount FROM ev
                      WHERE msg_ts >= TIMESTAMPTZ '{cutover}+00'""").df()
    past = duck.sql(f"""SELECT user_id, TIMESTAMPTZ '2026-03-02 00:00:00+00' + to_seconds(time_s) AS t, amount, gap FROM (
        SELECT *, coalesce(time_s - lag(time_s) OVER (PARTITION BY user_id ORDER BY time_s, transaction_id), 999999) AS gap
        FROM (SELECT DISTINCT transaction_id, user_id, time_s, ts, amount FROM card_tx) WHERE ts < TIMESTAMPTZ '{cutover}+00')
        ORDER BY user_id, time_s, transaction_id""").df()
    known = {card: list(zip(g.t, g.amount, g.gap)) for card, g in past.groupby("user_id")}
    assert len(set(ev.user_id) & set(known)) > 30
    _assert_profiles(jobs.warm_start_profile(spark, sf_dir(), cutover).toPandas(), _brute_profile(ev, known))


def test_feed_kept_in_a_folder_of_files_is_read(spark, tmp_path):
    # Made-up messages: two files, the second repeats a value of the first.
    def message(offset: int, card: int):
        at = pd.Timestamp("2026-03-02 10:00:00") + pd.Timedelta(minutes=offset)
        value = f'{{"transaction_id": "T{card}", "user_id": {card}, "timestamp": "2026-03-02T10:00:00", "amount": 5.0}}'
        return 0, offset, at.to_pydatetime(), "transactions", bytearray(b"k"), bytearray(value.encode())

    for rows in ([message(1, 1), message(2, 2)], [message(3, 1), message(4, 3)]):
        spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(str(tmp_path / "tx_messages.parquet"))
    found = {(r.msg_offset, r.copies) for r in jobs.dedup_messages(spark, str(tmp_path)).collect()}
    assert found == {(1, 2), (2, 1), (4, 1)}


def test_minute_statistics_are_empty_before_the_first_message(spark, tmp_path):
    stats = current_minute_stats(spark, str(tmp_path / "new"))
    assert stats.count() == 0 and "total_transactions" in stats.columns


def test_package_reaches_the_process_that_prepares_streaming_state(spark):
    ship_package(spark)
    assert "txrisk.zip" in spark.sparkContext.environment["PYTHONPATH"]
