"""The live detector on a feed that arrives in pieces, with a stop and a restart between them."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from txrisk.operators import models as ml
from txrisk.plans.training import trained_model
from txrisk.sources.tables import read_table
from txrisk.streaming import jobs
from txrisk.streaming.detector import model_inputs_from_profile, start_detector
from txrisk.streaming.feed import table_stream

POSITION = ["msg_partition", "msg_offset"]


@pytest.fixture(scope="module")
def model(spark):
    return trained_model(spark, sf_dir(), "logistic_regression")


def test_restart_loses_and_repeats_nothing(spark, model, tmp_path):
    feed = read_table(spark, sf_dir(), "tx_messages")
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    ordered = feed.select(F.ntile(3).over(Window.orderBy("msg_ts", *POSITION)).alias("piece"), "*").cache()
    detector = None
    for piece in (1, 2, 3):
        ordered.where(F.col("piece") == piece).drop("piece").coalesce(1).write.mode("append").parquet(inbox)
        detector = start_detector(table_stream(spark, inbox, feed.schema), model, out, "logistic_regression",
                                  every="0 seconds", console=piece == 3)
        detector.catch_up()
        detector.stop()
    found = detector.scores().collect()
    by_position = {(r.msg_partition, r.msg_offset): r for r in found}
    assert len(found) == len(by_position)

    # Batch scoring of the same events; late ones may be missing or see less history.
    profile = jobs.stateful_user_profile(spark, sf_dir())
    events = jobs.unique_messages_table(spark, sf_dir()).drop("user_id", "event_ts")
    want = ml.score(model, model_inputs_from_profile(profile.join(events, POSITION)), keep=(*POSITION, "user_id")).collect()
    late = {(r.msg_partition, r.msg_offset) for r in jobs.late_events(spark, sf_dir()).collect()}
    users = {r.user_id for r in profile.join(jobs.late_events(spark, sf_dir()).select(*POSITION), POSITION).collect()}
    everything = {(r.msg_partition, r.msg_offset) for r in profile.collect()}
    assert set(by_position) <= everything and everything - set(by_position) <= late
    for r in want:
        if (r.msg_partition, r.msg_offset) in by_position and r.user_id not in users:
            assert abs(by_position[r.msg_partition, r.msg_offset].fraud_probability - r.fraud_probability) < 1e-9

    alerts = [r for r in found if r.is_fraud]
    assert alerts and all(r.fraud_probability > 0.7 for r in alerts)
    assert spark.read.option("header", "true").csv(f"{out}/alert_files").count() == len(alerts)
    files = list((tmp_path / "out" / "alert_files").glob("[!._]*"))
    assert 1 <= len(files) <= 3 and all(f.name.startswith("batch-") and len(f.read_text().splitlines()) > 1 for f in files)
    assert spark.read.text(f"{out}/alert_log").where("value rlike ': T[0-9]+ - Risk: [0-9.]+%$'").count() == len(alerts)
    minutes = detector.minute_stats()
    totals = minutes.agg(F.sum("total_transactions"), F.sum("fraud_count")).first()
    assert tuple(totals) == (len(found), len(alerts))
    assert minutes.count() == minutes.select("window_start").distinct().count()


def test_another_threshold_gives_other_alerts(spark, model, tmp_path):
    path = str(tmp_path / "model")
    ml.save(model, path)
    scores = jobs.live_detector_job(spark, sf_dir(), path, threshold=0.5)
    assert scores.where("is_fraud = 1").count() == scores.where("fraud_probability > 0.5").count()
    high = jobs.live_detector_job(spark, sf_dir(), path, threshold=0.9)
    assert high.where("is_fraud = 1").count() == scores.where("fraud_probability > 0.9").count()
    assert scores.count() == jobs.stateful_user_profile(spark, sf_dir()).count()
