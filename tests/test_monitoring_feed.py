import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import sf_dir
from txrisk.operators.monitoring import threshold_alerts
from txrisk.plans import feed
from txrisk.plans import monitoring as mon
from txrisk.sources.alert_log import parse_alert_lines
from txrisk.sources.messages import decode_messages, decode_value

CASES = [
    (mon.minute_stats, mon.MINUTE_STATS_SQL, ["model_name", "window_start"]),
    (mon.kpi_snapshot, mon.KPI_SNAPSHOT_SQL, ["model_name", "minute_start"]),
    (mon.flow_series, mon.FLOW_SERIES_SQL, ["model_name", "minute_start"]),
    (mon.risk_histogram, mon.RISK_HISTOGRAM_SQL, ["model_name", "bin"]),
    (mon.model_health, mon.MODEL_HEALTH_SQL, ["model_name", "day"]),
    (mon.threshold_alerts, mon.THRESHOLD_ALERTS_SQL, ["transaction_id", "model_name"]),
    (mon.control_chart, mon.CONTROL_CHART_SQL, ["hour_start"]),
    (mon.alert_log_parse, mon.ALERT_LOG_PARSE_SQL, ["alert_time", "transaction_id", "risk_pct"]),
    (mon.recent_alerts, mon.RECENT_ALERTS_SQL, None),
    (feed.decode_messages, feed.DECODE_MESSAGES_SQL, ["msg_partition", "msg_offset"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, duck_odd, folder, job, sql, keys):
    con = duck if folder == "sf0.01" else duck_odd
    assert_same(job(spark, sf_dir(folder)), con.sql(sql), keys=keys)


def test_decision_audit_is_append_only_and_idempotent(spark, duck, tmp_path):
    table = str(tmp_path / "audit")
    first = mon.decision_audit(spark, sf_dir(), table=table)
    n = first.count()
    again = mon.decision_audit(spark, sf_dir(), table=table)
    assert again.count() == n
    assert_same(again, duck.sql(mon.DECISION_AUDIT_SQL), keys=["transaction_id", "model_name"])
    assert "user_id" not in again.columns


def test_audit_adds_what_is_new_and_reads_only_its_days(spark, tmp_path):
    """Made-up decisions: a repeated one, one on a day already there, and one on a new day."""
    table = str(tmp_path / "audit")

    def add(*rows):
        decisions = spark.createDataFrame([(t, "m", datetime.date(2026, 3, d)) for t, d in rows], "transaction_id string, model_name string, day date")
        mon.append_new_decisions(spark, decisions, table)
        return sorted(r.transaction_id for r in spark.read.parquet(table).collect())

    assert add(("a", 1), ("b", 2)) == ["a", "b"]
    (tmp_path / "audit" / "day=2026-03-01" / "part-broken.parquet").write_text("made up: whoever reads this day fails")
    decisions = [("b", 2), ("c", 2), ("d", 3)]
    with pytest.raises(Exception):
        add(*decisions)  # all days are read here, after the new rows are in
    (tmp_path / "audit" / "day=2026-03-01" / "part-broken.parquet").unlink()
    assert add(*decisions) == ["a", "b", "c", "d"]


def test_threshold_alerts_deliver_csv_and_log(spark, tmp_path):
    out = mon.threshold_alerts(spark, sf_dir(), output=str(tmp_path / "alerts"))
    n = out.count()
    csv = spark.read.option("header", "true").csv(str(tmp_path / "alerts" / "alerts_csv"))
    assert csv.count() == n and "message" not in csv.columns
    assert len(list((tmp_path / "alerts" / "alerts_csv").glob("*.csv"))) == 1
    logged = parse_alert_lines(spark.read.text(str(tmp_path / "alerts" / "alert_log")).withColumnRenamed("value", "line"))
    assert logged.count() == n


def test_alert_text(spark):
    """A made-up alert whose amount is not known."""
    row = [("T1", "m", 7, None, 0.98765, datetime.datetime(2026, 3, 2, 10, 0, 0, 5, datetime.timezone.utc))]
    scored = spark.createDataFrame(row, "transaction_id string, model_name string, user_id long, amount double, fraud_probability double, ts timestamp")
    assert threshold_alerts(scored).first().message.split("\n") == [
        "FRAUD ALERT", "Transaction ID: T1", "User ID: 7", "Amount: $nan", "Fraud Probability: 98.77%", "Time: 2026-03-02 10:00:00.000005"]


@pytest.mark.parametrize("value, corrupt", [
    ('{"transaction_id":"a"}', False), (' {"transaction_id":"a"} \n', False), ('{"transaction_id":"a"}] x', True),
    ('{"transaction_id":"a"}] {}', True), ('{"transaction_id":"a"},{}', True), ('{"transaction_id":"a"} {}', True), ('{"transaction_id":"a"}]', True),
    ('{"transaction_id":"a"},1', True), ('["a"]', True), ('"a"', True), ("", True), ("{}", False), (None, True)])
def test_only_one_whole_object_is_a_message(spark, value, corrupt):
    """Made-up values, some with text after the object."""
    cols = decode_value(F.col("v"))
    row = spark.createDataFrame([(None if value is None else bytearray(value.encode()),)], "v binary").select(
        cols["is_corrupt"].alias("is_corrupt"), cols["transaction_id"].alias("id")).first()
    assert row.is_corrupt == corrupt and (row.id is None) == (corrupt or value == "{}")


def test_alert_log_lines_edge_cases(spark):
    # Made-up log lines for the test: carriage return, nan, truncation, padding.
    lines = ["2026-03-02 19:54:33.200122: T1 - Risk: 77.60%\r", "2026-03-03 12:2", "",
             "2026-03-03 03:30:12: T2 - Risk: nan%", "  2026-03-03 03:30:12: T3 - Risk: 90%  "]
    got = parse_alert_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [(r.transaction_id, r.risk_pct) for r in got] == [("T1", 77.6), ("T3", 90.0)]


def test_message_decoding_types(spark):
    # Made-up feed values for the test: wrong JSON types, extra fields, broken JSON.
    values = ['{"transaction_id": "T1", "user_id": 7, "timestamp": "2026-03-02T00:00:01.5Z", "amount": 3, "V1": 1.5, "extra": 1}',
              '{"transaction_id": 5, "user_id": "7", "amount": "3.0", "timestamp": "2026-03-02"}',
              '{"transaction_id": "T3", "amo', None]
    df = spark.createDataFrame([(0, i, None, "transactions", None, None if v is None else bytearray(v.encode()))
                                for i, v in enumerate(values)],
                               "msg_partition int, msg_offset long, msg_ts timestamp, topic string, msg_key binary, msg_value binary")
    rows = decode_messages(df).orderBy("msg_offset").collect()
    assert rows[0].transaction_id == "T1" and rows[0].user_id == 7 and rows[0].amount == 3.0 and rows[0].v1 == 1.5
    assert str(rows[0].event_ts) .startswith("2026-03-02 00:00:01.5")
    assert rows[1].transaction_id is None and rows[1].user_id is None and rows[1].amount is None
    assert rows[1].event_ts is None and not rows[1].is_corrupt
    assert rows[2].is_corrupt and rows[3].is_corrupt and rows[2].transaction_id is None


def test_replay_round_trip(spark, tmp_path):
    from txrisk.sources.tables import read_card_tx
    msgs = feed.replay_encode(spark, sf_dir("odd"), output=str(tmp_path / "replay"))
    back = decode_messages(msgs.select(
        F.lit(0).alias("msg_partition"), F.lit(0).cast("long").alias("msg_offset"),
        F.col("event_ts").alias("msg_ts"), F.lit("transactions").alias("topic"), "msg_key", "msg_value"))
    cols = ["transaction_id", "user_id", "amount"] + [f"v{i}" for i in range(1, 29)]
    orig = read_card_tx(spark, sf_dir("odd")).select(*cols, F.col("ts").alias("event_ts"))
    assert_same(back.select(*cols, "event_ts"), orig.toPandas(), keys=["transaction_id"], rtol=0, atol=0)
    lines = spark.read.text(str(tmp_path / "replay" / "messages"))
    assert lines.count() == msgs.count()
