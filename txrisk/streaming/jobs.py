"""Streaming jobs over the message feed, run as bounded replays.

The feed is read as a stream. Stages are chained through Parquet tables
written by exactly-once file sinks, each with its own checkpoint:

    feed --(dedup)--> positions --(decode)--> unique messages --(windows)--> sliding velocity
                           |                               |
                           +----------(stream-stream join)-+--> velocity join
                           +--(hourly percentiles)
                           +--(per-card state)--> history profile

The detector (:mod:`txrisk.streaming.detector`) reads the feed itself.

A replay runs each stage with ``availableNow`` and then adds the
end-of-input marker, so every window and retry session is emitted once,
final. Re-running a stage resumes from its checkpoint and adds nothing.
Outputs live below ``spark.checkpoint.dir`` in a folder named after the
input, so later jobs over the same input reuse finished stages.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.operators import models as ml
from txrisk.operators.history import trailing_window_totals
from txrisk.operators.monitoring import ALERT_THRESHOLD
from txrisk.operators.skew import SliceSpec
from txrisk.schema import FEED
from txrisk.session import job_folder
from txrisk.plans.features import card_history_snapshot
from txrisk.plans.training import best_model_name, models_folder, trained_model
from txrisk.sources.messages import DECODED_FIELDS, decode_messages, with_decoded
from txrisk.sources.tables import input_tag, materialize, parquet_sink, read_table, use_utc
from txrisk.streaming import pipelines as pl
from txrisk.streaming.detector import Detector, start_detector
from txrisk.streaming.feed import (
    REPLAY_LATENESS, ensure_folder, feed_stream, keyed_state, path_exists, table_stream, with_control,
    write_end_marker)
from txrisk.streaming.profile import PROFILE_COLUMNS, stateful_profile
from txrisk.streaming.sinks import ALERT_COLUMNS


def replay_folder(spark: SparkSession, data_dir: str) -> str:
    """Where a replay of the present state of the feed keeps its stages."""
    return job_folder(spark, "replay", run_id=input_tag(spark, data_dir, "tx_messages"))


def _mark_done(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()


def run_stage(spark: SparkSession, folder: str, stage: str, build, marker_schema=None) -> DataFrame:
    """Run one streaming stage to the end of its input and return its table.

    ``build(control_dir)`` returns the streaming result; when
    ``marker_schema`` is given, the end-of-input marker is added after the
    input is consumed and the stage runs once more to emit what is final.
    """
    base = f"{folder}/{stage}"
    out, ck, ctl, done = f"{base}/data", f"{base}/checkpoint", f"{base}/control", f"{base}/_DONE"
    if not path_exists(spark, done):
        ensure_folder(spark, ctl)
        stream = build(ctl)
        runs = 2 if marker_schema is not None else 1
        for i in range(runs):
            if i == 1:
                write_end_marker(spark, ctl, marker_schema)
            with keyed_state(spark):
                q = (stream.writeStream.format("parquet").option("path", out)
                     .option("checkpointLocation", ck).outputMode("append")
                     .trigger(availableNow=True).start())
            q.awaitTermination()
        _mark_done(spark, done)
    return spark.read.parquet(out)


def unique_positions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1: where each message first stands in the feed, producer retries counted once."""
    use_utc(spark)

    def build(ctl):
        feed = with_control(spark, feed_stream(spark, data_dir), ctl, FEED)
        return pl.unique_positions(feed, retry_gap=REPLAY_LATENESS, lateness=REPLAY_LATENESS)

    return run_stage(spark, replay_folder(spark, data_dir), "positions", build, FEED)


def unique_messages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2: those messages, decoded."""
    schema = unique_positions_table(spark, data_dir).schema
    folder = replay_folder(spark, data_dir)

    def build(ctl):
        positions = table_stream(spark, f"{folder}/positions/data", schema)
        return pl.messages_at(positions, read_table(spark, data_dir, "tx_messages"))

    return run_stage(spark, folder, "unique", build)


def _events_stream(spark: SparkSession, data_dir: str):
    unique = unique_messages_table(spark, data_dir)
    path = f"{replay_folder(spark, data_dir)}/unique/data"
    return table_stream(spark, path, unique.schema), unique.schema


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct message value: its earliest record and the number of copies."""
    return unique_positions_table(spark, data_dir).select("msg_partition", "msg_offset", "msg_ts", "copies")


def feed_ingest_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Land the feed in a clean typed table, each message once, and set unusable records aside.

    Every record gets a status: ``corrupt`` (not a JSON object), ``retry`` (an
    earlier record has its value), ``incomplete`` (no id, card, time or amount)
    or ``clean``. Writes ``clean``, in folders by UTC day of the event, and
    ``quarantine``, with the raw key and value of corrupt and incomplete records,
    below ``output``, a new folder. Returns all records with their status.
    """
    output = output or job_folder(spark, "feed_ingest")
    position = ["msg_partition", "msg_offset"]
    first = unique_positions_table(spark, data_dir).select(*position, F.lit(True).alias("first"))
    needed = ["transaction_id", "user_id", "event_ts", "amount"]
    incomplete = F.exists(F.array(*[F.col(c).isNull() for c in needed]), lambda missing: missing)
    status = (F.when(F.col("is_corrupt"), "corrupt").when(F.col("first").isNull(), "retry")
              .when(incomplete, "incomplete").otherwise("clean"))
    records = with_decoded(read_table(spark, data_dir, "tx_messages").drop("topic"))
    records = materialize(records.join(first, position, "left").withColumn("status", status), f"{output}/records")
    clean = records.where("status = 'clean'").select(*position, "msg_ts", *DECODED_FIELDS, F.to_date("event_ts").alias("day"))
    parquet_sink(clean, f"{output}/clean", ["day"])
    parquet_sink(records.where("status in ('corrupt', 'incomplete')").select(*position, "msg_ts", "status", "msg_key", "msg_value"),
                 f"{output}/quarantine")
    return records.select(*position, "msg_ts", "status", *needed)


def sliding_velocity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = replay_folder(spark, data_dir)
    events, schema = _events_stream(spark, data_dir)

    def build(ctl):
        return pl.sliding_velocity(with_control(spark, events, ctl, schema), REPLAY_LATENESS)

    return run_stage(spark, folder, "windows", build, schema)


def sliding_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-card one-hour windows sliding every five minutes, each emitted once, final."""
    return sliding_velocity_table(spark, data_dir)


def _velocity_join_table(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = replay_folder(spark, data_dir)
    windows = sliding_velocity_table(spark, data_dir)
    events, _ = _events_stream(spark, data_dir)
    win_stream = table_stream(spark, f"{folder}/windows/data", windows.schema)

    def build(ctl):
        return pl.velocity_features(pl.velocity_join(events, win_stream, REPLAY_LATENESS))

    return run_stage(spark, folder, "velocity_join", build)


def velocity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with its card's window ending at the close of its five-minute pane."""
    return _velocity_join_table(spark, data_dir).select(
        "msg_partition", "msg_offset", "transaction_id", "user_id", "event_ts", "amount",
        "trans_count_1h", "sum_amount_1h", "avg_amount_1h", "std_amount_1h")


def stream_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector's window features: velocity join plus calendar parts,
    z-score against the window and a high-velocity flag."""
    return _velocity_join_table(spark, data_dir)


def stream_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of amount per event hour."""
    folder = replay_folder(spark, data_dir)
    events, schema = _events_stream(spark, data_dir)

    def build(ctl):
        return pl.hourly_percentiles(with_control(spark, events, ctl, schema), REPLAY_LATENESS)

    return run_stage(spark, folder, "percentiles", build, schema)


PROFILE_INPUTS = ["msg_partition", "msg_offset", "msg_ts", "user_id", "event_ts", "amount"]
PROFILE_OUTPUTS = ["msg_partition", "msg_offset", "user_id", "event_ts", *PROFILE_COLUMNS]


def stateful_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-card recent-history features on the stream, with state in the state store."""
    folder = replay_folder(spark, data_dir)
    events, _ = _events_stream(spark, data_dir)

    def build(ctl):
        return stateful_profile(pl.usable(events).select(*PROFILE_INPUTS), lateness=REPLAY_LATENESS)

    return run_stage(spark, folder, "profile", build).select(*PROFILE_OUTPUTS)


def warm_start_profile(spark: SparkSession, data_dir: str, cutover: str = "2026-03-25 00:00:00") -> DataFrame:
    """The same features for messages that arrive from ``cutover`` on (UTC), where
    each card begins with the history that the batch table has of it by then."""
    use_utc(spark)
    events, _ = _events_stream(spark, data_dir)
    tables = input_tag(spark, data_dir, "tx_messages", "card_tx")
    folder = job_folder(spark, "warm_start", run_id=f"{tables}-{hashlib.sha256(cutover.encode()).hexdigest()[:16]}")

    def build(ctl):
        snapshot = card_history_snapshot(spark, data_dir, before=cutover)
        arriving = pl.usable(events).where(F.col("msg_ts") >= F.to_timestamp(F.lit(cutover)))
        return stateful_profile(arriving.select(*PROFILE_INPUTS), lateness=REPLAY_LATENESS, snapshot=snapshot)

    return run_stage(spark, folder, "profile", build).select(*PROFILE_OUTPUTS)


def multi_horizon_velocity(spark: SparkSession, data_dir: str,
                           spec: SliceSpec = SliceSpec(time="_t_us", tiebreak="_eid")) -> DataFrame:
    """Per event: the card's count and spend over the last minute, five
    minutes and hour of event time, the event and equal times included.

    Computed over the finished replay of unique messages, so late arrivals
    count; hot cards are split as in the batch history features.
    """
    ev = pl.usable(unique_messages_table(spark, data_dir)).select(
        "msg_partition", "msg_offset", "user_id", "event_ts", "amount",
        F.unix_micros("event_ts").alias("_t_us"),
        F.concat_ws(":", F.col("msg_partition").cast("string"), F.col("msg_offset").cast("string")).alias("_eid"))
    horizons = {"1m": 60_000_000, "5m": 300_000_000, "1h": 3_600_000_000}
    out = trailing_window_totals(ev, spec, horizons, amount="amount", id_col="_eid")
    return out.select("msg_partition", "msg_offset", "user_id", "event_ts",
                      *[f"tx_count_{h}" for h in horizons], *[F.col(f"amount_sum_{h}") for h in horizons])


def late_events(spark: SparkSession, data_dir: str, delay_seconds: int = 3600,
                slice_unit: str = "minute") -> DataFrame:
    """Feed records whose event time is more than ``delay_seconds`` behind the
    latest event time among records that arrived before them.

    The running maximum over arrival order is split by arrival minute: a
    per-minute maximum carried forward (one row per minute) plus a running
    maximum inside the minute, so no task walks the whole feed.
    """
    rec = decode_messages(read_table(spark, data_dir, "tx_messages")).filter(F.col("event_ts").isNotNull())
    rec = rec.select("msg_partition", "msg_offset", "msg_ts", "event_ts",
                     F.date_trunc(slice_unit, "msg_ts").alias("_slice"))
    per_slice = rec.groupBy("_slice").agg(F.max("event_ts").alias("_m"))
    carried = per_slice.select("_slice", F.max("_m").over(
        Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    within = Window.partitionBy("_slice").orderBy("msg_ts", "msg_partition", "msg_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    rec = rec.withColumn("_prev", F.max("event_ts").over(within)).join(carried, "_slice")
    seen = F.greatest(F.col("_prev"), F.col("_carry"))
    wm = seen - F.make_interval(secs=F.lit(delay_seconds))
    out = rec.withColumn("watermark", wm).filter(F.col("event_ts") < F.col("watermark"))
    return out.select("msg_partition", "msg_offset", "msg_ts", "event_ts", "watermark",
                      ((F.unix_micros("watermark") - F.unix_micros("event_ts")) / F.lit(1e6)).alias("lateness_s"))


def detector_folder(spark: SparkSession, data_dir: str, model_path: str | None = None,
                    threshold: float = ALERT_THRESHOLD, lateness: str = REPLAY_LATENESS) -> str:
    """Where the detector keeps its outputs for this feed, model and settings."""
    model = model_path or models_folder(spark, data_dir)
    tag = hashlib.sha256(f"{model} {threshold!r} {lateness}".encode()).hexdigest()[:16]
    return f"{replay_folder(spark, data_dir)}/detector-{tag}"


def detector_replay(spark: SparkSession, data_dir: str, model_path: str | None = None,
                    threshold: float = ALERT_THRESHOLD, lateness: str = REPLAY_LATENESS) -> Detector:
    """The detector, run over the present feed to its end and stopped, with
    the best saved model unless ``model_path`` names another."""
    use_utc(spark)
    folder = detector_folder(spark, data_dir, model_path, threshold, lateness)
    if not path_exists(spark, f"{folder}/_DONE"):
        name = model_path or best_model_name(spark, data_dir)
        model = ml.load(model_path) if model_path else trained_model(spark, data_dir, name)
        detector = start_detector(feed_stream(spark, data_dir), model, folder, name, threshold, lateness,
                                  every="0 seconds", console=False)
        try:
            detector.catch_up()
        finally:
            detector.stop()
        _mark_done(spark, f"{folder}/_DONE")
    return Detector(spark, folder, {})


def live_detector_job(spark: SparkSession, data_dir: str, model_path: str | None = None,
                      threshold: float = ALERT_THRESHOLD, lateness: str = "1 hour") -> DataFrame:
    """Every event of the feed with its fraud probability, as the live detector
    (:func:`txrisk.streaming.detector.start_detector`) scores it."""
    return detector_replay(spark, data_dir, model_path, threshold, lateness).scores()


def stream_detector_job(spark: SparkSession, data_dir: str, model_path: str | None = None,
                        threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """The alerts of a replay that leaves no event out, however late: one row
    per distinct message scored above the threshold."""
    return detector_replay(spark, data_dir, model_path, threshold).scores().where("is_fraud = 1").select(*ALERT_COLUMNS)


def detector_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute statistics kept by the detector over that replay."""
    return detector_replay(spark, data_dir).minute_stats().drop("model_name")


# SQL statements of the same results over the raw feed table, for checks.
# Decoding is the batch decoder's SQL; the kept record of each distinct
# value is its earliest (msg_ts, msg_partition, msg_offset).
def _decoded_sql() -> str:
    from txrisk.plans.feed import DECODE_MESSAGES_SQL
    return DECODE_MESSAGES_SQL


_KEPT = """kept AS (
  SELECT min({'ts': msg_ts, 'p': msg_partition, 'o': msg_offset}) AS f, count(*) AS copies
  FROM tx_messages WHERE msg_value IS NOT NULL GROUP BY msg_value)"""

DEDUP_MESSAGES_SQL = f"""
WITH {_KEPT}
SELECT f.p AS msg_partition, f.o AS msg_offset, f.ts AS msg_ts, copies FROM kept"""

FEED_INGEST_JOB_SQL = f"""
WITH dec AS ({_decoded_sql()}), {_KEPT}
SELECT msg_partition, msg_offset, msg_ts, CASE WHEN is_corrupt THEN 'corrupt' WHEN f IS NULL THEN 'retry'
    WHEN transaction_id IS NULL OR user_id IS NULL OR event_ts IS NULL OR amount IS NULL THEN 'incomplete' ELSE 'clean' END AS status,
  transaction_id, user_id, event_ts, amount
FROM dec LEFT JOIN kept ON msg_partition = kept.f.p AND msg_offset = kept.f.o"""

_EVENTS = f"""dec AS ({_decoded_sql()}), {_KEPT},
ev AS (SELECT dec.* FROM dec JOIN kept ON dec.msg_partition = kept.f.p AND dec.msg_offset = kept.f.o
       WHERE dec.user_id IS NOT NULL AND dec.event_ts IS NOT NULL)"""

_WINDOWS = """w AS (
  SELECT user_id, make_timestamp((epoch_us(event_ts) // 300000000 - k) * 300000000) AS window_start,
    count(*) AS trans_count_1h, sum(amount) AS sum_amount_1h, avg(amount) AS avg_amount_1h,
    stddev_samp(amount) AS std_amount_1h
  FROM ev, range(0, 12) r(k) GROUP BY ALL)"""

SLIDING_VELOCITY_SQL = f"""
WITH {_EVENTS}, {_WINDOWS}
SELECT user_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, trans_count_1h, sum_amount_1h,
  avg_amount_1h, std_amount_1h FROM w"""

_JOINED = f"""{_EVENTS}, {_WINDOWS}, j AS (
  SELECT ev.msg_partition, ev.msg_offset, ev.transaction_id, ev.user_id, ev.event_ts, ev.amount,
    w.trans_count_1h, w.sum_amount_1h, w.avg_amount_1h, w.std_amount_1h
  FROM ev JOIN w ON w.user_id = ev.user_id
    AND w.window_start + INTERVAL 1 HOUR = make_timestamp((epoch_us(ev.event_ts) // 300000000 + 1) * 300000000))"""

VELOCITY_JOIN_SQL = f"WITH {_JOINED} SELECT * FROM j"

STREAM_VELOCITY_FEATURES_SQL = f"""
WITH {_JOINED}
SELECT *, CAST(hour(event_ts) AS INTEGER) AS hour, CAST(dayofweek(event_ts) + 1 AS INTEGER) AS day_of_week,
  CASE WHEN std_amount_1h > 0 THEN (amount - avg_amount_1h) / std_amount_1h ELSE 0.0 END AS amount_zscore,
  CASE WHEN trans_count_1h > 10 THEN 1 ELSE 0 END AS high_velocity_flag
FROM j"""

MULTI_HORIZON_VELOCITY_SQL = f"""
WITH {_EVENTS}, e AS (SELECT *, epoch_us(event_ts) AS t FROM ev)
SELECT msg_partition, msg_offset, user_id, event_ts,
  count(*) OVER m1 AS tx_count_1m, count(*) OVER m5 AS tx_count_5m, count(*) OVER h1 AS tx_count_1h,
  sum(amount) OVER m1 AS amount_sum_1m, sum(amount) OVER m5 AS amount_sum_5m, sum(amount) OVER h1 AS amount_sum_1h
FROM e WINDOW
  m1 AS (PARTITION BY user_id ORDER BY t RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW),
  m5 AS (PARTITION BY user_id ORDER BY t RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW),
  h1 AS (PARTITION BY user_id ORDER BY t RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)"""

LATE_EVENTS_SQL = f"""
WITH dec AS ({_decoded_sql()}), r AS (
  SELECT msg_partition, msg_offset, msg_ts, event_ts,
    max(event_ts) OVER (ORDER BY msg_ts, msg_partition, msg_offset
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 HOUR AS watermark
  FROM dec WHERE event_ts IS NOT NULL)
SELECT msg_partition, msg_offset, msg_ts, event_ts, watermark,
  (epoch_us(watermark) - epoch_us(event_ts)) / 1e6 AS lateness_s
FROM r WHERE event_ts < watermark"""
