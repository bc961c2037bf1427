"""The live detector: score each message of a feed once and deliver alerts.

One query scores the feed; the others read its table of scores as a stream:

    feed --(earliest copy, card history, model)--> scores --> alert files (CSV)
                                                     +------> alert log (text)
                                                     +------> minute statistics
                                                     +------> console

Every output has its own checkpoint, and is written by Spark's exactly-once file
sink or under the number of its batch, so a restart over the same folder loses
and repeats nothing. Each batch with alerts adds one CSV file.
Event-time watermarks bound all state: a message older than ``lateness`` is
left out, its copies are forgotten then, and so are cards idle for 30 days.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.amounts import high_amount_flag, very_low_amount_flag
from txrisk.functions.components import proxy_columns
from txrisk.functions.timeparts import day_of_week, hour_of_day, unusual_hour_flag
from txrisk.operators import models as ml
from txrisk.operators.features import MODEL_INPUTS
from txrisk.operators.monitoring import ALERT_THRESHOLD, alert_log_lines, minute_stats
from txrisk.session import ship_package
from txrisk.sources.messages import DECODED_FIELDS, with_decoded
from txrisk.sources.tables import single_csv, use_utc
from txrisk.streaming.feed import keyed_state, path_exists, table_stream
from txrisk.streaming.profile import DATA_ORIGIN, stateful_profile
from txrisk.streaming.sinks import ALERT_COLUMNS, console_alerts

SCORES = ("msg_partition int, msg_offset long, transaction_id string, user_id long, event_ts timestamp, "
          "amount double, fraud_probability double, is_fraud int")
MINUTES = ("model_name string, window_start timestamp, window_end timestamp, total_transactions long, fraud_count long, "
           "avg_risk_score double, total_amount double, fraud_amount double")


def _earliest_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partition's messages, each value once, as its earliest record."""
    batches = list(batches)
    if batches:
        rows = pa.Table.from_batches(batches).sort_by([(c, "ascending") for c in ("msg_ts", "msg_partition", "msg_offset")])
        rank = pa.table({"value": rows["value_hash"], "row": pa.array(range(len(rows)))})
        first = rank.group_by("value", use_threads=False).aggregate([("row", "min")])
        yield from rows.take(first["row_min"]).to_batches()


def new_events(feed: DataFrame, lateness: str) -> DataFrame:
    """Decoded events with a card and a time, each message value once.

    Copies within a micro-batch leave their earliest record; later copies are
    known by their hash until the watermark passes their event time, after
    which they are late and left out themselves.
    """
    # Spread before decoding, so that a feed of few files or topic partitions is decoded on all cores.
    records = feed.where("msg_value is not null").select(
        "msg_partition", "msg_offset", "msg_ts", "msg_value", F.sha2("msg_value", 256).alias("value_hash"))
    first = records.repartition("value_hash").mapInArrow(_earliest_copies, records.schema)
    events = with_decoded(first).select("msg_partition", "msg_offset", "msg_ts", "value_hash", *DECODED_FIELDS).withWatermark("event_ts", lateness)
    # One condition that needs the event time stays behind the watermark. Spark would move others before
    # the decoding and parse each value again for every use of a field in them.
    usable = F.when(F.col("event_ts").isNotNull(), F.col("user_id")).isNotNull()
    return events.where(usable).dropDuplicates(["value_hash", "event_ts"]).drop("value_hash")


def model_inputs_from_profile(df: DataFrame, origin: str = DATA_ORIGIN) -> DataFrame:
    """The 45 model inputs for streamed events: history from the state store
    (missing history as 0, flagged ``cold_start``) and the stateless columns
    of the training features, with time counted from the data set's origin."""
    t = F.floor((F.unix_micros("event_ts") - F.unix_micros(F.to_timestamp(F.lit(origin)))) / F.lit(1e6))
    hour = hour_of_day(t)
    out = df.withColumns({
        "cold_start": F.col("rolling_std_amount").isNull(),
        "time_since_last_trans": F.col("gap_s"),
        "rolling_mean_amount": F.coalesce("rolling_mean_amount", F.lit(0.0)),
        "rolling_std_amount": F.coalesce("rolling_std_amount", F.lit(0.0)),
        "trans_in_last_hour": F.coalesce("trans_in_last_hour", F.lit(0)).cast("long"),
        "hour_of_day": hour, "day_of_week": day_of_week(t), "unusual_hour": unusual_hour_flag(hour),
        "high_amount_flag": high_amount_flag(F.col("amount")),
        "very_low_amount_flag": very_low_amount_flag(F.col("amount")),
        **proxy_columns(),
    })
    return out.withColumns({
        "amount_velocity_interaction": F.col("amount") * F.col("trans_in_last_hour"),
        "risk_time_interaction": (F.col("unusual_hour") * F.col("high_amount_flag")).cast("int"),
    })


def score_events(model: PipelineModel, profiled: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """One row per event with its fraud probability; events that lack an input keep a null one."""
    rows = model_inputs_from_profile(profiled)
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in MODEL_INPUTS])
    rows = rows.withColumns({"_complete": complete, "_amount": F.col("amount")}).fillna(0, list(MODEL_INPUTS))
    keep = ("msg_partition", "msg_offset", "transaction_id", "user_id", "event_ts", "_amount", "_complete")
    probability = F.when(F.col("_complete"), F.col("fraud_probability"))
    return ml.score(model, rows, keep=keep).select(
        *keep[:5], F.col("_amount").alias("amount"), probability.alias("fraud_probability"),
        F.when(probability > threshold, 1).otherwise(0).alias("is_fraud"))


@dataclass
class Detector:
    """A running detector: its queries by name, scoring first, and the tables it keeps in ``folder``."""

    spark: SparkSession
    folder: str
    queries: dict[str, StreamingQuery]

    def catch_up(self) -> None:
        """Wait until all that has arrived is scored and delivered."""
        for query in self.queries.values():
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()

    def scores(self) -> DataFrame:
        return self.spark.read.schema(SCORES).parquet(f"{self.folder}/scores")

    def minute_stats(self) -> DataFrame:
        return current_minute_stats(self.spark, self.folder)


def current_minute_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The detector's statistics per minute of event time: the latest state of each minute; none before the first message."""
    path = f"{folder}/minute_stats"
    if not path_exists(spark, path):
        return spark.createDataFrame([], MINUTES)
    names = ["model_name", "window_start", "window_end", "total_transactions", "fraud_count", "avg_risk_score",
             "total_amount", "fraud_amount"]
    latest = spark.read.parquet(path).groupBy("window_start").agg(F.max_by(F.struct(*names), "batch_id").alias("m"))
    return latest.select("m.*")


def start_detector(feed: DataFrame, model: PipelineModel, folder: str, model_name: str = "model",
                   threshold: float = ALERT_THRESHOLD, lateness: str = "1 hour", every: str = "10 seconds",
                   console: bool = True, snapshot: DataFrame | None = None) -> Detector:
    """Score ``feed``, a stream of message records from files or Kafka, until stopped.

    Cards in ``snapshot``, written by ``card_history_snapshot``, begin with their batch history.

    Starting again over the same ``folder`` resumes where the last run ended;
    another model or threshold then applies to the messages still to come.
    Limit the records of a micro-batch at the feed's source.
    """
    spark = feed.sparkSession
    use_utc(spark)
    ship_package(spark)

    def start(name: str, rows: DataFrame, kind: str, **options: str) -> StreamingQuery:
        return (rows.writeStream.format(kind).options(**options).option("path", f"{folder}/{name}")
                .option("checkpointLocation", f"{folder}/checkpoints/{name}").trigger(processingTime=every).start())

    profiled = stateful_profile(new_events(feed, lateness), snapshot=snapshot)
    # Started first: it creates the sink log by which the readers below see finished files only.
    with keyed_state(spark):
        queries = {"scores": start("scores", score_events(model, profiled, threshold), "parquet")}

    scores = table_stream(spark, f"{folder}/scores", spark.createDataFrame([], SCORES).schema)
    alerts = scores.where("is_fraud = 1")

    def keep_alerts(batch: DataFrame, batch_id: int) -> None:
        # A batch that runs again finds its file in place.
        if not batch.isEmpty():
            single_csv(batch, f"{folder}/alert_files", f"batch-{batch_id:08d}.csv")

    queries["alert_files"] = (alerts.select(*ALERT_COLUMNS).writeStream.foreachBatch(keep_alerts)
                              .option("checkpointLocation", f"{folder}/checkpoints/alert_files")
                              .trigger(processingTime=every).start())
    queries["alert_log"] = start("alert_log", alert_log_lines(alerts), "text")
    if console:
        queries["console"] = console_alerts(alerts, f"{folder}/checkpoints/console", every)

    def keep_minutes(minutes: DataFrame, batch_id: int) -> None:
        # One row per minute touched; a batch that runs again adds equal rows.
        minutes.withColumn("batch_id", F.lit(batch_id)).coalesce(1).write.mode("append").parquet(f"{folder}/minute_stats")

    stats = minute_stats(scores.withWatermark("event_ts", lateness).withColumn("model_name", F.lit(model_name)),
                         threshold, ts="event_ts")
    queries["minute_stats"] = (stats.writeStream.outputMode("update").foreachBatch(keep_minutes)
                               .option("checkpointLocation", f"{folder}/checkpoints/minute_stats")
                               .trigger(processingTime=every).start())
    return Detector(spark, folder, queries)
