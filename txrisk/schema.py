"""Declared schemas. Inputs are always read under these, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

V_COLS = [f"v{i}" for i in range(1, 29)]

CARD_TX = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("time_s", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        *[T.StructField(c, T.DoubleType()) for c in V_COLS],
        T.StructField("label", T.IntegerType()),
    ]
)
CARD_TX_COLS = CARD_TX.fieldNames()

FEED = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)

MODEL_SCORES = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("fraud_probability", T.DoubleType()),
    ]
)

CARDHOLDERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("segment", T.StringType()),
        T.StructField("home_country", T.StringType()),
        T.StructField("card_brand", T.StringType()),
        T.StructField("opened_at", T.TimestampType()),
        T.StructField("credit_limit", T.DoubleType()),
    ]
)

MERCHANTS = T.StructType(
    [
        T.StructField("merchant_id", T.LongType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("mcc", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("onboarded_at", T.TimestampType()),
    ]
)

ALERT_LOG = T.StructType([T.StructField("line", T.StringType())])

FEED_LABELS = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("labelled_at", T.TimestampType()),
    ]
)

# JSON payload of one feed message. Numbers are declared as strings so that
# the decoder can tell a JSON number from a JSON string (see sources.messages).
MESSAGE_FIELDS = ["transaction_id", "user_id", "timestamp", "amount"] + [
    f"V{i}" for i in range(1, 29)
]

TABLE_SCHEMAS = {
    "card_tx": CARD_TX,
    "tx_messages": FEED,
    "model_scores": MODEL_SCORES,
    "cardholders": CARDHOLDERS,
    "merchants": MERCHANTS,
    "alert_log": ALERT_LOG,
    "detector_log": ALERT_LOG,
    "feed_labels": FEED_LABELS,
}
