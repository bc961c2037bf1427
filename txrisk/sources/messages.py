"""The transaction message feed: decoding raw records and encoding replays.

A record's value is UTF-8 JSON. Decoding is strict about JSON types: a field
that is absent, null or of another JSON type (a number sent as a string, a
string sent as a number) becomes null, and a value that is not one JSON
object marks the record corrupt. Types are read from Spark's VARIANT
encoding of the value, so the check runs in the JVM with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.schema import V_COLS

_INTEGER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
_NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
_ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"

DECODED_FIELDS = ["transaction_id", "user_id", "event_ts", "amount"] + V_COLS


def _kind(j: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(j, f"$.{field}", "variant"))


def _string(j: Column, field: str) -> Column:
    return F.when(_kind(j, field) == "STRING", F.try_variant_get(j, f"$.{field}", "string"))


def _integer(j: Column, field: str) -> Column:
    return F.when(_kind(j, field).rlike(_INTEGER_KIND), F.try_variant_get(j, f"$.{field}", "bigint"))


def _number(j: Column, field: str) -> Column:
    return F.when(_kind(j, field).rlike(_NUMBER_KIND), F.try_variant_get(j, f"$.{field}", "double"))


def iso_utc_timestamp(text: Column) -> Column:
    """ISO-8601 date-time text, with or without a trailing Z, read as UTC;
    anything else gives null; digits beyond microseconds are cut. Independent of the session time zone."""
    bare = F.regexp_replace(F.regexp_replace(text, "Z$", ""), r"(\.\d{6})\d+$", "$1")
    return F.when(text.rlike(_ISO_TIMESTAMP), F.try_to_timestamp(F.concat(bare, F.lit("Z"))))


def json_object(value: Column) -> Column:
    """One message value (binary or string) as a VARIANT object; null if it is not one whole JSON object."""
    # The parser passes over what follows a closing bracket. So the value is read as the first of two
    # elements, and counts as one object only if its own hash comes right after it.
    mark = F.xxhash64(value)
    j = F.try_parse_json(F.concat(F.lit("["), value.cast("string"), F.lit(","), mark.cast("string"), F.lit("]")))
    first = F.try_variant_get(j, "$[0]", "variant")
    return F.when(F.schema_of_variant(first).startswith("OBJECT") & (F.try_variant_get(j, "$[1]", "bigint") == mark), first)


def _fields(obj: Column) -> dict[str, Column]:
    cols = {
        "transaction_id": _string(obj, "transaction_id"),
        "user_id": _integer(obj, "user_id"),
        "event_ts": iso_utc_timestamp(_string(obj, "timestamp")),
        "amount": _number(obj, "amount"),
    }
    for i, c in enumerate(V_COLS, start=1):
        cols[c] = _number(obj, f"V{i}")
    cols["is_corrupt"] = obj.isNull()
    return cols


def decode_value(value: Column) -> dict[str, Column]:
    """Typed columns of one message value (binary or string), plus is_corrupt."""
    return _fields(json_object(value))


def with_decoded(records: DataFrame, value: str = "msg_value") -> DataFrame:
    """``records`` with the columns of :func:`decode_value`. Each value is parsed once, not once for every field."""
    return records.withColumn("_object", json_object(F.col(value))).withColumns(_fields(F.col("_object"))).drop("_object")


def decode_messages(feed: DataFrame) -> DataFrame:
    """One row per feed record: its position, arrival time and typed fields.
    Works on batch and streaming frames."""
    return with_decoded(feed).select("msg_partition", "msg_offset", "msg_ts", *DECODED_FIELDS, "is_corrupt")


def first_records(feed: DataFrame) -> DataFrame:
    """The earliest record of each distinct message value; producer retries go."""
    first = F.min(F.struct("msg_ts", "msg_partition", "msg_offset")).alias("first")
    return feed.where("msg_value is not null").groupBy("msg_value").agg(first).select("first.*", "msg_value")


def encode_messages(tx: DataFrame) -> DataFrame:
    """Feed messages for replay: key = user id digits, value = UTF-8 JSON with
    transaction_id, user_id, timestamp (UTC, six fractional digits, no zone),
    amount and V1..V28. Null fields are left out."""
    body = F.struct(
        F.col("transaction_id"), F.col("user_id").cast("long").alias("user_id"),
        F.date_format(F.col("ts"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
        F.col("amount"), *[F.col(c).alias(f"V{i}") for i, c in enumerate(V_COLS, start=1)])
    return tx.select(
        "transaction_id", F.col("ts").alias("event_ts"),
        F.col("user_id").cast("string").cast("binary").alias("msg_key"),
        F.to_json(body).cast("binary").alias("msg_value"))


def write_message_files(messages: DataFrame, path: str) -> None:
    """Publish messages to a folder of text files, one JSON message per line."""
    messages.select(F.col("msg_value").cast("string").alias("value")).write.mode("errorifexists").text(path)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = "transactions") -> None:
    """Publish messages to a Kafka topic (needs the Spark Kafka connector)."""
    (messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())
