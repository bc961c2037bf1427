"""Batch jobs over the raw message feed and replays of the labelled extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.session import job_folder
from txrisk.sources.messages import decode_messages as decode
from txrisk.sources.messages import encode_messages, write_message_files
from txrisk.sources.tables import read_card_tx, read_table


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed record decoded under the declared message schema."""
    return decode(read_table(spark, data_dir, "tx_messages"))


DECODE_MESSAGES_SQL = r"""
WITH m AS (SELECT msg_partition, msg_offset, msg_ts, decode(msg_value) AS v FROM tx_messages),
o0 AS (SELECT *, coalesce(json_valid(v), false) AS valid FROM m),
o1 AS (SELECT * REPLACE (CASE WHEN valid THEN v END AS v) FROM o0),
o2 AS (SELECT *, coalesce(json_type(v) = 'OBJECT', false) AS ok FROM o1),
o AS (SELECT * REPLACE (CASE WHEN ok THEN v END AS v) FROM o2),
f AS (SELECT msg_partition, msg_offset, msg_ts, ok,
  CASE WHEN json_type(v, '$.transaction_id') = 'VARCHAR' THEN json_extract_string(v, '$.transaction_id') END AS transaction_id,
  CASE WHEN json_type(v, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.user_id') AS BIGINT) END AS user_id,
  CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN json_extract_string(v, '$.timestamp') END AS ts_text,
  CASE WHEN json_type(v, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.amount') AS DOUBLE) END AS amount,
  """ + ",\n  ".join(
    f"CASE WHEN json_type(v, '$.V{i}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    f"THEN CAST(json_extract(v, '$.V{i}') AS DOUBLE) END AS v{i}" for i in range(1, 29)) + r"""
  FROM o)
SELECT msg_partition, msg_offset, msg_ts, transaction_id, user_id,
  CASE WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$')
       THEN TRY_CAST(regexp_replace(ts_text, 'Z$', '') || '+00' AS TIMESTAMPTZ) END AS event_ts,
  amount, """ + ", ".join(f"v{i}" for i in range(1, 29)) + """, NOT ok AS is_corrupt
FROM f"""


def replay_encode(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Encode each distinct transaction as a feed message keyed by user, and
    publish the messages to a folder of text files (one JSON per line)."""
    messages = encode_messages(read_card_tx(spark, data_dir))
    output = output or job_folder(spark, "replay_encode")
    write_message_files(messages, f"{output}/messages")
    return messages
