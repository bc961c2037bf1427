"""Token totals kept up to date by signed changes instead of recounts.

A store holds two Parquet tables: ``deltas``, per committed batch the summed
change of each (source, lang, tokenizer), and ``ledger``, one row per commit.
A batch's changes are summed before they are written, so the store grows with
the number of groups, not documents. Totals add the deltas of each batch's
first commit: a batch that is sent again, or was interrupted and repeated,
counts once.

A change has ``action`` insert, delete or revise, its ``tokens`` and, for a
revision, the ``previous_tokens`` it replaces. Defined results: null sources,
languages and versions are groups of their own; null counts are zero; any
other action is an error; an empty batch is committed and changes nothing.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.packing import encoder
from txrisk.session import ship_package

GROUP = ["source", "lang", "tokenizer"]


def signed(changes: DataFrame) -> DataFrame:
    """Changes as signed amounts: documents (+1, -1 or 0) and tokens."""
    tokens = F.coalesce(F.col("tokens"), F.lit(0)).cast("long")
    before = F.coalesce(F.col("previous_tokens"), F.lit(0)).cast("long")
    action = F.col("action")
    sign = (F.when(action == "insert", 1).when(action == "delete", -1).when(action == "revise", 0)
            .otherwise(F.raise_error(F.concat(F.lit("unknown action "), F.coalesce(action, F.lit("null"))))))
    return changes.select(*GROUP, sign.cast("long").alias("documents"),
                          F.when(action == "revise", tokens - before).otherwise(sign * tokens).alias("tokens"))


def commit_batch(changes: DataFrame, store: str, batch_id: str) -> None:
    """Add a batch to the store. Repeating a committed batch has no effect.

    The ledger row is written last; deltas without one are never read.
    """
    attempt = uuid.uuid4().hex
    key = [F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt")]
    sums = signed(changes).groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.select(*key, *GROUP, "documents", "tokens").write.mode("append").parquet(f"{store}/deltas")
    changes.sparkSession.range(1).select(*key, F.current_timestamp().alias("committed_at")) \
        .write.mode("append").parquet(f"{store}/ledger")


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version."""
    first = spark.read.parquet(f"{store}/ledger").groupBy("batch_id").agg(
        F.min(F.struct("committed_at", "attempt"))["attempt"].alias("attempt"))
    return (spark.read.parquet(f"{store}/deltas").join(first, ["batch_id", "attempt"])
            .groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where((F.col("documents") != 0) | (F.col("tokens") != 0)))


def with_token_counts(docs: DataFrame, ranks: bytes, text_col: str = "text", name: str = "tokens") -> DataFrame:
    """Add the number of tokens of each whole text (null text: 0)."""
    ship_package(docs.sparkSession)
    packed = base64.b64encode(ranks)

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(base64.b64decode(packed)).encode
        for part in texts:
            yield pd.Series([len(encode(t, allowed_special="all")) if t else 0 for t in part], dtype="int64")

    return docs.withColumn(name, count(F.col(text_col)))
