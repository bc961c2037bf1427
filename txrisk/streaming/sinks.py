"""Streaming sinks for alerts and statistics.

The detector delivers through ``foreachBatch`` (see :mod:`txrisk.streaming.jobs`);
these are the lighter sinks for interactive use and dashboards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

ALERT_COLUMNS = ["transaction_id", "user_id", "amount", "fraud_probability", "event_ts"]


def console_alerts(alerts: DataFrame, checkpoint: str, every: str = "10 seconds") -> StreamingQuery:
    """Print new alerts (five columns, untruncated) on each trigger."""
    return (alerts.select(*ALERT_COLUMNS).writeStream.format("console").option("truncate", "false")
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(processingTime=every).start())


def memory_table(stats: DataFrame, name: str, checkpoint: str, mode: str = "complete",
                 every: str = "10 seconds") -> StreamingQuery:
    """Keep a streaming aggregate as an in-memory table ``name`` for queries
    from the same session (small aggregates only; use a Parquet sink at scale)."""
    return (stats.writeStream.format("memory").queryName(name).outputMode(mode)
            .option("checkpointLocation", checkpoint).trigger(processingTime=every).start())
