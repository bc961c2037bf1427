"""Scans and sinks: Parquet and CSV tables, the message feed, the alert log."""
