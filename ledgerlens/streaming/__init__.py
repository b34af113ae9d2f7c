"""Structured Streaming jobs over landed raw transactions.

Sources are file streams (the CSV raw zone, or Parquet landing tables); each
job checkpoints its progress so a restart neither loses nor repeats rows.
"""
