"""Streaming failure monitoring for the job run history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from posmart.operators.runs import count_hourly_failures
from posmart.sources.tables import HOURLY_JOB_FAILURES
from posmart.streaming.sink import upsert_streaming_totals


def count_failures(
    history: DataFrame, warehouse_folder: str, checkpoint: str
) -> DataStreamWriter:
    """Maintain run and failure counts. Streaming state holds one row per job type and hour."""
    counts_df = count_hourly_failures(history)
    keys = ["job_type", "hour_start"]
    return upsert_streaming_totals(
        counts_df, keys, warehouse_folder, HOURLY_JOB_FAILURES, checkpoint
    )
