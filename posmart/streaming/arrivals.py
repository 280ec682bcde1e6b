"""Streaming ingestion of uploads, driven by file arrival notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, max_by
from pyspark.sql.streaming import DataStreamWriter

from posmart.plans.load import CURRENT, SUPERSEDED, ensure_load_log, load_uploads
from posmart.sources.tables import LOAD_LOG
from posmart.sources.warehouse import Warehouse
from posmart.streaming.sink import create_foreach_batch_writer


def load_arrivals(
    notices: DataFrame,
    warehouse_folder: str,
    checkpoint: str,
    settings_folder: str | None = None,
) -> DataStreamWriter:
    """Run the batch load on each micro-batch of notifications, reloading the settings each time.

    The job streams notifications rather than the files themselves, because Spark's file source
    would ignore a corrected file uploaded under a name it has already processed.
    """
    warehouse = Warehouse(notices.sparkSession, warehouse_folder)
    ensure_load_log(warehouse)

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        load_uploads(batch_df, warehouse_folder, settings_folder)

    return create_foreach_batch_writer(notices, warehouse, checkpoint, load_batch)


def get_loaded_targets(warehouse: Warehouse) -> DataFrame:
    """Return the latest accepted file for each table or sales day, according to the load log."""
    return (
        warehouse.read(LOAD_LOG)
        .filter(col("status").isin(CURRENT, SUPERSEDED))
        .groupBy("feed", "delivery_date")
        .agg(
            F.max("arrival_id").alias("arrival_id"),
            count_distinct("arrival_id").alias("file_count"),
            max_by("bad_count", "arrival_id").alias("skipped_count"),
        )
    )
