"""Streaming upserts into the product and member master tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from posmart.operators.masters import to_master_rows, deduplicate_by_code
from posmart.sources.feeds import MEMBERS, PRODUCTS, Feed
from posmart.sources.tables import LIVE_MEMBERS, LIVE_PRODUCTS
from posmart.sources.warehouse import Warehouse
from posmart.streaming.sink import BucketedTable, create_foreach_batch_writer

LIVE_MASTERS = {PRODUCTS: LIVE_PRODUCTS, MEMBERS: LIVE_MEMBERS}

# Deduplication compares raw values, so the member master stores the raw number alongside the parsed date.
RAW_ADMISSION_COLUMN = "admission_number"


def upsert_deliveries(
    rows: DataFrame, warehouse_folder: str, checkpoint: str, *, feed: Feed
) -> DataStreamWriter:
    """Upsert a stream of feed rows, each with its ``delivery_date``, into a live master table.

    Existing and incoming rows are deduplicated by code as in the batch job: keep the latest delivery,
    breaking ties by ascending row values. Late or duplicate rows never overwrite a higher-ranked row.
    """
    warehouse = Warehouse(rows.sparkSession, warehouse_folder)
    master_table = BucketedTable(
        warehouse, LIVE_MASTERS[feed], _to_master_format(rows, feed).schema, feed.key
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        def merge_with_existing(existing_df: DataFrame) -> DataFrame:
            existing_raw_df = _to_delivery_format(existing_df, feed)
            combined_df = existing_raw_df.unionByName(
                batch_df.select(existing_raw_df.columns)
            )
            return _to_master_format(
                deduplicate_by_code(combined_df, feed, newest_by=["delivery_date"]),
                feed,
            )

        master_table.update(batch_df, merge_with_existing)

    return create_foreach_batch_writer(rows, warehouse, checkpoint, upsert_batch)


def _to_master_format(delivery_df: DataFrame, feed: Feed) -> DataFrame:
    if feed is not MEMBERS:
        return to_master_rows(delivery_df, feed, keep=["delivery_date"])
    with_raw_df = delivery_df.withColumn(RAW_ADMISSION_COLUMN, col("admission_date"))
    return to_master_rows(
        with_raw_df, feed, keep=["delivery_date", RAW_ADMISSION_COLUMN]
    )


def _to_delivery_format(master_df: DataFrame, feed: Feed) -> DataFrame:
    if feed is not MEMBERS:
        return master_df
    return master_df.withColumn("admission_date", col(RAW_ADMISSION_COLUMN)).drop(
        RAW_ADMISSION_COLUMN
    )
