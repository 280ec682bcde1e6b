"""Warehouse initialization and the refresh log that dashboards use for cache invalidation."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from posmart.functions.clock import to_japan_datetime, timestamp_literal
from posmart.plans.masters import MASTER_TABLES, ensure_master
from posmart.session import run_concurrently
from posmart.sources.extract import Extract
from posmart.sources.feeds import DELIVERY_DATE, FEEDS, Feed
from posmart.sources.tables import REFRESH_LOG
from posmart.sources.warehouse import Table, Warehouse

BASE_TABLES = (
    *(feed.table for feed in FEEDS.values()),
    *MASTER_TABLES.values(),
    REFRESH_LOG,
)


def initialize_warehouse(
    spark: SparkSession, warehouse_folder: str, clock: datetime
) -> list[str]:
    """Create the warehouse folder and any missing base tables; return the created table names."""
    warehouse = Warehouse(spark, warehouse_folder)
    warehouse.files.make_folder(warehouse.folder)
    missing_tables = [name for name in BASE_TABLES if not warehouse.table(name).exists]
    for feed in FEEDS.values():
        warehouse.table(feed.table).create(feed.table_schema, feed.partition_by)
    for feed in MASTER_TABLES:
        ensure_master(warehouse, feed)
    warehouse.table(REFRESH_LOG).create(_build_refresh_log_entry(spark, clock))
    return missing_tables


def import_history(
    extract: Extract, warehouse_folder: str, feeds: Iterable[Feed] = FEEDS.values()
) -> list[str]:
    """Copy an extract's feed tables that are missing from the warehouse; return their names."""
    warehouse = Warehouse(extract.spark, warehouse_folder)
    copy_tasks = [
        partial(warehouse.table(name).create, extract.read(feed.table), partition_by)
        for feed in feeds
        if warehouse.files.exists(extract.location(feed.table))
        for name, partition_by in (
            (feed.table, feed.partition_by),
            (feed.history, DELIVERY_DATE.name),
        )
        if name and not warehouse.table(name).exists
    ]
    return [table.name for table in run_concurrently(extract.spark, copy_tasks)]


def stamp_refresh(warehouse: Warehouse, clock: datetime) -> Table:
    """Append the Japan local time to the refresh log. A missing log is first seeded with the same entry."""
    log_entry = _build_refresh_log_entry(warehouse.spark, clock)
    return warehouse.table(REFRESH_LOG).create(log_entry).append(log_entry)


def _build_refresh_log_entry(spark: SparkSession, clock: datetime) -> DataFrame:
    refresh_timestamp = timestamp_literal(to_japan_datetime(clock))
    return spark.range(1, numPartitions=1).select(
        refresh_timestamp.alias("update_timestamp")
    )
