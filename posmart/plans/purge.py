"""Retention jobs that delete expired sales from the staging and fact tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, SparkSession

from posmart.functions.clock import month_start_before
from posmart.operators.retention import sold_before_japan_day, sold_before_utc_day
from posmart.sources.tables import FACT, STAGED_SALES
from posmart.sources.warehouse import PartitionRewrite, Table, Warehouse

# Full months retained before the current one: enough to compare a quarter with two years earlier.
RETENTION_MONTHS = 27
STRICT_RETENTION_MONTHS = 26


def purge_staging(
    spark: SparkSession,
    warehouse_folder: str,
    clock: datetime,
    months: int = RETENTION_MONTHS,
) -> Table:
    """Delete expired staged sales by UTC timestamp. The fact table is updated on the next refresh."""
    is_expired = sold_before_utc_day(month_start_before(clock, months))
    return _delete_expired_staged_sales(Warehouse(spark, warehouse_folder), is_expired)


def purge_staging_by_japan_day(
    spark: SparkSession,
    warehouse_folder: str,
    clock: datetime,
    months: int = STRICT_RETENTION_MONTHS,
) -> Table:
    """Delete expired staged sales by JST date."""
    is_expired = sold_before_japan_day(month_start_before(clock, months))
    return _delete_expired_staged_sales(Warehouse(spark, warehouse_folder), is_expired)


def purge_fact(
    spark: SparkSession,
    warehouse_folder: str,
    clock: datetime,
    months: int = STRICT_RETENTION_MONTHS,
) -> Table:
    """Drop expired UTC date partitions from the fact table, leaving staging unchanged."""
    cutoff = month_start_before(clock, months)
    return (
        Warehouse(spark, warehouse_folder)
        .table(FACT)
        .drop_days_before(cutoff.isoformat())
    )


def _delete_expired_staged_sales(warehouse: Warehouse, is_expired: Column) -> Table:
    """Scan all delivery partitions, since any may contain expired sales, and rewrite only those that do."""

    def plan_rewrite(staging: Table, partitions: list[str]) -> PartitionRewrite:
        affected_partitions = staging.parts_of(
            staging.read(partitions).filter(is_expired)
        )
        return PartitionRewrite(
            affected_partitions,
            staging.read(affected_partitions).filter(~is_expired),
            clustered=True,
        )

    return warehouse.table(STAGED_SALES).rewrite(plan_rewrite)
