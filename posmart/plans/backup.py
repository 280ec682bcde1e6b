"""Back up the reporting tables and restore a warehouse from a backup."""

from __future__ import annotations

import logging
from bisect import bisect_right
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from posmart.operators.sales import to_staged_rows
from posmart.plans.fact import FACT_PARTITION_COLUMN
from posmart.session import run_concurrently, create_small_df
from posmart.sources.feeds import SALES
from posmart.sources.tables import FACT, REBUILT_TABLES, REPORTING_TABLES, STAGED_SALES
from posmart.sources.warehouse import Table, Warehouse, get_partition_values

log = logging.getLogger(__name__)

# Sentinel staging partition for restored lines with unknown deliveries. No file uses this date.
UNKNOWN_DELIVERY_DATE = "1970-01-01"

_DELIVERIES_KEY = "deliveries"


def copy_tables(
    spark: SparkSession,
    source_folder: str,
    target_folder: str,
    tables: Sequence[str] = REPORTING_TABLES,
) -> DataFrame:
    """Copy tables concurrently, preserving their partitioning and replacing older copies.

    Only partitions that changed since the last copy are written. Each copy records which uploads
    populated its table, and the fact table's copy records those that populated staging. A table
    missing from the source is ``skipped``, and any older copy is kept. Returns ``table_name``,
    ``status`` and the ``row_count`` of each new copy.
    """
    source = Warehouse(spark, source_folder)
    target = Warehouse(spark, target_folder)
    target.files.make_folder(target.folder)
    report_rows = run_concurrently(
        spark, [partial(_copy_table, source, target, name) for name in tables]
    )
    return create_small_df(
        spark, report_rows, "table_name string, status string, row_count bigint"
    )


def restore(
    spark: SparkSession,
    backup_folder: str,
    warehouse_folder: str,
    tables: Sequence[str] = REPORTING_TABLES,
) -> DataFrame:
    """Restore a backup into a warehouse, rebuilding staging from the fact table if it was also lost.

    Staging is never backed up, and without it the next refresh would empty the fact table. After a
    restore, all notices can be replayed: reloading a file loaded before the backup is a no-op. The
    fact table does not track each line's source file, so delivery partitions that had data are
    sealed, and a newer file for one of them is rejected rather than appended.
    """
    report_df = copy_tables(spark, backup_folder, warehouse_folder, tables)
    warehouse = Warehouse(spark, warehouse_folder)
    fact = warehouse.table(FACT)
    staging = warehouse.table(STAGED_SALES)
    if fact.exists and not staging.parts and not staging.stamps:
        deliveries = fact.notes.get(_DELIVERIES_KEY, {"days": [], "stamps": {}})
        staged_df = to_staged_rows(
            _with_inferred_delivery_date(fact, deliveries["days"]),
            keep=[SALES.partition_by],
        )
        staging.replace_sealed(
            staged_df, SALES.partition_by, deliveries["days"], deliveries["stamps"]
        )
    elif fact.exists:
        log.warning(
            "Staging is left as it is, and the next refresh will rebuild the fact from it."
        )
    return report_df


def _copy_table(
    source: Warehouse, target: Warehouse, name: str
) -> tuple[str, str, int | None]:
    source_table = source.table(name)
    if not source_table.exists:
        log.warning("There is no table %s to copy.", name)
        return name, "skipped", None
    # A rebuilt table's stamp is a version of its upstream table, which is meaningless in another warehouse.
    stamps = {} if name in REBUILT_TABLES else source_table.stamps
    copy = target.table(name).copy_from(
        source_table,
        stamps,
        _get_delivery_metadata(source_table) if name == FACT else {},
    )
    return name, "copied", copy.read().count()


def _get_delivery_metadata(fact: Table) -> dict:
    """Return the fact table's delivery dates and the arrival IDs of the files that populated or emptied them."""
    if fact.stamp is None:
        return {
            key: value for key, value in fact.notes.items() if key == _DELIVERIES_KEY
        }
    staging = fact.warehouse.table(STAGED_SALES, fact.stamp)
    delivery_dates = (
        staging.parts
        if staging.partition_by
        else get_partition_values(staging.read(), SALES.partition_by)
    )
    return {
        _DELIVERIES_KEY: {
            "days": sorted({*delivery_dates, *staging.sealed}),
            "stamps": dict(staging.stamps),
        }
    }


def _with_inferred_delivery_date(fact: Table, dates: list[str]) -> DataFrame:
    """Assign each line the first sealed date after its sale (or the last one), keeping partitions day-sized."""
    dates = dates or [UNKNOWN_DELIVERY_DATE]
    sale_dates = (
        fact.parts
        if fact.partition_by
        else get_partition_values(fact.read(), FACT_PARTITION_COLUMN)
    )
    date_pairs = [
        (sale_date, dates[min(bisect_right(dates, sale_date), len(dates) - 1)])
        for sale_date in sale_dates
    ]
    rows = [tuple(map(date.fromisoformat, pair)) for pair in date_pairs]
    lookup_df = create_small_df(
        fact.warehouse.spark,
        rows,
        f"{FACT_PARTITION_COLUMN} date, {SALES.partition_by} date",
    )
    return fact.read_through().join(broadcast(lookup_df), FACT_PARTITION_COLUMN)
