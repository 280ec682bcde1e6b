"""Reclaim storage used by purged, replaced and overwritten data.

The library only deletes folders written by the current process. A job that loads, refreshes and
purges in one process therefore leaves no orphaned data. Unused folders from earlier runs are
reported for the storage owner to remove.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from posmart.session import create_small_df
from posmart.sources.tables import FACT, STAGED_SALES
from posmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

KEEP_VERSIONS = 2
MIN_AGE = timedelta(hours=12)


def unused_folders(
    warehouse: Warehouse, keep_versions: int, min_age: timedelta
) -> Iterator[tuple[str, str]]:
    """Yield ``(table_name, folder)`` for each folder that a table no longer needs.

    A table retains its latest ``keep_versions`` versions and any that were current within ``min_age``,
    since jobs may still be reading them. Staging also retains the version the fact table was built from.
    Externally written data adopted by a table is never listed.
    """
    cutoff = datetime.now(UTC) - min_age
    for table in warehouse.tables():
        pinned_version = (
            warehouse.table(FACT).stamp if table.name == STAGED_SALES else None
        )
        for folder in table.unused_folders(keep_versions, cutoff, pinned_version):
            yield table.name, folder


def reclaim(
    spark: SparkSession,
    folder: str,
    keep_versions: int = KEEP_VERSIONS,
    min_age: timedelta = MIN_AGE,
) -> DataFrame:
    """Clean up the :func:`unused_folders` of a warehouse or backup folder without changing table contents.

    Returns one row per folder: ``table_name``, ``folder``, ``bytes`` and whether it was ``removed``.
    """
    warehouse = Warehouse(spark, folder)
    report_rows = [
        (
            table_name,
            unused_folder,
            warehouse.files.size(unused_folder),
            warehouse.files.remove_own(unused_folder),
        )
        for table_name, unused_folder in unused_folders(
            warehouse, keep_versions, min_age
        )
    ]
    freed_sizes = [size for *_, size, removed in report_rows if removed]
    log.info(
        "Freed %s bytes in %s of %s unused folders of %s.",
        sum(freed_sizes),
        len(freed_sizes),
        len(report_rows),
        folder,
    )
    return create_small_df(
        spark,
        report_rows,
        "table_name string, folder string, bytes bigint, removed boolean",
    )
