"""Upsert product and member deliveries into their master tables. Existing codes are never deleted."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, LongType, StructField, StructType

from posmart.operators.joins import upsert
from posmart.operators.masters import (
    get_latest_master_rows,
    delivery_columns,
    to_master_rows,
    deduplicate_by_code,
)
from posmart.operators.notices import filter_notices_by_feed
from posmart.plans.load import check_uploads, store_passing
from posmart.session import ScratchSpace, create_empty_df, materialize, run_concurrently
from posmart.sources.feeds import MEMBERS, PRODUCTS, Feed
from posmart.sources.tables import MEMBER_MASTER, PRODUCT_MASTER
from posmart.sources.warehouse import Table, Warehouse

MASTER_TABLES = {PRODUCTS: PRODUCT_MASTER, MEMBERS: MEMBER_MASTER}


def get_master_schema(feed: Feed) -> StructType:
    """Return the feed's schema with all columns nullable and ``admission_date`` typed as a date."""
    type_overrides = {"admission_date": DateType()}
    return StructType(
        [
            StructField(f.name, type_overrides.get(f.name, f.dataType))
            for f in feed.fields
        ]
    )


def ensure_master(warehouse: Warehouse, feed: Feed) -> Table:
    return warehouse.table(MASTER_TABLES[feed]).create(get_master_schema(feed))


def dedupe_staged(warehouse: Warehouse, feed: Feed) -> Table:
    """Deduplicate the feed's staging table to one row per code and delivery."""
    staging = warehouse.table(feed.table)
    return staging.update(
        lambda df: deduplicate_by_code(df, feed, within=delivery_columns(df))
    )


def merge_staged(warehouse: Warehouse, feed: Feed) -> Table:
    """Deduplicate the feed's staging table and upsert it into the master table."""
    return _upsert(
        warehouse,
        feed,
        get_latest_master_rows(dedupe_staged(warehouse, feed).read(), feed),
    )


def merge_uploads(
    notices_df: DataFrame, warehouse_folder: str, feed: Feed
) -> DataFrame:
    """Merge all valid uploads of a feed into its master table, as if applied in arrival order.

    Use this to process a backlog of files, since a regular load keeps only the latest in staging.
    Returns the merged rows, each with the ``arrival_id`` of its source file.
    """
    warehouse = Warehouse(notices_df.sparkSession, warehouse_folder)
    with ScratchSpace(warehouse.spark, "merge") as scratch:
        checked = check_uploads(filter_notices_by_feed(notices_df, [feed]), scratch)
        valid_uploads = {
            str(upload.arrival_id): upload for upload in checked.passing().get(feed, [])
        }
        if not valid_uploads:
            ensure_master(warehouse, feed)
            return create_empty_df(
                warehouse.spark, get_master_schema(feed).add("arrival_id", LongType())
            )
        records_df = checked.good_records(feed, valid_uploads).withColumn(
            "arrival_id", col("_part").cast("long")
        )
        latest_df = deduplicate_by_code(records_df, feed, newest_by=["arrival_id"])
        merged_df = materialize(
            to_master_rows(latest_df, feed, keep=["arrival_id"]), "merged-uploads"
        )
        # Also stage the latest file, or the next refresh would overwrite these rows with an older one.
        write_staging = partial(store_passing, warehouse, checked)
        run_concurrently(
            warehouse.spark,
            [
                write_staging,
                partial(_upsert, warehouse, feed, merged_df.drop("arrival_id")),
            ],
        )
    return merged_df


def _upsert(warehouse: Warehouse, feed: Feed, changes: DataFrame) -> Table:
    return ensure_master(warehouse, feed).update(
        lambda master_df: upsert(master_df, changes, [feed.key])
    )
