"""Upload queries: audits of notices and records, and load jobs run in a scratch warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, create_map, lit, octet_length
from pyspark.sql.types import LongType, StringType, StructField

from posmart.audits.tables import compute_table_sizes
from posmart.operators import records
from posmart.operators.joins import union_all
from posmart.operators.notices import audit_notices
from posmart.operators.sales import with_sale_date
from posmart.plans.fact import read_summary_window
from posmart.plans.load import load_uploads
from posmart.plans.masters import MASTER_TABLES, merge_uploads
from posmart.plans.refresh import SALES_REFRESH_STEPS, run_steps
from posmart.plans.setup import BASE_TABLES, import_history, initialize_warehouse
from posmart.queries.inputs import REFRESH_CLOCK, QueryInputs
from posmart.session import run_concurrently, new_scratch_folder
from posmart.sources import feeds, tables
from posmart.sources.extract import RAW_UPLOADS
from posmart.sources.feeds import Feed, FileFormat
from posmart.sources.settings import write_settings
from posmart.sources.uploads import write_uploads
from posmart.sources.warehouse import UNPARTITIONED, Warehouse

# Run time (UTC) of the refresh that follows a month of uploads.
MONTH_END_CLOCK = datetime(2024, 7, 30, 22)

# Feed settings that add a tenth feed and exercise every option at least once.
TRIAL_FEEDS = (
    Feed(
        "coupon",
        table="coupon_master",
        budget=0,
        fields=(
            StructField("code", LongType(), False),
            StructField("label", StringType(), False),
        ),
        format=FileFormat(encoding="UTF-16LE", line_end="crlf"),
    ),
    replace(feeds.OFFICES, table="store_master", budget=11),
    replace(feeds.ITEMS, format=FileFormat(allow_short=False, allow_long=False)),
    replace(feeds.MEMBERS, format=FileFormat(header_rows=1), history=None),
    replace(feeds.ID_CHANGES, format=FileFormat(quote=None)),
    replace(
        feeds.PRODUCTS,
        mode=feeds.APPEND,
        format=FileFormat(null_marker="999999"),
        history=None,
    ),
    *(feeds.SALES, feeds.ALT_ITEMS, feeds.MAKERS, feeds.BRANDS),
)


def landing_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report each upload's size, folder and extension checks and its routing, using only its notice."""
    return audit_notices(QueryInputs(spark, data_folder).notices).select(
        *("arrival_id", "uri", "too_small", "folder_ok", "format_ok"),
        *("feed", "delivery_date", "target_table", "budget"),
    )


def csv_record_fields(spark: SparkSession, data_folder: str) -> DataFrame:
    """Parse each raw record and report whether it has fewer or more fields than its feed expects."""
    inputs = QueryInputs(spark, data_folder)
    parsed = records.parse_record_fields(inputs.notices, inputs.records)
    return parsed.select(
        "record_id", "feed", "field_count", "shape", *records.FIELD_COLUMNS
    )


def rejected_records(spark: SparkSession, data_folder: str) -> DataFrame:
    """Quarantine bad records, each with its first validation error for the sender to fix."""
    inputs = QueryInputs(spark, data_folder)
    rejected = records.find_rejected_records(inputs.notices, inputs.records)
    return inputs.new_warehouse().table(tables.QUARANTINE).replace(rejected).read()


def bad_record_budget(spark: SparkSession, data_folder: str) -> DataFrame:
    """Dry-run the load: compare each file's bad record count with its feed's threshold."""
    inputs = QueryInputs(spark, data_folder)
    return records.compute_file_validation_results(inputs.notices, inputs.records)


def landing_load(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load all uploads into an empty warehouse and report the load status of each."""
    inputs = QueryInputs(spark, data_folder)
    report = load_uploads(inputs.uploads(), inputs.new_warehouse().folder)
    return report.select(
        "arrival_id", "feed", "status", "record_count", "bad_count", "warned"
    )


def sales_delivery_load(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the sales files on top of the existing staged sales and return the staging table."""
    inputs = QueryInputs(spark, data_folder)
    warehouse = inputs.new_warehouse()
    _load_over_staging(inputs, warehouse, [feeds.SALES])
    return warehouse.read(tables.STAGED_SALES)


def master_snapshot_load(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the five snapshots and the ID changes, and return the stored rows as string fields."""
    inputs = QueryInputs(spark, data_folder)
    warehouse = inputs.new_warehouse()
    selected_feeds = [*feeds.SNAPSHOT_FEEDS, feeds.ID_CHANGES]
    load_uploads(inputs.uploads(selected_feeds), warehouse.folder)
    return union_all(
        _unpivot_stored_fields(warehouse, feed, feed.name) for feed in selected_feeds
    ).withColumnRenamed("label", "feed")


def configured_feed_load(
    spark: SparkSession, data_folder: str, trial: Sequence[Feed] = TRIAL_FEEDS
) -> DataFrame:
    """Write feed settings, load all uploads using only those, and return the stored rows as string fields."""
    inputs = QueryInputs(spark, data_folder)
    folder = new_scratch_folder(spark, "trial")
    warehouse = inputs.new_warehouse()
    write_settings(spark, f"{folder}/settings", trial)
    notices = write_uploads(inputs.notices, inputs.records, f"{folder}/uploads", trial)
    load_uploads(notices, warehouse.folder, f"{folder}/settings")
    stored_rows = union_all(
        _unpivot_stored_fields(warehouse, feed, feed.table) for feed in trial
    )
    return stored_rows.withColumnRenamed("label", "table_name")


def raw_upload_load(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load files stored as raw bytes in a table, valid or corrupt, and report the load status of each."""
    inputs = QueryInputs(spark, data_folder)
    notices = inputs.read(RAW_UPLOADS).select(
        col("upload_id").alias("arrival_id"),
        lit(RAW_UPLOADS).alias("bucket"),
        "name",
        octet_length("content").alias("size"),
        "content",
    )
    return load_uploads(notices, inputs.new_warehouse().folder).withColumnRenamed(
        "arrival_id", "upload_id"
    )


def product_feed_to_master(spark: SparkSession, data_folder: str) -> DataFrame:
    """Merge every product file into the master; ``arrival_id`` is the last upload to write each row."""
    return _merge_feed_into_master(QueryInputs(spark, data_folder), feeds.PRODUCTS)


def member_feed_to_master(spark: SparkSession, data_folder: str) -> DataFrame:
    """Merge every member file into the master; ``arrival_id`` is the last upload to write each row."""
    return _merge_feed_into_master(QueryInputs(spark, data_folder), feeds.MEMBERS)


def landing_to_summary(
    spark: SparkSession, data_folder: str, clock: datetime = MONTH_END_CLOCK
) -> DataFrame:
    """Load sales and ID changes, refresh sales, and return the summary with daily distinct member counts."""
    inputs = QueryInputs(spark, data_folder)
    warehouse = inputs.new_warehouse(feeds.ID_CHANGES)
    _load_over_staging(inputs, warehouse, [feeds.SALES, feeds.ID_CHANGES])
    run_steps(warehouse, clock, SALES_REFRESH_STEPS)
    member_counts = (
        with_sale_date(read_summary_window(warehouse.table(tables.FACT), clock))
        .groupBy(col("sale_date").alias("purchase_date"))
        .agg(count_distinct("member").alias("member_count"))
    )
    return warehouse.read(tables.SUMMARY).join(member_counts, "purchase_date")


def warehouse_bootstrap(
    spark: SparkSession, data_folder: str, clock: datetime = REFRESH_CLOCK
) -> DataFrame:
    """Initialize a warehouse that already has sales and snapshots, and describe its base tables."""
    inputs = QueryInputs(spark, data_folder)
    warehouse = inputs.new_warehouse()
    import_history(inputs, warehouse.folder, [feeds.SALES, *feeds.SNAPSHOT_FEEDS])
    created_tables = initialize_warehouse(spark, warehouse.folder, clock)
    return compute_table_sizes(
        {name: warehouse.read(name) for name in BASE_TABLES}
    ).select(
        "table_name",
        col("table_name").isin(created_tables).alias("created"),
        "column_count",
        "row_count",
    )


def _unpivot_stored_fields(warehouse: Warehouse, feed: Feed, label: str) -> DataFrame:
    """Return a feed's stored rows as string fields, with ``label`` and the source file's arrival ID."""
    table = warehouse.table(feed.table).create(feed.table_schema, feed.partition_by)
    partition_value = (
        col(feed.partition_by).cast("string")
        if feed.partition_by
        else lit(UNPARTITIONED)
    )
    arrival_id_by_partition = create_map(
        *(lit(value) for entry in table.stamps.items() for value in entry)
    )
    column_aliases = zip_longest(
        map(col, feed.columns), records.FIELD_COLUMNS, fillvalue=lit(None)
    )
    return table.read().select(
        lit(label).alias("label"),
        arrival_id_by_partition.cast("map<string, bigint>")[partition_value].alias(
            "arrival_id"
        ),
        *(column.try_cast("string").alias(name) for column, name in column_aliases),
    )


def _load_over_staging(
    inputs: QueryInputs, warehouse: Warehouse, selected_feeds: list[Feed]
) -> None:
    _, notices = run_concurrently(
        inputs.spark,
        [
            lambda: inputs.stage_by_day(warehouse),
            lambda: inputs.uploads(selected_feeds),
        ],
    )
    load_uploads(notices, warehouse.folder)


def _merge_feed_into_master(inputs: QueryInputs, feed: Feed) -> DataFrame:
    warehouse = inputs.new_warehouse()
    master_table = warehouse.table(MASTER_TABLES[feed])
    _, notices = run_concurrently(
        inputs.spark,
        [
            lambda: master_table.replace(inputs.master(feed)),
            lambda: inputs.uploads([feed]),
        ],
    )
    merged = merge_uploads(notices, warehouse.folder, feed)
    return (
        master_table.latest()
        .read()
        .join(merged.select(feed.key, "arrival_id"), feed.key, "left")
    )
