"""Simulations of the retention, backup and recovery jobs."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from posmart.functions.clock import timestamp_literal
from posmart.operators import sales
from posmart.operators.joins import union_all
from posmart.plans import backup, purge
from posmart.plans.fact import FACT_PARTITION_COLUMN, rebuild_fact
from posmart.plans.load import load_uploads
from posmart.plans.reclaim import reclaim
from posmart.plans.refresh import SALES_REFRESH_STEPS, run_steps
from posmart.queries.inputs import PURGE_CLOCK, REFRESH_CLOCK, QueryInputs
from posmart.session import run_concurrently, new_scratch_folder
from posmart.sources.feeds import FEEDS, ID_CHANGES, SALES, SNAPSHOT_FEEDS
from posmart.sources.tables import FACT, STAGED_SALES
from posmart.sources.warehouse import Table, Warehouse

# Recovery simulation defaults: the backup time and the cutoff for replaying old notifications.
BACKUP_TIME = datetime(2024, 7, 20)
REPLAY_TIME = datetime(2024, 7, 10)


def monthly_purge(
    spark: SparkSession,
    data_folder: str,
    clock: datetime = PURGE_CLOCK,
    months: int = purge.RETENTION_MONTHS,
) -> DataFrame:
    """Delete expired sales from staging and return the remaining rows."""
    inputs = QueryInputs(spark, data_folder)
    warehouse = inputs.new_warehouse()
    inputs.stage_by_day(warehouse)
    return purge.purge_staging(spark, warehouse.folder, clock, months).read()


def retention_by_local_date(
    spark: SparkSession, data_folder: str, clock: datetime = PURGE_CLOCK
) -> DataFrame:
    """Purge staging by whole JST days and count deleted and retained lines per delivery date."""
    inputs = QueryInputs(spark, data_folder)
    warehouse = inputs.new_warehouse()
    before = inputs.stage_by_day(warehouse)
    return _count_deleted_and_retained(
        before, purge.purge_staging_by_japan_day(spark, warehouse.folder, clock)
    )


def retention_fact(
    spark: SparkSession, data_folder: str, clock: datetime = PURGE_CLOCK
) -> DataFrame:
    """Purge expired days from the fact table and count deleted and retained lines per UTC day."""
    warehouse = QueryInputs(spark, data_folder).new_warehouse(SALES)
    before = rebuild_fact(warehouse)
    return _count_deleted_and_retained(
        before, purge.purge_fact(spark, warehouse.folder, clock)
    )


def month_start_cycle(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run the purge followed by a sales refresh, and reconcile line counts per JST month."""
    inputs = QueryInputs(spark, data_folder)
    warehouse = inputs.new_warehouse(SALES, ID_CHANGES)
    purge.purge_staging(spark, warehouse.folder, PURGE_CLOCK)
    run_steps(warehouse, REFRESH_CLOCK, SALES_REFRESH_STEPS)
    before = inputs.lines.groupBy(sales.sale_month()).count()
    after = (
        sales.with_sale_date(warehouse.read(FACT))
        .groupBy(sales.sale_month())
        .agg(*sales.line_total_aggs(), count_distinct("member").alias("member_count"))
    )
    purged_count = (col("count") - col("line_count")).alias("purged_count")
    monthly_totals = before.join(after, "sale_month", "left").fillna(0)
    return monthly_totals.select(
        "sale_month", purged_count, "line_count", "amount", "member_count"
    )


def backup_tables(spark: SparkSession, data_folder: str) -> DataFrame:
    """Back up a refreshed warehouse that has no refresh log, and report the result per table."""
    warehouse = QueryInputs(spark, data_folder).new_warehouse(*FEEDS.values())
    independent_steps = [
        ["products"],
        ["members"],
        [step for step in SALES_REFRESH_STEPS if step != "stamp"],
    ]
    run_concurrently(
        spark,
        [
            partial(run_steps, warehouse, REFRESH_CLOCK, steps)
            for steps in independent_steps
        ],
    )
    return backup.copy_tables(
        spark, warehouse.folder, new_scratch_folder(spark, "backup")
    )


def backup_restore(spark: SparkSession, data_folder: str) -> DataFrame:
    """Back up only the fact table, restore it to a new warehouse and return the staged lines."""
    inputs = QueryInputs(spark, data_folder)
    source = inputs.new_warehouse(SALES)
    recovered = inputs.new_warehouse()
    backup_folder = new_scratch_folder(spark, "backup")
    rebuild_fact(source)
    backup.copy_tables(spark, source.folder, backup_folder, [FACT])
    backup.restore(spark, backup_folder, recovered.folder, [FACT])
    return recovered.read(STAGED_SALES).select(SALES.columns)


def recovery_catch_up(
    spark: SparkSession,
    data_folder: str,
    backup_time: datetime = BACKUP_TIME,
    replay_time: datetime = REPLAY_TIME,
) -> DataFrame:
    """Restore a backup, backfill missed uploads and replay old ones; report restored and final row counts."""
    inputs = QueryInputs(spark, data_folder)
    backup_folder = new_scratch_folder(spark, "backup")
    source = inputs.new_warehouse()
    recovered = inputs.new_warehouse()
    prepare_uploads = partial(inputs.uploads, [SALES, *SNAPSHOT_FEEDS])
    _, notifications = run_concurrently(
        spark, [partial(inputs.stage_by_day, source), prepare_uploads]
    )
    snapshot_tables = [
        source.table(feed.table).create(feed.table_schema).name
        for feed in SNAPSHOT_FEEDS
    ]
    arrived_at = col("arrived_at")

    load_uploads(
        notifications.filter(arrived_at < timestamp_literal(backup_time)), source.folder
    )
    rebuild_fact(source)
    backup.copy_tables(spark, source.folder, backup_folder, [FACT, *snapshot_tables])
    backup.restore(spark, backup_folder, recovered.folder, [FACT, *snapshot_tables])
    restored_stats = _get_table_stats(recovered).select(
        "feed", FACT_PARTITION_COLUMN, col("row_count").alias("restored_count")
    )
    load_uploads(
        notifications.filter(arrived_at >= timestamp_literal(backup_time)),
        recovered.folder,
    )
    load_uploads(
        notifications.filter(arrived_at < timestamp_literal(replay_time)),
        recovered.folder,
    )
    rebuild_fact(recovered)

    combined_stats = restored_stats.unionByName(
        _get_table_stats(recovered), allowMissingColumns=True
    ).fillna(0)
    amount = when(col("feed") == SALES.name, F.sum("amount")).alias("amount")
    return combined_stats.groupBy("feed", FACT_PARTITION_COLUMN).agg(
        *sales.sum_columns("restored_count", "row_count"), amount
    )


def storage_reclaim(
    spark: SparkSession, data_folder: str, clock: datetime = PURGE_CLOCK
) -> DataFrame:
    """Purge, rebuild, back up again and vacuum old versions; compare live and on-disk row counts by month."""
    inputs = QueryInputs(spark, data_folder)
    warehouse = inputs.new_warehouse()
    backup_warehouse = inputs.new_warehouse()

    def rebuild_and_back_up() -> None:
        rebuild_fact(warehouse)
        backup.copy_tables(spark, warehouse.folder, backup_warehouse.folder, [FACT])

    inputs.stage_by_day(warehouse)
    rebuild_and_back_up()
    purge.purge_staging(spark, warehouse.folder, clock)
    rebuild_and_back_up()
    for folder in (warehouse.folder, backup_warehouse.folder):
        reclaim(spark, folder, keep_versions=1, min_age=timedelta(0))

    def get_monthly_stats(
        area: str, table: Table, original_rows: DataFrame, month: Column
    ) -> DataFrame:
        group_keys = lit(area).alias("area"), month.alias("sale_month")
        counts = (
            original_rows.select(*group_keys).distinct(),
            table.read().groupBy(*group_keys).agg(*sales.line_total_aggs()),
            table.read_disk().groupBy(*group_keys).agg(count("*").alias("disk_count")),
        )
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), counts)

    staged_month = when(
        sales.has_valid_sale_time(), _format_year_month(sales.sale_timestamp_utc())
    ).otherwise("unreadable")
    fact_args = sales.fact_rows(inputs.staged), _format_year_month(
        col("purchase_timestamp")
    )
    area_stats = (
        get_monthly_stats(
            "staging", warehouse.table(STAGED_SALES), inputs.staged, staged_month
        ),
        get_monthly_stats("fact", warehouse.table(FACT), *fact_args),
        get_monthly_stats("backup", backup_warehouse.table(FACT), *fact_args),
    )
    by_month = union_all(area_stats).fillna(0).groupBy("area", "sale_month")
    return by_month.agg(*sales.sum_columns("line_count", "amount", "disk_count"))


def _format_year_month(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("string").substr(1, 7)


def _get_table_stats(warehouse: Warehouse) -> DataFrame:
    """Return the row count per snapshot table, and the row count and amount per fact partition."""
    row_count = count("*").alias("row_count")
    snapshot_stats = (
        warehouse.read(feed.table).agg(lit(feed.name).alias("feed"), row_count)
        for feed in SNAPSHOT_FEEDS
    )
    fact_stats = (
        warehouse.read(FACT)
        .groupBy(FACT_PARTITION_COLUMN)
        .agg(lit(SALES.name).alias("feed"), row_count, *sales.sum_columns("amount"))
    )
    return fact_stats.unionByName(union_all(snapshot_stats), allowMissingColumns=True)


def _count_deleted_and_retained(before: Table, after: Table) -> DataFrame:
    """Count deleted and retained lines per partition. Partitions with unchanged files have no deletions."""
    partition_column = before.partition_by
    original_counts = (
        before.read(before.parts_changed_in(after)).groupBy(partition_column).count()
    )
    retained_totals = (
        after.read()
        .groupBy(partition_column)
        .agg(*sales.line_total_aggs())
        .toDF(partition_column, "kept_count", "kept_amount")
    )
    deleted_count = (col("count") - coalesce("kept_count", lit(0))).alias(
        "deleted_count"
    )
    return (
        original_counts.join(retained_totals, partition_column, "full")
        .select(partition_column, deleted_count, "kept_count", "kept_amount")
        .fillna(0)
    )
