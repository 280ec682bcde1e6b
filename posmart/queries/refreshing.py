"""Run the nightly refresh in a scratch warehouse: single steps, end to end, and failure scenarios."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, when

from posmart.audits.tables import (
    diff_fact_tables,
    compute_master_coverage,
    compute_table_sizes,
)
from posmart.functions.money import MONEY, zero_if_null
from posmart.operators import sales
from posmart.operators.id_graph import build_resolved_id_map
from posmart.operators.masters import get_latest_master_rows
from posmart.plans import fact, refresh
from posmart.plans.load import load_uploads
from posmart.plans.masters import (
    MASTER_TABLES,
    dedupe_staged,
    ensure_master,
    merge_staged,
)
from posmart.plans.purge import purge_staging
from posmart.plans.restate import rebuild_id_map, restate_staged_sales
from posmart.queries.inputs import PURGE_CLOCK, REFRESH_CLOCK, RETRY_CLOCK, QueryInputs
from posmart.session import run_concurrently, create_small_df
from posmart.sources import tables
from posmart.sources.feeds import (
    ID_CHANGES,
    MEMBERS,
    PRODUCTS,
    SALES,
    SNAPSHOT_FEEDS,
    Feed,
)

_STAGING_FEEDS = (SALES, PRODUCTS, MEMBERS, ID_CHANGES)


def product_dedupe(spark: SparkSession, data_folder: str) -> DataFrame:
    """Deduplicate the staged products in place and return the rows retained for each delivery."""
    return dedupe_staged(
        QueryInputs(spark, data_folder).new_warehouse(PRODUCTS), PRODUCTS
    ).read()


def member_dedupe(spark: SparkSession, data_folder: str) -> DataFrame:
    """Deduplicate the staged members in place and return the raw rows retained for each delivery."""
    return dedupe_staged(
        QueryInputs(spark, data_folder).new_warehouse(MEMBERS), MEMBERS
    ).read()


def product_master_merge(spark: SparkSession, data_folder: str) -> DataFrame:
    """Merge the latest product delivery into a master built from the earlier deliveries."""
    return _merge_newest_delivery(QueryInputs(spark, data_folder), PRODUCTS)


def member_master_merge(spark: SparkSession, data_folder: str) -> DataFrame:
    """Merge the latest member delivery into a master built from the earlier deliveries."""
    return _merge_newest_delivery(QueryInputs(spark, data_folder), MEMBERS)


def id_map_rebuild(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rebuild the stored mapping of old card IDs to new card IDs."""
    return rebuild_id_map(
        QueryInputs(spark, data_folder).new_warehouse(ID_CHANGES)
    ).read()


def sales_member_restate(spark: SparkSession, data_folder: str) -> DataFrame:
    """Restate card IDs in staged sales in place, as one nightly run does, and return the staging table."""
    inputs = QueryInputs(spark, data_folder)
    warehouse = inputs.new_warehouse(ID_CHANGES)
    run_concurrently(
        spark,
        [partial(inputs.stage_by_day, warehouse), partial(rebuild_id_map, warehouse)],
    )
    return restate_staged_sales(warehouse).read()


def sales_restate_settled(spark: SparkSession, data_folder: str) -> DataFrame:
    """Restate staged sales with each card's fully resolved ID and return the staging table."""
    inputs = QueryInputs(spark, data_folder)
    return restate_staged_sales(
        inputs.new_warehouse(SALES), build_resolved_id_map(inputs.id_changes)
    ).read()


def sales_fact_rebuild(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rebuild and return the sales fact table, in UTC and partitioned by day."""
    return fact.rebuild_fact(
        QueryInputs(spark, data_folder).new_warehouse(SALES)
    ).read()


def sale_time_gate(spark: SparkSession, data_folder: str) -> DataFrame:
    """Attempt a strict rebuild of the fact table and return the invalid sale times that block it."""
    return fact.rebuild_fact_strictly(
        QueryInputs(spark, data_folder).new_warehouse(SALES)
    )


def daily_sales_summary(
    spark: SparkSession, data_folder: str, clock: datetime = REFRESH_CLOCK
) -> DataFrame:
    """Store daily sales totals (Japan time) from ten days ago through today; return them newest first."""
    inputs = QueryInputs(spark, data_folder)
    date_range = sales.get_summary_date_range(clock)
    recent_sales = sales.fact_rows(
        inputs.staged.filter(sales.sold_between(*date_range))
    )
    summary = (
        inputs.new_warehouse()
        .table(tables.SUMMARY)
        .replace(sales.build_daily_summary(recent_sales, *date_range))
    )
    return summary.read().orderBy(desc("purchase_date"))


def sales_wide_build(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build the 49-column reporting table from restated sales and the current master tables."""
    inputs = QueryInputs(spark, data_folder)
    warehouse = inputs.new_warehouse(*SNAPSHOT_FEEDS)
    master_write_tasks = [
        partial(warehouse.table(name).replace, inputs.master(feed))
        for feed, name in MASTER_TABLES.items()
    ]
    *_, id_map = run_concurrently(spark, [*master_write_tasks, lambda: inputs.id_map])
    return fact.rebuild_wide_table(
        warehouse, sales.fact_rows(inputs.staged), id_map
    ).read()


def daily_refresh(
    spark: SparkSession, data_folder: str, clock: datetime = REFRESH_CLOCK
) -> DataFrame:
    """Run the nightly refresh and reconcile the fact table with the other tables by day (Japan time)."""
    warehouse = QueryInputs(spark, data_folder).new_warehouse(*_STAGING_FEEDS)
    refresh.refresh(spark, warehouse.folder, clock).raise_if_degraded()

    daily_coverage = compute_master_coverage(
        *map(warehouse.read, (tables.FACT, tables.MEMBER_MASTER, tables.PRODUCT_MASTER))
    )
    summary = warehouse.read(tables.SUMMARY).select("purchase_date", "amount_daily")
    latest_refresh_time = (
        warehouse.read(tables.REFRESH_LOG).agg(F.max("update_timestamp")).scalar()
    )
    return daily_coverage.join(
        summary.toDF("sale_date", "summary_amount"), "sale_date", "left"
    ).withColumn("refreshed_at", latest_refresh_time)


def fallback_refresh(
    spark: SparkSession, data_folder: str, clock: datetime = REFRESH_CLOCK
) -> DataFrame:
    """Refresh a warehouse that has the previous run's ID map but no products; return fact totals by member."""
    warehouse = QueryInputs(spark, data_folder).new_warehouse(SALES, ID_CHANGES)
    rebuild_id_map(warehouse)
    refresh_result = refresh.refresh(spark, warehouse.folder, clock)
    in_summary_window = col("sale_date").between(*sales.get_summary_date_range(clock))
    return (
        sales.with_sale_date(warehouse.read(tables.FACT))
        .groupBy("member")
        .agg(
            *sales.line_total_aggs(), count_if(in_summary_window).alias("summary_lines")
        )
        .withColumn("degraded", lit(refresh_result.degraded))
    )


def refresh_retry(
    spark: SparkSession, data_folder: str, clock: datetime = RETRY_CLOCK
) -> DataFrame:
    """Run the retry and return one row with the previous run, the rerun decision and any rerun metrics."""
    inputs = QueryInputs(spark, data_folder)
    warehouse = inputs.new_warehouse(*_STAGING_FEEDS)
    retry_result = refresh.retry(inputs.run_history, warehouse.folder, clock)
    report = create_small_df(
        spark,
        [
            (
                retry_result.previous_run_id,
                retry_result.error_reason,
                retry_result.state,
                retry_result.rerun,
            )
        ],
        "previous_run_id bigint, error_reason string, state string, rerun boolean",
    )
    metrics = {
        "product_count": (tables.PRODUCT_MASTER, count("*"), "bigint"),
        "member_count": (tables.MEMBER_MASTER, count("*"), "bigint"),
        "fact_lines": (tables.FACT, count("*"), "bigint"),
        "summary_amount": (tables.SUMMARY, zero_if_null(F.sum("amount_daily")), MONEY),
    }
    for name, (table, agg_expr, data_type) in metrics.items():
        value = (
            warehouse.read(table).agg(agg_expr).scalar()
            if retry_result.rerun
            else lit(None)
        )
        report = report.withColumn(name, value.cast(data_type))
    return report


def refresh_restart(spark: SparkSession, data_folder: str) -> DataFrame:
    """Stop a refresh before its fact step, rerun it, and return each table's row and key counts."""
    warehouse = QueryInputs(spark, data_folder).new_warehouse(*_STAGING_FEEDS)
    steps_before_fact = refresh.FULL_REFRESH_STEPS[
        : refresh.FULL_REFRESH_STEPS.index("fact")
    ]
    refresh.run_steps(warehouse, REFRESH_CLOCK, steps_before_fact)
    refresh.refresh(spark, warehouse.folder, RETRY_CLOCK).raise_if_degraded()
    key_columns = {
        tables.PRODUCT_MASTER: "jan_code",
        tables.MEMBER_MASTER: "member_code",
        tables.ID_MAP: "old_id",
        tables.STAGED_SALES: "member",
        tables.FACT: "member",
        tables.SUMMARY: "purchase_date",
        tables.REFRESH_LOG: "update_timestamp",
    }
    return compute_table_sizes(
        {name: warehouse.read(name) for name in key_columns}, key_columns
    ).drop("column_count")


def refresh_three_nights(
    spark: SparkSession, data_folder: str, nights: int = 3
) -> DataFrame:
    """Replay the latest deliveries one nightly run at a time; total sales by original and final card ID."""
    inputs = QueryInputs(spark, data_folder)
    delivery_date = col("delivery_date")
    warehouse = inputs.new_warehouse(ID_CHANGES)
    sales_with_original_id = inputs.staged.withColumn("staged_member", col("member"))
    latest_dates = (
        sales_with_original_id.select(delivery_date)
        .distinct()
        .orderBy(delivery_date.desc())
        .limit(nights)
    )
    replay_dates = sorted(day for (day,) in latest_dates.collect())
    staging = warehouse.table(tables.STAGED_SALES).replace(
        sales_with_original_id.filter(~delivery_date.isin(replay_dates))
    )
    rebuild_id_map(warehouse)
    for replay_date in replay_dates:
        staging.append(sales_with_original_id.filter(delivery_date == replay_date))
        staging = restate_staged_sales(warehouse)
    final_member = col("member").alias("final_member")
    return (
        staging.read()
        .groupBy("staged_member", final_member)
        .agg(*sales.line_total_aggs())
    )


def incremental_fact_refresh(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the sales files after building the fact table, then rewrite and report only the affected partitions."""
    inputs = QueryInputs(spark, data_folder)
    warehouse = inputs.new_warehouse()
    inputs.stage_by_day(warehouse)
    _, notices = run_concurrently(
        spark, [partial(fact.rebuild_fact, warehouse), partial(inputs.uploads, [SALES])]
    )
    load_uploads(notices, warehouse.folder)
    affected_dates = fact.update_fact(warehouse)
    fact_table = warehouse.table(tables.FACT)
    totals = (
        fact_table.read(fact_table.parts_of(affected_dates))
        .groupBy(fact.FACT_PARTITION_COLUMN)
        .agg(*sales.line_total_aggs())
    )
    return affected_dates.join(totals, fact.FACT_PARTITION_COLUMN, "left").fillna(0)


def overlapping_load_and_refresh(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run a load, a purge and a second refresh while a refresh is running; reconcile fact and staging.

    Returns one row per UTC day. ``only_in_staging`` and ``only_in_fact`` count the lines that differ
    between the fact table and a full rebuild, and are 0 regardless of how the jobs interleave.
    """
    inputs = QueryInputs(spark, data_folder)
    warehouse = inputs.new_warehouse(ID_CHANGES)
    _, notices = run_concurrently(
        spark,
        [partial(inputs.stage_by_day, warehouse), partial(inputs.uploads, [SALES])],
    )

    def run_overlapping_jobs() -> None:
        load_uploads(notices, warehouse.folder)
        purge_staging(spark, warehouse.folder, PURGE_CLOCK)
        refresh.run_steps(warehouse, RETRY_CLOCK, refresh.SALES_REFRESH_STEPS)

    run_nightly_refresh = partial(
        refresh.run_steps, warehouse, REFRESH_CLOCK, refresh.SALES_REFRESH_STEPS
    )
    run_concurrently(spark, [run_nightly_refresh, run_overlapping_jobs])
    stored_fact = warehouse.read(tables.FACT)
    differences = diff_fact_tables(
        sales.fact_rows(warehouse.read(tables.STAGED_SALES)), stored_fact
    )
    return (
        stored_fact.groupBy(fact.FACT_PARTITION_COLUMN)
        .agg(*sales.line_total_aggs())
        .join(differences.drop("amount_change"), fact.FACT_PARTITION_COLUMN, "full")
        .withColumnRenamed("only_in_backup", "only_in_staging")
        .fillna(0)
    )


def _merge_newest_delivery(inputs: QueryInputs, feed: Feed) -> DataFrame:
    """Merge the latest delivery and return the master with a ``merge_action``: inserted, updated or kept."""
    warehouse = inputs.new_warehouse()
    deliveries = inputs.history(feed)
    is_latest = col("delivery_date") == lit(
        deliveries.agg(F.max("delivery_date")).first()[0]
    )
    previous_rows = get_latest_master_rows(deliveries.filter(~is_latest), feed)
    previous_master, latest_delivery = run_concurrently(
        inputs.spark,
        [
            partial(ensure_master(warehouse, feed).replace, previous_rows),
            partial(warehouse.table(feed.table).replace, deliveries.filter(is_latest)),
        ],
    )
    merged = merge_staged(warehouse, feed).read()
    for table, flag_column in (
        (previous_master, "was_listed"),
        (latest_delivery, "was_delivered"),
    ):
        flagged_keys = (
            table.read().select(feed.key, lit(True).alias(flag_column)).distinct()
        )
        merged = merged.join(flagged_keys, feed.key, "left")
    merge_action = when(col("was_delivered").isNull(), "kept").when(
        col("was_listed"), "updated"
    )
    return merged.select(
        *feed.columns, merge_action.otherwise("inserted").alias("merge_action")
    )
