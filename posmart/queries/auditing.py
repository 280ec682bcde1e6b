"""Audit queries for an extract's job history, master data, card IDs and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from posmart.audits import deliveries, masters, tables
from posmart.operators import records, runs
from posmart.operators.id_graph import resolve_id_chains
from posmart.operators.joins import union_all
from posmart.operators.masters import build_member_changelog, build_product_history
from posmart.queries.inputs import QueryInputs
from posmart.session import materialize
from posmart.sources.feeds import (
    ID_CHANGES,
    MEMBERS,
    PRODUCTS,
    SALES,
    SNAPSHOT_FEEDS,
    Feed,
)
from posmart.sources.tables import PRODUCT_HISTORY


def previous_run_status(spark: SparkSession, data_folder: str) -> DataFrame:
    """Dry-run the retry: return the previous script run's status and whether to rerun it."""
    return runs.get_previous_run(QueryInputs(spark, data_folder).run_history)


def script_rerun_history(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the retry decision that each past script run would have made."""
    return runs.get_rerun_decisions(QueryInputs(spark, data_folder).run_history)


def overlapping_script_runs(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find script runs that started while another was still running."""
    return runs.find_overlapping_runs(QueryInputs(spark, data_folder).run_history)


def master_duplicate_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report product and member codes duplicated within a delivery, and their conflicting fields."""
    inputs = QueryInputs(spark, data_folder)
    return union_all(
        masters.find_duplicate_codes(inputs.history(feed), feed)
        for feed in (PRODUCTS, MEMBERS)
    )


def product_history(spark: SparkSession, data_folder: str) -> DataFrame:
    """Store and return every product version with its validity period (SCD Type 2)."""
    inputs = QueryInputs(spark, data_folder)
    versions = build_product_history(inputs.history(PRODUCTS))
    return inputs.new_warehouse().table(PRODUCT_HISTORY).replace(versions).read()


def member_change_log(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return every member value that was overwritten by a later delivery."""
    return build_member_changelog(QueryInputs(spark, data_folder).history(MEMBERS))


def category_restatement(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the monthly sales that the current product master reassigns to another category."""
    inputs = QueryInputs(spark, data_folder)
    return masters.compute_category_drift(inputs.lines, inputs.history(PRODUCTS))


def orphan_codes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find codes that are referenced by sales but missing from the master tables."""
    inputs = QueryInputs(spark, data_folder)
    return masters.find_orphan_codes(
        inputs.staged, _read_loaded_masters(inputs, MEMBERS)
    )


def late_master_codes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find product and member codes that appeared in sales before their first master delivery."""
    inputs = QueryInputs(spark, data_folder)
    return union_all(
        masters.find_late_arriving_codes(inputs.staged, inputs.history(feed), feed)
        for feed in (PRODUCTS, MEMBERS)
    )


def snapshot_replacement_impact(spark: SparkSession, data_folder: str) -> DataFrame:
    """Dry-run the snapshot loads: report the codes they would add or drop and the affected sales."""
    inputs = QueryInputs(spark, data_folder)
    current_masters = _read_loaded_masters(inputs)
    validation_results = records.compute_file_validation_results(
        inputs.notices, inputs.records, SNAPSHOT_FEEDS
    )
    latest_arrival_ids = dict(
        validation_results.filter("passes").groupBy("feed").max("arrival_id").collect()
    )

    def get_snapshot_after_load(feed: Feed) -> DataFrame:
        if feed.name not in latest_arrival_ids:
            return current_masters[feed]
        file_records = inputs.records.filter(
            col("arrival_id") == latest_arrival_ids[feed.name]
        )
        return records.get_valid_typed_records(inputs.notices, file_records, feed)

    return masters.compute_replacement_impact(
        inputs.staged,
        current_masters,
        {feed: get_snapshot_after_load(feed) for feed in SNAPSHOT_FEEDS},
    )


def wide_fanout_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare monthly line counts and sales in the fact and wide tables to detect join fan-out."""
    inputs = QueryInputs(spark, data_folder)
    return masters.compute_wide_table_fanout(inputs.lines, _read_loaded_masters(inputs))


def id_map_conflicts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report old card IDs with more than one mapping, and the affected sale lines."""
    inputs = QueryInputs(spark, data_folder)
    return masters.find_id_conflicts(inputs.id_changes, inputs.staged)


def id_chain_ends(spark: SparkSession, data_folder: str) -> DataFrame:
    """Resolve each old card ID to its final ID, flagging chains that never terminate."""
    return resolve_id_chains(QueryInputs(spark, data_folder).id_changes)


def delivery_calendar(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the status of each delivery date, showing which dates need redelivery."""
    inputs = QueryInputs(spark, data_folder)
    return deliveries.build_delivery_calendar(
        inputs.staged,
        records.compute_file_validation_results(
            inputs.notices, inputs.records, [SALES]
        ),
    )


def redelivery_diff(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report the lines that each redelivered sales file added, removed and left unchanged."""
    inputs = QueryInputs(spark, data_folder)
    validation_results = records.compute_file_validation_results(
        inputs.notices, inputs.records, [SALES]
    )
    valid_files = materialize(
        validation_results.filter("passes").select("arrival_id", "delivery_date"),
        "passing",
    )
    lines = records.get_valid_typed_records(inputs.notices, inputs.records, SALES)
    return deliveries.diff_redeliveries(inputs.staged, valid_files, lines)


def summary_backfill(spark: SparkSession, data_folder: str) -> DataFrame:
    """Reconstruct the daily summary as of each past delivery."""
    return deliveries.build_summary_history(QueryInputs(spark, data_folder).staged)


def fact_backup_diff(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find the UTC dates on which the refreshed fact table differs from the previous day's backup."""
    inputs = QueryInputs(spark, data_folder)
    return tables.diff_fact_across_refresh(inputs.staged, inputs.id_map)


def resent_receipts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find receipts that appear in multiple deliveries and so are double-counted in the fact table."""
    return deliveries.find_redelivered_receipts(QueryInputs(spark, data_folder).staged)


def delivery_lateness(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the arrival lag of sales by store and month."""
    return deliveries.compute_arrival_lag(QueryInputs(spark, data_folder).lines)


def store_sales_gaps(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find each store's consecutive days without sales, which indicate closures or missing deliveries."""
    return deliveries.find_sales_gaps(QueryInputs(spark, data_folder).lines)


def store_day_outliers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare each store's daily volume with its baseline for that day of the week."""
    return deliveries.detect_volume_outliers(QueryInputs(spark, data_folder).lines)


def staging_column_profile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Profile every string column of the four staging tables."""
    inputs = QueryInputs(spark, data_folder)
    staging_feeds = (SALES, PRODUCTS, MEMBERS, ID_CHANGES)
    return tables.profile_text_columns(
        {feed.table: inputs.delivered(feed) for feed in staging_feeds}
    )


def _read_loaded_masters(
    inputs: QueryInputs, *extra_feeds: Feed
) -> dict[Feed, DataFrame]:
    """Return the current products, plus the snapshot feeds and ``extra_feeds`` without deduplication."""
    loaded_masters = {
        feed: inputs.delivered(feed) for feed in (*SNAPSHOT_FEEDS, *extra_feeds)
    }
    return {PRODUCTS: inputs.products, **loaded_masters}
