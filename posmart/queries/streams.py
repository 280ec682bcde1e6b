"""Streaming job simulations that replay a table in batches, restarting the query after each."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from posmart.operators.joins import union_all
from posmart.operators.sales import line_total_aggs
from posmart.plans.fact import FACT_PARTITION_COLUMN
from posmart.plans.restate import rebuild_id_map
from posmart.queries.inputs import QueryInputs
from posmart.session import run_concurrently
from posmart.sources import tables
from posmart.sources.feeds import FEEDS, ID_CHANGES, MEMBERS, PRODUCTS, SALES, Feed
from posmart.sources.warehouse import Warehouse
from posmart.streaming import arrivals, masters, runs, sales
from posmart.streaming.replay import replay_stream
from posmart.streaming.sink import BUCKET_COLUMN


def arrival_stream_ingest(spark: SparkSession, data_folder: str) -> DataFrame:
    """Stream all upload notifications into an empty warehouse and summarize the load per target."""
    inputs = QueryInputs(spark, data_folder)
    warehouse = inputs.new_warehouse()
    replay_stream(inputs.uploads(), arrivals.load_arrivals, warehouse.folder)
    counts = union_all(_read_stored_rows(warehouse, feed) for feed in FEEDS.values())
    counts = counts.groupBy("stored_feed", "stored_day").agg(
        count("*").alias("row_count")
    )
    join_condition = [
        col("feed") == col("stored_feed"),
        expr("delivery_date <=> stored_day"),
    ]
    targets = (
        arrivals.get_loaded_targets(warehouse)
        .join(counts, join_condition, "left")
        .fillna(0)
    )
    return targets.select(
        "feed", "delivery_date", "arrival_id", "row_count", "skipped_count"
    )


def late_redelivery_stream(spark: SparkSession, data_folder: str) -> DataFrame:
    """Stream sales notifications on top of staged history and summarize each delivery date."""
    inputs = QueryInputs(spark, data_folder)
    warehouse = inputs.new_warehouse()
    _, notifications = run_concurrently(
        spark,
        [partial(inputs.stage_by_day, warehouse), partial(inputs.uploads, [SALES])],
    )
    replay_stream(notifications, arrivals.load_arrivals, warehouse.folder)
    targets = arrivals.get_loaded_targets(warehouse).select(
        "delivery_date", "arrival_id", "file_count"
    )
    daily_totals = (
        warehouse.read(tables.STAGED_SALES)
        .groupBy("delivery_date")
        .agg(*line_total_aggs())
    )
    return targets.join(daily_totals, "delivery_date", "full").fillna(
        0, ["file_count", "line_count", "amount"]
    )


def stream_product_upsert(spark: SparkSession, data_folder: str) -> DataFrame:
    """Upsert the stream of product deliveries into a live master table and return it."""
    return _stream_master(QueryInputs(spark, data_folder), PRODUCTS)


def stream_member_upsert(spark: SparkSession, data_folder: str) -> DataFrame:
    """Upsert the stream of member deliveries into a live master table and return it."""
    return _stream_master(QueryInputs(spark, data_folder), MEMBERS)


def stream_daily_totals(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate the stream of receipt lines into daily totals per store."""
    inputs = QueryInputs(spark, data_folder)
    warehouse = inputs.new_warehouse()
    lines = inputs.staged.select(
        "purchase_date", "purchase_time", "office", "amount", "delivery_date"
    )
    replay_stream(lines, sales.total_store_days, warehouse.folder)
    return warehouse.read(tables.STORE_DAY_TOTALS)


def stream_fact_append(spark: SparkSession, data_folder: str) -> DataFrame:
    """Stream receipt lines into a live fact table with restated member IDs and product codes."""
    inputs = QueryInputs(spark, data_folder)
    warehouse = inputs.new_warehouse(ID_CHANGES)
    write_products = partial(
        warehouse.table(tables.PRODUCT_MASTER).replace, inputs.products
    )
    run_concurrently(spark, [write_products, partial(rebuild_id_map, warehouse)])
    replay_stream(inputs.staged, sales.append_to_fact, warehouse.folder)
    return warehouse.read(tables.LIVE_FACT).drop(FACT_PARTITION_COLUMN)


def stream_id_restatement(spark: SparkSession, data_folder: str) -> DataFrame:
    """Apply the stream of card ID changes to existing sales and return each member's totals."""
    inputs = QueryInputs(spark, data_folder)
    warehouse = inputs.new_warehouse(SALES)
    replay_stream(inputs.id_changes, sales.restate_member_totals, warehouse.folder)
    return warehouse.read(tables.MEMBER_TOTALS).drop(BUCKET_COLUMN)


def stream_job_failures(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate the job history stream into hourly run and failure counts."""
    inputs = QueryInputs(spark, data_folder)
    warehouse = inputs.new_warehouse()
    replay_stream(inputs.run_history, runs.count_failures, warehouse.folder)
    return warehouse.read(tables.HOURLY_JOB_FAILURES)


def _stream_master(inputs: QueryInputs, feed: Feed) -> DataFrame:
    warehouse = inputs.new_warehouse()
    replay_stream(
        inputs.delivered(feed),
        partial(masters.upsert_deliveries, feed=feed),
        warehouse.folder,
    )
    return warehouse.read(masters.LIVE_MASTERS[feed]).drop(
        masters.RAW_ADMISSION_COLUMN, BUCKET_COLUMN
    )


def _read_stored_rows(warehouse: Warehouse, feed: Feed) -> DataFrame:
    table = warehouse.table(feed.table).create(feed.table_schema, feed.partition_by)
    partition_date = col(feed.partition_by) if feed.daily else lit(None).cast("date")
    return table.read().select(
        lit(feed.name).alias("stored_feed"), partition_date.alias("stored_day")
    )
