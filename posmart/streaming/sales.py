"""Streaming jobs that update sales tables from receipt lines or card ID changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from posmart.operators.identity import get_id_links, restate, build_two_hop_map
from posmart.operators.sales import (
    fact_rows,
    has_valid_sale_time,
    line_total_aggs,
    get_valid_sale_lines,
    sum_columns,
)
from posmart.operators.slices import DaySlices
from posmart.plans.fact import FACT_PARTITION_COLUMN
from posmart.session import ScratchSpace, create_empty_df
from posmart.sources import tables
from posmart.sources.warehouse import Table, Warehouse
from posmart.streaming.sink import (
    BucketedTable,
    create_foreach_batch_writer,
    upsert_streaming_totals,
    get_stream_id,
)

_PRODUCT_CODES = ("item_code", "maker_code", "brand_code")


def total_store_days(
    lines: DataFrame, warehouse_folder: str, checkpoint: str
) -> DataStreamWriter:
    """Maintain daily totals per store, in Japan time. Streaming state holds one row per store and day."""
    totals_df = (
        get_valid_sale_lines(lines)
        .groupBy("office", col("sale_date").alias("purchase_date"))
        .agg(
            F.sum("amount").alias("amount_daily"),
            count("*").alias("count_number"),
            F.max("delivery_date").alias("last_delivery"),
        )
    )
    keys = ["office", "purchase_date"]
    return upsert_streaming_totals(
        totals_df, keys, warehouse_folder, tables.STORE_DAY_TOTALS, checkpoint
    )


def append_to_fact(
    lines: DataFrame, warehouse_folder: str, checkpoint: str
) -> DataStreamWriter:
    """Append lines to a live fact table partitioned by UTC day, remapping member IDs and adding product codes.

    The ID map and the product master are read from the warehouse for each batch, so a nightly
    refresh takes effect without a restart. Lines with an invalid sale time go to a quarantine table.
    """
    warehouse = Warehouse(lines.sparkSession, warehouse_folder)

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        slices = DaySlices(fact_rows(batch_df))
        restated_df = restate(
            slices.rows, warehouse.read(tables.ID_MAP), join=slices.lookup
        )
        product_codes_df = warehouse.read(tables.PRODUCT_MASTER).select(
            "jan_code", *_PRODUCT_CODES
        )
        return slices.by_day(
            slices.lookup(restated_df, product_codes_df, "jan_code")
        ).select(
            *("purchase_timestamp", "office", "member", "jan_code", *_PRODUCT_CODES),
            *(
                "amount",
                "quantity",
                "profit",
                "posnumber",
                "sheetnumber",
                FACT_PARTITION_COLUMN,
            ),
        )

    schema = enrich_batch(create_empty_df(warehouse.spark, lines.schema)).schema
    fact_table = warehouse.table(tables.LIVE_FACT).create(schema, FACT_PARTITION_COLUMN)
    quarantine_table = warehouse.table(tables.LIVE_INVALID_SALES).create(lines.schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        idempotency_key = (get_stream_id(warehouse, checkpoint), batch_id)
        fact_table.append(enrich_batch(batch_df), idempotency_key, clustered=True)
        quarantine_table.append(
            batch_df.filter(~has_valid_sale_time()), idempotency_key
        )

    return create_foreach_batch_writer(lines, warehouse, checkpoint, append_batch)


def restate_member_totals(
    id_changes: DataFrame, warehouse_folder: str, checkpoint: str
) -> DataStreamWriter:
    """Incrementally update each member's sales totals from a stream of card ID changes.

    Staged sales are aggregated per card at startup, if they have changed. Each batch recomputes totals
    only for the members reachable from its IDs through existing or incoming links. A link superseded by
    a greater new ID therefore no longer affects the totals, and no batch scans the sales data.
    """
    warehouse = Warehouse(id_changes.sparkSession, warehouse_folder)
    card_totals = _refresh_card_totals(warehouse)
    id_links = BucketedTable(
        warehouse, tables.ID_LINKS, get_id_links(id_changes).schema, "old_id"
    )
    full_totals_df = _compute_member_totals(card_totals.read(), id_links.read())
    member_totals = BucketedTable(
        warehouse, tables.MEMBER_TOTALS, full_totals_df.schema, "member"
    )
    if member_totals.table.stamp != card_totals.version:
        member_totals.fill(full_totals_df, card_totals.version)

    def apply_id_changes(batch_df: DataFrame, _batch_id: int) -> None:
        new_links_df = batch_df.select("old_id", "new_id")
        links_df = id_links.read().unionByName(new_links_df)
        with ScratchSpace(warehouse.spark, "member-totals") as scratch:
            members_df = scratch.store(
                _find_ids_within_two_hops(new_links_df.select("old_id"), links_df),
                "members",
            )
            cards_df = scratch.store(
                _find_ids_within_two_hops(
                    members_df, links_df.select("new_id", "old_id")
                ),
                "cards",
            )
            affected_links_df = links_df.join(cards_df.toDF("old_id"), "old_id", "semi")
            new_totals_df = _compute_member_totals(
                card_totals.read().join(cards_df, "member", "semi"), affected_links_df
            )
            member_totals.update(
                members_df, lambda _: new_totals_df.join(members_df, "member", "semi")
            )
        # Update the links last: a retried batch must still see the links that it supersedes.
        id_links.update(
            new_links_df,
            lambda existing_df: get_id_links(existing_df.unionByName(new_links_df)),
        )

    return create_foreach_batch_writer(
        id_changes, warehouse, checkpoint, apply_id_changes
    )


def _compute_member_totals(
    card_totals_df: DataFrame, id_changes_df: DataFrame
) -> DataFrame:
    restated_df = restate(card_totals_df, build_two_hop_map(id_changes_df))
    return restated_df.groupBy("member").agg(
        *sum_columns("line_count", "amount"), count("*").alias("card_count")
    )


def _find_ids_within_two_hops(ids_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return the input IDs and those reachable within two (source, target) edges, as a ``member`` column."""
    reachable_df = ids_df.toDF("member")
    edges_df = edges_df.toDF("member", "next")
    for _ in range(2):
        reachable_df = reachable_df.union(
            edges_df.join(reachable_df, "member", "semi").select("next")
        ).distinct()
    return reachable_df


def _refresh_card_totals(warehouse: Warehouse) -> Table:
    staging = warehouse.table(tables.STAGED_SALES)
    card_totals = warehouse.table(tables.CARD_TOTALS)
    if card_totals.stamp == staging.version:
        return card_totals
    return card_totals.rebuild_from(
        staging, staging.read().groupBy("member").agg(*line_total_aggs())
    )
