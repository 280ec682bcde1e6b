"""Inputs for the named queries: an extract, its derived master tables, and a scratch warehouse."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from posmart.operators.identity import build_two_hop_map
from posmart.operators.joins import upsert
from posmart.operators.masters import get_latest_master_rows, delivery_columns
from posmart.operators.notices import filter_notices_by_feed
from posmart.operators.sales import get_valid_sale_lines
from posmart.plans.masters import MASTER_TABLES
from posmart.session import create_empty_df, materialize, new_scratch_folder
from posmart.sources import feeds
from posmart.sources.extract import NOTICES, RECORDS, RUN_HISTORY, SCHEMAS, Extract
from posmart.sources.feeds import Feed
from posmart.sources.uploads import write_uploads
from posmart.sources.warehouse import Table, Warehouse

# Default run times in UTC, corresponding to the morning of 2024-07-02 in Japan.
PURGE_CLOCK = datetime(2024, 7, 1, 18)
REFRESH_CLOCK = datetime(2024, 7, 1, 22)
RETRY_CLOCK = datetime(2024, 7, 1, 22, 40)


class QueryInputs(Extract):
    """Expose the tables in a folder as the DataFrames that jobs and reports expect.

    The folder is an extract or a live warehouse and is treated as read-only. Master tables and
    restated member IDs reflect the state after the next refresh.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._live = Warehouse(spark, folder)

    def read(self, name: str) -> DataFrame:
        table = self._live.table(name)
        return table.read() if table.exists else super().read(name)

    @cached_property
    def staged(self) -> DataFrame:
        return self.delivered(feeds.SALES)

    @cached_property
    def lines(self) -> DataFrame:
        """Valid sale lines with their sale date in Japan time. Member IDs are left as staged."""
        return get_valid_sale_lines(self.staged)

    @cached_property
    def id_changes(self) -> DataFrame:
        return self.delivered(feeds.ID_CHANGES)

    @cached_property
    def id_map(self) -> DataFrame:
        """The ID map applied by a single refresh, materialized so joins get accurate size statistics."""
        return materialize(build_two_hop_map(self.id_changes), "id-map")

    @cached_property
    def products(self) -> DataFrame:
        return self.master(feeds.PRODUCTS)

    @cached_property
    def members(self) -> DataFrame:
        return self.master(feeds.MEMBERS)

    @cached_property
    def notices(self) -> DataFrame:
        return self.read(NOTICES)

    @cached_property
    def records(self) -> DataFrame:
        return self.read(RECORDS)

    @cached_property
    def run_history(self) -> DataFrame:
        return self.read(RUN_HISTORY)

    def delivered(self, feed: Feed) -> DataFrame:
        """Return a feed's rows as loaded, including duplicate codes."""
        return self.read(feed.table)

    def history(self, feed: Feed) -> DataFrame:
        """Return all product or member deliveries to date, each with its ``delivery_date``."""
        if (history_table := self._live.table(feed.history)).exists:
            return history_table.read()
        staged = self.delivered(feed)
        return (
            staged
            if delivery_columns(staged)
            else create_empty_df(self.spark, feed.dated_schema)
        )

    def master(self, feed: Feed) -> DataFrame:
        """Return a feed's latest row for each code."""
        latest_rows = get_latest_master_rows(self.delivered(feed), feed)
        if (
            feed in MASTER_TABLES
            and (master_table := self._live.table(MASTER_TABLES[feed])).exists
        ):
            return upsert(master_table.read(), latest_rows, [feed.key])
        return latest_rows

    def uploads(self, selected_feeds: Iterable[Feed] | None = None) -> DataFrame:
        """Write the files of the selected feeds (default: all) to scratch space and return their notices."""
        notices = (
            self.notices
            if selected_feeds is None
            else filter_notices_by_feed(self.notices, selected_feeds)
        )
        return write_uploads(
            notices, self.records, new_scratch_folder(self.spark, "uploads")
        )

    def new_warehouse(self, *seed_feeds: Feed) -> Warehouse:
        """Create a scratch warehouse seeded with the tables of ``seed_feeds``."""
        warehouse = Warehouse(self.spark, new_scratch_folder(self.spark, "warehouse"))
        for name in (feed.table for feed in seed_feeds):
            if self._live.table(name).exists:
                warehouse.table(name).create(self.read(name))
            else:
                warehouse.table(name).adopt(self.location(name), SCHEMAS[name])
        return warehouse

    def stage_by_day(self, warehouse: Warehouse) -> Table:
        """Write the staged sales to a warehouse, partitioned by delivery date."""
        return warehouse.table(feeds.SALES.table).replace(
            self.staged, feeds.SALES.partition_by
        )
