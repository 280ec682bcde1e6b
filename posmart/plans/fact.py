"""Build the sales fact table and its downstream tables.

The fact table is stamped with the staging version it was built from. This stops a slow rebuild from
overwriting a newer one, and lets :func:`update_fact` identify unprocessed deliveries.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, max_by, xxhash64

from posmart.operators import sales
from posmart.operators.joins import compare_multisets
from posmart.operators.wide import widen
from posmart.plans.masters import MASTER_TABLES
from posmart.session import materialize, run_concurrently, create_small_df
from posmart.sources.feeds import SALES, SNAPSHOT_FEEDS
from posmart.sources.tables import FACT, STAGED_SALES, SUMMARY, INVALID_SALES, WIDE
from posmart.sources.warehouse import Table, Warehouse

FACT_PARTITION_COLUMN = "purchase_date"

MAX_BROADCAST_SNAPSHOT_BYTES = 10 << 20
# Groups with fewer lines than this are shuffled to avoid writing small files.
MIN_UNSHUFFLED_LINES = 2_000
# Groups below this share of a day's lines are also shuffled, unless they can fill a file.
MIN_UNSHUFFLED_SHARE = 0.25
FULL_FILE_LINES = 200_000

_STAGED_FILE_COLUMN = "_staged_file"


def rebuild_fact(warehouse: Warehouse) -> Table:
    """Rebuild the fact table from staging, quarantining lines with invalid sale times in a separate table."""
    staging = warehouse.table(STAGED_SALES)
    staged = staging.read_through()
    return _replace_fact(staging, staged, staged.filter(~sales.has_valid_sale_time()))


def rebuild_fact_strictly(warehouse: Warehouse) -> DataFrame:
    """Rebuild the fact table only if every sale time is valid, and return any invalid values."""
    staging = warehouse.table(STAGED_SALES)
    staged = staging.read()
    invalid_values_df = materialize(
        sales.unreadable_values(staged), "unreadable-values"
    )
    if invalid_values_df.isEmpty():
        _replace_fact(staging, staging.read_through(), staged.limit(0))
    return invalid_values_df


def update_fact(warehouse: Warehouse) -> DataFrame:
    """Incrementally update the fact table from staging, rewriting only the changed UTC date partitions.

    Returns those dates with ``removed_count`` and ``added_count``: the line counts of the deliveries
    replaced since the fact table was built, and of their replacements. The replaced deliveries'
    folders must not have been deleted yet.
    """
    while True:
        fact = warehouse.table(FACT)
        staging = warehouse.table(STAGED_SALES)
        if fact.stamp is None:
            raise ValueError(
                "The fact was not built from this staging table. Rebuild it first."
            )
        previous_staging = warehouse.table(STAGED_SALES, fact.stamp)
        changed_partitions = previous_staging.parts_changed_in(staging)
        removed_df = previous_staging.read(changed_partitions)
        added_df = staging.read(changed_partitions)
        changed_days_df = materialize(
            _get_changed_days(removed_df, added_df), "touched-days"
        )
        partitions = fact.parts_of(changed_days_df)
        # Lines have no key, so replaced ones are removed by multiset difference. No other delivery is read.
        updated_df = (
            fact.read(partitions)
            .exceptAll(sales.fact_rows(removed_df))
            .unionByName(sales.fact_rows(added_df))
        )
        if fact.try_replace_days(updated_df, partitions, staging.version):
            _update_invalid_sales(staging, previous_staging, removed_df, added_df)
            return changed_days_df


def rebuild_summary(warehouse: Warehouse, clock: datetime) -> Table:
    """Rebuild the daily summary for the last 11 JST days."""
    fact = warehouse.table(FACT)
    summary_df = sales.build_daily_summary(
        read_summary_window(fact, clock), *sales.get_summary_date_range(clock)
    )
    return warehouse.table(SUMMARY).rebuild_from(fact, summary_df)


def read_summary_window(fact: Table, clock: datetime) -> DataFrame:
    """Read the 12 UTC date partitions the summary needs, since a JST day starts on the previous UTC date."""
    first, last = sales.get_summary_date_range(clock)
    return fact.read(
        day for day in fact.parts if str(first - timedelta(days=1)) <= day <= str(last)
    )


def rebuild_wide_table(
    warehouse: Warehouse, fact: DataFrame | None = None, id_map: DataFrame | None = None
) -> Table:
    """Rebuild the wide reporting table from the master tables and ``fact`` (default: the stored fact table).

    If ``id_map`` is given, the member IDs of the fact rows are remapped in the output.
    """
    snapshots = {feed: warehouse.table(feed.table) for feed in SNAPSHOT_FEEDS}
    masters = {feed: table.read() for feed, table in snapshots.items()}
    masters |= {feed: warehouse.read(name) for feed, name in MASTER_TABLES.items()}
    can_broadcast = all(
        table.size() <= MAX_BROADCAST_SNAPSHOT_BYTES for table in snapshots.values()
    )
    wide_df = widen(
        warehouse.read(FACT) if fact is None else fact,
        masters,
        id_map,
        small_snapshots=can_broadcast,
    )
    return warehouse.table(WIDE).replace(wide_df, FACT_PARTITION_COLUMN, clustered=True)


def _replace_fact(staging: Table, staged: DataFrame, invalid_df: DataFrame) -> Table:
    fact = staging.warehouse.table(FACT)
    invalid_sales = staging.warehouse.table(INVALID_SALES)
    write_tasks = [
        partial(_write_fact_rows, fact, staging, staged),
        partial(invalid_sales.rebuild_from, staging, invalid_df.hint("rebalance")),
    ]
    return run_concurrently(staged.sparkSession, write_tasks)[0]


def _write_fact_rows(fact: Table, staging: Table, staged: DataFrame) -> Table:
    """Write the fact rows, shuffling only lines outside the main sale dates of their delivery or staged file."""
    if staging.partition_by == SALES.partition_by:
        source_key = SALES.partition_by
        key_type = "date"
        get_main_days = _get_main_days_by_delivery
    else:
        source_key = _STAGED_FILE_COLUMN
        key_type = "bigint"
        get_main_days = _get_main_days_by_file
        staged = staged.withColumn(
            _STAGED_FILE_COLUMN,
            xxhash64("_metadata.file_name") if staging.parts else lit(0),
        )
    lines = sales.to_fact_rows_with_columns(staged, [source_key])
    if not (main_days := get_main_days(lines)):
        return fact.rebuild_from(
            staging, sales.fact_rows(staged), FACT_PARTITION_COLUMN
        )
    lookup_df = broadcast(
        create_small_df(
            staged.sparkSession,
            main_days,
            f"{source_key} {key_type}, {FACT_PARTITION_COLUMN} date",
        )
    )
    columns = lines.drop(source_key).columns
    unclustered_df, clustered_df = (
        lines.join(lookup_df, lookup_df.columns, how).select(columns)
        for how in ("anti", "semi")
    )
    return fact.rebuild_from(
        staging, unclustered_df, FACT_PARTITION_COLUMN, clustered_rows=clustered_df
    )


def _get_main_days_by_delivery(lines: DataFrame) -> list[Row]:
    """Return each delivery with its most frequent UTC date, if that has at least ``MIN_UNSHUFFLED_LINES`` lines."""
    counts_df = (
        lines.groupBy(SALES.partition_by, FACT_PARTITION_COLUMN)
        .count()
        .filter(col("count") >= MIN_UNSHUFFLED_LINES)
    )
    return (
        counts_df.groupBy(SALES.partition_by)
        .agg(max_by(FACT_PARTITION_COLUMN, "count"))
        .collect()
    )


def _get_main_days_by_file(lines: DataFrame) -> list[Row]:
    """Return the (staged file, UTC date) pairs with enough lines for their own file in the fact table."""
    count = col("count")
    share = count / F.sum(count).over(Window.partitionBy(FACT_PARTITION_COLUMN))
    meets_threshold = (count >= MIN_UNSHUFFLED_LINES) & (
        (share >= MIN_UNSHUFFLED_SHARE) | (count >= FULL_FILE_LINES)
    )
    counts_df = (
        lines.groupBy(_STAGED_FILE_COLUMN, FACT_PARTITION_COLUMN)
        .count()
        .withColumn("enough", meets_threshold)
    )
    return (
        counts_df.filter("enough")
        .select(_STAGED_FILE_COLUMN, FACT_PARTITION_COLUMN)
        .collect()
    )


def _get_changed_days(removed_df: DataFrame, added_df: DataFrame) -> DataFrame:
    removed_days_df, added_days_df = (
        sales.fact_rows(df).select(FACT_PARTITION_COLUMN)
        for df in (removed_df, added_df)
    )
    return compare_multisets(removed_days_df, added_days_df).toDF(
        FACT_PARTITION_COLUMN, "removed_count", "added_count"
    )


def _update_invalid_sales(
    staging: Table, previous_staging: Table, removed_df: DataFrame, added_df: DataFrame
) -> None:
    invalid_sales = staging.warehouse.table(INVALID_SALES)
    is_invalid = ~sales.has_valid_sale_time()
    if invalid_sales.stamp == previous_staging.version:
        replaced_dates_df = removed_df.select("delivery_date").distinct()
        unchanged_df = invalid_sales.read().join(
            replaced_dates_df, "delivery_date", "anti"
        )
        invalid_df = added_df.filter(is_invalid).unionByName(unchanged_df)
    else:
        invalid_df = staging.read().filter(is_invalid)
    invalid_sales.rebuild_from(staging, invalid_df)
