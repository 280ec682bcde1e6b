"""Deduplication and change history for product and member master data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    inline,
    lag,
    lead,
    lit,
    struct,
)

from posmart.functions.clock import parse_day
from posmart.operators.joins import lookup
from posmart.sources.feeds import MEMBERS, PRODUCTS, Feed

# Levels of the category hierarchy, from top level to leaf.
CATEGORY_PATH = ["item_code1", "item_code2", "item_code3", "item_code"]


def deduplicate_by_code(
    df: DataFrame, feed: Feed, within: Sequence[str] = (), newest_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows on the feed's key and the ``within`` columns.

    Keeps the row with the greatest ``newest_by``. Ties are broken deterministically by the feed's
    columns, ascending with nulls last. Spark also applies the window limit before the shuffle, so
    a hot key does not overload a single task.
    """
    order = [*map(desc, newest_by), *map(asc_nulls_last, feed.columns[1:])]
    row_number = F.row_number().over(
        Window.partitionBy(feed.key, *within).orderBy(order)
    )
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def get_latest_master_rows(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest master row per key, equivalent to upserting all deliveries in date order."""
    latest = deduplicate_by_code(
        deliveries, feed, newest_by=delivery_columns(deliveries)
    )
    return to_master_rows(latest, feed)


def delivery_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a delivery: ``delivery_date``, or none for a single delivery."""
    return ["delivery_date"] if "delivery_date" in df.columns else []


def to_master_rows(df: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Convert delivered rows to the master schema, parsing ``admission_date`` (null if invalid)."""
    if feed is MEMBERS:
        df = df.withColumn("admission_date", parse_day(col("admission_date")))
    return df.select(*feed.columns, *keep)


def with_categories(df: DataFrame, products: DataFrame, items: DataFrame) -> DataFrame:
    """Add the product name and category path. The path is null if the product or category is unmatched.

    The master tables, each with one row per key, are joined to ``df`` one at a time. Spark greatly
    overestimates the size of a join between the two, and might then broadcast the sales instead.
    """
    product_names = products.select(
        "jan_code", "jan_name", col("item_code").alias("_item")
    )
    category_paths = items.select(col("item_code").alias("_item"), *CATEGORY_PATH)
    return lookup(lookup(df, product_names, "jan_code"), category_paths, "_item").drop(
        "_item"
    )


def build_product_history(
    deliveries: DataFrame, tracked_columns: Sequence[str] | None = None
) -> DataFrame:
    """Build SCD Type 2 product history, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    A new version starts when any of ``tracked_columns`` (by default, all non-key columns) differs
    from the previous delivery. Each window partition has at most one row per delivery date.
    """
    tracked_columns = list(tracked_columns or PRODUCTS.columns[1:])
    window = Window.partitionBy(PRODUCTS.key).orderBy("delivery_date")
    values = struct(tracked_columns)
    return (
        deduplicate_by_code(deliveries, PRODUCTS, within=["delivery_date"])
        .withColumn("is_change", ~values.eqNullSafe(lag(values).over(window)))
        .filter("is_change")
        .select(
            PRODUCTS.key,
            *tracked_columns,
            F.row_number().over(window).alias("version"),
            col("delivery_date").alias("valid_from"),
            lead("delivery_date").over(window).alias("valid_to"),
        )
    )


def build_member_changelog(deliveries: DataFrame) -> DataFrame:
    """Return one row per member, delivery and changed column, with old and new values as strings."""
    deduplicated = deduplicate_by_code(deliveries, MEMBERS, within=["delivery_date"])
    tracked_columns = MEMBERS.columns[1:]
    values = struct([col(name).cast("string").alias(name) for name in tracked_columns])
    window = Window.partitionBy(MEMBERS.key).orderBy("delivery_date")
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            col("old")[name].alias("old_value"),
            col("new")[name].alias("new_value"),
        )
        for name in tracked_columns
    ]
    return (
        to_master_rows(deduplicated, MEMBERS, keep=["delivery_date"])
        .withColumn("new", values)
        .withColumn("old", lag("new").over(window))
        .filter(col("old").isNotNull())
        .select(MEMBERS.key, "delivery_date", inline(array(comparisons)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )
