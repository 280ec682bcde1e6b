"""Master data audits: duplicate, conflicting, missing and changing codes, and their impact on sales.

Sales are pre-aggregated by code before joining to a master table, so hot keys do not skew the join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    datediff,
    length,
    lit,
    max_by,
    regexp_replace,
    struct,
    when,
)

from posmart.functions.money import multiply_money
from posmart.operators.joins import compare_multisets, lookup, union_all
from posmart.operators.masters import build_product_history
from posmart.operators.sales import (
    WALK_IN_MEMBER_ID,
    line_total_aggs,
    sale_month,
    sum_columns,
)
from posmart.operators.wide import PRODUCT_CODES, SALE_CODES
from posmart.sources.feeds import OFFICES, PRODUCTS, Feed

_CODE_KEY_COLUMNS = ["column_name", "code"]


def find_duplicate_codes(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Find codes duplicated within a delivery, and the columns in which their rows differ."""

    def name_if_differing(column: str) -> Column:
        is_partially_null = F.count(column).between(1, F.count("*") - 1)
        return when(is_partially_null | (F.min(column) != F.max(column)), column)

    return (
        deliveries.groupBy("delivery_date", *feed.columns)
        .count()
        .groupBy("delivery_date", col(feed.key).alias("code"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("variant_count"),
            concat_ws(",", *map(name_if_differing, feed.columns[1:])).alias(
                "differing_columns"
            ),
        )
        .filter(col("row_count") > 1)
        .select(lit(feed.name).alias("feed"), "*")
    )


def find_id_conflicts(id_changes: DataFrame, staged: DataFrame) -> DataFrame:
    """Find old IDs with conflicting or tied mappings, and count the affected staged lines.

    ``chosen_id`` is the lexicographic maximum, which the refresh uses. ``numeric_id`` is the numeric
    maximum, compared by length and then by digits so that long IDs cannot overflow.
    """
    new_id = col("new_id")
    digits = regexp_replace(new_id, r"\A0+", "")
    numeric_sort_key = when(
        new_id.rlike(r"\A[0-9]+\z"), struct(length(digits), digits, new_id)
    )
    chosen_mapping = F.max(struct(new_id, "count"))
    conflicts = (
        id_changes.distinct()
        .groupBy("old_id", new_id)
        .count()
        .groupBy("old_id")
        .agg(
            F.count("*").alias("target_count"),
            chosen_mapping["new_id"].alias("chosen_id"),
            F.max(numeric_sort_key)["new_id"].alias("numeric_id"),
            (chosen_mapping["count"] > 1).alias("tied"),
        )
        .filter((col("target_count") > 1) | col("tied"))
    )
    line_counts = staged.groupBy(col("member").alias("old_id")).agg(
        F.count("*").alias("line_count")
    )
    return conflicts.join(line_counts, "old_id", "left").fillna(0, ["line_count"])


def find_orphan_codes(
    staged: DataFrame, masters: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Find codes referenced by sales, directly or through a product, that have no master record."""
    return _aggregate_referenced_codes(staged, masters[PRODUCTS]).join(
        _get_master_codes(masters), _CODE_KEY_COLUMNS, "anti"
    )


def compute_replacement_impact(
    staged: DataFrame,
    masters: Mapping[Feed, DataFrame],
    uploaded: Mapping[Feed, DataFrame],
) -> DataFrame:
    """Compute the impact of replacing snapshots with ``uploaded`` rows, per foreign key column.

    Any valid file overwrites its whole snapshot, so a file containing only changes drops every
    other code. ``orphaned_lines`` and ``orphaned_amount`` are the sales that would lose a match.
    """
    current_codes = _get_master_codes({feed: masters[feed] for feed in uploaded})
    in_current = col("old_copies") > 0
    in_upload = col("new_copies") > 0
    return (
        compare_multisets(current_codes, _get_master_codes(uploaded))
        .join(
            _aggregate_referenced_codes(staged, masters[PRODUCTS]),
            _CODE_KEY_COLUMNS,
            "left",
        )
        .groupBy("column_name")
        .agg(
            count_if(in_current & in_upload).alias("kept_codes"),
            count_if(~in_current).alias("added_codes"),
            count_if(~in_upload).alias("dropped_codes"),
            F.sum(when(~in_upload, col("line_count"))).alias("orphaned_lines"),
            F.sum(when(~in_upload, col("amount"))).alias("orphaned_amount"),
        )
        .fillna(0)
    )


def find_late_arriving_codes(
    staged: DataFrame, deliveries: DataFrame, feed: Feed
) -> DataFrame:
    """Find codes whose sales arrived before their master record and so were reported without it."""
    first_seen = deliveries.groupBy(col(feed.key).alias("code")).agg(
        F.min("delivery_date").alias("listed_on")
    )
    days_late = datediff("listed_on", F.min("delivery_date"))
    return (
        staged.groupBy(col(SALE_CODES[feed]).alias("code"), "delivery_date")
        .agg(*line_total_aggs())
        .join(first_seen, "code")
        .filter(col("delivery_date") < col("listed_on"))
        .groupBy(lit(feed.name).alias("feed"), "code", "listed_on")
        .agg(days_late.alias("days_late"), *sum_columns("line_count", "amount"))
    )


def compute_wide_table_fanout(
    lines: DataFrame, masters: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Compute the monthly join fan-out from duplicate snapshot codes without building the wide table."""
    fanout = col("copies")
    count = col("line_count")

    def apply_fanout(df: DataFrame, feed: Feed, join_key: str) -> DataFrame:
        key_counts = masters[feed].groupBy(col(feed.key).alias(join_key)).count()
        factor = coalesce("count", lit(1))
        return (
            lookup(df, key_counts, join_key)
            .withColumn("copies", fanout * factor)
            .drop("count")
        )

    with_store_fanout = apply_fanout(
        lines.withColumn("copies", lit(1)), OFFICES, "office"
    )
    monthly_totals = with_store_fanout.groupBy(sale_month(), "jan_code", fanout).agg(
        *line_total_aggs()
    )
    with_fanout = monthly_totals.join(masters[PRODUCTS], "jan_code", "left")
    for feed, column in PRODUCT_CODES.items():
        with_fanout = apply_fanout(with_fanout, feed, column)
    return (
        with_fanout.groupBy("sale_month", fanout)
        .agg(*sum_columns("line_count", "amount"))
        .groupBy("sale_month")
        .agg(
            F.sum(count).alias("fact_lines"),
            F.sum("amount").alias("fact_amount"),
            F.sum(count * fanout).alias("wide_lines"),
            F.sum(multiply_money(col("amount"), fanout)).alias("wide_amount"),
            F.sum(when(fanout > 1, count).otherwise(0)).alias("multiplied_lines"),
        )
    )


def compute_category_drift(
    lines: DataFrame, product_deliveries: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by each product's category on the sale date and its current category.

    Daily totals are joined to validity periods that track only category changes, so for any one
    product both sides of the join are bounded by the number of days.
    """
    sale_date = col("sale_date")
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    current_category = max_by("item_code", "version").over(
        Window.partitionBy("jan_code")
    )
    periods = build_product_history(product_deliveries, ["item_code"]).withColumn(
        "item_code_now", current_category
    )
    # Sales before the first delivery join to the first period, only to get the current category.
    in_period = ((sale_date >= valid_from) | (col("version") == 1)) & (
        valid_to.isNull() | (sale_date < valid_to)
    )
    daily_totals = lines.groupBy(col("jan_code").alias("sold_code"), sale_date).agg(
        *line_total_aggs()
    )
    return (
        daily_totals.join(
            periods, (col("sold_code") == col("jan_code")) & in_period, "left"
        )
        .groupBy(
            sale_month(),
            when(sale_date >= valid_from, col("item_code")).alias("item_code_then"),
            "item_code_now",
        )
        .agg(*sum_columns("line_count", "amount"))
    )


def _aggregate_referenced_codes(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Sum lines and amounts per code referenced by a sale or its product, excluding the walk-in member ID."""

    def aggregate_by_code(df: DataFrame, columns: list[str]) -> DataFrame:
        codes = df.unpivot(["line_count", "amount"], columns, *_CODE_KEY_COLUMNS)
        return codes.groupBy(_CODE_KEY_COLUMNS).agg(
            *sum_columns("line_count", "amount")
        )

    direct_refs = aggregate_by_code(
        staged.withColumn("line_count", lit(1)), ["office", "member"]
    )
    by_product = (
        staged.groupBy("jan_code")
        .agg(*line_total_aggs())
        .join(products, "jan_code", "left")
    )
    all_refs = direct_refs.unionByName(
        aggregate_by_code(by_product, ["jan_code", *PRODUCT_CODES.values()])
    )
    is_walk_in = (col("column_name") == "member") & (col("code") == WALK_IN_MEMBER_ID)
    return all_refs.filter(col("code").isNotNull() & ~is_walk_in)


def _get_master_codes(masters: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return each master table's codes, labeled with the foreign key column that references them."""
    foreign_keys = SALE_CODES | PRODUCT_CODES
    code_dfs = (
        df.select(lit(foreign_keys[feed]), feed.key).toDF(*_CODE_KEY_COLUMNS)
        for feed, df in masters.items()
    )
    return union_all(code_dfs).dropna()
