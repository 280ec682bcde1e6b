"""Receipt and store reports. ``lines`` contains valid staged sales lines with a ``sale_date`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    substring,
    weekday,
    year,
)

from posmart.functions.clock import to_month_index, parse_jst_to_utc
from posmart.functions.money import safe_ratio
from posmart.operators.joins import lookup
from posmart.operators.rollup import build_monthly_rollup
from posmart.operators.sales import (
    RECEIPT_KEY_COLUMNS,
    has_card,
    line_total_aggs,
    sale_month,
    sum_columns,
)


def compute_receipt_totals(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per receipt, with its earliest sale time in UTC and maximum member ID.

    Lines are first aggregated by receipt and product, so no task has to hold all of a large receipt.
    """
    return lines.groupBy(*RECEIPT_KEY_COLUMNS).agg(
        parse_jst_to_utc(col("sale_date"), F.min("purchase_time")).alias(
            "purchase_timestamp"
        ),
        F.max("member").alias("member"),
        count("*").alias("line_count"),
        count_distinct("jan_code").alias("product_count"),
        count_if(col("quantity") < 0).alias("return_lines"),
        *sum_columns("amount", "profit"),
    )


def build_store_rollup(lines: DataFrame, offices: DataFrame) -> DataFrame:
    """Roll up monthly sales, receipt counts and cardholder counts by store, zone, region and chain.

    Receipt counts are additive because each receipt belongs to one store. Distinct cardholder
    counts are not, so the rollup input includes one row per cardholder, store and month.
    """
    receipt_count = count_distinct("sale_date", "posnumber", "sheetnumber").alias(
        "receipt_count"
    )
    store_sales = lines.groupBy(sale_month(), "office").agg(
        *sum_columns("amount", "profit"), receipt_count
    )
    store_members = (
        lines.filter(has_card()).select(sale_month(), "office", "member").distinct()
    )
    store_hierarchy = offices.select(
        col("office_code").alias("office"), "region_code", "zone_code"
    )
    return build_monthly_rollup(
        lookup(
            store_sales.unionByName(store_members, allowMissingColumns=True),
            store_hierarchy,
            "office",
        ),
        ["region_code", "zone_code", "office"],
        [
            *sum_columns("amount", "profit", "receipt_count"),
            count_distinct("member").alias("member_count"),
        ],
    )


def compute_year_on_year(lines: DataFrame) -> DataFrame:
    """Compare each store's monthly sales with the same month in the previous two years."""
    amount = col("amount")
    store_window = Window.partitionBy("office").orderBy("month_number")
    ytd_window = Window.partitionBy("office", year("sale_month")).orderBy(
        "month_number"
    )
    amount_last_year, amount_two_years_ago = (
        F.sum(amount).over(store_window.rangeBetween(-n, -n)) for n in (12, 24)
    )
    return (
        lines.groupBy("office", sale_month())
        .agg(*sum_columns("amount"))
        .withColumn("month_number", to_month_index(col("sale_month")))
        .select(
            "office",
            "sale_month",
            amount,
            amount_last_year.alias("amount_last_year"),
            amount_two_years_ago.alias("amount_two_years_ago"),
            safe_ratio(amount, amount_last_year).alias("year_ratio"),
            F.sum(amount).over(ytd_window).alias("amount_year_to_date"),
        )
    )


def compute_hourly_traffic(lines: DataFrame) -> DataFrame:
    """Aggregate each store's sales and traffic by weekday (Monday is 1) and hour, both in JST."""
    hour = substring("purchase_time", 1, 2).try_cast("int").alias("sale_hour")
    hourly_totals = lines.groupBy("office", "sale_date", hour).agg(
        *line_total_aggs(),
        count_distinct("posnumber", "sheetnumber").alias("receipt_count"),
        count_if(has_card()).alias("card_lines"),
    )
    return hourly_totals.groupBy(
        "office", (weekday("sale_date") + 1).alias("weekday"), "sale_hour"
    ).agg(
        *sum_columns("line_count", "amount", "receipt_count"),
        count("*").alias("day_count"),
        (F.sum("card_lines") / F.sum("line_count")).alias("card_share"),
    )
