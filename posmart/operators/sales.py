"""Convert receipt lines between the staging and sales fact schemas, and build the daily summary."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, translate, trunc, when

from posmart.functions.clock import (
    parse_date,
    format_date,
    utc_to_jst,
    is_valid_date,
    is_valid_time,
    to_japan_datetime,
    parse_jst_to_utc,
    format_utc_time,
)
from posmart.sources.feeds import SALES

WALK_IN_MEMBER_ID = "0000000000"
SUMMARY_LOOKBACK_DAYS = 10

# Receipt numbers reset daily for each register in each store.
RECEIPT_KEY_COLUMNS = ("sale_date", "office", "posnumber", "sheetnumber")
_NON_TIME_COLUMNS = SALES.columns[2:]


def has_valid_sale_time() -> Column:
    """Return whether a staged line's date and time strings are both valid."""
    return is_valid_date(col("purchase_date")) & is_valid_time(col("purchase_time"))


def has_card() -> Column:
    """Return whether a line belongs to a cardholder rather than the shared walk-in member ID."""
    return col("member") != WALK_IN_MEMBER_ID


def is_purchase() -> Column:
    """Return whether a line has a positive quantity, which excludes returns and voids."""
    return col("quantity") > 0


def sale_timestamp_utc() -> Column:
    """Return the UTC timestamp of a valid staged line."""
    return parse_jst_to_utc(parse_date(col("purchase_date")), col("purchase_time"))


def sale_month() -> Column:
    """Truncate ``sale_date`` to the first day of the month."""
    return trunc("sale_date", "month").alias("sale_month")


def sold_between(first: date = date.min, last: date = date.max) -> Column:
    """Return whether a valid staged line falls within an inclusive JST date range.

    Compares the raw strings so that Parquet can skip row groups outside the range.
    """
    return col("purchase_date").between(format_date(first), format_date(last))


def line_total_aggs() -> list[Column]:
    """Return the aggregate expressions for ``line_count`` and total ``amount``."""
    return [count("*").alias("line_count"), F.sum("amount").alias("amount")]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def get_valid_sale_lines(staged_df: DataFrame) -> DataFrame:
    """Return the valid staged lines with their JST ``sale_date``. This is the base input for reports."""
    return staged_df.filter(has_valid_sale_time()).withColumn(
        "sale_date", parse_date(col("purchase_date"))
    )


def unreadable_values(staged_df: DataFrame) -> DataFrame:
    """Return the invalid date and time values per delivery, with the line count and amount affected."""
    invalid_field = (
        when(is_valid_date(col("purchase_date")), "time")
        .when(is_valid_time(col("purchase_time")), "date")
        .otherwise("both")
    )
    return (
        staged_df.filter(~has_valid_sale_time())
        .groupBy(
            "delivery_date",
            "purchase_date",
            "purchase_time",
            invalid_field.alias("problem"),
        )
        .agg(*line_total_aggs())
    )


def fact_rows(staged_df: DataFrame) -> DataFrame:
    """Convert valid staged lines to fact rows in UTC. Sales before 09:00 JST fall on the previous UTC date."""
    return to_fact_rows_with_columns(staged_df, [])


def to_fact_rows_with_columns(staged_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Convert lines as in :func:`fact_rows`, also retaining the staged columns in ``keep``."""
    purchase_timestamp = col("purchase_timestamp")
    return (
        staged_df.filter(has_valid_sale_time())
        .withColumn("purchase_timestamp", sale_timestamp_utc())
        .select(
            purchase_timestamp,
            purchase_timestamp.cast("date").alias("purchase_date"),
            format_utc_time(col("purchase_time")).alias("purchase_time"),
            *_NON_TIME_COLUMNS,
            *keep,
        )
    )


def to_staged_rows(fact: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Invert :func:`fact_rows` to recover the raw POS lines, also retaining the columns in ``keep``."""
    digits = col("digits")
    jst_string = utc_to_jst(col("purchase_timestamp")).cast("string")
    return fact.withColumn("digits", translate(jst_string, "-: ", "")).select(
        digits.substr(1, 8).alias("purchase_date"),
        digits.substr(9, 6).alias("purchase_time"),
        *_NON_TIME_COLUMNS,
        *keep,
    )


def with_sale_date(fact: DataFrame) -> DataFrame:
    """Add the JST ``sale_date`` to fact rows."""
    return fact.withColumn(
        "sale_date", utc_to_jst(col("purchase_timestamp")).cast("date")
    )


def get_summary_date_range(
    clock: datetime, lookback_days: int = SUMMARY_LOOKBACK_DAYS
) -> tuple[date, date]:
    """Return the summary's first and last JST dates. The range is inclusive, so the default spans 11 days."""
    today = to_japan_datetime(clock).date()
    return today - timedelta(days=lookback_days), today


def build_daily_summary(fact: DataFrame, first: date, last: date) -> DataFrame:
    """Aggregate the amount and line count for each JST date in the range that has sales."""
    return (
        with_sale_date(fact)
        .filter(col("sale_date").between(first, last))
        .groupBy("sale_date")
        .agg(F.sum("amount").alias("amount_daily"), count("*").alias("count_number"))
        .withColumnRenamed("sale_date", "purchase_date")
    )
