"""Retention filters for staged sales. Lines whose date a filter cannot determine never expire."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

from posmart.functions.clock import JAPAN_OFFSET_HOURS, format_date, is_valid_date
from posmart.operators.sales import has_valid_sale_time


def sold_before_utc_day(cutoff: date) -> Column:
    """Match lines with a valid sale time before 00:00 UTC (09:00 JST) on the cutoff date.

    Valid date and time strings sort chronologically, and comparing them lets Parquet skip row groups.
    """
    purchase_date = col("purchase_date")
    purchase_time = col("purchase_time")
    early_on_cutoff_date = (purchase_date == format_date(cutoff)) & (
        purchase_time < f"{JAPAN_OFFSET_HOURS:02d}0000"
    )
    return (
        (purchase_date < format_date(cutoff)) | early_on_cutoff_date
    ) & has_valid_sale_time()


def sold_before_japan_day(cutoff: date) -> Column:
    """Match lines with a valid JST date before the cutoff, even if their time is invalid."""
    purchase_date = col("purchase_date")
    return (purchase_date < format_date(cutoff)) & is_valid_date(purchase_date)
