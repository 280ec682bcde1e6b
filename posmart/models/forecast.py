"""Forecast each store's daily sales line count, as a baseline for checking incoming deliveries."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    floor,
    get,
    lit,
    try_divide,
    weekday,
    when,
)

from posmart.operators.sales import sold_between
from posmart.session import materialize

# The full history is weighted with exponential decay: a long half-life for weekday patterns,
# which are stable, and a short one for volume, which is seasonal.
_PATTERN_HALF_LIFE_WEEKS = 52
_VOLUME_HALF_LIFE_WEEKS = 2
# A store's own weekday pattern outweighs the chain-wide prior above this weighted line count.
_PRIOR_LINES = 5000


def volume_forecast(lines: DataFrame, until: date, days_ahead: int = 14) -> DataFrame:
    """Forecast daily line counts after ``until`` for stores with sales in that month.

    ``forecast_lines`` is a store's recent weekly volume times the weekday's share of the week,
    using only sales up to ``until``. The result also includes ``actual_lines`` and a seasonal
    naive baseline, ``naive_lines``: the count for the same weekday in the last observed week.
    """
    daily = lines.filter(sold_between(last=until + timedelta(days_ahead))).groupBy(
        "office", "sale_date"
    )
    daily = materialize(daily.agg(count("*").alias("lines")), "daily-lines")
    history = daily.filter(col("sale_date") <= until)
    last_week = history.filter(col("sale_date") > until - timedelta(weeks=1))
    baseline = last_week.select(
        "office", weekday("sale_date").alias("weekday"), "lines"
    )
    forecast_dates = [until + timedelta(offset) for offset in range(1, days_ahead + 1)]
    return (
        _build_weekly_profiles(history, until)
        .withColumn("sale_date", explode(lit(forecast_dates)))
        .withColumn("weekday", weekday("sale_date"))
        .join(
            daily.withColumnRenamed("lines", "actual_lines"),
            ["office", "sale_date"],
            "left",
        )
        .join(
            baseline.withColumnRenamed("lines", "naive_lines"),
            ["office", "weekday"],
            "left",
        )
        .withColumn("forecast_lines", get("profile", "weekday"))
        .select("office", "sale_date", "forecast_lines", "actual_lines", "naive_lines")
        .fillna(0, ["actual_lines", "naive_lines"])
    )


def _build_weekly_profiles(history: DataFrame, until: date) -> DataFrame:
    """Return each active store's ``profile``: its expected line counts from Monday to Sunday."""
    decay = 0.5 ** (1 / _VOLUME_HALF_LIFE_WEEKS)
    weeks_ago = floor(datediff(lit(until), "sale_date") / 7)
    line_count = col("lines")
    # Total weight of all weeks since the store's first sale, including weeks with no sales.
    total_weight = (1 - F.pow(decay, F.max(weeks_ago) + 1)) / (1 - decay)
    decayed_count = line_count * F.pow(0.5, weeks_ago / _PATTERN_HALF_LIFE_WEEKS)
    weekday_columns = [f"weekday_{day}" for day in range(7)]
    stores = history.groupBy("office").agg(
        *(
            F.sum(when(weekday("sale_date") == day, decayed_count).otherwise(0)).alias(
                name
            )
            for day, name in enumerate(weekday_columns)
        ),
        F.sum(decayed_count).alias("total"),
        (F.sum(line_count * F.pow(decay, weeks_ago)) / total_weight).alias(
            "weekly_volume"
        ),
        F.max("sale_date").alias("last_sale"),
    )
    chain_shares = stores.agg(
        *(try_divide(F.sum(name), F.sum("total")) for name in weekday_columns)
    ).first()
    profile = [
        col("weekly_volume")
        * (col(name) + _PRIOR_LINES * (share or 0))
        / (col("total") + _PRIOR_LINES)
        for name, share in zip(weekday_columns, chain_shares)
    ]
    active_stores = stores.filter(col("last_sale") >= until.replace(day=1))
    return active_stores.select("office", array(profile).alias("profile"))
