"""Sales delivery audits: duplicates, late arrivals, missing data and volume anomalies.

``lines`` holds valid staged lines with their ``sale_date``. Every window here runs over daily
aggregates, so partition size is bounded by the number of days regardless of store size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    get,
    greatest,
    lead,
    least,
    lit,
    max_by,
    sequence,
    shiftright,
    size,
    sort_array,
    trunc,
    unix_date,
    weekday,
    when,
)

from posmart.functions.money import zero_if_null, multiply_money
from posmart.operators.joins import compare_multisets, lookup
from posmart.operators.sales import (
    SUMMARY_LOOKBACK_DAYS,
    line_total_aggs,
    get_valid_sale_lines,
)
from posmart.session import materialize
from posmart.sources.feeds import SALES


def build_delivery_calendar(
    staged: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return one row per day from the first delivery to the last, with its ``state`` after loading.

    ``validation_results`` covers the sales files. A day is ``never_sent``, ``refused`` if its latest
    file fails validation and must be resent, ``emptied`` if that file has no lines, or else ``filled``.
    """
    file_stats = (
        validation_results.dropna(subset="delivery_date")
        .groupBy("delivery_date")
        .agg(
            F.count("*").alias("file_count"),
            max_by("passes", "arrival_id").alias("newest_passes"),
            max_by("record_count", when(col("passes"), col("arrival_id"))).alias(
                "loaded_lines"
            ),
        )
    )
    staged_counts = staged.groupBy("delivery_date").agg(
        F.count("*").alias("staged_lines")
    )
    daily_stats = materialize(
        staged_counts.join(file_stats, "delivery_date", "full"), "delivery-days"
    )
    epoch_day = unix_date("delivery_date")
    date_range = daily_stats.agg(
        sequence(F.min(epoch_day), F.max(epoch_day)).alias("span")
    )
    date_spine = date_range.select(explode("span").alias("day")).select(
        date_from_unix_date("day")
    )
    line_count = coalesce("loaded_lines", "staged_lines")
    state = (
        when(~col("newest_passes"), "refused")
        .when(line_count.isNull(), "never_sent")
        .when(line_count == 0, "emptied")
        .otherwise("filled")
    )
    return (
        date_spine.toDF("delivery_date")
        .join(daily_stats, "delivery_date", "left")
        .select(
            "delivery_date",
            state.alias("state"),
            "file_count",
            line_count.alias("line_count"),
        )
        .fillna(0)
    )


def find_redelivered_receipts(staged: DataFrame) -> DataFrame:
    """Find receipts that span multiple deliveries, with the lines and amount added after the first."""
    receipt_key = ["purchase_date", "office", "posnumber", "sheetnumber"]
    first_delivery = F.min("delivery_date").over(Window.partitionBy(receipt_key))
    return (
        staged.groupBy(*receipt_key, "delivery_date")
        .agg(*line_total_aggs())
        .withColumn("first_delivery", first_delivery)
        .filter(col("delivery_date") > col("first_delivery"))
        .groupBy(receipt_key)
        .agg(
            (F.count("*") + 1).alias("delivery_count"),
            F.min("first_delivery").alias("first_delivery"),
            F.max("delivery_date").alias("last_delivery"),
            F.sum("line_count").alias("later_lines"),
            F.sum("amount").alias("later_amount"),
        )
    )


def compute_arrival_lag(lines: DataFrame) -> DataFrame:
    """Compute the lag in days between sale and delivery, per store and delivery month.

    The 99th percentile is exact and is computed from a histogram of the lags.
    """
    lag, count = col("lag"), col("count")
    histogram = lines.groupBy(
        "office",
        trunc("delivery_date", "month").alias("delivery_month"),
        datediff("delivery_date", "sale_date").alias("lag"),
    ).count()
    window = Window.partitionBy("office", "delivery_month")
    cumulative_count = F.sum(count).over(window.orderBy(lag))
    total_count = F.sum(count).over(window)
    lag_conditions = {"future_count": lag < 0, "late_count": lag > 1}
    lag_conditions["missed_summary_count"] = lag > SUMMARY_LOOKBACK_DAYS
    return (
        histogram.withColumn("covers_p99", cumulative_count * 100 >= total_count * 99)
        .groupBy("office", "delivery_month")
        .agg(
            F.sum(count).alias("line_count"),
            *(
                F.sum(when(condition, count).otherwise(0)).alias(name)
                for name, condition in lag_conditions.items()
            ),
            F.min(when(col("covers_p99"), lag)).alias("p99_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def find_sales_gaps(lines: DataFrame) -> DataFrame:
    """Find date ranges with no sales between a store's trading days."""
    next_sale_date = lead("sale_date").over(
        Window.partitionBy("office").orderBy("sale_date")
    )
    return (
        lines.select("office", "sale_date")
        .distinct()
        .select(
            "office",
            date_add("sale_date", 1).alias("gap_start"),
            date_sub(next_sale_date, 1).alias("gap_end"),
            (datediff(next_sale_date, "sale_date") - 1).alias("gap_days"),
        )
        .filter(col("gap_days") > 0)
    )


def detect_volume_outliers(
    lines: DataFrame, history_days: int = 8, min_history: int = 4
) -> DataFrame:
    """Compare each store's daily line count with the median of recent trading days on the same weekday.

    ``verdict`` is ``low`` below half the median, ``high`` above twice the median, and otherwise ``normal``.
    """
    weekday_window = Window.partitionBy("office", weekday("sale_date")).orderBy(
        "sale_date"
    )
    prior_counts = collect_list("line_count").over(
        weekday_window.rowsBetween(-history_days, -1)
    )
    history_size = size("history")
    count = col("line_count")
    median = col("usual_count")
    lower_mid, upper_mid = (
        get("history", shiftright(n, 1)) for n in (history_size - 1, history_size)
    )
    volume_label = (
        when(count < median / 2, "low")
        .when(count > median * 2, "high")
        .otherwise("normal")
    )
    return (
        lines.groupBy("office", "sale_date")
        .agg(F.count("*").alias("line_count"))
        .withColumn("history", sort_array(prior_counts))
        .filter(history_size >= min_history)
        .withColumn("usual_count", (lower_mid + upper_mid) / 2)
        .select("office", "sale_date", count, median, volume_label.alias("verdict"))
    )


def build_summary_history(staged: DataFrame) -> DataFrame:
    """Reconstruct the daily summary as of each delivery, with a count of lines not yet delivered."""
    run_dates = staged.select(col("delivery_date").alias("run_date")).distinct()
    day_offset = explode(sequence(lit(0), lit(SUMMARY_LOOKBACK_DAYS)))
    is_delivered = col("delivery_date") <= col("run_date")
    return (
        get_valid_sale_lines(staged)
        .groupBy("sale_date", "delivery_date")
        .agg(*line_total_aggs())
        .withColumn("days_later", day_offset)
        .withColumn("run_date", date_add("sale_date", "days_later"))
        .join(run_dates, "run_date", "semi")
        .groupBy("run_date", col("sale_date").alias("purchase_date"))
        .agg(
            F.sum(when(is_delivered, col("amount"))).alias("amount_daily"),
            F.sum(when(is_delivered, col("line_count"))).alias("count_number"),
            F.sum(when(is_delivered, 0).otherwise(col("line_count"))).alias(
                "missing_count"
            ),
        )
        .filter(col("count_number") > 0)
    )


def diff_redeliveries(
    staged: DataFrame, files: DataFrame, delivered_lines: DataFrame
) -> DataFrame:
    """Diff each redelivered sales file against the previous version for its delivery date.

    ``files`` has the ``arrival_id`` and ``delivery_date`` of the valid files, and ``delivered_lines``
    has their lines by ``arrival_id``. Staged data, if present, is the first version for its date.
    """
    arrival_window = Window.partitionBy("delivery_date").orderBy("arrival_id")
    previous_id = col("previous_arrival_id")
    staged_dates = staged.select(
        "delivery_date", lit(True).alias("is_staged")
    ).distinct()
    file_versions = files.withColumn(
        "previous_arrival_id", F.lag("arrival_id").over(arrival_window)
    )
    redeliveries = file_versions.join(staged_dates, "delivery_date", "left").filter(
        previous_id.isNotNull() | col("is_staged")
    )

    line_columns = ["arrival_id", *SALES.columns]
    from_staging = lookup(
        staged, file_versions.filter(previous_id.isNull()), "delivery_date", "inner"
    )
    previous_lines = delivered_lines.withColumnRenamed(
        "arrival_id", "previous_arrival_id"
    )
    from_files = previous_lines.join(file_versions, "previous_arrival_id")
    replaced_lines = from_staging.select(line_columns).unionByName(
        from_files.select(line_columns)
    )

    count_delta = col("new_copies") - col("old_copies")
    count_exprs = {
        "added_count": greatest(count_delta, lit(0)),
        "removed_count": greatest(-count_delta, lit(0)),
        "unchanged_count": least("old_copies", "new_copies"),
    }
    changes = (
        compare_multisets(
            replaced_lines,
            delivered_lines.join(redeliveries, "arrival_id", "semi").select(
                line_columns
            ),
        )
        .groupBy("arrival_id")
        .agg(
            *(F.sum(count).alias(name) for name, count in count_exprs.items()),
            F.sum(multiply_money(col("amount"), count_delta)).alias("amount_change"),
        )
    )
    return redeliveries.join(changes, "arrival_id", "left").select(
        "arrival_id",
        "delivery_date",
        previous_id,
        *(coalesce(name, lit(0)).alias(name) for name in count_exprs),
        zero_if_null("amount_change").alias("amount_change"),
    )
