"""Approximate dashboard metrics that use bounded-size sketches to avoid shuffling every sale.

``lines`` contains valid staged sales lines with a ``sale_date`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    xxhash64,
    year,
)

from posmart.operators.joins import lookup
from posmart.operators.sales import RECEIPT_KEY_COLUMNS, has_card, sale_month
from posmart.session import get_shuffle_partitions, create_small_df

# 2^13 registers give a standard error of about 1.1% and use at most 8 kB.
HLL_LG_CONFIG_K = 13
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_category_buyers(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Count cardholder sales lines and estimate distinct cardholders per category and month."""
    categories = products.select("jan_code", "item_code").dropna()
    return (
        lookup(lines.filter(has_card()), categories, "jan_code", "inner")
        .groupBy("item_code", sale_month())
        .agg(
            count("*").alias("line_count"),
            hll_sketch_estimate(_member_sketch_agg()).alias("member_estimate"),
        )
    )


def build_store_day_sketches(lines: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of cardholders per store and day."""
    return (
        lines.filter(has_card())
        .groupBy("office", "sale_date")
        .agg(_member_sketch_agg().alias("members"))
    )


def estimate_rolling_reach(sketches: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate distinct cardholders per store and day over the trailing ``window_days`` calendar days."""
    day_offset = col("age")
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy("office", date_add("sale_date", day_offset).alias("sale_date"))
        .agg(
            hll_sketch_estimate(hll_union_agg("members")).alias("reach_estimate"),
            count("*").cast("int").alias("active_days"),
            (F.min(day_offset) == 0).alias("has_sales"),
        )
        .filter("has_sales")
        .drop("has_sales")
    )


def estimate_receipt_quantiles(lines: DataFrame) -> DataFrame:
    """Count receipts and estimate receipt value quantiles per store and year."""
    estimates = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        lines.groupBy(*RECEIPT_KEY_COLUMNS)
        .agg(F.sum("amount").cast("double").alias("value"))
        .groupBy("office", year("sale_date").alias("sale_year"))
        .agg(
            count("*").alias("receipt_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(
    staged: DataFrame, columns: Sequence[str], support_denominator: int = 500
) -> DataFrame:
    """Find the codes in each column that appear in at least ``1 / support_denominator`` of the lines.

    The first pass finds candidates using a fixed number of counters per column, with no false
    negatives. The second pass counts each candidate and groups all other codes into one bucket.
    """
    spark = staged.sparkSession
    # A single task merges all counters, so the partition count must not grow with the file count.
    coalesced = staged.coalesce(get_shuffle_partitions(spark))
    frequent_items = coalesced.freqItems(
        list(columns), support=1 / (2 * support_denominator)
    ).first()
    candidate_rows = [
        (column, code, code)
        for column, codes in zip(columns, frequent_items)
        for code in codes
    ]
    candidates = create_small_df(
        spark, candidate_rows, "column_name string, value string, code string"
    )
    counts = (
        staged.unpivot([], list(columns), "column_name", "value")
        .join(broadcast(candidates), ["column_name", "value"], "left")
        .groupBy("column_name", "code")
        .agg(count("*").alias("line_estimate"))
    )
    total_lines = F.sum("line_estimate").over(Window.partitionBy("column_name"))
    is_heavy_hitter = col("line_estimate") * support_denominator >= col("total_lines")
    return counts.withColumn("total_lines", total_lines).filter(
        col("code").isNotNull() & is_heavy_hitter
    )


def _member_sketch_agg() -> Column:
    # Hash IDs first because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64("member"), HLL_LG_CONFIG_K)
