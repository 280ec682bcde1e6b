"""Sales reports and approximate dashboard metrics over an extract. Dates are in JST."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from posmart.functions.clock import to_japan_datetime
from posmart.queries.inputs import REFRESH_CLOCK, QueryInputs
from posmart.reports import baskets, estimates, members, products, stores
from posmart.sources.feeds import ALT_ITEMS, ITEMS, MAKERS, OFFICES
from posmart.sources.tables import STORE_DAY_SKETCHES


def receipt_totals(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate sales lines to one row per receipt."""
    return stores.compute_receipt_totals(QueryInputs(spark, data_folder).lines)


def store_sales_rollup(spark: SparkSession, data_folder: str) -> DataFrame:
    """Roll up monthly sales, receipt counts and cardholder counts from store to chain level."""
    inputs = QueryInputs(spark, data_folder)
    return stores.build_store_rollup(inputs.lines, inputs.master(OFFICES))


def store_year_on_year(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare each store's monthly sales with the same month in the previous two years."""
    return stores.compute_year_on_year(QueryInputs(spark, data_folder).lines)


def store_hour_traffic(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate each store's sales and traffic by local weekday and hour."""
    return stores.compute_hourly_traffic(QueryInputs(spark, data_folder).lines)


def category_sales_rollup(spark: SparkSession, data_folder: str) -> DataFrame:
    """Roll up monthly sales and profit from leaf categories to the grand total."""
    inputs = QueryInputs(spark, data_folder)
    return products.build_category_rollup(
        inputs.lines, inputs.products, inputs.master(ITEMS)
    )


def product_abc_classes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rank products by sales and assign ABC classes."""
    return products.assign_abc_classes(QueryInputs(spark, data_folder).lines)


def top_products_by_category(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the ten best-selling products per month and top-level category."""
    inputs = QueryInputs(spark, data_folder)
    return products.get_best_sellers(
        inputs.lines, inputs.products, inputs.master(ITEMS)
    )


def maker_category_share(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each maker's quarterly sales share per category in the alternate hierarchy."""
    inputs = QueryInputs(spark, data_folder)
    alt_items = inputs.master(ALT_ITEMS)
    makers = inputs.master(MAKERS)
    return products.compute_maker_shares(
        inputs.lines, inputs.products, alt_items, makers
    )


def basket_pairs(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find product pairs that co-occur on at least three receipts, with confidence and lift."""
    return baskets.find_frequent_product_pairs(QueryInputs(spark, data_folder).lines)


def frequent_category_sets(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find category itemsets of any size that frequently occur on a receipt."""
    inputs = QueryInputs(spark, data_folder)
    return baskets.find_frequent_category_sets(inputs.lines, inputs.products)


def member_demographic_cube(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build a sales cube over sex, age band and store."""
    inputs = QueryInputs(spark, data_folder)
    return members.build_demographic_cube(inputs.lines, inputs.id_map, inputs.members)


def member_rfm_scores(
    spark: SparkSession, data_folder: str, clock: datetime = REFRESH_CLOCK
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each cardholder."""
    inputs = QueryInputs(spark, data_folder)
    return members.compute_rfm_scores(
        inputs.lines, inputs.id_map, to_japan_datetime(clock).date()
    )


def member_cohort_retention(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute monthly member retention for each admission-month cohort."""
    inputs = QueryInputs(spark, data_folder)
    return members.compute_cohort_retention(inputs.lines, inputs.id_map, inputs.members)


def member_identity_groups(spark: SparkSession, data_folder: str) -> DataFrame:
    """Resolve card IDs linked by ID changes into identity groups, with each group's total spend."""
    inputs = QueryInputs(spark, data_folder)
    return members.build_identity_groups(inputs.id_changes, inputs.staged)


def product_trial_repeat(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count each product's trial and repeat buyers among cardholders."""
    inputs = QueryInputs(spark, data_folder)
    return members.compute_trial_and_repeat(inputs.lines, inputs.id_map)


def brand_switching(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count cardholder transitions between brands within each category."""
    inputs = QueryInputs(spark, data_folder)
    return members.compute_brand_switches(inputs.lines, inputs.products)


def approx_category_buyers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate the number of distinct cardholders buying in each category and month."""
    inputs = QueryInputs(spark, data_folder)
    return estimates.estimate_category_buyers(inputs.lines, inputs.products)


def approx_rolling_reach(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write a cardholder sketch per store and day, then merge them to estimate 28-day reach."""
    inputs = QueryInputs(spark, data_folder)
    table = inputs.new_warehouse().table(STORE_DAY_SKETCHES)
    return estimates.estimate_rolling_reach(
        table.replace(estimates.build_store_day_sketches(inputs.lines)).read()
    )


def approx_receipt_quantiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of receipt value per store and year."""
    return estimates.estimate_receipt_quantiles(QueryInputs(spark, data_folder).lines)


def approx_hot_codes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find member and product codes that appear in at least 0.2% of staged lines."""
    return estimates.find_heavy_hitters(
        QueryInputs(spark, data_folder).staged, ["member", "jan_code"]
    )
