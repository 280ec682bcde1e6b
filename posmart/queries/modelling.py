"""Queries that fit models to an extract. The default dates hold out its last months for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from posmart.models import categories, elasticity, forecast, lapse, offers, segments
from posmart.queries.inputs import QueryInputs
from posmart.sources.feeds import ITEMS, PRODUCTS

NEW_PRODUCTS_SINCE = date(2024, 1, 1)
MEMBER_CUTOFF = date(2024, 3, 31)
FORECAST_CUTOFF = date(2024, 5, 31)


def member_taste_segments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cluster members into six segments by the categories they buy."""
    inputs = QueryInputs(spark, data_folder)
    return segments.cluster_members_by_category(
        inputs.lines, inputs.products, inputs.master(ITEMS)
    )


def member_lapse_scores(
    spark: SparkSession, data_folder: str, cutoff: date = MEMBER_CUTOFF
) -> DataFrame:
    """Predict each active member's churn probability (no purchases in the next quarter)."""
    inputs = QueryInputs(spark, data_folder)
    return lapse.lapse_scores(inputs.lines, inputs.id_map, cutoff)


def product_recommendations(
    spark: SparkSession, data_folder: str, cutoff: date = MEMBER_CUTOFF
) -> DataFrame:
    """Recommend ten products to each member, excluding those already purchased."""
    return offers.offers(QueryInputs(spark, data_folder).lines, cutoff)


def store_volume_forecast(
    spark: SparkSession, data_folder: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast each store's daily line count for two weeks, alongside the actuals."""
    return forecast.volume_forecast(QueryInputs(spark, data_folder).lines, cutoff)


def product_category_fill(
    spark: SparkSession, data_folder: str, new_since: date = NEW_PRODUCTS_SINCE
) -> DataFrame:
    """Predict a category for each new or unclassified product."""
    inputs = QueryInputs(spark, data_folder)
    return categories.propose_categories(
        inputs.history(PRODUCTS), inputs.master(ITEMS), new_since
    )


def price_elasticity(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate the price elasticity of weekly unit sales for each category."""
    inputs = QueryInputs(spark, data_folder)
    return elasticity.estimate_price_elasticity(inputs.lines, inputs.products)
