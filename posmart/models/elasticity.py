"""Estimate the price elasticity of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log,
    regr_sxx,
    regr_sxy,
    trunc,
    try_divide,
    when,
)

from posmart.operators.sales import is_purchase, sum_columns

# Price variation below this threshold gives a null estimate; slopes of smaller magnitude are reported as 0.
_EPSILON = 1e-6


def estimate_price_elasticity(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate elasticity per category as the least-squares slope of log weekly units on log weekly price.

    Values are demeaned per product (fixed effects), so price differences between products are not
    mistaken for a price effect. The centred sums are additive, so no second pass is needed.
    """
    units = col("quantity").cast("double")
    log_units = log(units)
    log_price = log(col("amount").cast("double") / units)
    slope = when(F.sum("xx") >= _EPSILON, try_divide(F.sum("xy"), F.sum("xx")))
    return (
        lines.filter(is_purchase() & (col("amount") > 0))
        .groupBy("jan_code", trunc("sale_date", "week"))
        .agg(*sum_columns("amount", "quantity"))
        .groupBy("jan_code")
        .agg(
            count("*").alias("weeks"),
            regr_sxx(log_units, log_price).alias("xx"),
            regr_sxy(log_units, log_price).alias("xy"),
        )
        .join(products.select("jan_code", "item_code").dropna(), "jan_code")
        .groupBy("item_code")
        .agg(
            count("*").alias("product_count"),
            F.sum("weeks").alias("observation_count"),
            when(F.abs(slope) < _EPSILON, 0.0).otherwise(slope).alias("elasticity"),
        )
    )
