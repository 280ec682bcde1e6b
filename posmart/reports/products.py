"""Reports on products and categories.

``lines`` contains valid staged sales lines with a ``sale_date`` column. Master tables have one row per
code. Lines are aggregated per product before any join, which also reduces skew from high-volume products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    trunc,
    when,
)

from posmart.functions.money import MONEY, safe_ratio, multiply_money
from posmart.operators.joins import lookup
from posmart.operators.masters import CATEGORY_PATH, with_categories
from posmart.operators.ordered import with_preceding_aggregates
from posmart.operators.rollup import build_monthly_rollup
from posmart.operators.sales import line_total_aggs, sale_month, sum_columns
from posmart.session import materialize

# A product gets the first class whose threshold exceeds the cumulative sales percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 70, "B": 90}


def build_category_rollup(
    lines: DataFrame, products: DataFrame, items: DataFrame
) -> DataFrame:
    """Roll up monthly sales to every category level. Uncategorized lines have a null path."""
    measures = sum_columns("line_count", "amount", "quantity", "profit")
    monthly_sales = lines.groupBy(sale_month(), "jan_code").agg(
        *line_total_aggs(), *sum_columns("quantity", "profit")
    )
    by_leaf_category = with_categories(monthly_sales, products, items).groupBy(
        "sale_month", *CATEGORY_PATH
    )
    return build_monthly_rollup(
        by_leaf_category.agg(*measures), CATEGORY_PATH, measures
    )


def assign_abc_classes(lines: DataFrame) -> DataFrame:
    """Rank products with positive sales and classify them by the cumulative share of higher-ranked products."""
    amount = col("amount")
    product_sales = materialize(
        lines.groupBy("jan_code").agg(*sum_columns("amount")).filter(amount > 0), "sold"
    )
    total = lit(product_sales.agg(F.sum(amount)).first()[0]).cast(MONEY)
    ranked = with_preceding_aggregates(
        product_sales,
        [amount.desc(), "jan_code"],
        sums={"ahead": lit(1), "amount_ahead": amount},
    ).fillna(0, ["ahead", "amount_ahead"])
    scaled_preceding_amount = multiply_money(col("amount_ahead"), 100)
    class_exprs = [
        when(scaled_preceding_amount < multiply_money(total, threshold), name)
        for name, threshold in ABC_THRESHOLDS.items()
    ]
    return ranked.select(
        "jan_code",
        amount,
        (col("ahead") + 1).alias("sales_rank"),
        (safe_ratio(col("amount_ahead"), total) + safe_ratio(amount, total)).alias(
            "cumulative_share"
        ),
        coalesce(*class_exprs, lit("C")).alias("abc_class"),
    )


def get_best_sellers(
    lines: DataFrame, products: DataFrame, items: DataFrame, top: int = 10
) -> DataFrame:
    """Return the ``top`` products by sales amount per month and top-level category.

    Each task applies a local top-N before the shuffle, so no task receives all of a large category.
    """
    monthly_sales = lines.groupBy(sale_month(), "jan_code").agg(
        *sum_columns("amount", "quantity")
    )
    rank_window = Window.partitionBy("sale_month", "item_code1").orderBy(
        desc("amount"), "jan_code"
    )
    return (
        with_categories(monthly_sales, products, items)
        .filter(col("item_code1").isNotNull())
        .withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= top)
        .select(
            "sale_month",
            "item_code1",
            "sales_rank",
            "jan_code",
            "jan_name",
            "amount",
            "quantity",
        )
    )


def compute_maker_shares(
    lines: DataFrame, products: DataFrame, alt_items: DataFrame, makers: DataFrame
) -> DataFrame:
    """Compute each maker's quarterly sales share per level-2 category in the alternate hierarchy."""
    alt_categories = alt_items.select(col("alt_code").alias("alt_item"), "alt_code2")
    quarter = trunc("sale_date", "quarter").alias("sale_quarter")
    product_sales = (
        lines.groupBy(quarter, "jan_code")
        .agg(*sum_columns("amount"))
        .join(products, "jan_code")
    )
    maker_sales = (
        lookup(product_sales, alt_categories, "alt_item", "inner")
        .groupBy("sale_quarter", "alt_code2", "maker_code")
        .agg(*sum_columns("amount"), count("*").alias("product_count"))
    )
    category_amount = F.sum("amount").over(
        Window.partitionBy("sale_quarter", "alt_code2")
    )
    return lookup(maker_sales, makers, "maker_code").select(
        *(
            "sale_quarter",
            "alt_code2",
            "maker_code",
            "maker_name",
            "amount",
            "product_count",
        ),
        safe_ratio(col("amount"), category_amount).alias("amount_share"),
    )
