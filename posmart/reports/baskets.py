"""Market basket analysis. ``lines`` contains valid staged sales lines with a ``sale_date`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    monotonically_increasing_id,
    size,
    sort_array,
)

from posmart.operators.groups import split_by_group_size
from posmart.operators.itemsets import find_frequent_itemsets
from posmart.operators.joins import lookup
from posmart.operators.pairs import find_frequent_pairs
from posmart.operators.sales import RECEIPT_KEY_COLUMNS, is_purchase
from posmart.operators.sizing import prepare_hash_join_table, repartition_by_row_count
from posmart.session import materialize


def find_frequent_product_pairs(lines: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs that co-occur on at least ``min_baskets`` receipts, with confidence and lift."""
    receipt_items = lines.filter(is_purchase()).select(
        *RECEIPT_KEY_COLUMNS, col("jan_code").alias("item")
    )
    pairs, basket_count = find_frequent_pairs(
        receipt_items, RECEIPT_KEY_COLUMNS, min_baskets
    )
    confidence = col("pair_count") / col("count_a")
    return pairs.select(
        col("item_a").alias("jan_code_a"),
        col("item_b").alias("jan_code_b"),
        "pair_count",
        "count_a",
        "count_b",
        confidence.alias("confidence"),
        (confidence * basket_count / col("count_b")).alias("lift"),
    )


def find_frequent_category_sets(
    lines: DataFrame,
    products: DataFrame,
    min_baskets: int = 5,
    support_denominator: int = 500,
) -> DataFrame:
    """Find category itemsets on at least ``min_baskets`` receipts with support >= ``1 / support_denominator``.

    Categories are deduplicated within each basket, regardless of receipt size.
    """
    product_categories = products.select(
        "jan_code", col("item_code").alias("name")
    ).dropna()
    category_ids = (
        product_categories.select("name")
        .distinct()
        .withColumn("item", monotonically_increasing_id())
    )
    category_lookup = materialize(category_ids, "category-numbers")
    product_category_ids = prepare_hash_join_table(
        product_categories.join(category_lookup, "name").select("jan_code", "item"),
        "product-categories",
    )
    baskets = _build_category_baskets(lines.filter(is_purchase()), product_category_ids)
    baskets = materialize(
        baskets.groupBy("items").agg(count("*").alias("copies")), "category-baskets"
    )
    total_baskets = baskets.agg(F.sum("copies")).first()[0] or 0
    return find_frequent_itemsets(
        baskets,
        category_lookup,
        max(min_baskets, -(-total_baskets // support_denominator)),
    ).select(
        array_join(sort_array("names"), ",").alias("item_codes"),
        size("names").alias("set_size"),
        "basket_count",
        (col("basket_count") / total_baskets).alias("support"),
    )


def _build_category_baskets(
    purchases: DataFrame, product_category_ids: DataFrame
) -> DataFrame:
    """Collect sorted category IDs per receipt, deduplicating large receipts first to limit task skew."""

    def lookup_categories(lines: DataFrame) -> DataFrame:
        return lookup(lines, product_category_ids, "jan_code", "inner").select(
            *RECEIPT_KEY_COLUMNS, "item"
        )

    receipts = split_by_group_size(purchases, RECEIPT_KEY_COLUMNS)
    receipt_items = lookup_categories(receipts.ordinary)
    if receipts.large is not None:
        receipt_items = receipt_items.unionByName(
            lookup_categories(receipts.large).distinct()
        )
    by_receipt = repartition_by_row_count(
        receipt_items, RECEIPT_KEY_COLUMNS, purchases.count()
    ).groupBy(*RECEIPT_KEY_COLUMNS)
    return by_receipt.agg(sort_array(collect_set("item")).alias("items"))
