"""Exact, level-wise frequent itemset mining.

Each pass scans the baskets, matches them against the known frequent itemsets, and counts the
candidates formed by appending one later item. Only counts are shuffled. FP-growth would instead
collect each item's baskets in a single task, so its memory use grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
)

from posmart.operators.joins import union_all
from posmart.session import materialize

_EMPTY_SET_ID = -1


def find_frequent_itemsets(
    baskets: DataFrame, item_names: DataFrame, min_baskets: int
) -> DataFrame:
    """Return ``names`` and ``basket_count`` for each non-empty itemset in at least ``min_baskets`` baskets.

    ``baskets`` has ``items``, a sorted array of distinct item IDs, and ``copies``, the number of
    times that basket occurs. ``item_names`` maps each ``item`` ID to its ``name``.
    """
    levels: list[DataFrame] = []
    suffixes = baskets.withColumn("parent", lit(_EMPTY_SET_ID))
    while True:
        candidates = suffixes.select("*", posexplode("items").alias("position", "item"))
        support_counts = candidates.groupBy("parent", "item").agg(
            F.sum("copies").alias("basket_count")
        )
        frequent = support_counts.filter(col("basket_count") >= min_baskets).join(
            item_names, "item"
        )
        levels.append(_materialize_level(frequent, levels[-1] if levels else None))
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if levels[-1].count() <= len(levels):
            return union_all(levels).select("names", "basket_count")
        suffixes = candidates.join(levels[-1], ["parent", "item"]).select(
            items_after_position().alias("items"),
            "copies",
            col("set_id").alias("parent"),
        )


def items_after_position() -> Column:
    """Return the slice of ``items`` after the 0-based ``position`` from ``posexplode``."""
    return F.slice("items", col("position") + 2, size("items"))


def _materialize_level(
    itemsets: DataFrame, previous_level: DataFrame | None
) -> DataFrame:
    """Add ``set_id`` and ``names`` to each itemset (a ``parent`` plus one item) and materialize the result."""
    if previous_level is None:
        named = itemsets.withColumn("names", array("name"))
    else:
        parents = previous_level.select(col("set_id").alias("parent"), "names")
        named = itemsets.join(parents, "parent").withColumn(
            "names", array_append("names", col("name"))
        )
    set_id = monotonically_increasing_id().alias("set_id")
    return materialize(
        named.select(set_id, "parent", "item", "names", "basket_count"), "frequent-sets"
    )
