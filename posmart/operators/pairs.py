"""Exact co-occurrence counts for item pairs when basket sizes are highly skewed.

A basket of n items has n(n-1)/2 pairs, so a faulty POS terminal that records a whole day on one
receipt would produce more pairs than all other baskets combined. Small baskets are paired within
a single row. For large baskets, two optimisations limit the cost without losing frequent pairs:

* Each item is *deferred* in its ``min_baskets - 1`` largest baskets (the ``rests`` column), and
  no pair is generated where both items are deferred (the ``resting`` flag). A pair that occurs in
  ``min_baskets`` baskets is still generated at least once, and its skipped count is exactly the
  size of the intersection of the two items' deferred baskets.
* The remaining work is split into blocks, and block pairs are distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from posmart.operators.groups import MAX_SMALL_GROUP_ROWS, split_by_group_size
from posmart.operators.itemsets import items_after_position
from posmart.operators.joins import lookup
from posmart.session import materialize, get_shuffle_partitions

# An item that is item_a in more pairs than this is a hot key, and is counted across many tasks.
MAX_PAIRS_OF_ITEM = 500_000


def find_frequent_pairs(
    df: DataFrame,
    basket_keys: Sequence[str],
    min_baskets: int,
    block_size: int = MAX_SMALL_GROUP_ROWS,
) -> tuple[DataFrame, int]:
    """Return the ``item`` pairs found in at least ``min_baskets`` baskets, and the total basket count.

    Each pair has ``item_a`` < ``item_b``, ``pair_count``, and the per-item basket counts
    ``count_a`` and ``count_b``. Duplicate input rows do not affect the result.
    """
    small_rows, large_rows, basket_count = split_by_group_size(
        df, basket_keys, block_size
    )
    # Prune items with too few rows to appear in any frequent pair.
    rare_items = materialize(
        df.groupBy("item").count().filter(col("count") < min_baskets), "rare-items"
    )
    small_baskets = (
        small_rows.join(rare_items, "item", "anti")
        .groupBy(*basket_keys)
        .agg(sort_array(collect_set("item")).alias("items"))
    )
    small_baskets = materialize(small_baskets.select("items"), "ordinary-baskets")
    basket_items = small_baskets.select(explode("items").alias("item"))
    partner_lists = _build_partner_lists(small_baskets)
    if large_rows is not None:
        large_baskets = large_rows.select(struct(*basket_keys).alias("basket"), "item")
        large_baskets = materialize(large_baskets.distinct(), "large-baskets")
        basket_items = basket_items.unionByName(large_baskets.select("item"))
        pair_counts = _count_with_large_baskets(
            _explode_pairs(partner_lists), large_baskets, min_baskets, block_size
        )
    else:
        pair_counts = _count_by_first_item(partner_lists)

    frequent = pair_counts.filter(col("pair_count") >= min_baskets)
    item_counts = basket_items.groupBy("item").count()
    for side in "ab":
        frequent = lookup(
            frequent, item_counts.toDF(f"item_{side}", f"count_{side}"), f"item_{side}"
        )
    return frequent, basket_count


def _count(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("pair_count"))


def _build_partner_lists(baskets: DataFrame) -> DataFrame:
    """Return each basket item as ``item_a``, with the later items in that basket as ``partners``."""
    exploded = baskets.select("items", posexplode("items").alias("position", "item_a"))
    return exploded.select("item_a", items_after_position().alias("partners"))


def _explode_pairs(partner_lists: DataFrame) -> DataFrame:
    return partner_lists.select("item_a", explode("partners").alias("item_b"))


def _count_by_first_item(partner_lists: DataFrame) -> DataFrame:
    """Count pairs by repartitioning the partner lists on ``item_a`` before exploding them.

    Most pairs occur once, so map-side aggregation would not shrink the shuffle. Hot items are the
    exception: their lists would overload one task and their pairs do repeat, so they are
    aggregated map-side instead.
    """
    pairs_per_item = partner_lists.groupBy("item_a").agg(
        F.sum(size("partners")).alias("pairs")
    )
    hot_items = materialize(
        pairs_per_item.filter(col("pairs") > MAX_PAIRS_OF_ITEM).select("item_a"),
        "staples",
    )
    non_skewed = partner_lists.join(hot_items, "item_a", "anti").repartition("item_a")
    return _count(_explode_pairs(non_skewed)).unionByName(
        _count(_explode_pairs(partner_lists.join(hot_items, "item_a", "semi")))
    )


def _count_with_large_baskets(
    small_pairs: DataFrame, large_baskets: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    with_size = lookup(
        large_baskets,
        large_baskets.groupBy("basket").agg(count("*").alias("size")),
        "basket",
    )
    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    deferred_baskets = (
        with_size.withColumn("place", row_number().over(largest_first))
        .filter(col("place") < min_baskets)
        .groupBy("item")
        .agg(collect_list("basket").alias("rests"))
    )
    deferred_baskets = materialize(deferred_baskets, "resting-places")
    is_deferred = coalesce(array_contains("rests", col("basket")), lit(False))
    flagged_items = lookup(with_size, deferred_baskets, "item").withColumn(
        "resting", is_deferred
    )

    pairs = _count(
        small_pairs.unionByName(_generate_pairs_by_block(flagged_items, block_size))
    )
    for side in "ab":
        pairs = lookup(
            pairs,
            deferred_baskets.toDF(f"item_{side}", f"rests_{side}"),
            f"item_{side}",
        )
    skipped_count = coalesce(array_size(array_intersect("rests_a", "rests_b")), lit(0))
    return pairs.select(
        "item_a", "item_b", (col("pair_count") + skipped_count).alias("pair_count")
    )


def _generate_pairs_by_block(flagged_items: DataFrame, block_size: int) -> DataFrame:
    """Generate the pairs in each large basket, skipping those where both items are deferred."""
    block_count = ceil(col("size") / block_size).alias("block_count")
    blocks = flagged_items.groupBy(
        "basket", block_count, pmod(xxhash64("item"), block_count).alias("block")
    ).agg(
        collect_list(when(~col("resting"), col("item"))).alias("active"),
        collect_list(struct(col("item").alias("partner"), "resting")).alias("partners"),
    )
    block_ids = explode(sequence(lit(0), col("block_count") - 1)).alias("block")
    replicated_blocks = blocks.filter(size("active") > 0).select(
        "basket", "active", block_ids
    )
    # Set the partition count explicitly, since Spark would size partitions by bytes, not pair count.
    num_partitions = get_shuffle_partitions(flagged_items.sparkSession)
    item, partner = col("item"), col("partner")
    return (
        replicated_blocks.join(
            blocks.select("basket", "block", "partners"), ["basket", "block"]
        )
        .repartition(num_partitions, "basket", "block", get("active", 0))
        .select(explode("active").alias("item"), "partners")
        .select(item, inline("partners"))
        .filter(col("resting") | (item < partner))
        .select(
            least(item, partner).alias("item_a"),
            greatest(item, partner).alias("item_b"),
        )
    )
