"""Recommend products using a mixture model of member preferences.

Each member is assigned to one group, and each group has its own distribution over products.
Assignments and distributions are fitted alternately (hard EM). Products are then ranked per group
rather than per member, so the cost scales with purchases rather than members times products.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    log,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from posmart.operators.joins import lookup
from posmart.operators.ordered import with_preceding_aggregates
from posmart.operators.sales import has_card, is_purchase, sold_between
from posmart.session import materialize

# Sum weights and log-likelihoods as fixed-point integers, so that totals do not depend on row
# order and offers are deterministic across runs.
_FIXED_POINT_SCALE = 1000
# Smoothing prior: shrinks a group's product share towards the overall share when purchases are few.
_PRIOR_WEIGHT = 3 * _FIXED_POINT_SCALE


def offers(
    lines: DataFrame, until: date, count: int = 10, groups: int = 8, passes: int = 4
) -> DataFrame:
    """Recommend the top ``count`` products that each member has not purchased yet.

    Only purchases up to ``until`` are used. ``score`` is the product's smoothed share of
    purchases in the member's group.
    """
    # Log-scale the counts so that one heavy buyer or a shared staff card cannot dominate a group.
    purchases = (
        lines.filter(is_purchase() & has_card() & sold_between(last=until))
        .groupBy("member", "jan_code")
        .agg(floor((1 + log(F.count("*"))) * _FIXED_POINT_SCALE).alias("weight"))
    )
    # Partition by member so that each iteration aggregates a member's purchases before the shuffle.
    purchases = materialize(purchases.hint("rebalance", "member"), "purchases")
    grouped_purchases = purchases.withColumn(
        "group", pmod(xxhash64("member"), lit(groups))
    )
    for _ in range(passes):
        shares = _compute_group_shares(grouped_purchases, groups)
        members = materialize(
            _assign_groups(purchases, shares, groups), "taste-members"
        )
        grouped_purchases = purchases.join(members, "member")
    return _get_top_unpurchased_products(
        members, _rank_products(shares), grouped_purchases, count
    )


def _compute_group_shares(grouped_purchases: DataFrame, groups: int) -> DataFrame:
    """Compute each product's purchase ``shares`` by group, smoothed towards its overall share."""
    weight_columns = [f"weight_{group}" for group in range(groups)]
    weight_sums = [
        F.sum(when(col("group") == group, col("weight")).otherwise(0)).alias(name)
        for group, name in enumerate(weight_columns)
    ]
    products = materialize(
        grouped_purchases.groupBy("jan_code").agg(*weight_sums), "taste-groups"
    )
    group_totals = [
        total or 1 for total in products.agg(*map(F.sum, weight_columns)).first()
    ]
    overall_share = sum(map(col, weight_columns)) / sum(group_totals)
    shares = [
        overall_share
        * (col(name) + _PRIOR_WEIGHT)
        / (overall_share * total + _PRIOR_WEIGHT)
        for name, total in zip(weight_columns, group_totals)
    ]
    return products.select("jan_code", array(shares).alias("shares"))


def _assign_groups(purchases: DataFrame, shares: DataFrame, groups: int) -> DataFrame:
    """Return each member's maximum-likelihood ``group`` and distinct product count (``bought``)."""

    def score_group(group: int) -> Column:
        log_likelihood = F.sum(floor(col("weight") * log(col("shares")[group])))
        return struct(log_likelihood.alias("likelihood"), lit(group).alias("group"))

    best_fit = array_max(array([score_group(group) for group in range(groups)]))
    return (
        lookup(purchases, shares, "jan_code", "inner")
        .groupBy("member")
        .agg(best_fit["group"].alias("group"), F.count("*").alias("bought"))
    )


def _rank_products(shares: DataFrame) -> DataFrame:
    """Return each product's ``score`` and 1-based rank (``place``) within each group."""
    scores = shares.select("jan_code", posexplode("shares").alias("group", "score"))
    indexed = with_preceding_aggregates(
        scores, ["group", desc("score"), "jan_code"], sums={"ahead": lit(1)}
    )
    group_offset = col("group").cast("long") * shares.count()
    rank = coalesce("ahead", lit(0)) - group_offset + 1
    return materialize(indexed.withColumn("place", rank).drop("ahead"), "taste-ranks")


def _get_top_unpurchased_products(
    members: DataFrame, ranks: DataFrame, purchases: DataFrame, count: int
) -> DataFrame:
    """Return the ``count`` highest-ranked products that each member has not purchased.

    For a member who purchased n products, only the top n + ``count`` are candidates. If just m of
    their purchases fall in that range, the candidates narrow to the top m + ``count``.
    """
    candidates = ranks.filter(
        col("place") <= (members.agg(F.max("bought")).first()[0] or 0) + count
    )
    purchased = purchases.join(candidates, ["group", "jan_code"]).filter(
        col("place") <= col("bought") + count
    )
    purchased = materialize(purchased.select("member", "place"), "taken-places")
    candidate_ranks = explode(sequence(lit(1), coalesce("count", lit(0)) + count))
    return (
        members.join(purchased.groupBy("member").count(), "member", "left")
        .withColumn("place", candidate_ranks)
        .join(purchased, ["member", "place"], "anti")
        .withColumn(
            "offer_rank",
            row_number().over(Window.partitionBy("member").orderBy("place")),
        )
        .filter(col("offer_rank") <= count)
        .join(candidates, ["group", "place"])
        .select("member", "offer_rank", "jan_code", "score")
    )
