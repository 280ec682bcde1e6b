"""Test that operators for large or skewed data produce exact results and the expected physical plans."""

from collections import Counter
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, md5, when

from posmart.audits.tables import compute_master_coverage
from posmart.operators import sales
from posmart.operators.groups import MAX_SMALL_GROUP_ROWS
from posmart.operators.identity import find_applicable_mappings, restate
from posmart.operators.itemsets import find_frequent_itemsets
from posmart.operators.ordered import with_preceding_aggregates
from posmart.operators.pairs import find_frequent_pairs
from posmart.queries import auditing, reporting
from posmart.queries.inputs import QueryInputs
from posmart.reports.stores import compute_receipt_totals
from posmart.session import materialize, create_small_df
from tests.builders import (
    CLOCK,
    count_rows,
    get_executed_plan,
    make_sale_line,
    settings,
    staged,
)


@pytest.mark.parametrize(("min_baskets", "block_size"), [(1, 4), (3, 4), (3, 256)])
def test_pair_counts_match_brute_force(spark, min_baskets, block_size):
    rng = Random(3)
    items = [f"item{n}" for n in range(60)]
    sizes = [60, 60, 45, 30, 30, 12, 5, 5, *rng.choices(range(1, 5), k=80)]
    baskets = [sorted(rng.sample(items, size)) for size in sizes]
    rows = [
        (receipt_id, item)
        for receipt_id, basket in enumerate(baskets)
        for item in basket
    ] * 2

    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = {
        (a, b, n, item_counts[a], item_counts[b]): 1
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    }
    df = create_small_df(spark, rows, "receipt int, item string")
    pairs_df, basket_count = find_frequent_pairs(
        df, ["receipt"], min_baskets, block_size
    )
    assert (
        count_rows(pairs_df, "item_a", "item_b", "pair_count", "count_a", "count_b")
        == expected
    )
    assert basket_count == len(baskets)


def test_two_large_baskets_are_counted_without_enumerating_all_pairs(spark):
    large_baskets_df = spark.range(400_000).select(
        col("id") % 2, floor(col("id") / 2).cast("string")
    )
    small_basket_df = create_small_df(
        spark, [(2, "1"), (2, "2")], "receipt bigint, item string"
    )
    pairs_df, _ = find_frequent_pairs(
        small_basket_df.union(large_baskets_df), ["receipt"], min_baskets=3
    )
    assert count_rows(pairs_df, "item_a", "item_b", "pair_count") == {("1", "2", 3): 1}


def test_receipt_totals_are_exact_above_small_group_threshold(spark):
    large_receipt_lines = [
        make_sale_line(sheetnumber="big", jan_code=str(n % 700))
        for n in range(MAX_SMALL_GROUP_ROWS + 1)
    ]
    receipts_df = compute_receipt_totals(
        sales.get_valid_sale_lines(
            staged(spark, *large_receipt_lines, make_sale_line(), make_sale_line())
        )
    )
    assert count_rows(receipts_df, "sheetnumber", "line_count", "product_count") == {
        ("big", MAX_SMALL_GROUP_ROWS + 1, 700): 1,
        ("1", 2, 1): 1,
    }


def test_frequent_itemsets_match_brute_force(spark):
    rng = Random(4)
    basket_counts = Counter(
        tuple(sorted(rng.sample(range(9), rng.randint(1, 7)))) for _ in range(120)
    )
    subset_counts = Counter(
        tuple(f"code,{item}" for item in subset)
        for basket in basket_counts.elements()
        for size in range(1, len(basket) + 1)
        for subset in combinations(basket, size)
    )
    itemsets_df = find_frequent_itemsets(
        create_small_df(
            spark, basket_counts.items(), "items array<bigint>, copies bigint"
        ),
        create_small_df(
            spark,
            [(item, f"code,{item}") for item in range(9)],
            "item bigint, name string",
        ),
        min_baskets=4,
    )
    actual_counts = sorted(
        (tuple(names), count) for names, count in itemsets_df.collect()
    )
    assert actual_counts == sorted(
        (names, count) for names, count in subset_counts.items() if count >= 4
    )


def test_running_aggregates_carry_across_range_partitions(spark):
    values = Random(5).choices(range(-50, 1000), k=500)
    df = create_small_df(spark, enumerate(values), "position int, value int")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        aggregates_df = with_preceding_aggregates(
            df, ["position"], {"sum": col("value")}, {"max": col("value")}
        )
        result = sorted(aggregates_df.collect())
    assert [row["sum"] for row in result] == [None, *accumulate(values[:-1])]
    assert [row["max"] for row in result] == [None, *accumulate(values[:-1], max)]


def test_hot_member_key_uses_skew_join_when_id_map_is_too_large_to_broadcast(spark):
    id_col = col("id").cast("string")
    member_col = when(col("id") % 3 == 0, sales.WALK_IN_MEMBER_ID).otherwise(id_col)
    sales_df = spark.range(0, 300_000, 1, 8).select(
        member_col.alias("member"), md5(id_col).alias("text")
    )
    id_map_df = spark.range(1000).select(
        id_col.alias("old_id"), lit("new").alias("new_id")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            restate(sales_df, id_map_df).agg(F.max("member"), F.max("text"))
        )


def get_pre_shuffle_operators(plan: str, column: str) -> list[str]:
    """Return the plan text between each FileScan that reads `column` and the nearest Exchange above it."""
    segments = (segment.partition("FileScan") for segment in plan.split("Exchange"))
    return [
        operators
        for operators, _, scan in segments
        if column in scan.partition("\n")[0]
    ]


def test_nightly_refresh_aggregates_sales_before_shuffle(spark, small_extract):
    inputs = QueryInputs(spark, small_extract)
    fact_df = materialize(sales.fact_rows(inputs.staged), "fact")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mappings_plan = get_executed_plan(
            find_applicable_mappings(inputs.staged, inputs.id_map)
        )
        coverage_plan = get_executed_plan(
            compute_master_coverage(fact_df, inputs.members, inputs.products)
        )
    segments = get_pre_shuffle_operators(mappings_plan, "delivery_date")
    segments += get_pre_shuffle_operators(coverage_plan, "purchase_timestamp")
    assert len(segments) == 3
    assert all(
        "HashAggregate" in segment and "Join" not in segment for segment in segments
    )


def test_duplicates_are_dropped_before_shuffle(spark, small_extract):
    assert "row_number(), 1, Partial" in get_executed_plan(
        QueryInputs(spark, small_extract).products
    )


def test_date_range_filter_is_pushed_down_to_parquet_scan(spark, small_extract):
    recent_sales_df = QueryInputs(spark, small_extract).staged.filter(
        sales.sold_between(*sales.get_summary_date_range(CLOCK))
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            sales.build_daily_summary(
                sales.fact_rows(recent_sales_df), *sales.get_summary_date_range(CLOCK)
            )
        )
    assert "GreaterThanOrEqual(purchase_date,20240622)" in plan
    assert (
        "ReadSchema: struct<purchase_date:string,purchase_time:string,amount:decimal(38,9)>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        auditing.category_restatement,
        auditing.overlapping_script_runs,
        auditing.summary_backfill,
        reporting.approx_rolling_reach,
        reporting.product_abc_classes,
    ],
)
def test_range_and_total_queries_avoid_cross_joins_and_python_udfs(
    spark, small_extract, query
):
    plan = get_executed_plan(query(spark, small_extract))
    assert not any(
        operator in plan for operator in ("CartesianProduct", "NestedLoop", "Python")
    )
