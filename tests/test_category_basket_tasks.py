"""Test that category basket aggregation scales its partition count with the number of sale lines."""

import re

from posmart.operators import sizing
from posmart.operators.groups import MAX_SMALL_GROUP_ROWS
from posmart.reports import baskets
from posmart.session import materialize, create_small_df
from tests.builders import (
    count_rows,
    get_executed_plan,
    make_sale_line,
    expected_counts,
    settings,
    build_sales_df,
)
from tests.plans import NO_BROADCASTS


def collect_category_sets(spark, lines):
    products_df = create_small_df(
        spark,
        [("p", "tea"), ("q", "milk"), ("r", None)],
        "jan_code string, item_code string",
    )
    return count_rows(
        baskets.find_frequent_category_sets(
            build_sales_df(spark, *lines), products_df, min_baskets=1
        ),
        "item_codes",
        "basket_count",
    )


def test_basket_aggregation_bounds_partition_size_and_avoids_sort_merge_join(
    spark, monkeypatch
):
    plans = {}
    receipt_count = spark.sparkContext.defaultParallelism

    def materialize_spy(df, label):
        plans[label] = get_executed_plan(df)
        return materialize(df, label)

    monkeypatch.setattr(baskets, "materialize", materialize_spy)
    monkeypatch.setattr(sizing, "TASK_ROWS", 1)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    lines = [
        make_sale_line(sheetnumber=str(receipt_number), jan_code=code)
        for receipt_number in range(receipt_count)
        for code in "pqr"
    ]
    with settings(spark, NO_BROADCASTS):
        assert collect_category_sets(spark, lines) == expected_counts(
            ("tea", receipt_count), ("milk", receipt_count), ("milk,tea", receipt_count)
        )
    assert "SortMergeJoin" not in plans["category-baskets"]
    assert re.findall(
        r"hashpartitioning\(sale_date#[^)]*, (\d+)\)", plans["category-baskets"]
    ) == [str(3 * receipt_count)]


def test_oversized_receipts_are_counted_once(spark):
    oversized_receipt_lines = [
        make_sale_line(sheetnumber="long"),
        make_sale_line(sheetnumber=None),
    ] * (MAX_SMALL_GROUP_ROWS + 1)
    lines = [
        *oversized_receipt_lines,
        make_sale_line(sheetnumber="long", jan_code="q"),
        make_sale_line(),
    ]
    assert collect_category_sets(spark, lines) == expected_counts(
        ("tea", 3), ("milk", 1), ("milk,tea", 1)
    )
