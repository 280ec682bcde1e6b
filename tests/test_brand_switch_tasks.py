"""Test that the brand switch report scales its partition count with the number of sale lines."""

import re

import pytest

from posmart.operators import sizing
from posmart.reports.members import compute_brand_switches
from posmart.session import create_small_df
from tests.builders import (
    count_rows,
    get_executed_plan,
    make_sale_line,
    expected_counts,
    settings,
    build_sales_df,
)
from tests.plans import NO_BROADCASTS


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_brand_switches_bound_partition_size_and_avoid_sort_merge_join(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 2)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", max_broadcast)
    member_count = spark.sparkContext.defaultParallelism
    purchases = [
        ("20240701", "p"),
        ("20240702", "p"),
        ("20240702", "q"),
        ("20240702", "q"),
    ]
    lines = [
        make_sale_line(member=str(member_id), purchase_date=day, jan_code=code)
        for member_id in range(member_count)
        for day, code in purchases
    ]
    product_rows = [("p", "tea", "A"), ("q", "tea", "B")]
    products_df = create_small_df(
        spark, product_rows, "jan_code string, item_code string, brand_code string"
    )
    with settings(spark, NO_BROADCASTS):
        switches_df = compute_brand_switches(build_sales_df(spark, *lines), products_df)
        plan = get_executed_plan(switches_df)
    assert count_rows(switches_df) == expected_counts(
        ("tea", "A", "B", member_count, member_count, 1.0)
    )
    assert "SortMergeJoin" not in plan
    assert (
        re.findall(r"hashpartitioning\(member#[^)]*, (\d+)\)", plan)
        == [str(2 * member_count)] * 2
    )
