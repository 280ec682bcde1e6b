"""Test that fact table diffs scale their partition count with the number of sale lines."""

import re
from datetime import date

import pytest

from posmart.audits.tables import diff_fact_tables, diff_fact_across_refresh
from posmart.operators import sizing
from posmart.operators.sales import fact_rows
from tests.builders import (
    count_rows,
    get_executed_plan,
    id_changes,
    make_sale_line,
    expected_counts,
    settings,
    staged,
)
from tests.plans import NO_BROADCASTS


@pytest.fixture
def older(spark, monkeypatch):
    """Set one row per task and a zero broadcast row limit, then return more sale lines than there are cores."""
    monkeypatch.setattr(sizing, "TASK_ROWS", 1)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    return [make_sale_line(delivery_date=date(2024, 7, 1))] * (
        spark.sparkContext.defaultParallelism + 1
    )


def get_netting_partition_counts(plan: str) -> list[int]:
    return [
        int(count)
        for count in re.findall(r"hashpartitioning\([^)]*amount#[^)]*, (\d+)\)", plan)
    ]


def test_refresh_diff_bounds_partition_size_and_avoids_sort_merge_join(spark, older):
    lines = [
        *older,
        make_sale_line(member="3", delivery_date=date(2024, 7, 1)),
        make_sale_line(member="4"),
    ]
    with settings(spark, NO_BROADCASTS):
        diff_df = diff_fact_across_refresh(
            staged(spark, *lines), id_changes(spark, (1, 2))
        )
        plan = get_executed_plan(diff_df)
    assert count_rows(diff_df) == expected_counts(
        (date(2024, 7, 1), len(older), len(older) + 1, 100)
    )
    assert "SortMergeJoin" not in plan
    assert get_netting_partition_counts(plan) == [len(lines)]


def test_fact_table_diff_bounds_partition_size(spark, older):
    diff_df = diff_fact_tables(
        fact_rows(staged(spark, *older)), fact_rows(staged(spark, make_sale_line()))
    )
    assert get_netting_partition_counts(get_executed_plan(diff_df)) == [len(older) + 1]
    assert count_rows(diff_df, "only_in_backup", "only_in_fact") == expected_counts(
        (len(older) - 1, 0)
    )
