"""Staged rows already clustered by day are written to the fact table without a sort."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import dayofyear

from posmart.operators.sales import fact_rows
from posmart.plans import fact
from posmart.plans.restate import restate_staged_sales
from posmart.sources.feeds import SALES
from posmart.sources.tables import FACT, STAGED_SALES
from tests.builders import count_rows, id_changes, make_sale_line, settings, staged
from tests.plans import capture_writes, write_requires_sort


@pytest.fixture(autouse=True)
def three_lines_are_worth_a_file(monkeypatch):
    monkeypatch.setattr(fact, "MIN_UNSHUFFLED_LINES", 3)


def build_alternating_days_df(spark, num_days):
    days = [date(2024, 5, 1) + timedelta(days=n) for n in range(num_days)]
    return staged(
        spark,
        *[
            make_sale_line(purchase_date=f"{day:%Y%m%d}", delivery_date=day)
            for day in days
        ]
        * 3,
    ).coalesce(1)


@pytest.mark.parametrize("partition_by", [None, SALES.partition_by])
@pytest.mark.parametrize("rebuild", [fact.rebuild_fact, fact.rebuild_fact_strictly])
def test_fact_write_skips_sort_for_restated_rows(
    spark, warehouse, monkeypatch, rebuild, partition_by
):
    sales_df = build_alternating_days_df(spark, 3).unionByName(
        staged(spark, make_sale_line())
    )
    warehouse.table(STAGED_SALES).replace(sales_df, partition_by)
    staging_table = restate_staged_sales(
        warehouse, id_changes(spark, (1, 2)), max_broadcast=0
    )
    written_dfs = capture_writes(monkeypatch, FACT)
    rebuild(warehouse)
    assert [
        write_requires_sort(df, fact.FACT_PARTITION_COLUMN) for df in written_dfs
    ] == [False, False]
    assert count_rows(warehouse.read(FACT)) == count_rows(
        fact_rows(staging_table.read())
    )


def test_restatement_limits_days_per_file_to_avoid_fact_sort(
    spark, warehouse, monkeypatch
):
    daily_partitioned_df = build_alternating_days_df(spark, 40).repartitionById(
        40, dayofyear(SALES.partition_by)
    )
    warehouse.table(STAGED_SALES).replace(daily_partitioned_df)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1g",
            "spark.sql.files.minPartitionNum": "1",
        },
    ):
        staging_table = restate_staged_sales(warehouse, id_changes(spark, (1, 2)))
    written_dfs = capture_writes(monkeypatch, FACT)
    fact_table = fact.rebuild_fact(warehouse)
    assert len(staging_table.read().inputFiles()) == 3
    assert not write_requires_sort(written_dfs[-1], fact.FACT_PARTITION_COLUMN)
    assert count_rows(fact_table.read(), "member") == {"2": 120}


def test_writes_one_file_per_day_when_days_exceed_concurrent_writer_limit(
    spark, warehouse
):
    staging_table = warehouse.table(STAGED_SALES).replace(
        build_alternating_days_df(spark, 40)
    )
    fact_df = fact.rebuild_fact(warehouse).read()
    assert count_rows(fact_df) == count_rows(fact_rows(staging_table.read()))
    assert len(fact_df.inputFiles()) == 40
