"""Unpartitioned staging files already clustered by day load into the fact table without another shuffle."""

import pytest

from posmart.operators.sales import fact_rows
from posmart.plans import fact
from posmart.plans.backup import copy_tables, restore
from posmart.plans.restate import restate_staged_sales
from posmart.sources.feeds import SALES
from posmart.sources.tables import FACT, STAGED_SALES
from posmart.sources.warehouse import Table, Warehouse
from tests.builders import count_rows, id_changes, make_sale_line, staged


@pytest.fixture
def shuffled(monkeypatch):
    """Record the row count of each shuffled fact table write, with MIN_UNSHUFFLED_LINES set to 3."""
    original_write, row_counts = Table._write, []

    def spy_write(table, df, column, clustered=False):
        if table.name == FACT and not clustered:
            row_counts.append(df.count())
        return original_write(table, df, column, clustered)

    monkeypatch.setattr(Table, "_write", spy_write)
    monkeypatch.setattr(fact, "MIN_UNSHUFFLED_LINES", 3)
    return row_counts


def test_rows_clustered_by_restatement_are_not_reshuffled(spark, warehouse, shuffled):
    other_day_lines = [
        make_sale_line(purchase_time="080000"),
        make_sale_line(purchase_date="20240101"),
    ]
    warehouse.table(STAGED_SALES).replace(
        staged(
            spark,
            *[make_sale_line()] * 20,
            *other_day_lines,
            make_sale_line(purchase_time="?")
        )
    )
    staging_table = restate_staged_sales(
        warehouse, id_changes(spark, (1, 2)), max_broadcast=0
    )
    fact_table = fact.rebuild_fact(warehouse)
    assert shuffled == [len(other_day_lines)]
    assert count_rows(fact_table.read()) == count_rows(fact_rows(staging_table.read()))
    assert count_rows(fact_table.read(["2024-07-01"]), "member") == {"2": 20}


def test_small_files_for_same_day_are_compacted(spark, warehouse, shuffled):
    warehouse.table(STAGED_SALES).replace(
        staged(spark, *[make_sale_line()] * 40).coalesce(1).repartition(8)
    )
    assert len(fact.rebuild_fact(warehouse).read().inputFiles()) == 1
    assert shuffled == [40]


def test_staging_without_files_produces_empty_fact_table(warehouse):
    warehouse.table(STAGED_SALES).create(SALES.table_schema)
    assert fact.rebuild_fact(warehouse).read().isEmpty()


def test_backup_includes_shuffled_and_unshuffled_rows_of_partition(
    spark, warehouse, shuffled, tmp_path
):
    staging_table = warehouse.table(STAGED_SALES).replace(
        staged(spark, *[make_sale_line()] * 5).coalesce(1)
    )
    staging_table = staging_table.append(staged(spark, make_sale_line(member="2")))
    fact.rebuild_fact(warehouse)
    backup_warehouse = Warehouse(spark, str(tmp_path / "backup"))
    assert count_rows(
        copy_tables(spark, warehouse.folder, backup_warehouse.folder, [FACT]),
        "row_count",
    ) == {6: 1}
    assert count_rows(backup_warehouse.table(FACT).read(["2024-07-01"])) == count_rows(
        fact_rows(staging_table.read())
    )
    assert shuffled == [1]


def test_date_sorted_extract_is_restored_without_shuffle(
    spark, warehouse, shuffled, tmp_path
):
    sales_df = staged(
        spark, *[make_sale_line(purchase_date="20240630")] * 4, *[make_sale_line()] * 4
    )
    sales_df.coalesce(1).write.parquet(str(tmp_path / "extract"))
    warehouse.table(STAGED_SALES).adopt(str(tmp_path / "extract"), sales_df.schema)
    fact.rebuild_fact(warehouse)
    restored_warehouse = Warehouse(spark, str(tmp_path / "recovered"))
    copy_tables(spark, warehouse.folder, str(tmp_path / "backup"), [FACT])
    restore(spark, str(tmp_path / "backup"), restored_warehouse.folder, [FACT])
    assert count_rows(
        restored_warehouse.read(STAGED_SALES), *SALES.columns
    ) == count_rows(sales_df, *SALES.columns)
    assert shuffled == [0]
