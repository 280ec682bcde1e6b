"""Test that backup and restore preserve a table's date partitions without a shuffle or sort."""

from datetime import date, timedelta

from posmart.plans.backup import copy_tables, restore
from posmart.plans.fact import FACT_PARTITION_COLUMN, rebuild_fact
from posmart.sources.feeds import SALES
from posmart.sources.tables import FACT, STAGED_SALES
from posmart.sources.warehouse import Warehouse
from tests.builders import count_rows, make_sale_line, settings, write_staging_sales
from tests.plans import (
    NO_BROADCASTS,
    capture_writes,
    count_column_shuffles,
    write_requires_sort,
)

LARGE_TASKS = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.minPartitionNum": "1",
}


def test_backup_and_restore_avoid_sort_and_shuffle_with_large_input_partitions(
    spark, warehouse, tmp_path, monkeypatch
):
    days = [date(2024, 5, 1) + timedelta(days=n) for n in range(40)]
    lines = [
        make_sale_line(
            purchase_date=f"{day:%Y%m%d}", delivery_date=day + timedelta(days=1)
        )
        for day in days
    ]
    staging = write_staging_sales(warehouse, *lines, *lines)
    rebuild_fact(warehouse)
    backup_folder = str(tmp_path / "backup")
    restored_warehouse = Warehouse(spark, str(tmp_path / "recovered"))
    fact_writes, staging_writes = (
        capture_writes(monkeypatch, table) for table in (FACT, STAGED_SALES)
    )

    with settings(spark, LARGE_TASKS | NO_BROADCASTS):
        copy_tables(spark, warehouse.folder, backup_folder, [FACT])
        restore(spark, backup_folder, restored_warehouse.folder, [FACT])
        assert [
            write_requires_sort(df, FACT_PARTITION_COLUMN) for df in fact_writes
        ] == [False, False]
        assert [
            write_requires_sort(df, SALES.partition_by) for df in staging_writes
        ] == [False]
        assert [
            count_column_shuffles(df, "amount") for df in fact_writes + staging_writes
        ] == [0, 0, 0]
    assert count_rows(restored_warehouse.read(STAGED_SALES)) == count_rows(
        staging.read()
    )
    assert len(restored_warehouse.read(FACT).inputFiles()) == len(days)


def test_read_through_inherits_session_config_without_modifying_it(spark, warehouse):
    staging = write_staging_sales(warehouse, make_sale_line())
    with settings(spark, {"fs.example.endpoint": "chosen"}):
        original_conf = spark.conf.getAll
        assert (
            staging.read_through().sparkSession.conf.get("fs.example.endpoint")
            == "chosen"
        )
        assert spark.conf.getAll == original_conf
