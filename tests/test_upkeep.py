from datetime import date, timedelta

import pytest

from posmart.plans import backup, purge
from posmart.plans.fact import rebuild_fact, update_fact
from posmart.plans.reclaim import reclaim
from posmart.sources.warehouse import Warehouse
from tests.builders import (
    CLOCK,
    count_rows,
    id_changes,
    make_sale_line,
    sales_csv,
    write_staging_sales,
    staged,
)


def build_sale_row(purchased_at: str, delivery_day: int = 1) -> dict:
    day, time = purchased_at.split()
    return make_sale_line(
        purchase_date=day, purchase_time=time, delivery_date=date(2024, 6, delivery_day)
    )


def test_purge_staging_applies_utc_midnight_cutoff_across_deliveries(spark, warehouse):
    retained_rows = [
        build_sale_row("20220401 090000"),
        build_sale_row("20200101 250000"),
        build_sale_row("20240601 120000", 3),
    ]
    before = write_staging_sales(
        warehouse,
        *retained_rows,
        build_sale_row("20220401 085959"),
        build_sale_row("20220331 235959", 2)
    )
    after = purge.purge_staging(spark, warehouse.folder, CLOCK)
    assert count_rows(after.read()) == {tuple(row.values()): 1 for row in retained_rows}
    assert set(after.parts) == {"2024-06-01", "2024-06-03"}
    assert after.parts["2024-06-03"] == before.parts["2024-06-03"]
    assert purge.purge_staging(spark, warehouse.folder, CLOCK).version == after.version


def test_purge_staging_by_japan_day_ignores_purchase_time(spark, warehouse):
    write_staging_sales(
        warehouse,
        build_sale_row("20220501 000000"),
        build_sale_row("20220430 250000"),
        build_sale_row("20220230 120000"),
    )
    after = purge.purge_staging_by_japan_day(spark, warehouse.folder, CLOCK)
    assert count_rows(after.read(), "purchase_date") == {"20220501": 1, "20220230": 1}


def test_purge_fact_drops_utc_date_partitions_without_rewrite(spark, warehouse):
    staging = write_staging_sales(
        warehouse, build_sale_row("20220501 085959"), build_sale_row("20220501 090000")
    )
    before = rebuild_fact(warehouse)
    after = purge.purge_fact(spark, warehouse.folder, CLOCK)
    assert after.parts == {"2022-05-01": before.parts["2022-05-01"]}
    assert staging.latest() == staging


@pytest.fixture
def copies(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "backup"))


def test_backup_overwrites_copies_and_preserves_copy_of_missing_table(
    spark, warehouse, copies
):
    write_staging_sales(
        warehouse,
        make_sale_line(),
        make_sale_line(),
        make_sale_line(purchase_date="20240601"),
    )
    fact = rebuild_fact(warehouse)
    copies.table("old_new_id").create(id_changes(spark, (1, 2)))
    for _ in range(2):
        report = backup.copy_tables(
            spark, warehouse.folder, copies.folder, ["old_new_id", "transaction"]
        )
        assert count_rows(report) == {
            ("old_new_id", "skipped", None): 1,
            ("transaction", "copied", 3): 1,
        }
    assert count_rows(copies.read("transaction")) == count_rows(fact.read())
    assert copies.table("transaction").parts.keys() == fact.parts.keys()
    assert all(
        folder.startswith(copies.folder)
        for folder in copies.table("transaction").folders()
    )
    assert copies.read("old_new_id").count() == 1


def test_backup_writes_only_changed_partitions(spark, warehouse, copies, bucket, load):
    write_staging_sales(warehouse, make_sale_line())
    rebuild_fact(warehouse)
    backup.copy_tables(spark, warehouse.folder, copies.folder, ["transaction"])
    first_backup = copies.table("transaction")
    load(
        bucket.put(
            "diff_transaction_20240703",
            sales_csv(make_sale_line(purchase_date="20240702")),
        )
    )
    update_fact(warehouse)
    backup.copy_tables(spark, warehouse.folder, copies.folder, ["transaction"])
    assert first_backup.parts_changed_in(first_backup.latest()) == ["2024-07-02"]
    assert count_rows(copies.read("transaction")) == count_rows(
        warehouse.read("transaction")
    )


@pytest.fixture
def recover(spark, warehouse, copies, tmp_path):
    """Return a callable that rebuilds the fact table, backs up ``warehouse`` and restores it into a new warehouse."""

    def backup_and_restore():
        restored_warehouse = Warehouse(spark, str(tmp_path / "recovered"))
        rebuild_fact(warehouse)
        backup.copy_tables(spark, warehouse.folder, copies.folder)
        backup.restore(spark, copies.folder, restored_warehouse.folder)
        return restored_warehouse

    return backup_and_restore


def test_restored_warehouse_ingests_new_deliveries(warehouse, bucket, load, recover):
    write_staging_sales(
        warehouse, make_sale_line(member="restored", purchase_time="000001")
    )
    restored_warehouse = recover()
    load(
        bucket.put(
            "diff_transaction_20240703", sales_csv(make_sale_line(member="new"))
        ),
        into=restored_warehouse,
    )
    assert count_rows(
        rebuild_fact(restored_warehouse).read(), "member", "purchase_time"
    ) == {
        ("restored", "15:00:01"): 1,
        ("new", "03:00:00"): 1,
    }


def test_replayed_and_corrected_files_do_not_duplicate_restored_sales(
    warehouse, bucket, load, recover
):
    sales_file = bucket.put("diff_transaction_20240702", sales_csv(make_sale_line()))
    late_sales_file = bucket.put(
        "diff_transaction_20240709", sales_csv(make_sale_line(member="late"))
    )
    old_brand_file = bucket.put("brand", "1,older,x\n")
    new_brand_file = bucket.put("brand", "1,newer,x\n")
    load(sales_file, late_sales_file, old_brand_file, new_brand_file)
    restored_warehouse = recover()
    corrected_file = bucket.put(
        "diff_transaction_20240709", sales_csv(make_sale_line(member="corrected"))
    )
    report = load(
        sales_file,
        late_sales_file,
        old_brand_file,
        corrected_file,
        into=restored_warehouse,
    )
    assert [row.status for row in report] == [
        "current",
        "current",
        "superseded",
        "sealed_day",
    ]
    assert count_rows(rebuild_fact(restored_warehouse).read()) == count_rows(
        warehouse.read("transaction")
    )
    assert count_rows(restored_warehouse.read("brand_master"), "brand_name") == {
        "newer": 1
    }


def reclaim_old_versions(warehouse):
    return reclaim(
        warehouse.spark, warehouse.folder, keep_versions=1, min_age=timedelta(0)
    )


def test_reclaim_deletes_purged_sales_only_after_fact_update(spark, warehouse):
    write_staging_sales(
        warehouse,
        build_sale_row("20200101 120000"),
        build_sale_row("20240601 120000", 2),
    )
    rebuild_fact(warehouse)
    staging = purge.purge_staging(spark, warehouse.folder, CLOCK)
    reclaim_old_versions(warehouse)
    assert staging.read_disk().count() == 2

    assert count_rows(update_fact(warehouse)) == {(date(2020, 1, 1), 1, 0): 1}
    assert reclaim(spark, warehouse.folder).isEmpty()
    assert set(
        count_rows(reclaim_old_versions(warehouse), "table_name", "removed")
    ) >= {(staging.name, True), ("transaction", True)}
    for table in (staging, warehouse.table("transaction")):
        assert table.read().count() == table.read_disk().count() == 1
    staging.append(staged(spark, make_sale_line()))
    assert count_rows(update_fact(warehouse)) == {(date(2024, 7, 1), 0, 1): 1}


def test_reclaim_preserves_external_data_and_data_from_previous_runs(
    spark, warehouse, tmp_path, monkeypatch
):
    sales_df = staged(spark, make_sale_line())
    external_path = str(tmp_path / "elsewhere")
    sales_df.write.parquet(external_path)
    table = (
        warehouse.table("lines").adopt(external_path, sales_df.schema).replace(sales_df)
    )
    monkeypatch.setattr("posmart.sources.files._own_folders", set())
    table.replace(sales_df)
    report = reclaim_old_versions(warehouse)
    assert set(count_rows(report, "removed")) == {False} and table.folders()[
        0
    ] in count_rows(report, "folder")
    assert table.read().count() == spark.read.parquet(external_path).count() == 1
