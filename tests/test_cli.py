import gzip
import json
import os

from posmart.cli import FAILED, NEEDS_ATTENTION, main
from posmart.sources.feeds import FEEDS
from posmart.sources.warehouse import Warehouse
from tests.builders import (
    FakeLandingBucket,
    count_rows,
    make_sale_line,
    sales_csv,
    write_staging_sales,
)

CLOCK_ARGS = ["--clock", "2024-07-02T07:00+09:00"]


def test_warehouse_lifecycle_end_to_end(spark, warehouse, tmp_path, capsys):
    bucket = FakeLandingBucket(spark, tmp_path / "landing")
    inbox = tmp_path / "inbox"
    folder = warehouse.folder
    backup_folder = str(tmp_path / "backup")
    restored_folder = str(tmp_path / "recovered")
    inbox.mkdir()

    def upload_and_notify(stem, text):
        notification = bucket.put(stem, text)
        notification_path = inbox / f"{notification['arrival_id']}.json"
        notification_path.write_text(json.dumps(notification))
        return str(notification_path)

    assert main(["setup", folder, *CLOCK_ARGS]) == 0
    assert main(["load", folder, upload_and_notify("old_new_id", "1,2,x\n")]) == 0
    assert main(["load", folder, upload_and_notify("coupon", "1\n")]) == NEEDS_ATTENTION
    assert (
        main(
            ["merge", folder, upload_and_notify("member", "2,1,1980,,,,x\n"), "member"]
        )
        == 0
    )
    upload_and_notify(
        "diff_transaction_20240702",
        sales_csv(make_sale_line(), make_sale_line(purchase_date="20200101")),
    )
    assert (
        main(["watch", folder, str(inbox), str(tmp_path / "checkpoint"), "--drain"])
        == 0
    )
    assert main(["refresh", folder, *CLOCK_ARGS]) == 0
    assert main(["backup", folder, backup_folder]) == 0
    assert main(["purge", folder, *CLOCK_ARGS]) == 0
    assert main(["fact", folder, "--mode", "incremental"]) == 0
    assert main(["wide", folder]) == 0
    assert main(["restore", restored_folder, backup_folder]) == 0
    assert count_rows(
        warehouse.read("transaction_wide"), "member_code", "birthyear"
    ) == {("2", 1980): 1}
    assert Warehouse(spark, restored_folder).read("transaction_source").count() == 2

    capsys.readouterr()
    main(["compare", folder, backup_folder])
    assert "2020-01-01" in capsys.readouterr().out
    main(["sql", folder, "SELECT max(update_timestamp) FROM update"])
    assert "2024-07-02 07:00:00" in capsys.readouterr().out
    main(
        ["query", "member_demographic_cube", folder, "--output", str(tmp_path / "cube")]
    )
    assert set(count_rows(spark.read.parquet(str(tmp_path / "cube")), "age_band")) == {
        40,
        None,
    }
    main(["unused", folder, "--keep-versions", "1", "--min-age-days", "0"])
    unused_paths = tuple(capsys.readouterr().out.splitlines())
    assert all(
        path.startswith(unused_paths)
        for path in warehouse.table("transaction", version=1).folders()
    )
    assert not any(
        path.startswith(unused_paths)
        for table in warehouse.tables()
        for path in table.folders()
    )


def test_retry_reruns_only_after_failed_refresh(warehouse):
    assert main(["refresh", warehouse.folder, *CLOCK_ARGS]) == FAILED
    main(["setup", warehouse.folder, *CLOCK_ARGS])
    for _ in range(2):
        assert main(["retry", warehouse.folder, *CLOCK_ARGS]) == 0
        assert warehouse.read("update").count() == 2
    assert count_rows(
        warehouse.read("run_history"), "statement_type", "state", "error_result.reason"
    ) == {
        ("SCRIPT", "DONE", "MissingTableError"): 1,
        ("SCRIPT", "DONE", None): 2,
    }


def test_scan_loads_latest_file_once(warehouse, tmp_path):
    folder = tmp_path / "a bucket" / "data"
    folder.mkdir(parents=True)
    for mtime, stem in {
        2000: "brand",
        1000: "diff_brand_20240701",
        10: "coupon",
    }.items():
        (folder / f"{stem}.csv.gz").write_bytes(gzip.compress(f"1,{stem},x\n".encode()))
        os.utime(folder / f"{stem}.csv.gz", (mtime, mtime))
    assert main(["scan", warehouse.folder, str(folder.parent)]) == NEEDS_ATTENTION
    brand_table = warehouse.table("brand_master")
    assert (
        main(
            [
                "scan",
                warehouse.folder,
                str(folder.parent),
                "--since",
                "1970-01-01T00:01",
            ]
        )
        == 0
    )
    assert brand_table.latest() == brand_table
    assert count_rows(brand_table.read(), "brand_name") == {"brand": 1}


def test_scan_loads_zero_byte_file_with_warning(warehouse, tmp_path):
    folder = tmp_path / "bucket" / "data"
    folder.mkdir(parents=True)
    (folder / "diff_transaction_20240702.csv.gz").touch()
    write_staging_sales(warehouse, make_sale_line())
    assert main(["scan", warehouse.folder, str(folder.parent)]) == 0
    assert count_rows(
        warehouse.read("load_log"), "status", "record_count", "warned"
    ) == {("current", 0, True): 1}
    assert warehouse.read("transaction_source").isEmpty()


def test_import_skips_existing_tables(warehouse, awkward_extract, capsys):
    main(["import", warehouse.folder, awkward_extract])
    tables = warehouse.tables()
    main(["import", warehouse.folder, awkward_extract])
    feed_tables = {feed.table for feed in FEEDS.values()}
    assert {table.name for table in tables} == feed_tables | {
        "jan_deliveries",
        "member_deliveries",
    }
    assert warehouse.tables() == tables
    assert warehouse.table("transaction_source").partition_by == "delivery_date"


def test_named_query_runs_on_extract(spark, small_extract, capsys):
    main(["list"])
    assert "daily_sales_summary: " in capsys.readouterr().out
    main(["query", "daily_sales_summary", small_extract])
    days = [
        row[1:11]
        for row in capsys.readouterr().out.splitlines()
        if row.startswith("|2024")
    ]
    assert len(days) > 1 and days == sorted(days, reverse=True)
