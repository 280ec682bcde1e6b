import sys
from datetime import date, datetime, timedelta

import pytest

from posmart.operators.sales import fact_rows, has_valid_sale_time
from posmart.plans import fact, refresh, restate
from posmart.plans.load import load_uploads
from posmart.plans.purge import purge_staging
from posmart.plans.setup import BASE_TABLES, initialize_warehouse
from posmart.sources.warehouse import MissingTableError, Table
from tests.builders import (
    CLOCK,
    FakeLandingBucket,
    count_rows,
    make_df,
    id_changes,
    make_sale_line,
    sales_csv,
    write_staging_sales,
)

REFRESH_TIMESTAMP = datetime(2024, 7, 2, 7)


@pytest.fixture
def loaded(spark, warehouse):
    """Return a warehouse before its first refresh, with a chain of nine ID changes starting at member 1."""
    write_staging_sales(
        warehouse, make_sale_line(), make_sale_line(purchase_time="250500")
    )
    products = [{"jan_code": "p", "jan_name": name, "dummy": "x"} for name in "ba"]
    members = [
        {
            "member_code": "3",
            "sex": "1",
            "birthyear": 1980,
            "admission_date": 0,
            "dummy": "x",
        }
    ]
    for table, rows in {"jan_source": products, "member_source": members}.items():
        warehouse.table(table).create(make_df(spark, table, rows).drop("delivery_date"))
    warehouse.table("old_new_id_source").create(
        id_changes(spark, *((n, n + 1) for n in range(1, 10)))
    )
    return warehouse


def fail(*_):
    raise OSError("made-up failure")


def assert_fact_matches_staging(warehouse):
    staging_df = warehouse.read("transaction_source")
    assert count_rows(warehouse.read("transaction")) == count_rows(
        fact_rows(staging_df)
    )
    assert count_rows(warehouse.read("transaction_unreadable")) == count_rows(
        staging_df.filter(~has_valid_sale_time())
    )


def test_initialize_warehouse_creates_only_missing_tables(spark, loaded):
    assert (
        len(initialize_warehouse(spark, loaded.folder, CLOCK)) == len(BASE_TABLES) - 4
    )
    tables = loaded.tables()
    assert initialize_warehouse(spark, loaded.folder, CLOCK + timedelta(days=1)) == []
    assert loaded.tables() == tables
    assert count_rows(loaded.read("update")) == {REFRESH_TIMESTAMP: 1}
    assert dict(loaded.read("member").dtypes)["admission_date"] == "date"


def test_each_refresh_writes_all_tables_and_remaps_members_two_hops(spark, loaded):
    assert not refresh.refresh(spark, loaded.folder, CLOCK).degraded
    assert (
        count_rows(loaded.read("jan"), "jan_name")
        == count_rows(loaded.read("jan_source"), "jan_name")
        == {"a": 1}
    )
    assert count_rows(loaded.read("member"), "member_code", "admission_date") == {
        ("3", None): 1
    }
    assert count_rows(loaded.read("transaction"), "member") == {"3": 1}
    assert count_rows(loaded.read("transaction_unreadable"), "purchase_time") == {
        "250500": 1
    }
    assert count_rows(loaded.read("transaction_summary")) == {
        (date(2024, 7, 1), 100, 1): 1
    }
    assert count_rows(loaded.read("update")) == {REFRESH_TIMESTAMP: 2}

    refresh.refresh(spark, loaded.folder, CLOCK + timedelta(days=1))
    assert count_rows(loaded.read("transaction_source"), "member") == {"5": 2}
    assert count_rows(loaded.read("update")) == {
        REFRESH_TIMESTAMP: 2,
        REFRESH_TIMESTAMP + timedelta(days=1): 1,
    }


def test_summary_covers_eleven_jst_days_and_prunes_other_partitions(warehouse):
    timestamps = [
        "20240621235959",
        "20240622000000",
        "20240702235959",
        "20240703000000",
        "20230101120000",
    ]
    write_staging_sales(
        warehouse,
        *(
            make_sale_line(purchase_date=ts[:8], purchase_time=ts[8:])
            for ts in timestamps
        )
    )
    fact_table = fact.rebuild_fact(warehouse)
    summary_df = fact.rebuild_summary(warehouse, CLOCK).read()
    assert count_rows(summary_df) == {
        (date(2024, 6, 22), 100, 1): 1,
        (date(2024, 7, 2), 100, 1): 1,
    }
    assert not any(
        "2023-01-01" in file
        for file in fact.read_summary_window(fact_table, CLOCK).inputFiles()
    )


def test_failed_step_falls_back_to_stored_id_map(spark, loaded, monkeypatch):
    restate.rebuild_id_map(loaded)
    monkeypatch.setitem(refresh.STEPS, "products", fail)
    result = refresh.refresh(spark, loaded.folder, CLOCK)
    assert str(result.error) == "made-up failure"
    assert not loaded.table("member").exists
    assert count_rows(loaded.read("transaction"), "member") == {"5": 1}
    assert count_rows(loaded.read("update")) == {REFRESH_TIMESTAMP: 2}


def test_killed_refresh_leaves_no_partial_tables_or_refresh_timestamp(
    spark, loaded, monkeypatch
):
    monkeypatch.setitem(refresh.STEPS, "fact", lambda *_: sys.exit("killed"))
    with pytest.raises(SystemExit):
        refresh.refresh(spark, loaded.folder, CLOCK)
    assert count_rows(loaded.read("transaction_source"), "member") == {"3": 2}
    assert not loaded.table("transaction").exists and not loaded.table("update").exists

    monkeypatch.undo()
    refresh.refresh(spark, loaded.folder, CLOCK)
    assert count_rows(loaded.read("transaction_source"), "member") == {"5": 2}
    assert_fact_matches_staging(loaded)


def test_failed_fallback_raises_and_writes_no_refresh_timestamp(
    spark, loaded, monkeypatch
):
    monkeypatch.setitem(refresh.STEPS, "products", fail)
    with pytest.raises(MissingTableError, match="old_new_id"):
        refresh.refresh(spark, loaded.folder, CLOCK)
    assert not loaded.table("update").exists


@pytest.mark.parametrize(
    ("previous", "rerun"),
    [
        (None, False),
        ({"state": "DONE", "error_result": {"reason": None}}, False),
        ({"state": "DONE", "error_result": {"reason": "stopped"}}, True),
        ({"state": "RUNNING"}, True),
    ],
)
def test_retry_refreshes_only_after_failed_or_unfinished_run(
    spark, monkeypatch, previous, rerun
):
    base_run = {"job_type": "QUERY", "statement_type": "SCRIPT", "start_time": CLOCK}
    runs = [base_run | {"run_id": 2, "state": "RUNNING"}]
    runs += [base_run | {"run_id": 1} | previous] if previous else []
    calls = []
    monkeypatch.setattr(refresh, "refresh", lambda *args: calls.append(args))
    assert (
        refresh.retry(make_df(spark, "run_history", runs), "folder", CLOCK).rerun
        == rerun
    )
    assert calls == [(spark, "folder", CLOCK)] * rerun


def test_rebuild_writes_one_file_per_date_partition_across_deliveries(warehouse):
    write_staging_sales(
        warehouse,
        make_sale_line(),
        make_sale_line(purchase_time="080000"),
        make_sale_line(delivery_date=date(2024, 7, 3)),
    )
    fact_table = fact.rebuild_fact(warehouse)
    assert set(fact_table.parts) == {"2024-06-30", "2024-07-01"}
    assert len(fact_table.read().inputFiles()) == 2
    assert_fact_matches_staging(warehouse)


@pytest.mark.parametrize("broadcast_limit", [0, 1 << 20])
def test_wide_table_fans_out_on_duplicate_keys_and_nulls_unmatched_keys(
    spark, warehouse, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(fact, "MAX_BROADCAST_SNAPSHOT_BYTES", broadcast_limit)
    write_staging_sales(warehouse, make_sale_line(), make_sale_line(office="unlisted"))
    offices = [{"office_code": "01", "office_name": name} for name in "ab"]
    warehouse.table("office_master").create(make_df(spark, "office_master", offices))
    initialize_warehouse(spark, warehouse.folder, CLOCK)
    fact.rebuild_fact(warehouse)
    wide_table = fact.rebuild_wide_table(warehouse)
    assert (len(wide_table.schema), list(wide_table.parts)) == (49, ["2024-07-01"])
    assert count_rows(wide_table.read(), "office_code", "office_name") == {
        ("01", "a"): 1,
        ("01", "b"): 1,
        (None, None): 1,
    }


def test_strict_rebuild_keeps_existing_fact_on_invalid_sale_time(warehouse):
    write_staging_sales(warehouse, make_sale_line(member="old"))
    assert fact.rebuild_fact_strictly(warehouse).isEmpty()
    write_staging_sales(
        warehouse,
        make_sale_line(member="new"),
        make_sale_line(purchase_date="20230230"),
    )
    assert count_rows(fact.rebuild_fact_strictly(warehouse), "problem") == {"date": 1}
    assert count_rows(warehouse.read("transaction"), "member") == {"old": 1}


def test_incremental_update_matches_rebuild_and_skips_unaffected_partitions(
    spark, warehouse, tmp_path
):
    other_day_sale = make_sale_line(
        purchase_date="20240601", delivery_date=date(2024, 6, 2)
    )
    same_day_sale = make_sale_line(member="stays", delivery_date=date(2024, 7, 1))
    write_staging_sales(
        warehouse,
        other_day_sale,
        same_day_sale,
        make_sale_line(),
        make_sale_line(purchase_date="20240505"),
        make_sale_line(purchase_time="x"),
    )
    initial_fact = fact.rebuild_fact(warehouse)
    bucket = FakeLandingBucket(spark, tmp_path)
    redelivered_csv = sales_csv(
        make_sale_line(purchase_date="20240702", purchase_time="080000"),
        make_sale_line(purchase_time="y"),
    )
    load_uploads(
        bucket.notices(bucket.put("diff_transaction_20240702", redelivered_csv)),
        warehouse.folder,
    )

    assert count_rows(fact.update_fact(warehouse)) == {
        (date(2024, 7, 1), 1, 1): 1,
        (date(2024, 5, 5), 1, 0): 1,
    }
    assert_fact_matches_staging(warehouse)
    assert count_rows(warehouse.read("transaction_unreadable"), "purchase_time") == {
        "y": 1
    }
    assert set(initial_fact.latest().parts) == {"2024-06-01", "2024-07-01"}
    assert initial_fact.latest().parts["2024-06-01"] == initial_fact.parts["2024-06-01"]
    assert fact.update_fact(warehouse).isEmpty()


def test_incremental_update_reads_only_changed_deliveries_and_affected_partitions(
    warehouse, bucket, load, monkeypatch
):
    other_day_sale = make_sale_line(
        purchase_date="20240601", delivery_date=date(2024, 6, 2)
    )
    write_staging_sales(
        warehouse,
        other_day_sale,
        make_sale_line(delivery_date=date(2024, 7, 5)),
        make_sale_line(),
    )
    fact.rebuild_fact(warehouse)
    load(
        bucket.put(
            "diff_transaction_20240702", sales_csv(make_sale_line(member="corrected"))
        )
    )
    scanned_partitions = set()
    original_replace_days = Table.try_replace_days

    def spy_replace_days(table, df, *args):
        scanned_partitions.update(file.split("/")[-2] for file in df.inputFiles())
        return original_replace_days(table, df, *args)

    monkeypatch.setattr(Table, "try_replace_days", spy_replace_days)
    fact.update_fact(warehouse)
    assert scanned_partitions == {
        "delivery_date=2024-07-02",
        "purchase_date=2024-07-01",
    }
    assert_fact_matches_staging(warehouse)


def test_restatement_preserves_concurrent_load_and_purge(
    spark, loaded, tmp_path, monkeypatch
):
    expired_sale = make_sale_line(
        purchase_date="20200101", delivery_date=date(2020, 1, 2)
    )
    write_staging_sales(
        loaded,
        make_sale_line(jan_code="replaced"),
        make_sale_line(jan_code="kept", delivery_date=date(2024, 7, 1)),
        expired_sale,
    )
    bucket = FakeLandingBucket(spark, tmp_path)
    original_restate = restate.restate

    def restate_with_concurrent_writes(*args, **kwargs):
        monkeypatch.undo()
        notification = bucket.put(
            "diff_transaction_20240702", sales_csv(make_sale_line(jan_code="resent"))
        )
        load_uploads(bucket.notices(notification), loaded.folder)
        purge_staging(spark, loaded.folder, CLOCK)
        return original_restate(*args, **kwargs)

    monkeypatch.setattr(restate, "restate", restate_with_concurrent_writes)
    refresh.run_steps(loaded, CLOCK, refresh.SALES_REFRESH_STEPS)
    assert count_rows(loaded.read("transaction"), "jan_code", "member") == {
        ("kept", "3"): 1,
        ("resent", "3"): 1,
    }
    assert_fact_matches_staging(loaded)


def test_stale_refresh_does_not_overwrite_newer_fact(loaded, monkeypatch):
    def fact_rows_with_concurrent_refresh(staging_df):
        monkeypatch.undo()
        refresh.run_steps(loaded, CLOCK, refresh.SALES_REFRESH_STEPS)
        return fact_rows(staging_df)

    monkeypatch.setattr(fact.sales, "fact_rows", fact_rows_with_concurrent_refresh)
    refresh.run_steps(loaded, CLOCK, refresh.SALES_REFRESH_STEPS)
    assert count_rows(loaded.read("transaction"), "member") == {"5": 1}
    assert_fact_matches_staging(loaded)
