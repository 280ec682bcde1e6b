"""Test that a crash between writing and committing a micro-batch causes no data loss or duplicates."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from posmart.sources.feeds import MEMBERS, PRODUCTS
from posmart.streaming import arrivals, masters, runs, sales
from tests.builders import (
    CLOCK,
    FakeLandingBucket,
    count_rows,
    make_df,
    id_changes,
    make_sale_line,
    sales_csv,
    write_staging_sales,
    staged,
)


@pytest.fixture
def run_with_crashes(spark, warehouse, tmp_path, monkeypatch):
    """Return a runner that streams batches one at a time, failing each once after its writes and then restarting."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    attempted_batch_ids = set()

    def foreach_batch_with_crash(writer, handler):
        def handle_then_crash(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id not in attempted_batch_ids:
                attempted_batch_ids.add(batch_id)
                raise OSError("made-up crash")

        return original_foreach_batch(writer, handle_then_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)

    def run_available_now(job, schema):
        stream_df = spark.readStream.schema(schema).parquet(str(tmp_path / "inbox"))
        writer = job(stream_df, warehouse.folder, str(tmp_path / "checkpoint"))
        writer.trigger(availableNow=True).start().awaitTermination()

    def run(job, *batches):
        for batch_df in batches:
            batch_df.write.mode("append").parquet(str(tmp_path / "inbox"))
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                run_available_now(job, batch_df.schema)
            run_available_now(job, batch_df.schema)

    return run


def test_out_of_order_arrivals_keep_latest_file(
    spark, warehouse, tmp_path, run_with_crashes
):
    bucket = FakeLandingBucket(spark, tmp_path / "landing")
    older_upload, newer_upload = (
        bucket.put("diff_transaction_20240702", sales_csv(make_sale_line(member=m)))
        for m in "ab"
    )
    run_with_crashes(
        arrivals.load_arrivals,
        bucket.notices(newer_upload),
        bucket.notices(older_upload, newer_upload),
    )
    assert count_rows(warehouse.read("transaction_source"), "member") == {"b": 1}
    assert count_rows(
        arrivals.get_loaded_targets(warehouse), "arrival_id", "file_count"
    ) == {(2, 2): 1}


def test_members_are_deduplicated_across_batches_using_raw_values(
    spark, warehouse, run_with_crashes
):
    def make_member_row(code, delivery_day, admission_date):
        row = {
            "member_code": code,
            "sex": "1",
            "birthyear": 1980,
            "admission_date": admission_date,
        }
        return row | {"dummy": "x", "delivery_date": date(2024, 7, delivery_day)}

    run_with_crashes(
        partial(masters.upsert_deliveries, feed=MEMBERS),
        make_df(
            spark,
            "member_source",
            [make_member_row("tie", 2, 0), make_member_row("late", 2, 20240202)],
        ),
        make_df(
            spark,
            "member_source",
            [make_member_row("tie", 2, 20240101), make_member_row("late", 1, 20240101)],
        ),
    )
    assert count_rows(
        warehouse.read("member_live"), "member_code", "admission_date"
    ) == {
        ("tie", None): 1,
        ("late", date(2024, 2, 2)): 1,
    }


def test_far_future_sale_does_not_cause_others_to_be_dropped_as_late(
    spark, warehouse, run_with_crashes
):
    first_batch_df = staged(
        spark, make_sale_line(), make_sale_line(purchase_date="20340701")
    )
    run_with_crashes(
        sales.total_store_days, first_batch_df, staged(spark, make_sale_line())
    )
    assert count_rows(
        warehouse.read("store_day_totals"), "purchase_date", "count_number"
    ) == {
        (date(2024, 7, 1), 2): 1,
        (date(2034, 7, 1), 1): 1,
    }


def test_sales_are_appended_exactly_once_and_invalid_rows_quarantined(
    spark, warehouse, run_with_crashes
):
    warehouse.table("old_new_id").create(id_changes(spark, (1, 2, "x"), (1, 2, "y")))
    warehouse.table("jan").create(
        make_df(spark, "jan_source", [{"jan_code": "p", "item_code": "i"}])
    )
    first_batch_df = staged(spark, make_sale_line(), make_sale_line(purchase_time="?"))
    run_with_crashes(
        sales.append_to_fact, first_batch_df, staged(spark, make_sale_line())
    )
    assert count_rows(warehouse.read("transaction_live"), "member", "item_code") == {
        ("2", "i"): 2
    }
    assert list(warehouse.table("transaction_live").parts) == ["2024-07-01"]
    assert warehouse.read("transaction_live_unreadable").count() == 1


def test_higher_new_id_replaces_earlier_mapping(spark, warehouse, run_with_crashes):
    write_staging_sales(
        warehouse, make_sale_line(member="1"), make_sale_line(member="2")
    )
    run_with_crashes(
        sales.restate_member_totals,
        id_changes(spark, (1, 2)),
        id_changes(spark, (1, 3)),
    )
    assert count_rows(warehouse.read("member_totals"), "member", "line_count") == {
        ("2", 1): 1,
        ("3", 1): 1,
    }


def test_failures_are_counted_once(spark, warehouse, run_with_crashes):
    failed_run = {
        "job_type": "LOAD",
        "start_time": CLOCK,
        "state": "DONE",
        "error_result": {"reason": "x"},
    }
    batches = [
        make_df(spark, "run_history", [failed_run | {"run_id": run_id}])
        for run_id in (1, 2)
    ]
    run_with_crashes(runs.count_failures, *batches)
    assert count_rows(
        warehouse.read("hourly_job_failures"), "hour_start", "failed_count"
    ) == {(CLOCK, 2): 1}


def test_upsert_rewrites_only_buckets_containing_batch_keys(
    spark, warehouse, run_with_crashes
):
    def make_products_df(delivery_day, codes):
        rows = [
            {
                "jan_code": str(code),
                "jan_name": str(delivery_day),
                "delivery_date": date(2024, 7, delivery_day),
            }
            for code in codes
        ]
        return make_df(spark, "jan_source", rows)

    job = partial(masters.upsert_deliveries, feed=PRODUCTS)
    run_with_crashes(job, make_products_df(1, range(40)))
    initial_table = warehouse.table("jan_live")
    run_with_crashes(job, make_products_df(2, [7]))
    assert (
        len(initial_table.parts) > 10
        and len(initial_table.parts_changed_in(initial_table.latest())) == 1
    )
    assert count_rows(warehouse.read("jan_live"), "jan_name") == {"1": 39, "2": 1}
