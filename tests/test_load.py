import gzip
from datetime import date
from pathlib import Path
from random import Random

import pytest

from posmart.operators.records import compute_file_validation_results
from posmart.plans.load import check_uploads, load_uploads
from posmart.plans.masters import merge_staged, merge_uploads
from posmart.sources.feeds import BRANDS, MEMBERS, SALES
from posmart.sources.uploads import (
    WHOLE_FILE_BYTES,
    FileRoute,
    read_file_contents,
    split_files_into_records,
    write_uploads,
)
from tests.builders import (
    count_rows,
    make_df,
    make_sale_line,
    sales_csv,
    write_staging_sales,
)


def test_bad_records_are_skipped_up_to_error_limit(bucket, load, warehouse):
    valid_csv = (
        "001,1,1980,0600001,東京,20200229,x\n002,2, 1990 ,,'it''s,\nb',,x,surplus\n"
    )
    bad_records = [
        "004,1,1970\n",
        "005,1,abc,1,a,20200101,x\n",
        ",1,1980,1,a,20200101,x\n",
        "''\n",
    ]
    at_limit = bucket.put("member", valid_csv + "".join(bad_records * 10))
    over_limit = bucket.put("member", "009,1,1980,,,,x\n" + bad_records[0] * 41)
    report = load(at_limit, over_limit)
    assert [(row.status, row.record_count, row.bad_count) for row in report] == [
        ("current", 42, 40),
        ("failed", 42, 41),
    ]
    assert set(count_rows(warehouse.read("member_source"))) == {
        ("001", "1", 1980, "0600001", "東京", 20200229, "x"),
        ("002", "2", 1990, None, "it's,\nb", None, "x"),
    }


def test_sales_file_overwrites_or_clears_only_partition_in_filename(
    bucket, load, warehouse
):
    before = write_staging_sales(
        warehouse,
        *(
            make_sale_line(member="old", delivery_date=date(2024, 7, d))
            for d in (1, 2, 3)
        ),
    )
    load(
        bucket.put(
            "diff_transaction_20240701",
            sales_csv(make_sale_line(member="new", purchase_date="20200101")),
        ),
        bucket.put("diff_transaction_20240702", ""),
        bucket.put(
            "diff_transaction_20240703",
            sales_csv(make_sale_line(), make_sale_line(amount="'1,280'")),
        ),
    )
    after = before.latest()
    assert count_rows(after.read(), "delivery_date", "member") == {
        (date(2024, 7, 1), "new"): 1,
        (date(2024, 7, 3), "old"): 1,
    }
    assert "2024-07-02" not in after.parts
    assert after.parts["2024-07-03"] == before.parts["2024-07-03"]


def test_archived_records_round_trip_through_upload_files(spark, warehouse, tmp_path):
    texts = ["\ufeffit's,a", "", " ", "#,'two\r\nlines'", "x,cr\r"]
    records = [
        {"record_id": n, "arrival_id": 1, "record_text": text}
        for n, text in enumerate(texts)
    ]
    notifications_df = make_df(
        spark,
        "landing_files",
        [{"arrival_id": 1, "bucket": "b", "name": "data/item.csv.gz"}],
    )
    uploads_df = write_uploads(
        notifications_df,
        make_df(spark, "landing_records", records),
        str(tmp_path / "files"),
    )
    load_uploads(uploads_df, warehouse.folder)
    expected = [
        ("\ufeffit's", "a"),
        (None, None),
        (" ", None),
        ("#", "two\r\nlines"),
        ("x", "cr\r"),
    ]
    assert count_rows(
        warehouse.read("item_master"), "item_code", "item_code_name"
    ) == dict.fromkeys(expected, 1)


def test_late_or_duplicate_notification_is_noop(bucket, load, warehouse):
    older = bucket.put("brand", "1,old,x\n")
    newer = bucket.put("diff_brand_20240701", "1,new,x\n")
    load(newer)
    brand_table = warehouse.table("brand_master")
    assert [row.status for row in load(older, newer, newer)] == [
        "superseded",
        "current",
    ]
    assert brand_table.latest() == brand_table
    assert count_rows(brand_table.read(), "brand_name") == {"new": 1}


def test_two_notifications_can_reference_same_object(bucket, load, warehouse):
    notification = bucket.put("brand", "1,a,x\n")
    assert [
        row.record_count for row in load(notification, notification | {"arrival_id": 9})
    ] == [1, 1]
    assert warehouse.read("brand_master").count() == 1


@pytest.mark.parametrize("feed", [BRANDS, SALES], ids=lambda feed: feed.name)
def test_loads_validated_content_even_if_file_is_overwritten(
    bucket, load, warehouse, monkeypatch, feed
):
    notification = bucket.put(
        f"diff_{feed.name}_20240702", sales_csv(make_sale_line(), make_sale_line())
    )

    def check_then_overwrite(*args):
        validation_result = check_uploads(*args)
        Path(notification["path"]).write_bytes(gzip.compress(b"made-up junk\n"))
        return validation_result

    monkeypatch.setattr("posmart.plans.load.check_uploads", check_then_overwrite)
    load(notification)
    assert count_rows(warehouse.read(feed.table), feed.key) == {"20240701": 2}


def test_warnings_are_logged_without_blocking_load(bucket, load, caplog):
    (row,) = load(bucket.put("maker", "1,a,x\n") | {"name": "tmp/maker.csv"})
    assert (row.status, row.warned) == ("current", True)
    assert (
        len(
            [record for record in caplog.records if record.name == "posmart.plans.load"]
        )
        == 3
    )


def test_gzip_is_detected_by_magic_bytes_not_extension(bucket, load, warehouse):
    load(
        bucket.put("maker", "1,packed,x\n", extension="csv"),
        bucket.put_raw("brand", b"1,plain,x\n"),
    )
    assert count_rows(warehouse.read("maker_master")) == {("1", "packed", "x"): 1}
    assert count_rows(warehouse.read("brand_master")) == {("1", "plain", "x"): 1}


def test_crlf_is_treated_as_line_terminator(bucket, load, warehouse):
    (row,) = load(
        bucket.put("brand", "1,a,x\r\n2,no filler,\r\n3,'two\r\nlines','x'\r\n")
    )
    assert (row.record_count, row.bad_count) == (3, 1)
    assert count_rows(warehouse.read("brand_master")) == {
        ("1", "a", "x"): 1,
        ("3", "two\r\nlines", "x"): 1,
    }


def test_load_and_dry_run_drop_any_number_of_extra_fields(spark, warehouse, tmp_path):
    texts = [
        "1,a,x" + ",more" * 100_000,
        "2,b,x" + ",'more'" * 100_000 + ",'two\nlines'",
    ]
    rows = [
        {"record_id": n, "arrival_id": 1, "record_text": text}
        for n, text in enumerate(texts)
    ]
    records_df = make_df(spark, "landing_records", rows)
    notifications_df = make_df(
        spark,
        "landing_files",
        [{"arrival_id": 1, "bucket": "b", "name": "data/brand.csv.gz"}],
    )
    report_df = load_uploads(
        write_uploads(notifications_df, records_df, str(tmp_path / "files")),
        warehouse.folder,
    )
    assert count_rows(report_df, "status", "record_count", "bad_count") == {
        ("current", 2, 0): 1
    }
    assert count_rows(
        compute_file_validation_results(notifications_df, records_df),
        "passes",
        "record_count",
        "bad_count",
    ) == {(True, 2, 0): 1}
    assert count_rows(warehouse.read("brand_master")) == {
        ("1", "a", "x"): 1,
        ("2", "b", "x"): 1,
    }


@pytest.mark.parametrize(
    "whole_file_bytes", [WHOLE_FILE_BYTES, 0], ids=["handed over", "streamed"]
)
def test_corrupt_files_are_fully_rejected_while_others_load(
    bucket, load, warehouse, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr("posmart.sources.uploads.WHOLE_FILE_BYTES", whole_file_bytes)
    # All of these corruption cases are synthetic.
    valid_gzip = gzip.compress(
        "".join(f"{code},name {code},x\n" for code in range(20_000)).encode()
    )
    report = load(
        bucket.put(
            "maker",
            "1,a real \ufffd sign,x\n".encode() + "2,東京,x\n".encode("shift_jis"),
        ),
        bucket.put_raw("maker", valid_gzip[: len(valid_gzip) // 2]),
        bucket.put_raw("maker", valid_gzip[:-4]),
        bucket.put_raw("maker", valid_gzip[:-8] + bytes(4) + valid_gzip[-4:]),
        bucket.put_raw("maker", valid_gzip + b"trailing junk"),
        bucket.put("maker", "1,a,x,'never closed\n2,b,x\n"),
        bucket.put("maker", "1,'open,x\n2,'b',x\n"),
        bucket.put("maker", "") | {"path": str(bucket.folder / "gone.csv.gz")},
    )
    expected = [None, *["broken_gzip"] * 4, *["broken_quoting"] * 2, "missing_file"]
    assert [row.damage for row in report] == expected
    assert [row.status for row in report] == ["current"] + ["damaged"] * 7
    assert (report[0].record_count, report[0].bad_count) == (2, 1)
    assert count_rows(warehouse.read("maker_master"), "maker_name") == {
        "a real \ufffd sign": 1
    }


def test_large_file_records_are_distributed_across_partitions(spark, tmp_path):
    rng, path = Random(1), tmp_path / "brand.csv"
    texts = [f"{code},{rng.randbytes(200).hex()},x" for code in range(20_000)]
    path.write_text("\n".join(texts))
    routes = {f"file:{path}": FileRoute(BRANDS, 0)}
    records_df = split_files_into_records(read_file_contents(spark, routes), routes)
    actual_texts, partition_ids = zip(
        *records_df.selectExpr("record_text", "spark_partition_id()").collect(),
        strict=True,
    )
    assert sorted(actual_texts) == sorted(texts)
    assert len(set(partition_ids)) > 1


def test_corrupt_files_do_not_trigger_extra_scans(spark, bucket, load):
    def count_load_jobs(num_corrupt: int) -> int:
        # Synthetic corruption: gzip streams truncated after their magic bytes.
        notifications = [
            bucket.put("maker", "1,a,x\n"),
            *(bucket.put_raw("maker", b"\x1f\x8b") for _ in range(num_corrupt)),
        ]
        sc = spark.sparkContext
        job_group = f"load with {num_corrupt} broken files"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        load(*notifications)
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_load_jobs(num_corrupt=5) <= count_load_jobs(num_corrupt=0)


def test_merge_uploads_upserts_including_nulls_without_deleting(bucket, warehouse):
    initial_upload = bucket.put(
        "member", "a,1,1980,100,s,20200229,x\nb,1,1980,100,s,20200229,x\n"
    )
    merge_uploads(bucket.notices(initial_upload), warehouse.folder, MEMBERS)
    later_uploads = [
        bucket.put("member", "b,1,1970,200,s,20200101,x\n"),
        bucket.put("member", "b,1,1990,,s,20210229,x\nc,1,10,,,,x\nc,1,9,,,,x\n"),
        bucket.put("member", ""),
    ]
    merge_uploads(bucket.notices(*later_uploads), warehouse.folder, MEMBERS)
    assert count_rows(
        warehouse.read("member"), "member_code", "birthyear", "zip", "admission_date"
    ) == {
        ("a", 1980, "100", date(2020, 2, 29)): 1,
        ("b", 1990, None, None): 1,
        ("c", 9, None, None): 1,
    }


def test_refresh_does_not_revert_merged_uploads(bucket, load, warehouse):
    load(bucket.put("member", "a,1,1980,,,,x\n"))
    merge_uploads(
        bucket.notices(bucket.put("member", "a,1,1990,,,,x\n")),
        warehouse.folder,
        MEMBERS,
    )
    assert count_rows(merge_staged(warehouse, MEMBERS).read(), "birthyear") == {1990: 1}
