import json

import pytest

from posmart.cli import main
from posmart.sources.feeds import FEEDS
from posmart.sources.settings import SettingsError, read_settings
from tests.builders import count_rows

COUPONS_FEED_CONFIG = {
    "table": "coupons",
    "budget": 1,
    "mode": "append",
    "fields": [{"name": "code", "type": "bigint", "required": True}, {"name": "label"}],
    "format": {
        "header_rows": 1,
        "line_end": "crlf",
        "quote": '"',
        "null_marker": "N/A",
        "allow_long": False,
    },
}


@pytest.fixture
def folder(spark, tmp_path):
    main(["settings", str(tmp_path / "settings")])
    return tmp_path / "settings"


def test_exported_settings_match_built_in_feeds(spark, folder):
    assert read_settings(spark, str(folder)) == FEEDS


def test_new_feed_with_custom_format_requires_only_a_settings_file(
    folder, bucket, load, warehouse
):
    (folder / "coupon.json").write_text(json.dumps(COUPONS_FEED_CONFIG))
    first_upload = bucket.put(
        "coupon", 'code,label\r\n1,"a,""b"""\r\n2,N/A\r\n3,too,long\r\n'
    )
    second_upload = bucket.put("coupon", "code,label\r\n1,it's\r\n")
    report = load(first_upload, second_upload, settings_folder=str(folder))
    load(second_upload, settings_folder=str(folder))
    assert [(row.status, row.record_count, row.bad_count) for row in report] == [
        ("current", 3, 1),
        ("current", 1, 0),
    ]
    assert count_rows(warehouse.read("coupons")) == {
        (1, 'a,"b"', 1): 1,
        (2, None, 1): 1,
        (1, "it's", 2): 1,
    }


def test_settings_override_bad_record_limit_and_target_table(
    folder, bucket, load, warehouse
):
    brand_config = json.loads((folder / "brand.json").read_text())
    (folder / "brand.json").write_text(
        json.dumps(brand_config | {"budget": 0, "table": "labels"})
    )
    notifications = bucket.put("brand", "1,a,x\n"), bucket.put("brand", "2,b,x\n3\n")
    assert [
        row.status for row in load(*notifications, settings_folder=str(folder))
    ] == ["current", "failed"]
    assert [row.status for row in load(*notifications)] == ["superseded", "current"]
    assert count_rows(warehouse.read("labels"), "brand_name") == {"a": 1}
    assert count_rows(warehouse.read("brand_master"), "brand_name") == {"b": 1}


@pytest.mark.parametrize(
    "fault",
    [
        {"table": "../up"},
        {"mode": "merge"},
        {"fields": []},
        {"format": {"encoding": "none"}},
        {"budgett": 1},
    ],
)
def test_invalid_settings_raise_error_with_file_name(spark, tmp_path, fault):
    (tmp_path / "coupon.json").write_text(json.dumps(COUPONS_FEED_CONFIG | fault))
    with pytest.raises(SettingsError, match="coupon.json"):
        read_settings(spark, str(tmp_path))
