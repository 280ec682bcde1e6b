"""Test audits on small inputs covering ties and boundary values, against hand-computed results."""

from datetime import date, timedelta

from posmart.audits import deliveries, masters, tables
from posmart.operators import runs
from posmart.operators.masters import build_member_changelog, build_product_history
from posmart.operators.sales import WALK_IN_MEMBER_ID, fact_rows
from posmart.queries import auditing
from posmart.session import create_small_df
from posmart.sources.feeds import MAKERS, MEMBERS, OFFICES, PRODUCTS
from tests.builders import (
    CLOCK,
    count_rows,
    make_df,
    id_changes,
    make_sale_line,
    expected_counts,
    sales_csv,
    build_sales_df,
    staged,
)


def july_date(day: int) -> date:
    return date(2024, 7, day)


def build_product_row(day: int, code: str = "p", **overrides) -> dict:
    return {
        "jan_code": code,
        "jan_name": "name",
        "dummy": "x",
        "delivery_date": july_date(day),
    } | overrides


def build_feed_df(spark, feed, *codes):
    return make_df(spark, feed.table, [{feed.key: code} for code in codes])


def build_script_run(
    run_id: int, start_minute: int | None, end_minute: int | None = None, **overrides
) -> dict:
    """Build a script run record, with start and end times given in minutes after ``CLOCK``."""
    times = {
        "start_time": timestamp_at_minute(start_minute),
        "end_time": timestamp_at_minute(end_minute),
    }
    return (
        {
            "run_id": run_id,
            "job_type": "QUERY",
            "statement_type": "SCRIPT",
            "state": "DONE",
        }
        | times
        | overrides
    )


def timestamp_at_minute(minute: int | None):
    return None if minute is None else CLOCK + timedelta(minutes=minute)


def test_p99_arrival_lag_is_smallest_lag_covering_99_percent(spark):
    lags = {"just enough": [1] * 99 + [11], "one short": [1] * 96 + [-1, 2, 10]}
    lines = [
        make_sale_line(
            office=office, purchase_date="20240710", delivery_date=july_date(10 + lag)
        )
        for office in lags
        for lag in lags[office]
    ]
    assert count_rows(
        deliveries.compute_arrival_lag(build_sales_df(spark, *lines))
    ) == expected_counts(
        ("just enough", july_date(1), 100, 0, 1, 1, 1, 11),
        ("one short", july_date(1), 99, 1, 2, 0, 10, 10),
    )


def test_finds_sales_gaps_between_trading_days_per_store(spark):
    lines = [
        make_sale_line(purchase_date=day)
        for day in ("20240227", "20240228", "20240302", "20240302")
    ]
    gaps = deliveries.find_sales_gaps(
        build_sales_df(
            spark, *lines, make_sale_line(office="02", purchase_date="20240301")
        )
    )
    assert count_rows(gaps) == expected_counts(
        ("01", date(2024, 2, 29), date(2024, 3, 1), 2)
    )


def test_exactly_half_or_double_baseline_volume_is_not_an_outlier(spark):
    mondays = [f"{july_date(1) + timedelta(weeks=week):%Y%m%d}" for week in range(5)]
    lines = [
        make_sale_line(office=str(latest_count), purchase_date=day)
        for latest_count in (1, 2, 8, 9)
        for day, count in zip(mondays, (3, 1, 9, 5, latest_count))
        for _ in range(count)
    ]
    assert count_rows(
        deliveries.detect_volume_outliers(build_sales_df(spark, *lines)),
        "line_count",
        "usual_count",
        "verdict",
    ) == expected_counts(
        (1, 4, "low"), (2, 4, "normal"), (8, 4, "normal"), (9, 4, "high")
    )


def test_receipt_counts_as_redelivered_only_across_deliveries(spark):
    lines = [
        make_sale_line(delivery_date=july_date(day)) for day in (2, 2, 3, 3, 5)
    ] + [make_sale_line(sheetnumber="01")] * 2
    assert count_rows(
        deliveries.find_redelivered_receipts(staged(spark, *lines))
    ) == expected_counts(
        ("20240701", "01", "1", "1", 3, july_date(2), july_date(5), 3, 300)
    )


def test_summary_history_excludes_lines_arriving_eleven_days_late(spark):
    lines = staged(
        spark, *(make_sale_line(delivery_date=july_date(day)) for day in (2, 11, 12))
    )
    summaries = deliveries.build_summary_history(lines)
    assert count_rows(summaries) == expected_counts(
        (july_date(2), july_date(1), 100, 1, 2),
        (july_date(11), july_date(1), 200, 2, 1),
    )


def test_delivery_calendar_uses_latest_file_per_day(spark):
    validation_results = create_small_df(
        spark,
        [
            (1, july_date(2), False, 9),
            (2, july_date(3), True, 0),
            (3, july_date(5), False, 9),
            (4, july_date(5), True, 7),
        ],
        "arrival_id bigint, delivery_date date, passes boolean, record_count bigint",
    )
    lines = staged(
        spark, *(make_sale_line(delivery_date=july_date(day)) for day in (1, 2, 3))
    )
    assert count_rows(
        deliveries.build_delivery_calendar(lines, validation_results)
    ) == expected_counts(
        (july_date(1), "filled", 0, 1),
        (july_date(2), "refused", 1, 1),
        (july_date(3), "emptied", 1, 0),
        (july_date(4), "never_sent", 0, 0),
        (july_date(5), "filled", 2, 7),
    )


def test_redelivery_is_diffed_against_previous_version_as_multiset(spark):
    files = create_small_df(
        spark,
        [(1, july_date(2)), (2, july_date(2)), (3, july_date(3))],
        "arrival_id bigint, delivery_date date",
    )
    delivered_lines = staged(
        spark, make_sale_line(), make_sale_line(amount=1)
    ).selectExpr("1L arrival_id", "* EXCEPT (delivery_date)")
    changes = deliveries.diff_redeliveries(
        staged(spark, make_sale_line(), make_sale_line(), make_sale_line(amount=10)),
        files,
        delivered_lines,
    )
    assert count_rows(changes) == expected_counts(
        (1, july_date(2), None, 1, 2, 1, -109), (2, july_date(2), 1, 0, 2, 0, -101)
    )


def test_duplicate_code_report_detects_whitespace_and_null_differences(spark):
    rows = [
        build_product_row(1),
        build_product_row(1),
        build_product_row(1, "q", item_code="i"),
        build_product_row(1, "q", jan_name="name "),
        build_product_row(2, "q"),
    ]
    assert count_rows(
        masters.find_duplicate_codes(make_df(spark, "jan_source", rows), PRODUCTS)
    ) == expected_counts(
        ("jan", july_date(1), "p", 2, 1, ""),
        ("jan", july_date(1), "q", 2, 2, "jan_name,item_code"),
    )


def test_lexicographic_and_numeric_order_can_select_different_ids(spark):
    changes = id_changes(
        spark, (1, 9), (1, 10), (2, 3, "x"), (2, 3, "y"), (4, 5), (4, 5)
    )
    assert count_rows(
        masters.find_id_conflicts(
            changes, staged(spark, make_sale_line(), make_sale_line())
        )
    ) == expected_counts(("1", 2, "9", "10", False, 2), ("2", 1, "3", "3", True, 0))


def test_orphan_codes_include_product_foreign_keys_and_exclude_walk_in_id(spark):
    master_dfs = {
        PRODUCTS: make_df(
            spark,
            "jan_source",
            [build_product_row(1, item_code="gone", maker_code="m")],
        ),
        MAKERS: build_feed_df(spark, MAKERS, "m", "m"),
        OFFICES: build_feed_df(spark, OFFICES, "01"),
        MEMBERS: build_feed_df(spark, MEMBERS, "1"),
    }
    lines = staged(
        spark,
        make_sale_line(),
        make_sale_line(member=WALK_IN_MEMBER_ID),
        make_sale_line(office="1", member="01", jan_code="q"),
    )
    assert count_rows(masters.find_orphan_codes(lines, master_dfs)) == expected_counts(
        ("item_code", "gone", 2, 200),
        ("office", "1", 1, 100),
        ("member", "01", 1, 100),
        ("jan_code", "q", 1, 100),
    )


def test_replacement_impact_reports_sales_orphaned_by_partial_snapshot(spark):
    master_dfs = {
        PRODUCTS: make_df(
            spark,
            "jan_source",
            [
                build_product_row(1, maker_code="dropped"),
                build_product_row(1, "q", maker_code="kept"),
            ],
        ),
        MAKERS: build_feed_df(spark, MAKERS, "dropped", "dropped", "kept"),
    }
    lines = staged(
        spark, make_sale_line(), make_sale_line(), make_sale_line(jan_code="q")
    )
    impact = masters.compute_replacement_impact(
        lines, master_dfs, {MAKERS: build_feed_df(spark, MAKERS, "kept", "added")}
    )
    assert count_rows(impact) == expected_counts(("maker_code", 1, 1, 1, 2, 200))


def test_late_arriving_codes_exclude_sales_delivered_on_first_listing_date(spark):
    lines = staged(
        spark,
        *(make_sale_line(delivery_date=july_date(day)) for day in (2, 4, 5)),
        make_sale_line(jan_code="never listed"),
    )
    late_codes = masters.find_late_arriving_codes(
        lines,
        make_df(spark, "jan_source", [build_product_row(9), build_product_row(5)]),
        PRODUCTS,
    )
    assert count_rows(late_codes) == expected_counts(
        ("jan", "p", july_date(5), 3, 2, 200)
    )


def test_duplicate_keys_in_two_snapshots_multiply_join_fanout(spark):
    master_dfs = {
        feed: build_feed_df(spark, feed) for feed in masters.PRODUCT_CODES
    } | {
        PRODUCTS: make_df(spark, "jan_source", [build_product_row(1, maker_code="m")]),
        MAKERS: build_feed_df(spark, MAKERS, *"mmm"),
        OFFICES: build_feed_df(spark, OFFICES, "01", "01"),
    }
    lines = build_sales_df(
        spark, make_sale_line(), make_sale_line(office="02", jan_code="q")
    )
    assert count_rows(
        masters.compute_wide_table_fanout(lines, master_dfs)
    ) == expected_counts((july_date(1), 2, 200, 7, 700, 1))


def test_category_is_effective_from_delivery_date_and_nulls_are_not_filled(spark):
    history = make_df(
        spark,
        "jan_source",
        [
            build_product_row(2, item_code="a"),
            build_product_row(4),
            build_product_row(6, item_code="b"),
        ],
    )
    lines = build_sales_df(
        spark, *(make_sale_line(purchase_date=f"2024070{day}") for day in range(1, 7))
    )
    assert count_rows(
        masters.compute_category_drift(lines, history),
        "item_code_then",
        "item_code_now",
        "line_count",
    ) == expected_counts((None, "b", 3), ("a", "b", 2), ("b", "b", 1))


def test_product_history_adds_version_for_reverted_values_but_not_unchanged_rows(spark):
    names = [(1, "a"), (2, "a"), (3, "b"), (4, "b"), (4, "a")]
    versions = build_product_history(
        make_df(
            spark,
            "jan_source",
            [build_product_row(day, jan_name=name) for day, name in names],
        )
    )
    assert count_rows(
        versions, "version", "jan_name", "valid_from", "valid_to"
    ) == expected_counts(
        (1, "a", july_date(1), july_date(3)),
        (2, "b", july_date(3), july_date(4)),
        (3, "a", july_date(4), None),
    )


def test_member_changelog_ignores_changes_between_invalid_dates(spark):
    updates = [(1, "100", 20240229), (2, None, 20230229), (3, None, 0)]
    rows = [
        {
            "member_code": "1",
            "delivery_date": july_date(day),
            "zip": zip_code,
            "admission_date": raw_date,
        }
        for day, zip_code, raw_date in updates
    ]
    assert count_rows(
        build_member_changelog(make_df(spark, "member_source", rows))
    ) == expected_counts(
        ("1", july_date(2), "zip", "100", None),
        ("1", july_date(2), "admission_date", "2024-02-29", None),
    )


def test_column_profile_breaks_mode_ties_by_smallest_value(spark):
    df = create_small_df(
        spark, [("9", None), ("10", None), (None, None)], "code string, blank string"
    )
    assert count_rows(tables.profile_text_columns({"t": df})) == expected_counts(
        ("t", "code", 1, 2, 1, 2, "10", 1), ("t", "blank", 3, 0, None, None, None, None)
    )


def test_fact_table_diff_accounts_for_duplicate_counts(spark):
    unchanged_line = make_sale_line(purchase_date="20240601")
    backup = staged(spark, unchanged_line, make_sale_line(), make_sale_line())
    fact = staged(spark, unchanged_line, make_sale_line(), make_sale_line(amount=30))
    assert count_rows(
        tables.diff_fact_tables(fact_rows(backup), fact_rows(fact))
    ) == expected_counts((july_date(1), 1, 1, -70))


def test_runs_with_same_start_time_are_ordered_by_id(spark):
    history = [
        build_script_run(9, None, state="PENDING"),
        build_script_run(3, 0, error_result={"reason": None}),
        build_script_run(2, 0, error_result={"reason": "stopped"}),
        build_script_run(5, 1, statement_type="SELECT", state="RUNNING"),
        build_script_run(1, 2),
    ]
    decisions = runs.get_rerun_decisions(make_df(spark, "run_history", history))
    assert count_rows(
        decisions, "run_id", "previous_run_id", "rerun"
    ) == expected_counts((9, None, False), (2, 9, True), (3, 2, True), (1, 3, False))


def test_runs_with_same_start_time_overlap_but_adjacent_runs_do_not(spark):
    history = [
        build_script_run(1, 0, 10),
        build_script_run(2, 0, 30),
        build_script_run(3, 10, 20),
        build_script_run(4, 30, 40),
        build_script_run(5, 35),
        build_script_run(6, 5, 5),
    ]
    overlaps = runs.find_overlapping_runs(make_df(spark, "run_history", history))
    assert count_rows(
        overlaps, "run_id", "active_count", "clear_at"
    ) == expected_counts(
        (1, 1, timestamp_at_minute(30)),
        (2, 1, timestamp_at_minute(10)),
        (3, 1, timestamp_at_minute(30)),
    )


def test_master_history_audits_run_on_loaded_warehouse(spark, warehouse, bucket, load):
    load(
        bucket.put("diff_jan_20240701", "p,name,a,,,,,x\n" * 2),
        bucket.put("diff_member_20240703", "1,1,1980,,,,x\n"),
    )
    load(
        bucket.put("diff_jan_20240705", "p,name,b,,,,,x\n"),
        bucket.put("diff_member_20240706", "1,1,1981,,,,x\n"),
        bucket.put("diff_transaction_20240702", sales_csv(make_sale_line())),
    )
    expected = {
        auditing.product_history: expected_counts(
            (
                "p",
                "name",
                "a",
                None,
                None,
                None,
                None,
                "x",
                1,
                july_date(1),
                july_date(5),
            ),
            ("p", "name", "b", None, None, None, None, "x", 2, july_date(5), None),
        ),
        auditing.member_change_log: expected_counts(
            ("1", july_date(6), "birthyear", "1980", "1981")
        ),
        auditing.master_duplicate_report: expected_counts(
            ("jan", july_date(1), "p", 2, 1, "")
        ),
        auditing.category_restatement: expected_counts(
            (july_date(1), "a", "b", 1, 100)
        ),
        auditing.late_master_codes: expected_counts(
            ("member", "1", july_date(3), 1, 1, 100)
        ),
    }
    assert {
        audit: count_rows(audit(spark, warehouse.folder)) for audit in expected
    } == expected
