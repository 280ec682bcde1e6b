"""Test report ties and boundary conditions on small inputs against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from posmart.models.elasticity import estimate_price_elasticity
from posmart.operators.sales import WALK_IN_MEMBER_ID
from posmart.reports import members, products, stores
from posmart.session import create_small_df
from tests.builders import (
    count_rows,
    make_df,
    id_changes,
    make_sale_line,
    expected_counts,
    build_sales_df,
    staged,
)

JULY_FIRST = date(2024, 7, 1)


def build_product_master_df(spark, **attributes_by_code):
    return make_df(
        spark,
        "jan_source",
        [
            {"jan_code": code} | attributes
            for code, attributes in attributes_by_code.items()
        ],
    )


@pytest.mark.parametrize(
    ("shortfall", "classes"), [("0", "ABCC"), ("0.000000001", "AABC")]
)
def test_abc_classes_change_at_exactly_70_and_90_percent(spark, shortfall, classes):
    amounts = {
        "d": 5,
        "c": 5,
        "b": 20,
        "a": 70 - Decimal(shortfall),
        "void": 0,
        "returned": -3,
    }
    ranked_df = products.assign_abc_classes(
        build_sales_df(
            spark,
            *(
                make_sale_line(jan_code=code, amount=amount)
                for code, amount in amounts.items()
            ),
        )
    )
    rows = sorted(ranked_df.collect(), key=lambda row: row.sales_rank)
    assert [(row.sales_rank, row.jan_code, row.abc_class) for row in rows] == list(
        zip([1, 2, 3, 4], "abcd", classes)
    )
    assert [row.cumulative_share for row in rows] == pytest.approx([0.7, 0.9, 0.95, 1])


def test_rollup_depth_distinguishes_null_category_from_subtotal(spark):
    products_df = build_product_master_df(
        spark, p={"item_code": "leaf"}, q={"item_code": "unlisted"}
    )
    items_df = make_df(
        spark, "item_master", [{"item_code": "leaf", "item_code1": "top"}]
    )
    rollup_df = products.build_category_rollup(
        build_sales_df(
            spark, make_sale_line(), make_sale_line(jan_code="q", amount=10)
        ),
        products_df,
        items_df,
    )
    assert count_rows(
        rollup_df, "depth", "item_code1", "item_code", "amount"
    ) == expected_counts(
        (0, None, None, 110),
        *((depth, "top", None, 100) for depth in (1, 2, 3)),
        (4, "top", "leaf", 100),
        *((depth, None, None, 10) for depth in (1, 2, 3, 4)),
    )


def test_best_sellers_are_net_of_returns_and_break_ties_by_code(spark):
    products_df = build_product_master_df(
        spark, **dict.fromkeys("pqr", {"item_code": "leaf"})
    )
    items_df = make_df(
        spark, "item_master", [{"item_code": "leaf", "item_code1": "top"}]
    )
    amounts = [("q", 5), ("p", 20), ("p", -15), ("r", 9), ("unlisted", 99)]
    sales_df = build_sales_df(
        spark,
        *(make_sale_line(jan_code=code, amount=amount) for code, amount in amounts),
    )
    best_sellers_df = products.get_best_sellers(sales_df, products_df, items_df, top=2)
    assert count_rows(
        best_sellers_df, "sales_rank", "jan_code", "amount"
    ) == expected_counts((1, "r", 9), (2, "p", 5))


def test_maker_share_is_null_when_category_total_is_negative(spark):
    maker_key = {"maker_code": "m"}
    products_df = build_product_master_df(
        spark,
        p=maker_key | {"alt_item": "a"},
        q={"alt_item": "a"},
        r=maker_key | {"alt_item": "b"},
    )
    alt_items_df = make_df(
        spark,
        "alt_item_master",
        [{"alt_code": code, "alt_code2": code.upper()} for code in "ab"],
    )
    makers_df = make_df(spark, "maker_master", [maker_key | {"maker_name": "Maker"}])
    sales_df = build_sales_df(
        spark,
        make_sale_line(amount=300),
        make_sale_line(jan_code="q", purchase_date="20240930"),
        make_sale_line(jan_code="r", amount=-5),
    )
    assert count_rows(
        products.compute_maker_shares(sales_df, products_df, alt_items_df, makers_df)
    ) == expected_counts(
        (JULY_FIRST, "A", "m", "Maker", 300, 1, 0.75),
        (JULY_FIRST, "A", None, None, 100, 1, 0.25),
        (JULY_FIRST, "B", "m", "Maker", -5, 1, None),
    )


def test_equal_values_get_equal_rfm_scores(spark):
    sales = [
        *(("1", "20240702", 10), ("2", "20240701", 10), ("3", "20240701", 10)),
        *(("old card of 4", "20240601", 5), ("4", "20240602", 15)),
        *(
            ("5", "20240501", 30),
            ("5", "20240703", 999),
            (WALK_IN_MEMBER_ID, "20240702", 999),
        ),
    ]
    sales_df = build_sales_df(
        spark,
        *(
            make_sale_line(member=member, purchase_date=day, amount=amount)
            for member, day, amount in sales
        ),
    )
    assert count_rows(
        members.compute_rfm_scores(
            sales_df, id_changes(spark, ("old card of 4", 4)), date(2024, 7, 2)
        )
    ) == expected_counts(
        ("1", 0, 1, 10, 5, 1, 1),
        ("2", 1, 1, 10, 3, 1, 1),
        ("3", 1, 1, 10, 3, 1, 1),
        ("4", 30, 2, 20, 2, 5, 4),
        ("5", 62, 1, 30, 1, 1, 5),
    )


def test_repeat_purchase_counts_on_day_90_but_not_day_91_or_same_day(spark):
    trial_sales = [
        make_sale_line(member=member, purchase_date="20240101")
        for member in ("1", "2", "3", "4", WALK_IN_MEMBER_ID)
    ]
    subsequent_sales = [
        make_sale_line(member="1", purchase_date="20240331"),
        make_sale_line(member="2", purchase_date="20240401"),
        make_sale_line(member="3", purchase_date="20240101"),
        make_sale_line(member="4", purchase_date="20240110", quantity=-1),
    ]
    report_df = members.compute_trial_and_repeat(
        build_sales_df(
            spark, *trial_sales, *subsequent_sales, make_sale_line(jan_code="q")
        ),
        id_changes(spark),
    )
    assert count_rows(report_df) == expected_counts(
        ("p", 4, 1, 0.25, 90.0), ("q", 1, 0, 0.0, None)
    )


def test_cohort_includes_members_with_purchases_in_or_after_admission_month(spark):
    admissions = [
        ("1", date(2024, 1, 31)),
        ("2", date(2024, 1, 1)),
        ("3", date(2024, 1, 15)),
        ("4", None),
    ]
    sales = [
        ("1", "20240105"),
        ("1", "20240301"),
        ("2", "20240331"),
        ("3", "20231231"),
        ("4", "20240105"),
    ]
    sales_df = build_sales_df(
        spark,
        *(make_sale_line(member=member, purchase_date=day) for member, day in sales),
    )
    members_df = create_small_df(
        spark, admissions, "member_code string, admission_date date"
    )
    assert count_rows(
        members.compute_cohort_retention(sales_df, id_changes(spark), members_df)
    ) == expected_counts(
        (date(2024, 1, 1), 0, 1, 100, 2, 0.5), (date(2024, 1, 1), 2, 2, 200, 2, 1.0)
    )


def test_valid_ages_range_from_0_to_119(spark):
    birth_years = [1904, 1905, 2024, 2025]
    members_df = make_df(
        spark,
        "member_source",
        [
            {"member_code": str(year), "sex": "1", "birthyear": year}
            for year in birth_years
        ],
    )
    sales_df = build_sales_df(
        spark,
        *(
            make_sale_line(member=str(member))
            for member in (*birth_years, WALK_IN_MEMBER_ID)
        ),
    )
    by_age_df = members.build_demographic_cube(
        sales_df, id_changes(spark), members_df
    ).filter("total_mask IN (5, 7)")
    assert count_rows(
        by_age_df, "total_mask", "age_band", "line_count", "member_count"
    ) == expected_counts((5, 0, 1, 1), (5, 110, 1, 1), (5, None, 3, 2), (7, None, 5, 4))


def test_daily_brand_is_chosen_by_highest_spend_then_lowest_code(spark):
    products_df = build_product_master_df(
        spark,
        p={"item_code": "i", "brand_code": "A"},
        q={"item_code": "i", "brand_code": "B"},
    )
    sales = [
        ("1", 1, "q", 100),
        ("1", 1, "p", 100),
        ("1", 2, "p", 50),
        ("1", 2, "q", 60),
        ("1", 9, "q", 1),
    ]
    sales += [("2", 1, "p", 1), ("2", 2, "p", 1)]
    sale_lines = [
        make_sale_line(
            member=member, purchase_date=f"2024070{day}", jan_code=code, amount=amount
        )
        for member, day, code, amount in sales
    ]
    assert count_rows(
        members.compute_brand_switches(build_sales_df(spark, *sale_lines), products_df)
    ) == expected_counts(
        ("i", "A", "B", 1, 1, 0.5),
        ("i", "A", "A", 1, 1, 0.5),
        ("i", "B", "B", 1, 1, 1.0),
    )


def test_ids_mapped_to_same_id_form_one_identity_group(spark):
    staging_df = staged(
        spark,
        make_sale_line(member="1"),
        make_sale_line(member="3"),
        make_sale_line(member="7"),
    )
    assert count_rows(
        members.build_identity_groups(
            id_changes(spark, (1, 2), (3, 2), (9, 10)), staging_df
        )
    ) == expected_counts(
        *((member_id, "1", 3, 2, 200) for member_id in "123"),
        ("9", "10", 2, 0, 0),
        ("10", "10", 2, 0, 0),
    )


def test_store_subtotals_count_distinct_members(spark):
    offices_df = make_df(
        spark,
        "office_master",
        [{"office_code": code, "region_code": "R", "zone_code": code} for code in "12"],
    )
    sales_df = build_sales_df(
        spark,
        make_sale_line(office="1"),
        make_sale_line(office="1"),
        make_sale_line(office="2"),
        make_sale_line(office="3", member=WALK_IN_MEMBER_ID),
    )
    subtotals_df = stores.build_store_rollup(sales_df, offices_df).filter("depth < 3")
    assert count_rows(
        subtotals_df,
        "depth",
        "region_code",
        "zone_code",
        "amount",
        "receipt_count",
        "member_count",
    ) == expected_counts(
        (0, None, None, 400, 3, 1),
        *((1, "R", None, 300, 2, 1), (1, None, None, 100, 1, 0)),
        *(
            (2, "R", "1", 200, 1, 1),
            (2, "R", "2", 100, 1, 1),
            (2, None, None, 100, 1, 0),
        ),
    )


def test_missing_month_does_not_shift_year_on_year_comparison(spark):
    amounts = {
        "202207": 50,
        "202307": -10,
        "202308": 40,
        "202401": 30,
        "202407": 100,
        "202408": 60,
    }
    sales_df = build_sales_df(
        spark,
        *(
            make_sale_line(purchase_date=f"{month}15", amount=amount)
            for month, amount in amounts.items()
        ),
    )
    assert count_rows(
        stores.compute_year_on_year(sales_df).drop("office", "sale_month")
    ) == expected_counts(
        (50, None, None, None, 50),
        (-10, 50, None, -0.2, -10),
        (40, None, None, None, 30),
        (30, None, None, None, 30),
        (100, -10, 50, None, 130),
        (60, 40, None, 1.5, 190),
    )


def test_hourly_traffic_groups_by_jst_weekday_and_hour(spark):
    monday_sales = make_sale_line(purchase_time="085959"), make_sale_line(
        purchase_date="20240708", purchase_time="080000", member=WALK_IN_MEMBER_ID
    )
    sunday_sale = make_sale_line(purchase_date="20240707", purchase_time="000000")
    assert count_rows(
        stores.compute_hourly_traffic(
            build_sales_df(spark, *monday_sales, sunday_sale, sunday_sale)
        )
    ) == expected_counts(
        ("01", 1, 8, 2, 200, 2, 2, 0.5), ("01", 7, 0, 2, 200, 1, 1, 1.0)
    )


def test_elasticity_uses_only_within_product_weekly_variation(spark):
    categories = {"p": "elastic", "dear": "elastic", "r": "one price", "s": "staple"}
    products_df = build_product_master_df(
        spark, **{code: {"item_code": item} for code, item in categories.items()}
    )
    # July 1 to 7 is one week. Doubling the price of p cuts its weekly quantity to a quarter.
    sales = [
        ("p", 1, 8, 100),
        ("p", 7, 8, 100),
        ("p", 8, 4, 200),
        ("dear", 1, 50, 9000),
    ]
    sales += [("r", 1, 1, 100), ("r", 8, 9, 100), ("s", 1, 3, 100), ("s", 8, 3, 150)]
    sale_lines = [
        make_sale_line(
            jan_code=code,
            purchase_date=f"2024070{day}",
            quantity=units,
            amount=units * price,
        )
        for code, day, units, price in sales
    ]
    assert sorted(
        map(
            tuple,
            estimate_price_elasticity(
                build_sales_df(spark, *sale_lines), products_df
            ).collect(),
        )
    ) == [
        ("elastic", 2, 3, pytest.approx(-2)),
        ("one price", 1, 2, None),
        ("staple", 1, 2, 0.0),
    ]
