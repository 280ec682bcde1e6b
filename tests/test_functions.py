from datetime import date, datetime, timedelta, timezone
from decimal import Decimal, localcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lpad
from pyspark.sql.types import LongType

from posmart.functions import clock
from posmart.functions.csv_fields import parse_field_sql, split_record, unquote_sql
from posmart.functions.money import MONEY, multiply_money
from posmart.operators.sales import fact_rows, to_staged_rows
from posmart.session import create_small_df
from tests.builders import count_rows, make_sale_line, settings, staged


def evaluate(spark, texts, build_expr):
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", build_expr(col("text"))).collect())


def test_parse_day_matches_python_date(spark):
    def date_or_none(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    date_parts = [
        (y, m, d)
        for y in (0, 1, 1582, 2023, 2024, 9999)
        for m in range(14)
        for d in range(33)
    ]
    date_parts += [(year, 2, 29) for year in range(10000)]
    expected = {
        "{:04d}{:02d}{:02d}".format(*parts): date_or_none(*parts)
        for parts in date_parts
    }
    assert evaluate(spark, expected, clock.parse_day) == expected


def test_parse_day_requires_eight_ascii_digits(spark):
    texts = [
        "",
        "2024071",
        "202407011",
        " 20240701",
        "20240701\n",
        "２０２４０７０１",
        "2024/7/1",
        None,
    ]
    assert set(evaluate(spark, texts, clock.parse_day).values()) == {None}


def test_is_valid_time_accepts_exactly_86400_values(spark):
    candidates_df = spark.range(1_000_000).select(
        lpad(col("id").cast("string"), 6, "0").alias("text")
    )
    valid_df = candidates_df.filter(clock.is_valid_time(col("text")))
    assert tuple(valid_df.agg(F.count("*"), F.max("text")).first()) == (86400, "235959")


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_fact_timestamps_are_utc_in_any_session_time_zone(spark, zone):
    # 02:30 on this date does not exist in New York because of daylight saving time.
    times_of_day = ["085959", "090000", "113000"]
    sales_df = staged(
        spark,
        *(
            make_sale_line(purchase_date="20240310", purchase_time=t)
            for t in times_of_day
        ),
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert set(
            count_rows(
                fact_rows(sales_df),
                "purchase_timestamp",
                "purchase_date",
                "purchase_time",
            )
        ) == {
            (datetime(2024, 3, 9, 23, 59, 59), date(2024, 3, 9), "23:59:59"),
            (datetime(2024, 3, 10), date(2024, 3, 10), "00:00:00"),
            (datetime(2024, 3, 10, 2, 30), date(2024, 3, 10), "02:30:00"),
        }
        assert count_rows(to_staged_rows(fact_rows(sales_df))) == count_rows(
            sales_df.drop("delivery_date")
        )


def test_month_boundary_is_midnight_jst():
    assert clock.month_start_before(datetime(2024, 6, 30, 14, 59), 27) == date(
        2022, 3, 1
    )
    assert clock.month_start_before(datetime(2024, 6, 30, 15), 27) == date(2022, 4, 1)
    tokyo_time = datetime(2024, 6, 30, 23, tzinfo=timezone(timedelta(hours=9)))
    assert clock.month_start_before(tokyo_time, 6) == date(2023, 12, 1)


def test_split_record_follows_feed_csv_dialect(spark):
    long_text = "ab''" * 50_000
    expected = {
        "": [None],
        "a,,'',": ["a", None, None, None],
        "'a,b','it''s','x\ny'": ["a,b", "it's", "x\ny"],
        "vo'lu, 'a',\"b\\": ["vo'lu", " 'a'", '"b\\'],
        "'''',' '": ["'", " "],
        f"'{long_text}',z": ["ab'" * 50_000, "z"],
    }
    records_df = create_small_df(spark, [(text,) for text in expected], "text string")
    raw_fields_df = records_df.withColumn("fields", split_record(col("text")))
    unquoted_df = raw_fields_df.select(
        "text", expr(f"transform(fields, field -> {unquote_sql('field')})")
    )
    assert dict(unquoted_df.collect()) == expected


def test_integer_parsing_requires_ascii_digits_within_64_bits(spark):
    expected = {" +007 ": 7, str(-(2**63)): -(2**63)}
    expected |= dict.fromkeys(
        [str(2**63), "1.0", "1e2", "１", "1,280", "\t1", "1\n", " ", "-"]
    )
    assert (
        evaluate(spark, expected, lambda _: expr(parse_field_sql("text", LongType())))
        == expected
    )


def test_decimal_parsing_rounds_half_away_from_zero_to_nine_places(spark):
    valid_cases = {
        " -1.5E2 ": "-150",
        "0.0000000005": "1e-9",
        "-0.0000000005": "-1e-9",
        "1e28": "1e28",
    }
    valid_cases |= {"0e100": "0", "1e-999999999": "0", "1e-000001": "0.1"}
    expected = {text: Decimal(value) for text, value in valid_cases.items()}
    expected |= dict.fromkeys(
        ["1e29", "1e999999999999", "NaN", "5d", ".", "e5", ".e5", "５"]
    )
    assert (
        evaluate(spark, expected, lambda _: expr(parse_field_sql("text", MONEY)))
        == expected
    )


@pytest.mark.parametrize("count", [0, 3, -7, 10**6])
def test_multiply_money_preserves_precision(spark, count):
    amounts = ["0.000000001", "-0.999999999", "-2", "12345678901234567890.123456789"]
    with localcontext(prec=50):
        expected = {amount: Decimal(amount) * count for amount in amounts}
    assert (
        evaluate(spark, amounts, lambda text: multiply_money(text.cast(MONEY), count))
        == expected
    )
