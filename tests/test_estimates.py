"""Test that approximate aggregates stay close to exact results on realistic data and edge cases."""

import pytest

from posmart.queries import reporting
from tests.sql_check import fetch_rows

pytestmark = pytest.mark.parametrize(
    "extract", ["medium", "awkward", "empty"], indirect=True
)


def assert_close_counts(pairs):
    """Assert that at least 95% of estimates are within max(5%, 2) of the exact count, and all within max(20%, 5)."""
    assert sum(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    ) >= 0.95 * len(pairs)
    assert all(
        abs(estimate - exact) <= max(0.2 * exact, 5) for estimate, exact in pairs
    )


def test_category_buyers(spark, extract):
    rows = fetch_rows(
        """
        SELECT * FROM result FULL JOIN (
            SELECT item_code, sale_month, count(*) AS lines, count(DISTINCT member) AS members
            FROM readable_lines JOIN current_products USING (jan_code)
            WHERE member <> '0000000000' AND item_code IS NOT NULL GROUP BY ALL
        ) USING (item_code, sale_month)
        """,
        extract,
        reporting.approx_category_buyers(spark, extract),
    )
    assert all(row.line_count == row.lines for row in rows)
    assert_close_counts([(row.member_estimate, row.members) for row in rows])


def test_rolling_reach(spark, extract):
    rows = fetch_rows(
        """
        WITH visits AS (
            SELECT DISTINCT office, sale_date, member FROM readable_lines WHERE member <> '0000000000'
        )
        SELECT * FROM result FULL JOIN (
            SELECT d.*, count(DISTINCT member) AS members, count(DISTINCT v.sale_date) AS days
            FROM (SELECT DISTINCT office, sale_date FROM visits) d
            JOIN visits v ON v.office = d.office AND v.sale_date BETWEEN d.sale_date - 27 AND d.sale_date
            GROUP BY ALL
        ) USING (office, sale_date)
        """,
        extract,
        reporting.approx_rolling_reach(spark, extract),
    )
    assert all(row.active_days == row.days for row in rows)
    assert_close_counts([(row.reach_estimate, row.members) for row in rows])


def test_receipt_quantiles(spark, extract):
    rows = fetch_rows(
        """
        SELECT * FROM result FULL JOIN (
            SELECT office, year(sale_date) AS sale_year, list(total) AS totals
            FROM (
                SELECT office, sale_date, sum(amount) AS total
                FROM readable_lines GROUP BY office, sale_date, posnumber, sheetnumber
            ) GROUP BY ALL
        ) USING (office, sale_year)
        """,
        extract,
        reporting.approx_receipt_quantiles(spark, extract),
    )
    for row in rows:
        values = [float(total) for total in row.totals]
        assert row.receipt_count == len(values)
        assert min(values) <= row.p50 <= row.p90 <= row.p99 <= max(values)
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.005) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.005) * len(values) - 1
            )
