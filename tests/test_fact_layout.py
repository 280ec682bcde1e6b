"""Rebuilding the fact table shuffles only rows outside their delivery's main purchase date."""

from datetime import date

from posmart.operators.sales import fact_rows
from posmart.plans.fact import rebuild_fact
from posmart.sources.tables import FACT
from posmart.sources.warehouse import Table
from tests.builders import count_rows, make_sale_line, write_staging_sales


def test_only_rows_with_outlier_dates_are_shuffled(warehouse, monkeypatch):
    outlier_lines = [
        make_sale_line(purchase_time="080000"),
        make_sale_line(purchase_date="20240101"),
        make_sale_line(delivery_date=date(2024, 7, 9)),
    ]
    staging_table = write_staging_sales(
        warehouse,
        *[make_sale_line()] * 2500,
        *outlier_lines,
        make_sale_line(purchase_time="?")
    )
    original_write, shuffled_counts = Table._write, []

    def spy_write(table, df, column, clustered=False):
        if table.name == FACT and not clustered:
            shuffled_counts.append(df.count())
        return original_write(table, df, column, clustered)

    monkeypatch.setattr(Table, "_write", spy_write)
    fact_table = rebuild_fact(warehouse)
    assert shuffled_counts == [len(outlier_lines)]
    assert count_rows(fact_table.read()) == count_rows(fact_rows(staging_table.read()))
    assert (
        fact_table.read(["2024-07-01"]).count() == 2501
        and fact_table.stamp == staging_table.version
    )
