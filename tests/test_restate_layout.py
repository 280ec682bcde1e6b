"""Test member ID restatement when the ID map is too large to broadcast."""

from datetime import date

from posmart.plans.restate import restate_staged_sales
from tests.builders import (
    count_rows,
    id_changes,
    make_sale_line,
    settings,
    write_staging_sales,
)
from tests.plans import NO_BROADCASTS, capture_writes, count_column_shuffles


def test_restatement_shuffles_sales_once(spark, warehouse, monkeypatch):
    write_staging_sales(
        warehouse,
        make_sale_line(),
        make_sale_line(member="3"),
        make_sale_line(delivery_date=date(2024, 7, 3)),
    )
    written_dfs = capture_writes(monkeypatch, "transaction_source")
    with settings(spark, NO_BROADCASTS):
        staging_table = restate_staged_sales(
            warehouse, id_changes(spark, (1, 2)), max_broadcast=0
        )
        assert [count_column_shuffles(df, "amount") for df in written_dfs] == [1]
    assert count_rows(staging_table.read(), "member") == {"2": 2, "3": 1}
    assert len(staging_table.read().inputFiles()) == 2
