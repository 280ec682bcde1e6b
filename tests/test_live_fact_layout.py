"""Tests for appending to the live fact table when master tables are too large to broadcast."""

from posmart.streaming.replay import replay_stream
from posmart.streaming.sales import append_to_fact
from tests.builders import (
    count_rows,
    make_df,
    id_changes,
    make_sale_line,
    expected_counts,
    settings,
    staged,
)
from tests.plans import NO_BROADCASTS, capture_writes, count_column_shuffles


def test_micro_batch_is_shuffled_once(spark, warehouse, monkeypatch):
    warehouse.table("old_new_id").create(id_changes(spark, (1, 2)))
    warehouse.table("jan").create(
        make_df(spark, "jan_source", [{"jan_code": "p", "item_code": "i"}])
    )
    sales_df = staged(
        spark,
        make_sale_line(),
        make_sale_line(purchase_date="20240630", member="3", jan_code="q"),
    )
    written_dfs = capture_writes(monkeypatch, "transaction_live")
    with settings(spark, NO_BROADCASTS):
        replay_stream(sales_df, append_to_fact, warehouse.folder, waves=1)
        assert [count_column_shuffles(df, "amount") for df in written_dfs] == [1]
    assert count_rows(
        warehouse.read("transaction_live"), "member", "item_code"
    ) == expected_counts(("2", "i"), ("3", None))
