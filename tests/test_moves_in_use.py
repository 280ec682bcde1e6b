"""Restatement tracks ID mapping usage by date only when it can rewrite individual date partitions."""

from datetime import date

from posmart.plans import restate
from posmart.session import materialize
from posmart.sources.tables import STAGED_SALES
from tests.builders import count_rows, id_changes, make_sale_line, staged


def test_unpartitioned_staging_materializes_each_used_mapping_once(
    spark, warehouse, monkeypatch
):
    lines = [make_sale_line(delivery_date=date(2024, 7, day)) for day in range(1, 6)]
    warehouse.table(STAGED_SALES).replace(
        staged(spark, *lines, make_sale_line(member="3"))
    )
    materialized_dfs = []
    monkeypatch.setattr(
        restate,
        "materialize",
        lambda df, label: materialized_dfs.append(df) or materialize(df, label),
    )
    staging_table = restate.restate_staged_sales(
        warehouse, id_changes(spark, (1, 2), (8, 9))
    )
    assert [count_rows(df, "old_id", "new_id") for df in materialized_dfs] == [
        {("1", "2"): 1}
    ]
    assert count_rows(staging_table.read(), "member") == {"2": 5, "3": 1}
