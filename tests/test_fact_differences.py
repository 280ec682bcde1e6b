"""Fact tables are compared row by row only for dates that have differences."""

from datetime import date

from pyspark.sql.functions import lit, nullif

from posmart.audits import tables
from posmart.operators.sales import fact_rows
from tests.builders import count_rows, make_sale_line, expected_counts, staged


def test_matching_days_are_excluded_from_shuffle(spark, monkeypatch):
    def build_fact_df(*lines):
        df = fact_rows(
            staged(
                spark,
                *(
                    make_sale_line(purchase_date=f"2024070{day}", **overrides)
                    for day, overrides in lines
                ),
            )
        )
        return df.withColumns(
            {name: nullif(name, lit("")) for name in ("posnumber", "sheetnumber")}
        )

    common_lines = [(1, {}), (1, {}), (1, {"member": "2"})]
    backup_df = build_fact_df(
        *common_lines, (2, {}), (2, {}), (3, {"posnumber": ""}), (4, {})
    )
    current_df = build_fact_df(
        *reversed(common_lines),
        (2, {"member": "2"}),
        (2, {"member": "2"}),
        (3, {"sheetnumber": ""}),
    )
    original_surplus_by_day = tables._surplus_by_day
    compared_dfs = []
    monkeypatch.setattr(
        tables,
        "_surplus_by_day",
        lambda df, day: compared_dfs.append(df) or original_surplus_by_day(df, day),
    )

    diff_df = tables.diff_fact_tables(backup_df, current_df)
    assert count_rows(
        diff_df, "purchase_date", "only_in_backup", "only_in_fact"
    ) == expected_counts(
        (date(2024, 7, 2), 2, 2), (date(2024, 7, 3), 1, 1), (date(2024, 7, 4), 1, 0)
    )
    assert date(2024, 7, 1) not in count_rows(compared_dfs[0], "purchase_date")
    assert tables.diff_fact_tables(backup_df, backup_df).isEmpty()
