import pytest
from pyspark.sql.functions import xxhash64

from posmart.llm.rows import collect_classes, sample_per_group
from tests.builders import count_rows, get_executed_plan


def test_sample_limits_rows_before_shuffle_and_keeps_small_groups(spark):
    df = spark.range(20_000).selectExpr("id", "id < 30 is_rare")
    sample_df = sample_per_group(df, "is_rare", xxhash64("id"), 5000)
    assert "row_number(), 100, Partial" in get_executed_plan(sample_df)
    assert count_rows(sample_df, "is_rare") == {True: 30, False: 5000}


def test_collect_classes_raises_instead_of_truncating_over_limit(spark):
    df = spark.range(3).selectExpr("id lang", "1")
    assert collect_classes(df, 3) == {0: 1, 1: 1, 2: 1}
    with pytest.raises(ValueError, match="lang has more than 2"):
        collect_classes(df, 2)
