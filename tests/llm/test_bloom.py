import pytest
from pyspark.sql.functions import col, count_if, xxhash64

from posmart.llm.bloom import (
    MAX_FILTER_BYTES,
    build_membership_filter,
    build_duplicate_filter,
)


def count_below_and_above_1000(df) -> tuple[int, int]:
    return df.agg(count_if(col("id") < 1000), count_if(col("id") >= 1000)).first()


def test_duplicate_filter_flags_all_duplicates_with_few_false_positives(spark):
    df = spark.range(0, 201_000, numPartitions=7).selectExpr("id % 200000 id")
    true_positives, false_positives = count_below_and_above_1000(
        df.filter(build_duplicate_filter(df, xxhash64("id")))
    )
    assert true_positives == 2000 and false_positives < 200


@pytest.mark.parametrize(
    ("max_bytes", "most_others"), [(MAX_FILTER_BYTES, 2000), (1024, 10_000)]
)
def test_membership_filter_has_no_false_negatives_at_any_size(
    spark, max_bytes, most_others
):
    might_contain = build_membership_filter(
        spark.range(1000), xxhash64("id"), max_bytes
    )
    true_positives, false_positives = count_below_and_above_1000(
        spark.range(101_000).filter(might_contain)
    )
    assert true_positives == 1000 and false_positives < most_others
