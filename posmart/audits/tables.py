"""Table-level audits: column profiling and fact table diffs across a refresh."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    exists,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from posmart.functions.money import multiply_money
from posmart.operators.identity import restate
from posmart.operators.joins import lookup, union_all
from posmart.operators.sales import (
    has_valid_sale_time,
    line_total_aggs,
    sale_timestamp_utc,
    sum_columns,
    with_sale_date,
)
from posmart.operators.sizing import prepare_hash_join_table, repartition_by_row_count
from posmart.session import create_small_df
from posmart.sources.feeds import SALES


def compute_master_coverage(
    fact: DataFrame, members: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute totals, member counts and the number of lines matching each master table, per JST date.

    Lines are pre-aggregated by date and code before the joins to avoid shuffling individual lines.
    """
    lines = with_sale_date(fact)
    by_member = lines.groupBy("sale_date", col("member").alias("member_code")).agg(
        *line_total_aggs()
    )
    by_product = (
        lines.groupBy("sale_date", "jan_code")
        .count()
        .join(products, "jan_code", "semi")
    )
    return (
        by_member.join(
            members.select("member_code", lit(True).alias("known")),
            "member_code",
            "left",
        )
        .groupBy("sale_date")
        .agg(
            *sum_columns("line_count", "amount"),
            F.count("*").alias("member_count"),
            F.sum(when(col("known"), col("line_count"))).alias("known_member_lines"),
        )
        .join(
            by_product.groupBy("sale_date").agg(
                F.sum("count").alias("known_product_lines")
            ),
            "sale_date",
            "left",
        )
        .fillna(0, ["known_member_lines", "known_product_lines"])
    )


def compute_table_sizes(
    tables: Mapping[str, DataFrame], keys: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each table's ``column_count``, ``row_count`` and, if ``keys`` is given, distinct ``key_count``."""
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
            *([count_distinct(keys[name]).alias("key_count")] if keys else []),
        )
        for name, df in tables.items()
    )


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every string column: null count, distinct count, length range and most frequent value.

    Each table is scanned once, and values are counted before the shuffle.
    """
    string_columns = {
        name: [column for column, dtype in df.dtypes if dtype == "string"]
        for name, df in tables.items()
    }
    frequencies = union_all(
        df.select(posexplode(array(string_columns[name])).alias("position", "value"))
        .groupBy("position", "value")
        .count()
        .withColumn("table_name", lit(name))
        for name, df in tables.items()
    )
    value, count = col("value"), col("count")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rank"), value))
    )
    profile = frequencies.groupBy("table_name", "position").agg(
        F.sum(when(value.isNull(), count)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.min(length(value)).alias("min_length"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rank"]).alias("top_count"),
    )
    metadata_rows = [
        (name, *entry)
        for name, columns in string_columns.items()
        for entry in enumerate(columns)
    ]
    columns = create_small_df(
        profile.sparkSession,
        metadata_rows,
        "table_name string, position int, column_name string",
    )
    return (
        columns.join(profile, ["table_name", "position"], "left")
        .fillna(0, ["null_count", "distinct_count"])
        .drop("position")
    )


def diff_fact_tables(backup: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the UTC dates on which two fact tables differ as multisets, with each side's unmatched line count.

    Lines are checksummed by date. Only dates with mismatched checksums are shuffled and compared
    line by line, so diffing nearly identical tables costs little more than scanning them.
    """
    signed_lines = backup.withColumn("sign", lit(-1)).unionByName(
        fact.withColumn("sign", lit(1))
    )
    signed_lines = signed_lines.drop("purchase_time")
    day = col("purchase_date")
    line_counts = _find_mismatched_days(signed_lines, day)
    candidate_lines = signed_lines.filter(day.isin(list(line_counts)) | day.isNull())
    return _surplus_by_day(
        _repartition_by_line(candidate_lines, sum(line_counts.values())), day
    )


def diff_fact_across_refresh(staged: DataFrame, id_map: DataFrame) -> DataFrame:
    """Compute :func:`diff_fact_tables` across the refresh that adds the latest delivery and restates member IDs.

    Older lines with an unchanged member ID appear on both sides and cancel out, so they are dropped
    before the shuffle. Only the latest delivery and the restated lines are compared.
    """
    latest_delivery, line_count = staged.agg(
        F.max("delivery_date"), F.count("*")
    ).first()
    before = struct(col("staged_member").alias("member"), lit(-1).alias("sign"))
    after = struct("member", lit(1).alias("sign"))
    changes = when(col("delivery_date") == lit(latest_delivery), array(after)).when(
        col("member") != col("staged_member"), array(before, after)
    )
    valid_lines = staged.filter(has_valid_sale_time()).withColumn(
        "staged_member", col("member")
    )
    restated = restate(
        valid_lines,
        id_map,
        join=lambda df, mappings, key: lookup(
            df, prepare_hash_join_table(mappings, "id-links"), key
        ),
    )
    signed_lines = restated.select(
        *(name for name in SALES.columns if name != "member"), inline(changes)
    )
    return _surplus_by_day(
        _repartition_by_line(signed_lines, line_count),
        sale_timestamp_utc().cast("date"),
    )


def _repartition_by_line(signed_lines: DataFrame, line_count: int) -> DataFrame:
    return repartition_by_row_count(
        signed_lines, signed_lines.drop("sign").columns, line_count
    )


def _find_mismatched_days(signed_lines: DataFrame, day: Column) -> dict[date, int]:
    """Return the combined line count for each day whose two sides differ in row count or either checksum."""
    values = [col(name) for name in signed_lines.drop("sign").columns]
    # xxhash64 skips nulls, so add null indicators to capture their positions.
    hash_inputs = [*values, *(value.isNull() for value in values)]
    terms = [
        lit(1),
        *(xxhash64(lit(seed), *hash_inputs).cast("decimal(20,0)") for seed in range(2)),
    ]
    deltas = array(*(F.sum(col("sign") * term) for term in terms))
    differs = exists(deltas, lambda delta: delta != 0).alias("differs")
    return dict(
        signed_lines.groupBy(day)
        .agg(F.count("*"), differs)
        .filter("differs")
        .drop("differs")
        .collect()
    )


def _surplus_by_day(signed_lines: DataFrame, utc_day: Column) -> DataFrame:
    """Aggregate net line differences per day. ``sign`` is -1 for the backup and 1 for the fact table."""
    count_delta = col("sign")
    return (
        signed_lines.groupBy(signed_lines.drop("sign").columns)
        .agg(*sum_columns("sign"))
        .filter(count_delta != 0)
        .groupBy(utc_day.alias("purchase_date"))
        .agg(
            F.sum(greatest(-count_delta, lit(0))).alias("only_in_backup"),
            F.sum(greatest(count_delta, lit(0))).alias("only_in_fact"),
            F.sum(multiply_money(col("amount"), count_delta)).alias("amount_change"),
        )
    )
