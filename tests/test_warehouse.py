from datetime import UTC, date, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from posmart.session import run_concurrently, create_small_df
from posmart.sources.warehouse import MissingTableError, PartitionRewrite, Warehouse
from tests.builders import count_rows

MONDAY = "2024-07-01"
TUESDAY = "2024-07-02"
WEDNESDAY = "2024-07-03"


@pytest.fixture
def rows(spark):
    def build_df(*pairs):
        return create_small_df(
            spark, [(date.fromisoformat(day), n) for day, n in pairs], "day date, n int"
        )

    return build_df


@pytest.fixture
def table(warehouse, rows):
    return warehouse.table("t").replace(
        rows((MONDAY, 1), (TUESDAY, 2), (TUESDAY, 2)), "day"
    )


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(MissingTableError, match="no table t"):
        warehouse.read("t")


def test_empty_table_preserves_schema(warehouse, rows):
    warehouse.table("t").create(rows().schema, "day")
    assert warehouse.read("t").dtypes == [("day", "date"), ("n", "int")]
    assert warehouse.read("t").isEmpty()


def test_create_is_noop_for_existing_table(table, rows):
    assert table.warehouse.table("t", 0).create(rows((MONDAY, 9))) == table


def test_self_overwrite_preserves_reader_snapshot(table):
    table.replace(table.read().withColumn("n", col("n") * 10), "day")
    assert count_rows(table.latest().read(), "n") == {10: 1, 20: 2}
    assert count_rows(table.read(), "n") == {1: 1, 2: 2}


def test_failed_write_leaves_table_unchanged(table):
    failing_expr = when(col("n") == 2, raise_error("stop")).otherwise(col("n"))
    with pytest.raises(SparkRuntimeException):
        table.replace(table.read().withColumn("n", failing_expr), "day", clustered=True)
    assert table.latest() == table
    assert count_rows(table.read(), "n") == {1: 1, 2: 2}


def test_replace_days_adds_and_drops_only_specified_partitions(table, rows):
    updated_table = table.replace_days(rows((WEDNESDAY, 3)), {TUESDAY: 1, WEDNESDAY: 2})
    assert count_rows(updated_table.read(), "n") == {1: 1, 3: 1}
    assert set(updated_table.parts) == {MONDAY, WEDNESDAY}
    assert updated_table.parts[MONDAY] == table.parts[MONDAY]


def test_write_with_stale_stamp_is_ignored(table, rows):
    table.replace_days(rows(), {TUESDAY: 5})
    partially_updated_table = table.replace_days(
        rows((MONDAY, 7), (TUESDAY, 8)), {MONDAY: 3, TUESDAY: 4}
    )
    assert count_rows(partially_updated_table.read(), "n") == {7: 1}
    table.replace(rows((MONDAY, 5)), stamp=5)
    assert count_rows(table.replace(rows((MONDAY, 4)), stamp=4).read(), "n") == {5: 1}


def test_rebuild_from_stale_source_does_not_overwrite_newer_data(table, rows):
    newer_source = table.append(rows((MONDAY, 3)))
    derived_table = table.warehouse.table("derived")
    derived_table.rebuild_from(newer_source, newer_source.read())
    assert derived_table.rebuild_from(table, table.read()).read().count() == 4


def test_rebuild_proceeds_when_source_is_recreated(table, rows):
    newer_source = table.append(rows((MONDAY, 3)))
    derived_table = table.warehouse.table("derived")
    derived_table.rebuild_from(newer_source, newer_source.read())
    recreated_source = table.warehouse.table("remade").create(rows((MONDAY, 9)))
    assert count_rows(
        derived_table.rebuild_from(recreated_source, recreated_source.read()).read(),
        "n",
    ) == {9: 1}


def test_append_is_idempotent_per_writer_and_batch(table, rows):
    for writer_id, batch_id in [("a", 0), ("a", 0), ("a", 1), ("b", 0)]:
        table.append(rows((MONDAY, 5)), once=(writer_id, batch_id))
    assert count_rows(table.latest().read(), "n")[5] == 3


def test_concurrent_appends_all_commit(spark, table, rows):
    run_concurrently(
        spark, [partial(table.append, rows((MONDAY, n))) for n in range(10, 18)]
    )
    assert set(count_rows(table.latest().read(), "n")) == {1, 2, *range(10, 18)}


def test_rewrite_retries_only_concurrently_modified_partitions(table, rows):
    days_per_attempt = []

    def negate(snapshot, days):
        if not days_per_attempt:
            table.replace_days(
                rows((TUESDAY, 5), (WEDNESDAY, 6)), {TUESDAY: 1, WEDNESDAY: 2}
            )
        days_per_attempt.append(days)
        return PartitionRewrite(days, snapshot.read(days).withColumn("n", -col("n")))

    assert count_rows(table.rewrite(negate).read(), "n") == {-1: 1, -5: 1, -6: 1}
    assert days_per_attempt == [[MONDAY, TUESDAY], [TUESDAY, WEDNESDAY]]


def test_external_data_is_read_in_place_and_never_modified(
    spark, warehouse, rows, tmp_path
):
    original_df = rows((MONDAY, 1), (TUESDAY, 2))
    external_path = str(tmp_path / "elsewhere")
    original_df.write.parquet(external_path)
    external_table = warehouse.table("t").adopt(external_path, original_df.schema)
    assert count_rows(
        external_table.partitioned("day").drop_days_before(TUESDAY).read(), "n"
    ) == {2: 1}
    assert count_rows(spark.read.parquet(external_path)) == count_rows(original_df)


def test_drop_days_before_raises_on_unpartitioned_table(warehouse, rows):
    with pytest.raises(ValueError, match="not partitioned"):
        warehouse.table("t").create(rows((WEDNESDAY, 1))).drop_days_before(TUESDAY)


def test_unused_folders_excludes_folders_referenced_by_retained_versions(table, rows):
    updated_table = table.replace_days(rows((TUESDAY, 5)), {TUESDAY: 1})
    now = datetime.now(UTC)
    first_version_path = f"{table.warehouse.folder}/t/versions/0000000001"
    assert updated_table.unused_folders(1, now) == [
        first_version_path,
        *table.folders([TUESDAY]),
    ]
    assert updated_table.unused_folders(2, now) == []
    assert updated_table.unused_folders(1, now, pinned=1) == []
    assert updated_table.unused_folders(1, now - timedelta(hours=1)) == []


def test_append_compacts_partition_at_folder_limit(table, rows, monkeypatch):
    monkeypatch.setattr("posmart.sources.warehouse._MAX_FOLDERS", 3)
    for n in range(10, 16):
        assert len(table.append(rows((MONDAY, n))).parts[MONDAY]) < 3
    assert count_rows(table.latest().read(), "n") == {1: 1, 2: 2} | dict.fromkeys(
        range(10, 16), 1
    )
    assert table.latest().parts[TUESDAY] == table.parts[TUESDAY]


def test_compaction_rewrites_entire_partition_regardless_of_folder_sizes(
    spark, warehouse, rows, monkeypatch
):
    monkeypatch.setattr("posmart.sources.warehouse._MAX_FOLDERS", 3)
    large_df = spark.range(20_000).selectExpr(f"date'{MONDAY}' day", "int(id) n")
    table = (
        warehouse.table("t")
        .replace(large_df, "day")
        .append(rows((MONDAY, -1)))
        .append(rows((MONDAY, -2)))
    )
    assert len(table.parts[MONDAY]) == 1
    assert count_rows(table.read(), "n") == dict.fromkeys(range(-2, 20_000), 1)


def test_warehouse_path_supports_special_characters(spark, rows, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a b,c%20[倉庫]"))
    warehouse.table("t").replace(rows((MONDAY, 1), (TUESDAY, 2)), "day")
    assert count_rows(warehouse.read("t"), "n") == {1: 1, 2: 1}
    assert [table.name for table in warehouse.tables()] == ["t"]
