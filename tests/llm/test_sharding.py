from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import input_file_name

from posmart.llm.sharding import (
    assign_shards,
    build_hash_ring,
    hash_to_ring,
    write_shards,
)
from tests.builders import count_rows, get_executed_plan, settings
from tests.llm.corpus import build_documents_df


def build_distinct_texts_df(spark, count: int):
    return spark.range(count).selectExpr("id doc_id", "concat('text ', id) text")


def assert_shards_balanced_and_contiguous(rows, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1


def test_shard_assignment_matches_sequential_hash_ring_traversal(spark):
    docs = spark.range(1003).selectExpr(
        "id doc_id", "string(if(id % 3 = 0, -1, id % 800)) text"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = assign_shards(
            docs.withColumn("point", hash_to_ring("text")), 7, virtual_nodes=5
        ).collect()
    ring = build_hash_ring(spark, 7, 5)
    text_counts = Counter(row.text for row in rows)
    shard_sizes = Counter()
    for row in sorted(
        rows, key=lambda row: (text_counts[row.text] == 1, row.point, row.doc_id)
    ):
        start_index = bisect_left(ring, (row.point,))
        shard = next(
            shard
            for _, shard in ring[start_index:] + ring
            if shard_sizes[shard] < 143 + (shard < 2)
        )
        assert (row.shard, row.slot) == (shard, shard_sizes[shard])
        shard_sizes[shard] += 1
    assert sum(shard_sizes.values()) == 1003


@pytest.mark.parametrize(("slack", "most_moved"), [(0, 0.15), (0.25, 0.07)])
def test_adding_shard_moves_few_rows_and_respects_capacity(spark, slack, most_moved):
    docs = build_distinct_texts_df(spark, 21_000)
    before, after = (
        dict(assign_shards(docs, n, slack=slack).select("doc_id", "shard").collect())
        for n in (20, 21)
    )
    assert (
        sum(before[doc_id] != shard for doc_id, shard in after.items())
        < most_moved * 21_000
    )
    assert len(after) == 21_000 and max(Counter(after.values()).values()) <= 1000 * (
        1 + slack
    )


def test_edge_case_rows_get_unique_slots_without_python_udfs(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (None, "b"),
        (3, "twice"),
        (3, "twice"),
        (4, "long " * 300_000),
    ]
    sharded_df = assign_shards(build_documents_df(spark, rows), 10)
    assert not any(
        node in get_executed_plan(sharded_df)
        for node in ("Python", "Pandas", "Arrow", "NestedLoop", "Cartesian")
    )
    assert count_rows(sharded_df, "doc_id", "text") == Counter(rows)
    assert_shards_balanced_and_contiguous(sharded_df.collect(), 10)


def test_write_shards_colocates_duplicates_and_sorts_each_file_by_slot(spark, tmp_path):
    docs = spark.range(1000).selectExpr("id doc_id", "string(id % 900) text")
    write_shards(docs, str(tmp_path / "shards"), 6)
    rows = (
        spark.read.parquet(str(tmp_path / "shards"))
        .withColumn("file", input_file_name())
        .collect()
    )
    assert_shards_balanced_and_contiguous(rows, 6)
    assert len({(row.text, row.shard) for row in rows}) == 900
    assert all(
        row.slot < next_row.slot
        for row, next_row in zip(rows, rows[1:])
        if row.file == next_row.file
    )


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="shard"):
        assign_shards(build_distinct_texts_df(spark, 1), 0)
