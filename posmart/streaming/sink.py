"""Sinks for the streaming jobs: one idempotent table write per micro-batch.

Spark replays the last batch after a crash. Every job here produces the same table on replay, so
no data is lost or duplicated. No job uses a watermark, because late data must always be counted.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from posmart.operators.joins import upsert
from posmart.plans.reclaim import reclaim
from posmart.session import ScratchSpace, create_empty_df
from posmart.sources.warehouse import PartitionRewrite, Table, Warehouse

BUCKET_COLUMN = "key_bucket"
# Bucket count for new tables. Existing tables keep the count they were created with.
BUCKETS_SETTING = "spark.posmart.keyBuckets"
DEFAULT_BUCKETS = "32"

_RECLAIM_INTERVAL_BATCHES = 100


class BucketedTable:
    """A table hash-partitioned by key, so that a batch rewrites only the affected buckets."""

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType, key: str):
        self._key, table = key, warehouse.table(name)
        self._count = table.notes.get(BUCKET_COLUMN) or int(
            warehouse.spark.conf.get(BUCKETS_SETTING, DEFAULT_BUCKETS)
        )
        if table.partition_by != BUCKET_COLUMN:
            df = (
                table.read()
                if table.exists
                else create_empty_df(warehouse.spark, schema)
            )
            table = table.replace(
                self._placed(df), BUCKET_COLUMN, notes={BUCKET_COLUMN: self._count}
            )
        self.table = table

    def read(self) -> DataFrame:
        return self.table.latest().read().drop(BUCKET_COLUMN)

    def fill(self, df: DataFrame, stamp: int) -> None:
        self.table = self.table.replace(
            self._placed(df),
            BUCKET_COLUMN,
            stamp=stamp,
            notes={BUCKET_COLUMN: self._count},
        )

    def update(
        self, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the rows matching ``keys_df`` with the result of applying ``transform`` to them."""
        keys_df = keys_df.select(self._key).distinct()
        affected_buckets = self.table.parts_of(self._placed(keys_df))

        def plan_rewrite(table: Table, buckets: list[str]) -> PartitionRewrite:
            df = table.read(buckets).drop(BUCKET_COLUMN)
            updated_df = df.join(keys_df, self._key, "anti").unionByName(
                transform(df.join(keys_df, self._key, "semi"))
            )
            return PartitionRewrite(
                buckets, self._placed(updated_df.select(df.columns))
            )

        self.table.rewrite(plan_rewrite, affected_buckets)

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            BUCKET_COLUMN, pmod(xxhash64(self._key), self._count).cast("int")
        )


def create_foreach_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Return a writer, ready for a trigger and ``start()``, that also periodically reclaims unused storage."""

    def process_and_reclaim(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id)
        if (batch_id + 1) % _RECLAIM_INTERVAL_BATCHES == 0:
            reclaim(warehouse.spark, warehouse.folder)

    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_and_reclaim
    )


def get_stream_id(warehouse: Warehouse, checkpoint: str) -> str:
    """Return the streaming query ID, which is stable across restarts from the same checkpoint."""
    return json.loads(warehouse.files.read_text(f"{checkpoint}/metadata"))["id"]


def upsert_streaming_totals(
    totals_df: DataFrame,
    keys: Sequence[str],
    warehouse_folder: str,
    name: str,
    checkpoint: str,
) -> DataStreamWriter:
    """Keep a table in sync with a streaming aggregate by upserting the groups updated in each batch."""
    warehouse = Warehouse(totals_df.sparkSession, warehouse_folder)
    table = warehouse.table(name).create(totals_df.schema.toNullable())

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Materialize the batch: the upsert reads it twice, but streaming state must be updated only once.
        with ScratchSpace(warehouse.spark, "totals") as scratch:
            updates_df = scratch.store(batch_df, "changed")
            table.update(lambda existing_df: upsert(existing_df, updates_df, keys))

    return create_foreach_batch_writer(
        totals_df, warehouse, checkpoint, upsert_batch
    ).outputMode("update")
