"""Replay stored rows through a streaming job to backfill its tables or test checkpoint recovery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter

from posmart.session import new_scratch_folder
from posmart.sources.files import HadoopFileSystem, base_name
from posmart.sources.warehouse import COMPRESSION

StreamingJob = Callable[[DataFrame, str, str], DataStreamWriter]


def replay_stream(
    df: DataFrame, job: StreamingJob, warehouse_folder: str, waves: int = 3
) -> None:
    """Stream all rows through ``job(stream, warehouse_folder, checkpoint)`` in ``waves`` batches.

    Rows are assigned round-robin, so each batch contains late data relative to the previous one. The
    job processes one batch, stops, and restarts from its checkpoint for the next.
    """
    spark = df.sparkSession
    fs = HadoopFileSystem(spark)
    folder = new_scratch_folder(spark, "replay")
    batched_df = df.withColumn("wave", monotonically_increasing_id() % waves)
    batched_df.write.partitionBy("wave").parquet(
        f"{folder}/waiting", compression=COMPRESSION
    )
    fs.make_folder(f"{folder}/inbox")
    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    stream_df = reader.parquet(f"{folder}/inbox")
    writer = job(stream_df, warehouse_folder, f"{folder}/checkpoint").trigger(
        availableNow=True
    )
    for batch_folder in fs.entries(f"{folder}/waiting"):
        if not fs.rename(batch_folder, f"{folder}/inbox/{base_name(batch_folder)}"):
            raise OSError(f"Could not move {batch_folder} into the stream's inbox.")
        writer.start().awaitTermination()
