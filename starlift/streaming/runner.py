"""Streaming query helpers. By default, a query processes the available data and then stops."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starlift.model import DELIVERED_SALE_SCHEMA
from starlift.sources.lines import report_hidden_files_in_folder

FILES_PER_BATCH = 10_000

# Each micro-batch adds a folder to every partition it writes, so compact after this many batches.
BATCHES_PER_COMPACTION = 50

# By default, Spark skips files over a week older than the newest one it has seen. Moved files keep
# their modification time, so they could be missed.
UNLIMITED_FILE_AGE = "36500d"


def read_sales_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream sales from the Parquet files in ``folder`` and report any hidden files there."""
    report_hidden_files_in_folder(spark, folder)
    reader = spark.readStream.schema(DELIVERED_SALE_SCHEMA)
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.parquet(folder)


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``folder``, next to its output tables.

    With an ``interval`` such as '1 minute' it keeps running. A restart resumes from the checkpoint.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/_progress")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. After a failure, the last micro-batch is replayed."""
    return start(stream_df.writeStream.foreachBatch(batch_handler), folder, interval)
