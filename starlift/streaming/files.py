"""Exactly-once streaming ingestion of CSV files.

Headers and line numbers require whole-file reads, so the stream only discovers new paths and each
micro-batch reads them with the batch code. Each file has its own output, which a replay overwrites,
so writes are idempotent. Move files into the landing folder only once they are fully written.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starlift.model import DATA_FILE_PREFIX
from starlift.plans.ingest import SalesIntake
from starlift.plans.typed_conversion import TypedConversion
from starlift.sources import filesystem
from starlift.sources.lines import (
    PARTS_FOLDER_PREFIX,
    TextFile,
    filter_files,
    report_hidden_files_in_folder,
)
from starlift.streaming.runner import (
    UNLIMITED_FILE_AGE,
    FILES_PER_BATCH,
    start_foreach_batch,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_ingest_stream(
    ingestor: SalesIntake,
    landing_path: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest sales files as they arrive, reporting hidden files at startup and after each batch."""

    def ingest_files(files: list[TextFile]) -> None:
        ingestor.take_files(files)
        report_hidden_files_in_folder(ingestor.spark, landing_path)

    report_hidden_files_in_folder(ingestor.spark, landing_path)
    paths_df = _read_path_stream(ingestor.spark, landing_path, files_per_batch)
    return start_foreach_batch(
        paths_df,
        _make_batch_handler(ingest_files, landing_path),
        ingestor.folder,
        interval,
    )


def start_conversion_stream(
    conversion: TypedConversion,
    landing_path: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Convert data files as they arrive in a dataset's landing folder, ignoring other files."""
    paths_df = _read_path_stream(conversion.spark, landing_path, files_per_batch)
    batch_handler = _make_batch_handler(
        conversion.convert_files, landing_path, DATA_FILE_PREFIX
    )
    return start_foreach_batch(paths_df, batch_handler, conversion.folder, interval)


def _read_path_stream(
    spark: SparkSession, landing_path: str, files_per_batch: int
) -> DataFrame:
    """Stream new file paths, at most ``files_per_batch`` per batch, without reading the content."""
    files_df = spark.readStream.load(
        landing_path,
        format="binaryFile",
        schema=_BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    return files_df.select("_metadata.file_path")


def _make_batch_handler(
    process_files: Callable[[list[TextFile]], None], landing_path: str, prefix: str = ""
) -> Callable[[DataFrame, int], None]:
    """Build a batch handler for new files directly under ``landing_path`` that match ``prefix``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        folder = filesystem.qualify_path(spark, landing_path)
        paths = {
            _get_logical_file_path(unquote(path)) for (path,) in batch_df.collect()
        }
        entries = [filesystem.get_entry(spark, path) for path in paths]
        top_level_entries = [
            entry for entry in entries if entry.path == f"{folder}/{entry.name}"
        ]
        if files := filter_files(spark, top_level_entries, prefix):
            process_files(files)

    return process_batch


def _get_logical_file_path(path: str) -> str:
    """Return the parent folder for a part file, or the path itself otherwise."""
    parent = path.rsplit("/", 1)[0]
    return parent if parent.rsplit("/", 1)[-1].startswith(PARTS_FOLDER_PREFIX) else path
