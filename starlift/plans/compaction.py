"""Compact the small files produced by bronze loads and by merges into partitioned tables.

Bronze is clustered by date ID. Rows retain their batch name, so compaction is transparent to silver
and gold, which track the batches they have processed. A single journal entry commits the new files.
The old files are left intact, so they serve reads until the commit and in-flight readers after it.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlift.functions.sizes import total_bytes
from starlift.plans.bronze import Bronze
from starlift.session import observe
from starlift.sources import filesystem
from starlift.sources.snapshots import SnapshotTable

TARGET_FILE_BYTES = 256 * 1024 * 1024

# Approximate limit on the in-memory size of the rows sorted by one task.
SORT_BYTES = 256 * 1024 * 1024


class CompactionReport(NamedTuple):
    """Counts and total sizes of the replaced files and their replacements."""

    files_before: int = 0
    bytes_before: int = 0
    files_after: int = 0
    bytes_after: int = 0


def compact(
    bronze: Bronze, target_bytes: int = TARGET_FILE_BYTES, skip_latest: int = 1
) -> CompactionReport:
    """Rewrite all but the ``skip_latest`` newest batches into files of about ``target_bytes``.

    Date ranges of compacted files overlap only at their boundaries. Previously compacted data is
    rewritten only if the new rows overlap its date range, so rerunning is a no-op.
    """
    if target_bytes < 1:
        raise ValueError("the target size must be positive")
    amendments = bronze.amendments()
    batches = bronze.batches()
    date_bounds = {"first": F.min("date_id"), "last": F.max("date_id")}
    uncompacted = (
        bronze.stored(sorted(set(batches) - set(amendments.compacted_batches)))
        .groupBy("batch")
        .agg(
            F.max("load_no").alias("load_no"),
            *(c.alias(name) for name, c in date_bounds.items()),
        )
        .orderBy(F.desc("load_no"), F.desc("last"), "batch")
        .collect()[skip_latest:]
    )
    if not uncompacted:
        return CompactionReport()

    dates = [
        date
        for batch in uncompacted
        for date in (batch.first, batch.last)
        if date is not None
    ]
    overlapping = {
        folder: entry
        for folder, entry in amendments.compacted.items()
        if dates
        and entry["last"]
        and entry["first"] < max(dates)
        and min(dates) < entry["last"]
    }
    batch_names = [batch.batch for batch in uncompacted]
    stats_before = _get_file_stats(
        bronze.spark, bronze.folder, [*batch_names, *overlapping]
    )
    batch_names += [
        name
        for entry in overlapping.values()
        for name in entry["batches"]
        if name in batches
    ]

    df = _repartition_by_date(
        bronze.stored(batch_names).drop("file"),
        math.ceil(stats_before[1] / target_bytes),
    )
    observed_df, observation = observe(df, **date_bounds)
    folder = f"compacted-{uuid.uuid4().hex}"
    observed_df.write.parquet(f"{bronze.folder}/{folder}", compression="snappy")

    unchanged = {
        name: entry
        for name, entry in amendments.compacted.items()
        if name not in overlapping
    }
    bronze.amend(
        amendments,
        compacted=unchanged | {folder: {"batches": batch_names, **observation.get}},
    )
    return CompactionReport(
        *stats_before, *_get_file_stats(bronze.spark, bronze.folder, [folder])
    )


def _repartition_by_date(df: DataFrame, num_files: int) -> DataFrame:
    """Range-partition by date, with one partition per output file.

    A file's rows are many times larger in memory than on disk, so they are sorted in smaller
    ranges. The task that writes the file only concatenates those ranges, in arrival order.
    """
    size_bytes = df.agg(total_bytes(df.schema)).first()[0]
    ranges_per_file = max(math.ceil(size_bytes / num_files / SORT_BYTES), 1)
    # The tiebreaker key lets a skewed date span several ranges, even if its rows are identical.
    sorted_df = (
        df.withColumn("place", F.monotonically_increasing_id())
        .repartitionByRange(num_files * ranges_per_file, "date_id", "place")
        .drop("place")
        .sortWithinPartitions("date_id")
    )
    if ranges_per_file == 1:
        return sorted_df
    file_id = (F.spark_partition_id() / ranges_per_file).cast("int")
    return (
        sorted_df.withColumn("file", file_id)
        .repartitionById(num_files, "file")
        .drop("file")
    )


def list_compacted_batch_folders(bronze: Bronze) -> list[str]:
    """List the batch folders superseded by compacted files, for use by a retention job."""
    folders = sorted(
        f"{bronze.folder}/{name}" for name in bronze.amendments().compacted_batches
    )
    return [folder for folder in folders if filesystem.exists(bronze.spark, folder)]


def compact_partitions(
    table: SnapshotTable, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionReport:
    """Compact each partition's folders under ``target_bytes`` into one and publish a new snapshot.

    Larger folders are not read, so cost scales with the data appended by merges, not the full
    history. Rows and metadata are unchanged. Reruns and unpartitioned tables create no snapshot.
    """
    base = table.current()
    if base is None or base.section_by is None or base.section_by != table.section_by:
        return CompactionReport()
    folders_by_partition = defaultdict(list)
    for folder in base.folders:
        folders_by_partition[folder.split("/")[1]].append(folder)

    to_compact = {}
    for folders in (
        folders for folders in folders_by_partition.values() if len(folders) > 1
    ):
        folder_stats = {
            folder: _get_file_stats(table.spark, table.path, [folder])
            for folder in folders
        }
        small_folders = {
            folder: stats
            for folder, stats in folder_stats.items()
            if stats[1] < target_bytes
        }
        if len(small_folders) > 1:
            to_compact |= small_folders
    if not to_compact:
        return CompactionReport()
    snapshot = table.publish(
        base.read(list(to_compact)), base, to_compact, **base.notes
    )
    stats_before = map(sum, zip(*to_compact.values(), strict=True))
    return CompactionReport(
        *stats_before, *_get_file_stats(table.spark, table.path, snapshot.new_folders())
    )


def _get_file_stats(
    spark: SparkSession, parent: str, folders: Iterable[str]
) -> tuple[int, int]:
    listings = (
        filesystem.list_folder(spark, f"{parent}/{folder}") for folder in folders
    )
    sizes = [file.size for listing in listings for file in listing]
    return len(sizes), sum(sizes)
