"""Read and write text files as DataFrames of lines.

A *file* is either a plain file or a ``file_name=<name>`` folder of part files. The latter lets
multiple tasks write one large file in parallel. Part files are ordered by name length and then by
name, so that ``part-100000`` follows ``part-99999``.

*Lines* are rows with ``file_name``, ``line_text`` and a column that orders them within the file:
``line_no``, or ``position`` when numbering the lines isn't worth an extra pass.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlift.operators.lookup import materialize_keyed, lookup
from starlift.session import create_local_df, staged, get_table_codec
from starlift.sources import filesystem
from starlift.sources.journal import Journal
from starlift.sources.partitions import parse_partition_value

log = logging.getLogger(__name__)

PARTS_FOLDER_PREFIX = "file_name="

_SCANNED_LINES_SCHEMA = "file_name string, position struct<piece: string, split: bigint, row: bigint>, line_text string"


class TextFile(NamedTuple):
    """File location and metadata. ``pieces`` is the part file count, or None for a plain file."""

    name: str
    path: str
    size: int
    modified: int
    pieces: int | None

    @property
    def is_hidden(self) -> bool:
        """Whether the file name has a hidden prefix that prevents Spark from reading it."""
        return self.pieces is None and self.name.startswith(filesystem.HIDDEN_PREFIXES)


@dataclass(frozen=True)
class FinishedFiles:
    """Tracks the files that a job has already processed.

    A file is pending again if it has since changed or was processed with different ``settings``.
    """

    journal: Journal
    settings: tuple[str, ...] = ()

    def pending(self, files: Sequence[TextFile]) -> list[TextFile]:
        fingerprints = {}
        for entry in self.journal.entries():
            fingerprints.update(entry)
        return [
            file for file in files if fingerprints.get(file.name) != self._note(file)
        ]

    def add(self, files: Sequence[TextFile]) -> None:
        if files:
            self.journal.append({file.name: self._note(file) for file in files})

    def _note(self, file: TextFile) -> list:
        return [file.size, file.modified, *self.settings]


def list_files(
    spark: SparkSession, folder: str, prefix: str | tuple[str, ...] = ""
) -> list[TextFile]:
    """List the files directly in ``folder`` whose names start with ``prefix``, sorted by name."""
    return filter_files(spark, filesystem.list_input(spark, folder), prefix)


def filter_files(
    spark: SparkSession,
    entries: Iterable[filesystem.FileEntry],
    prefix: str | tuple[str, ...] = "",
) -> list[TextFile]:
    """Return the files among ``entries`` whose names start with ``prefix``, sorted by name."""
    files = []
    for entry in entries:
        name = (
            parse_partition_value(entry.name, "file_name")
            if entry.is_folder
            else entry.name
        )
        if not name.startswith(prefix):
            continue
        if not entry.is_folder:
            files.append(TextFile(name, entry.path, entry.size, entry.modified, None))
        elif entry.name.startswith(PARTS_FOLDER_PREFIX):
            parts = filesystem.list_folder(spark, entry.path)
            size = sum(part.size for part in parts)
            modified = max((part.modified for part in parts), default=0)
            files.append(TextFile(name, entry.path, size, modified, len(parts)))
    return sorted(files)


def report_hidden_files(files: Sequence[TextFile]) -> list[str]:
    """Log a warning for each hidden file, which Spark won't read, and return their names."""
    names = [file.name for file in files if file.is_hidden]
    for name in names:
        log.warning(
            "%s was not loaded: hidden_name; rename it without the leading sign", name
        )
    return names


def report_hidden_files_in_folder(spark: SparkSession, folder: str) -> list[str]:
    """Run ``report_hidden_files`` on the files directly in ``folder``."""
    return report_hidden_files(
        filter_files(spark, filesystem.list_hidden(spark, folder))
    )


def scan_lines(
    spark: SparkSession, files: Sequence[TextFile], in_order: bool = False
) -> DataFrame:
    """Read files from one folder as lines with ``position``. Large files are read in parallel.

    An empty file produces one empty line, so that every file appears in the result. With
    ``in_order``, lines are partitioned as in ``partition_in_file_order``. Spark already reads the
    splits of a single physical file in that order, so only multipart files need the shuffle.
    """
    if hidden_names := [file.name for file in files if file.is_hidden]:
        raise ValueError(
            f"Spark can't read {', '.join(hidden_names)}: rename without the leading sign"
        )
    plain_files = [file for file in files if file.size and file.pieces is None]
    multipart_files = [file for file in files if file.size and file.pieces]
    empty_file_rows = [(file.name, ("", 0, 0), "") for file in files if not file.size]

    scans = []
    if plain_files:
        encoded_name = F.col("_metadata.file_name")
        decoded_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
        text_df = spark.read.text(_escape_paths(plain_files), lineSep="\n")
        scans.append(
            _to_lines(
                text_df,
                F.when(encoded_name.contains("%"), decoded_name).otherwise(
                    encoded_name
                ),
            )
        )
    if multipart_files:
        reader = spark.read.schema("value string, file_name string")
        reader = reader.option("basePath", multipart_files[0].path.rsplit("/", 1)[0])
        text_df = reader.text(_escape_paths(multipart_files), lineSep="\n")
        lines_df = _to_lines(text_df, F.coalesce("file_name", F.lit("")))
        needs_shuffle = in_order and any(file.pieces > 1 for file in multipart_files)
        scans.append(partition_in_file_order(lines_df) if needs_shuffle else lines_df)
    if empty_file_rows or not scans:
        scans.append(create_local_df(spark, empty_file_rows, _SCANNED_LINES_SCHEMA))
    return reduce(DataFrame.unionByName, scans)


def _escape_paths(files: Sequence[TextFile]) -> list[str]:
    return [filesystem.escape_glob(file.path) for file in files]


def _to_lines(text_df: DataFrame, file_name: Column) -> DataFrame:
    position = F.struct(
        F.col("_metadata.file_name").alias("piece"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
    )
    return text_df.select(
        file_name.alias("file_name"),
        position.alias("position"),
        F.col("value").alias("line_text"),
    )


@contextmanager
def numbered_lines(
    spark: SparkSession, files: Sequence[TextFile]
) -> Iterator[DataFrame]:
    """Yield the lines of files from one folder, with a 1-based ``line_no``.

    A line's number is its position in its split plus the line count of the file's earlier splits,
    so no file has to go through a single task. The scan is staged first, so that later passes see
    the same splits and content even if the cluster scales down or a file is replaced. The
    DataFrame is valid only inside the context.
    """
    split_keys = ["file_name", "piece", "split"]
    cumulative_window = Window.partitionBy("file_name").orderBy(
        F.length("piece"), "piece", "split"
    )
    lines_df = scan_lines(spark, files).select("file_name", "position.*", "line_text")
    with staged(lines_df, get_table_codec(spark)) as staged_df:
        offsets_df = (
            staged_df.groupBy(*split_keys)
            .agg(F.count("*").alias("lines"), F.max("row").alias("last_row"))
            .select(
                *split_keys,
                (F.sum("lines").over(cumulative_window) - F.col("last_row")).alias(
                    "shift"
                ),
            )
        )
        yield lookup(staged_df, materialize_keyed(offsets_df, *split_keys)).select(
            "file_name", (F.col("row") + F.col("shift")).alias("line_no"), "line_text"
        )


def get_order_column(lines_df: DataFrame) -> str:
    """Return the name of the column that orders lines within a file."""
    return "line_no" if "line_no" in lines_df.columns else "position"


def partition_in_file_order(
    lines_df: DataFrame, partition_cols: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Range-partition lines so that the written part files preserve line order."""
    return lines_df.repartitionByRange(*partition_cols, get_order_column(lines_df))


def write_files(
    lines_df: DataFrame, folder: str, partition_cols: Sequence[str] = ("file_name",)
) -> None:
    """Append lines to ``folder`` as partitioned text files, preserving line order."""
    sorted_df = partition_in_file_order(lines_df, partition_cols).sortWithinPartitions(
        *partition_cols, get_order_column(lines_df)
    )
    sorted_df.select(*partition_cols, "line_text").write.partitionBy(
        *partition_cols
    ).mode("append").text(folder)
