"""Ingest landed sales CSV files, either all-or-nothing per file or per record with a quarantine."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlift.operators.lookup import keyed_from_names, semi_join
from starlift.operators.mapping import summarize_files, map_columns
from starlift.session import (
    checkpoint_with_metrics,
    create_local_df,
    staged,
    get_table_codec,
)
from starlift.sources import filesystem
from starlift.sources.feeds import SALES_FEED, Feed
from starlift.sources.lines import (
    FinishedFiles,
    TextFile,
    list_files,
    numbered_lines,
    report_hidden_files,
)
from starlift.sources.outputs import ACCEPTED, REJECTED, read_outputs, write_outputs
from starlift.sources.sales import SalesSource

log = logging.getLogger(__name__)

_QUARANTINE_SCHEMA = (
    "line_no bigint, reason string, bad_column string, line_text string"
)


@dataclass(frozen=True)
class _ValidationResult:
    """Typed records, a per-file status report, and a receipt (idempotency key) per valid file."""

    records: DataFrame
    ledger: DataFrame
    receipts: dict[str, str]

    def records_of(self, file_names: Iterable[str]) -> DataFrame:
        spark = self.records.sparkSession
        return semi_join(
            self.records, keyed_from_names(spark, list(file_names), "file_name")
        )


def ingest_files(
    spark: SparkSession,
    folder: str,
    append: Callable[[DataFrame], object],
    file_names: Sequence[str] | None = None,
    feed: Feed = SALES_FEED,
) -> DataFrame:
    """Append the named files in ``folder`` (all by default), loading each fully or not at all.

    All files are validated before any row is passed to ``append``, and an invalid file doesn't
    block the others. Rows contain ``file_name`` and the feed's columns. This is not idempotent:
    every call appends the rows again. Returns the per-file status report.
    """
    with _parse_and_validate(
        spark, _select_files(spark, folder, file_names), feed
    ) as result:
        append(result.records_of(result.receipts))
    return result.ledger


def ingest_feeds(
    spark: SparkSession,
    feeds: Mapping[str, Feed],
    append: Callable[[DataFrame], object],
) -> DataFrame:
    """Ingest each folder's feed like ``ingest_files``, combining all rows into a single append.

    The rows and the status report include a ``feed`` column. Columns that a feed doesn't map are
    null in its rows.
    """
    with ExitStack() as stack:
        feed_outputs = []
        for folder, feed in feeds.items():
            files = _select_files(spark, folder, None)
            result = stack.enter_context(_parse_and_validate(spark, files, feed))
            valid_df, feed_col = result.records_of(result.receipts), F.lit(
                feed.name
            ).alias("feed")
            feed_outputs.append(
                (valid_df.select(feed_col, "*"), result.ledger.select(feed_col, "*"))
            )
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        records_df, report_df = (
            reduce(union, dfs) for dfs in zip(*feed_outputs, strict=True)
        )
        append(records_df)
    return report_df


def ingest_files_idempotent(
    source: SalesSource,
    folder: str,
    processed_files: FinishedFiles,
    file_names: Sequence[str] | None = None,
    feed: Feed = SALES_FEED,
) -> DataFrame:
    """Ingest like ``ingest_files``, but append each combination of file name and content only once.

    The source commits a receipt (name and content hash) together with the rows, so neither an
    interruption nor a changed modification time can duplicate a sale. The same content under a
    different name counts as a new file, and failed files are retried. ``processed_files`` is only
    an optimization that avoids rereading unchanged files.
    """
    files = processed_files.pending(
        _select_files(processed_files.journal.spark, folder, file_names)
    )
    with _parse_and_validate(
        processed_files.journal.spark, files, feed, by_content=True
    ) as result:
        existing_receipts = source.receipts()
        new_receipts = {
            name: receipt
            for name, receipt in result.receipts.items()
            if receipt not in existing_receipts
        }
        if new_receipts or not existing_receipts:
            source.append(result.records_of(new_receipts), list(new_receipts.values()))
    processed_files.add([file for file in files if file.name in result.receipts])
    return result.ledger


def validate_files(
    spark: SparkSession,
    folder: str,
    file_names: Sequence[str] | None = None,
    feed: Feed = SALES_FEED,
) -> DataFrame:
    """Return the status report that ``ingest_files`` would produce, without loading any data."""
    with _parse_and_validate(
        spark, _select_files(spark, folder, file_names), feed
    ) as result:
        return result.ledger


@contextmanager
def _parse_and_validate(
    spark: SparkSession, files: Sequence[TextFile], feed: Feed, by_content: bool = False
) -> Iterator[_ValidationResult]:
    """Parse files once and log failures. The records are only available inside the ``with`` block.

    A receipt is the file name, plus hashes of all lines if ``by_content`` is set. Hashing is opt-in
    because hashes don't compress and significantly increase the size of the staged data.
    """
    seeds = (1, 2) if by_content else ()
    hash_cols = {
        f"_hash_{seed}": F.xxhash64(F.lit(seed), "line_no", "line_text")
        for seed in seeds
    }
    audit_cols = hash_cols | {
        "line_no": F.when(F.isnotnull("reason"), F.col("line_no"))
    }
    codec = get_table_codec(spark)
    receipt = F.concat_ws(":", *map(F.bit_xor, hash_cols), "file_name")
    # Safe to collect: one outcome per file, so the size is bounded by the folder listing.
    outcomes = F.collect_list(
        F.struct("file_name", "status", "first_bad_line", "receipt")
    )
    with (
        numbered_lines(
            spark, [file for file in files if not file.is_hidden]
        ) as lines_df,
        staged(
            map_columns(lines_df, feed).withColumns(audit_cols).drop("line_text"), codec
        ) as mapped_df,
    ):
        report_df = summarize_files(mapped_df, receipt=receipt)
        report_df, metrics = checkpoint_with_metrics(
            report_df, outcomes=F.to_json(outcomes)
        )
        if hidden_file_rows := [
            (name, "hidden_name") for name in report_hidden_files(files)
        ]:
            skipped_df = create_local_df(
                spark, hidden_file_rows, "file_name string, status string"
            )
            report_df = report_df.unionByName(skipped_df, allowMissingColumns=True)
        records_df = mapped_df.where("is_record").select(
            "file_name", *feed.schema.names
        )
        receipts = _build_valid_file_receipts(json.loads(metrics["outcomes"]), feed)
        yield _ValidationResult(records_df, report_df.drop("receipt"), receipts)


def _build_valid_file_receipts(outcomes: Iterable[dict], feed: Feed) -> dict[str, str]:
    receipts = {}
    for outcome in outcomes:
        name = outcome["file_name"]
        status = outcome["status"]
        first_bad_line = outcome.get("first_bad_line")
        if status == "ok":
            receipts[name] = outcome["receipt"]
        else:
            location = f" from line {first_bad_line}" if first_bad_line else ""
            log.warning(
                "feed %s: %s was not loaded: %s%s", feed.name, name, status, location
            )
    return receipts


def _select_files(
    spark: SparkSession, folder: str, names: Sequence[str] | None
) -> list[TextFile]:
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"there is no landing folder {folder}")
    files = {file.name: file for file in list_files(spark, folder)}
    missing = sorted(set(names or ()) - files.keys())
    if missing:
        raise FileNotFoundError(f"{folder} lacks {', '.join(missing)}")
    return [files[name] for name in (files if names is None else dict.fromkeys(names))]


@dataclass(frozen=True)
class SalesIntake:
    """Loads sales files into two tables under ``folder``: valid records and quarantined records.

    Valid records are loaded even if their file has errors. Re-ingesting a file replaces its rows.
    """

    spark: SparkSession
    folder: str
    feed: Feed = SALES_FEED

    def take_files(self, files: Sequence[TextFile]) -> None:
        with numbered_lines(self.spark, files) as lines_df:
            self.take_lines(lines_df)

    def take_lines(self, lines_df: DataFrame) -> None:
        """Ingest the numbered lines of complete files. Only rejected records keep the raw line."""
        raw_cols = [
            F.when(F.isnotnull("reason"), F.col(c)).alias(c)
            for c in ("line_no", "line_text")
        ]
        columns = [*self.feed.schema.names, "reason", "bad_column", *raw_cols]
        write_outputs(map_columns(lines_df, self.feed), self.folder, "parquet", columns)

    def read_sales(self) -> DataFrame:
        return read_outputs(
            self.spark, self.folder, ACCEPTED, "parquet", self.feed.schema
        )

    def read_quarantine(self) -> DataFrame:
        schema = StructType.fromDDL(_QUARANTINE_SCHEMA)
        return read_outputs(self.spark, self.folder, REJECTED, "parquet", schema)
