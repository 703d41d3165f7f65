"""Queries that ingest and validate the landed sales files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlift.operators.mapping import summarize_files, map_columns
from starlift.plans.ingest import SalesIntake, ingest_files
from starlift.queries.inputs import (
    read_feed_lines,
    restore_feed,
    create_scratch_table,
    write_and_read_back,
)
from starlift.reports.feed import detect_duplicate_files
from starlift.session import create_scratch_folder


def ingest_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales files into an empty table, all-or-nothing per file, and return its rows."""
    sales_table = create_scratch_table(spark, "sales")
    ingest_files(spark, restore_feed(spark, data_dir), sales_table.append)
    return sales_table.read()


def ingest_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sales file and record its status and first invalid line in an audit table."""
    return write_and_read_back(
        summarize_files(map_columns(read_feed_lines(spark, data_dir))), "file_ledger"
    )


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid sales records and return the quarantined ones with their rejection reason."""
    ingestor = SalesIntake(spark, create_scratch_folder(spark, "intake"))
    ingestor.take_lines(read_feed_lines(spark, data_dir))
    return ingestor.read_quarantine()


def ingest_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sales files that were resent under another name and would load duplicate rows."""
    return detect_duplicate_files(read_feed_lines(spark, data_dir))
