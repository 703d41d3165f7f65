"""Helpers to read the built-in queries' input tables and restore files from the line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlift.operators.records import FILE_KEY
from starlift.operators.watermark import get_max_value
from starlift.plans.silver import to_silver
from starlift.session import create_scratch_folder
from starlift.sources.catalog import Catalog
from starlift.sources.lines import write_files
from starlift.sources.snapshots import SnapshotTable

# Last delivery included in the initial load, for queries that load twice.
FIRST_RUN_DELIVERIES = 9


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_source_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_cars_data")


def read_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all source rows and add the silver columns, for queries that start from silver."""
    return to_silver(read_source_sales(spark, data_dir))


def filter_through_delivery(
    sales: DataFrame, load_no: int = FIRST_RUN_DELIVERIES
) -> DataFrame:
    """Return the sales from deliveries up to and including ``load_no``."""
    return sales.where(F.col("load_no") <= load_no)


def filter_after_delivery(
    sales: DataFrame, load_no: int = FIRST_RUN_DELIVERIES
) -> DataFrame:
    return sales.where(F.col("load_no") > load_no)


def read_stored_watermark(spark: SparkSession, data_dir: str) -> str | None:
    """Return the highest stored watermark. The control table may have zero or multiple rows."""
    return get_max_value(read_table(spark, data_dir, "water_table"), "last_load")


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_feed_lines")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def read_export_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    return Catalog.from_table(read_table(spark, data_dir, "schema_catalog"))


def restore_feed(spark: SparkSession, data_dir: str) -> str:
    """Write the sales CSV files to a new landing folder and return its path."""
    folder = create_scratch_folder(spark, "feed")
    write_files(read_feed_lines(spark, data_dir), folder)
    return folder


def restore_exports(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> str:
    """Write one dataset's export files, or all files and their catalog, to a new folder."""
    folder = create_scratch_folder(spark, "exports")
    lines = export_lines(spark, data_dir)
    if dataset is None:
        read_export_catalog(spark, data_dir).write(spark, folder)
    else:
        lines = lines.where(F.col("dataset") == dataset)
    write_files(lines, folder, FILE_KEY)
    return folder


def create_scratch_table(spark: SparkSession, name: str) -> SnapshotTable:
    return SnapshotTable(spark, create_scratch_folder(spark, name))


def write_and_read_back(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new scratch table and read it back."""
    return create_scratch_table(df.sparkSession, name).overwrite(df).read()
