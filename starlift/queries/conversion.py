"""Converting the retail exports from CSV to JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlift.model import RETAIL_SCHEMAS
from starlift.operators.records import FILE_KEY, filter_data_lines
from starlift.plans.convert import (
    convert_datasets,
    convert_lines,
    count_output,
    list_data_files,
    reports_to_df,
)
from starlift.plans.typed_conversion import TypedConversion
from starlift.queries.inputs import read_export_catalog, export_lines, restore_exports
from starlift.session import create_scratch_folder

SELECTED_DATASETS = '["orders", "refunds", "products", "shipments"]'

# The retail catalog incorrectly declares this customer id column as a timestamp.
TYPE_CORRECTIONS = {"orders": {"order_customer_id": "integer"}}


def build_retail_conversion(
    spark: SparkSession, dataset: str, numbered: bool = False
) -> TypedConversion:
    """Build a fixed-schema conversion for one retail dataset that writes to a new folder."""
    target = create_scratch_folder(spark, "json")
    return TypedConversion(spark, dataset, RETAIL_SCHEMAS[dataset], target, numbered)


def _convert_and_count(
    spark: SparkSession, data_dir: str, declared_types: bool
) -> DataFrame:
    source = restore_exports(spark, data_dir)
    target = create_scratch_folder(spark, "json")
    reports = convert_datasets(
        spark, source, target, None, declared_types, TYPE_CORRECTIONS
    )
    count_columns = ["records_out", "null_values"]
    totals = [F.sum(name).alias(name) for name in count_columns]
    output_counts = count_output(spark, target).groupBy("dataset").agg(*totals)
    status = reports_to_df(spark, reports).drop("detail")
    return status.join(output_counts, "dataset", "left").fillna(0, count_columns)


def convert_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every dataset in the catalog and report its status and output counts."""
    return _convert_and_count(spark, data_dir, declared_types=False)


def convert_with_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every dataset, enforcing catalog types across files and quarantining mismatches."""
    return _convert_and_count(spark, data_dir, declared_types=True)


def convert_selected_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the four selected datasets and return one row per output file or failed dataset."""
    target = create_scratch_folder(spark, "json")
    reports = convert_datasets(
        spark, restore_exports(spark, data_dir), target, SELECTED_DATASETS
    )
    return (
        reports_to_df(spark, reports)
        .join(count_output(spark, target), "dataset", "left")
        .select(
            *FILE_KEY,
            "status",
            F.coalesce("records_out", F.lit(0)).alias("records_out"),
        )
    )


def convert_files_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all catalog datasets and return each JSON record with its source file and line."""
    lines = export_lines(spark, data_dir)
    catalog = read_export_catalog(spark, data_dir)
    converted = convert_lines(lines, catalog, create_scratch_folder(spark, "json"))
    return converted.select(
        *FILE_KEY, "line_no", "json_text", "null_fields", "number_fields"
    )


def convert_products_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the product files with a fixed schema and read back the JSON records."""
    conversion = build_retail_conversion(spark, "products")
    exports = restore_exports(spark, data_dir, conversion.dataset)
    conversion.convert_files(list_data_files(spark, exports, conversion.dataset))
    return conversion.read_output()


def convert_customers_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert customer records, quarantine malformed ones, and return both with their outcome."""
    conversion = build_retail_conversion(spark, "customers", numbered=True)
    conversion.convert_lines(
        filter_data_lines(export_lines(spark, data_dir), conversion.dataset)
    )
    converted = conversion.read_output().withColumn("outcome", F.lit("converted"))
    quarantined = conversion.read_quarantine().withColumnRenamed("reason", "outcome")
    records = converted.unionByName(quarantined, allowMissingColumns=True)
    return records.select("file_name", "line_no", "outcome", *conversion.schema.names)
