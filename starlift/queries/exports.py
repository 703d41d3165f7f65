"""Queries that validate the retail exports and build tables and reports from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlift.model import RETAIL_SCHEMAS
from starlift.operators.records import filter_data_lines
from starlift.operators.watermark import get_max_value
from starlift.plans.retail import CUSTOMER, PRODUCT, CurrentOrders, load_order_item_star
from starlift.queries.inputs import (
    read_export_catalog,
    export_lines,
    write_and_read_back,
)
from starlift.reports import exports
from starlift.session import create_scratch_folder


def export_file_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the export files a conversion would read or skip, and the datasets with no folder."""
    return exports.discover_files(
        export_lines(spark, data_dir), read_export_catalog(spark, data_dir)
    )


def export_ragged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records with too few or too many fields to a rejects table, and return it."""
    rejects_df = exports.find_field_count_mismatches(
        export_lines(spark, data_dir), read_export_catalog(spark, data_dir)
    )
    return write_and_read_back(rejects_df, "rejects")


def export_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file to reveal schema drift within a dataset."""
    return exports.infer_types(
        export_lines(spark, data_dir), read_export_catalog(spark, data_dir)
    )


def catalog_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that do not match the types declared in the catalog."""
    lines = export_lines(spark, data_dir)
    catalog = read_export_catalog(spark, data_dir)
    return exports.find_type_mismatches(lines, catalog)


def export_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the exports' referential integrity by counting null and orphaned foreign keys."""
    return exports.check_referential_integrity(export_lines(spark, data_dir))


def department_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order revenue by department."""
    return exports.aggregate_department_revenue(export_lines(spark, data_dir))


def orders_export_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the older order files, upsert the latest file, and return the current orders."""
    lines = filter_data_lines(export_lines(spark, data_dir), "orders")
    orders = CurrentOrders(spark, create_scratch_folder(spark, "orders"))
    orders.upsert(
        lines.where(F.col("file_name") < F.lit(get_max_value(lines, "file_name")))
    )
    orders.upsert(lines)
    return orders.table.read().select(
        *RETAIL_SCHEMAS["orders"].names, "file_name", "record_count"
    )


def order_items_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a star schema from the raw exports and return order items joined to its dimensions."""
    star = load_order_item_star(
        export_lines(spark, data_dir), create_scratch_folder(spark, "retail")
    )
    return star.sales().select(
        "order_item_id",
        "order_id",
        "quantity",
        "subtotal",
        "order_date",
        "product_id",
        "product_name",
        "customer_id",
        "customer_state",
        PRODUCT.key,
        CUSTOMER.key,
    )
