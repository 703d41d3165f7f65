"""Checks and reports on a table of numbered export lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlift.functions.conditions import sum_if
from starlift.functions.delimited import EXPORT_DIALECT
from starlift.functions.values import is_integer, is_number, is_timestamp
from starlift.model import DATA_FILE_PREFIX, RETAIL_SCHEMAS
from starlift.operators.lookup import KeyedTable, materialize_keyed, lookup, semi_join
from starlift.operators.records import (
    FILE_KEY,
    filter_data_lines,
    get_latest_records,
    parse_retail_records,
    split_records,
)
from starlift.session import create_local_df, run_concurrently
from starlift.sources.catalog import Catalog

# Maps each foreign key column to the dataset it references.
RETAIL_FOREIGN_KEYS = {
    "category_department_id": "departments",
    "product_cateogry_id": "categories",
    "order_customer_id": "customers",
    "order_item_order_id": "orders",
    "order_item_product_id": "products",
}


def discover_files(lines_df: DataFrame, catalog: Catalog) -> DataFrame:
    """List each file's size and whether conversion reads it, plus datasets that have no folder."""
    decision = (
        F.when(catalog.width().isNull(), "unknown_dataset")
        .when(F.col("file_name").startswith(DATA_FILE_PREFIX), "read")
        .otherwise("ignored")
    )
    files_df = lines_df.groupBy(*FILE_KEY).agg(
        decision.alias("decision"),
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line_text") + 1).alias("byte_count"),
    )
    expected = [(dataset, None, "no_folder", 0, 0) for dataset in catalog.datasets]
    missing_df = create_local_df(
        lines_df.sparkSession, expected, files_df.schema.toNullable()
    ).join(lines_df.select("dataset").distinct(), "dataset", "left_anti")
    return files_df.unionByName(missing_df)


def find_field_count_mismatches(lines_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return records whose field count differs from their dataset's column count."""
    actual = F.size("fields")
    expected = catalog.width()
    records_df = split_records(filter_data_lines(lines_df, *catalog.datasets), expected)
    return records_df.where(F.col("is_record") & (actual != expected)).select(
        *FILE_KEY,
        "line_no",
        F.when(actual < expected, "too_few").otherwise("too_many").alias("reason"),
        actual.alias("fields_found"),
        expected.alias("fields_expected"),
        "line_text",
    )


def infer_types(lines_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Infer the narrowest type that fits all values and count nulls, per file and column."""
    value = F.col("value")
    type_rank = (
        F.when(is_integer(value), 1)
        .when(is_number(value), 2)
        .when(value.isNotNull(), 3)
    )
    type_names = F.lit(["empty", "integer", "float", "string"])
    profile_df = (
        _explode_fields(lines_df, catalog)
        .groupBy(*FILE_KEY, "field")
        .agg(
            F.get(type_names, F.max(type_rank.otherwise(0))).alias("inferred_type"),
            F.count(value).alias("value_count"),
            (F.count_if("fits") - F.count(value)).alias("null_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    return profile_df.join(
        catalog.to_frame(lines_df.sparkSession), ["dataset", "field"]
    ).select(
        *FILE_KEY,
        "column_position",
        "column_name",
        "inferred_type",
        "value_count",
        "null_count",
        "max_length",
    )


def find_type_mismatches(lines_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Summarize the values that don't match the declared type of each catalog column.

    If every value in a column mismatches, the declared type is more likely wrong than the data.
    """
    value = F.col("value")
    declared_type = F.col("declared")
    matches_type = (
        F.when(declared_type == "integer", is_integer(value))
        .when(declared_type == "float", is_number(value))
        .when(declared_type == "timestamp", is_timestamp(value))
    )
    counts_df = (
        _explode_fields(lines_df, catalog)
        .where(value.isNotNull())
        .withColumn("declared", F.get(catalog.data_types(), "field"))
        .groupBy(*FILE_KEY, "field", F.when(~matches_type, value).alias("misfit"))
        .agg(F.count("*").alias("values"))
    )
    is_mismatch = F.isnotnull("misfit")
    column_stats_df = counts_df.groupBy("dataset", "field").agg(
        F.sum("values").alias("value_count"),
        F.sum(F.when(is_mismatch, F.col("values"))).alias("misfit_count"),
        F.count_distinct(F.when(is_mismatch, F.col("file_name"))).alias("misfit_files"),
        F.min("misfit").alias("least_misfit"),
    )
    return (
        catalog.to_frame(lines_df.sparkSession)
        .join(column_stats_df, ["dataset", "field"], "left")
        .fillna(0, ["value_count", "misfit_count", "misfit_files"])
        .drop("field")
    )


def _explode_fields(lines_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per line and catalog column. ``value`` is null unless ``fits`` is true."""
    width = catalog.width()
    nulls = F.array_repeat(F.lit(None).cast("string"), width)
    padded = F.when(
        F.col("fits"), F.slice(F.concat("fields", nulls), 1, width)
    ).otherwise(nulls)
    return (
        split_records(filter_data_lines(lines_df, *catalog.datasets), width)
        .withColumn("fits", F.col("is_record") & F.isnull("reason"))
        .select(*FILE_KEY, "fits", F.posexplode(padded).alias("field", "text"))
        .withColumn(
            "value", F.when(EXPORT_DIALECT.has_value(F.col("text")), F.col("text"))
        )
    )


def check_referential_integrity(lines_df: DataFrame) -> DataFrame:
    """Count null and orphaned references for each foreign key in the retail datasets.

    Foreign and primary key occurrences are counted in one aggregation, which avoids join skew from
    hot keys and fan-out from duplicate keys.
    """
    occurrences_df = reduce(
        DataFrame.unionByName,
        (_extract_key_occurrences(lines_df, name) for name in RETAIL_SCHEMAS),
    )
    placeholders_df = create_local_df(
        lines_df.sparkSession,
        [(fk, None, True) for fk in RETAIL_FOREIGN_KEYS],
        occurrences_df.schema.toNullable(),
    )
    key_stats_df = (
        occurrences_df.unionByName(placeholders_df)
        .groupBy("link", "id")
        .agg(
            F.count_if(~F.col("defines")).alias("uses"),
            F.bool_or("defines").alias("defined"),
        )
    )
    ref_count = F.col("uses")
    is_orphan = F.isnotnull("id") & ~F.col("defined")
    return key_stats_df.groupBy("link").agg(
        F.sum(ref_count).alias("record_count"),
        sum_if(F.isnull("id"), ref_count).alias("null_refs"),
        sum_if(is_orphan, ref_count).alias("orphan_records"),
        F.count_if(is_orphan).alias("orphan_ids"),
    )


def _extract_key_occurrences(lines_df: DataFrame, dataset: str) -> DataFrame:
    """Return a dataset's primary and foreign key values, tagged by foreign key relationship."""

    def build_key_struct(fk: str, column: str, is_primary: bool) -> Column:
        return F.struct(
            F.lit(fk).alias("link"),
            F.col(column).alias("id"),
            F.lit(is_primary).alias("defines"),
        )

    pk, *other_columns = RETAIL_SCHEMAS[dataset].names
    pk_structs = [
        build_key_struct(fk, pk, True)
        for fk, parent in RETAIL_FOREIGN_KEYS.items()
        if parent == dataset
    ]
    fk_structs = [
        build_key_struct(fk, fk, False)
        for fk in other_columns
        if fk in RETAIL_FOREIGN_KEYS
    ]
    return parse_retail_records(lines_df, dataset).select(
        F.inline(F.array(*pk_structs, *fk_structs))
    )


def aggregate_department_revenue(lines_df: DataFrame) -> DataFrame:
    """Aggregate items, orders and revenue by order month and department (null if unmatched).

    Items are pre-aggregated by order and department before the join to orders. This reduces skew in
    the large join and replaces a distinct count of orders with a plain count.
    """

    def build_lookup_table(dataset: str, column: str) -> KeyedTable:
        return materialize_keyed(
            get_latest_records(lines_df, dataset, column),
            RETAIL_SCHEMAS[dataset].names[0],
        )

    departments, categories = run_concurrently(
        lines_df.sparkSession,
        lambda: build_lookup_table("departments", "department_name"),
        lambda: build_lookup_table("categories", "category_department_id"),
    )
    products_df = get_latest_records(lines_df, "products", "product_cateogry_id")
    products_df = lookup(products_df.toDF("product_id", "category_id"), categories)
    products_df = products_df.select(
        "product_id", F.col("category_department_id").alias("department_id")
    )
    products_df = semi_join(products_df, departments)

    items_df = get_latest_records(
        lines_df,
        "order_items",
        "order_item_order_id",
        "order_item_product_id",
        "order_item_subtotal",
    ).toDF("order_item_id", "order_id", "product_id", "subtotal")
    order_totals_df = (
        lookup(items_df, materialize_keyed(products_df, "product_id"), costly=True)
        .groupBy("order_id", "department_id")
        .agg(F.count("*").alias("items"), F.sum("subtotal").alias("revenue"))
    )
    monthly_totals_df = (
        order_totals_df.join(
            get_latest_records(lines_df, "orders", "order_date"), "order_id", "left"
        )
        .groupBy(F.substring("order_date", 1, 7).alias("order_month"), "department_id")
        .agg(
            F.sum("items").alias("item_count"),
            F.count("order_id").alias("order_count"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return lookup(monthly_totals_df, departments).select(
        "order_month",
        "department_id",
        "department_name",
        "item_count",
        "order_count",
        "revenue",
    )
