"""Parse headerless export records by position, using a fixed schema or inferred types."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlift.functions.conditions import count_true
from starlift.functions.delimited import EXPORT_DIALECT
from starlift.functions.reuse import built_once
from starlift.functions.values import (
    is_number,
    json_number,
    json_string,
    plain_json_number,
    plain_json_string,
)
from starlift.model import DATA_FILE_PREFIX, RETAIL_SCHEMAS
from starlift.operators.fields import with_fields, with_typed_columns
from starlift.operators.repeats import get_max_row_per_key
from starlift.sources.catalog import Catalog

FILE_KEY = ("dataset", "file_name")

# Recency order: later file names are newer, as are later lines within a file.
RECORD_ORDER = ("file_name", "line_no")

_ColumnFormatter = Callable[[Column], Column]


def filter_data_lines(export_lines: DataFrame, *datasets: str) -> DataFrame:
    """Return the lines from the given datasets' data files."""
    return export_lines.where(
        F.col("dataset").isin(list(datasets))
        & F.col("file_name").startswith(DATA_FILE_PREFIX)
    )


def split_records(lines: DataFrame, max_fields: Column | int) -> DataFrame:
    """Split lines into ``fields``, adding ``is_record`` (false for empty lines) and ``reason``.

    ``reason`` is 'extra_fields' for records with more than ``max_fields`` fields, otherwise null.
    """
    reason = F.when(F.size("fields") > max_fields, "extra_fields")
    parsed = with_fields(lines, EXPORT_DIALECT)
    return parsed.withColumns({"is_record": F.isnotnull("fields"), "reason": reason})


def parse_typed_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Apply ``split_records`` and add the ``schema`` columns, flagging mismatches as 'bad_type'."""
    parsed = split_records(lines, len(schema))
    reason = F.coalesce("reason", F.when(F.isnotnull("misfit"), "bad_type"))
    typed = with_typed_columns(parsed, schema, range(len(schema)), EXPORT_DIALECT)
    return typed.withColumn("reason", reason).drop("misfit")


def parse_retail_records(export_lines: DataFrame, dataset: str) -> DataFrame:
    """Parse one retail dataset into typed records."""
    lines = filter_data_lines(export_lines, dataset)
    return (
        parse_typed_lines(lines, RETAIL_SCHEMAS[dataset])
        .where("is_record")
        .drop("fields")
    )


def get_latest_records(
    export_lines: DataFrame, dataset: str, *columns: str
) -> DataFrame:
    """Return each non-null ID in a retail dataset with ``columns`` from its latest record."""
    id_col = RETAIL_SCHEMAS[dataset].names[0]
    records_with_id = parse_retail_records(export_lines, dataset).where(
        F.isnotnull(id_col)
    )
    latest = get_max_row_per_key(records_with_id, [id_col], [*RECORD_ORDER, *columns])
    return latest.select(id_col, *columns)


def profile_files(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute each file's ``records`` and ``too_wide`` counts and per-field ``numeric`` flags.

    A field is numeric if all its values are numbers, ignoring records with extra fields.
    """
    numeric_flags = map(_is_numeric, range(catalog.max_width))
    parsed = split_records(lines.select(*FILE_KEY, "line_text"), catalog.width())
    return parsed.groupBy(*FILE_KEY).agg(
        F.count_if("is_record").alias("records"),
        F.count("reason").alias("too_wide"),
        F.array(*numeric_flags).cast("array<boolean>").alias("numeric"),
    )


@built_once
def _has_value(index: int) -> Column:
    return EXPORT_DIALECT.has_value(F.get("fields", index))


@built_once
def _is_numeric(index: int) -> Column:
    is_number_or_null = is_number(F.get("fields", index)) | ~_has_value(index)
    return F.bool_and(F.when(F.isnull("reason"), is_number_or_null))


def to_json_lines(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Apply ``split_records`` and add ``json_text``. Lines must include their file's profile.

    The JSON object contains every catalog column, with explicit nulls for missing values. It is
    serialized manually because a column may be numeric in one file and a string in another, which
    no single Spark schema can express.

    Most records contain only values that need no reformatting and take a codegen fast path. It
    returns null for the rest, which fall back to a slower path that normalizes and escapes values.
    """
    fast_path = F.concat(*map(_format_plain_field, range(catalog.max_width)))
    json_fields = F.coalesce(fast_path, _format_normalized_fields())
    return (
        split_records(lines.withColumn("keys", catalog.json_keys()), F.size("keys"))
        .withColumn("json_text", F.concat(F.lit("{"), json_fields, F.lit("}")))
        .drop("keys")
    )


def _format_json_field(
    key: Column,
    index: Column | int,
    format_number: _ColumnFormatter,
    format_string: _ColumnFormatter,
) -> Column:
    field = F.get("fields", index)
    value = F.when(F.get("numeric", index), format_number(field)).otherwise(
        format_string(field)
    )
    return F.concat(
        key, F.when(EXPORT_DIALECT.has_value(field), value).otherwise("null")
    )


@built_once
def _format_plain_field(index: int) -> Column:
    key = F.get("keys", index)
    formatted = _format_json_field(key, index, plain_json_number, plain_json_string)
    return F.when(key.isNull(), "").otherwise(formatted)


@built_once
def _format_normalized_fields() -> Column:
    json_fields = F.transform(
        "keys",
        lambda key, index: _format_json_field(key, index, json_number, json_string),
    )
    return F.array_join(json_fields, "")


def with_value_counts(json_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add per-record null and numeric field counts to the output of ``to_json_lines``."""
    non_null_flags = [_has_value(index) for index in range(catalog.max_width)]
    numeric_flags = [
        has_value & F.get("numeric", index)
        for index, has_value in enumerate(non_null_flags)
    ]
    return json_df.withColumns(
        {
            "null_fields": catalog.width() - count_true(non_null_flags),
            "number_fields": count_true(numeric_flags),
        }
    )
