"""Header-based mapping of CSV files with varying column order to a common schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlift.functions.delimited import Dialect, is_empty_line
from starlift.operators.fields import with_fields, with_typed_columns
from starlift.operators.lookup import materialize_keyed, lookup
from starlift.sources.feeds import SALES_FEED, Feed


def map_columns(lines: DataFrame, feed: Feed = SALES_FEED) -> DataFrame:
    """Add the feed's mapped columns to numbered lines and validate each record.

    A file's first non-empty line is its header. Mapped names are matched case-insensitively at any
    position, and unmapped fields are dropped. Every line is returned with:

    * ``is_record``: false for the header and for empty lines;
    * ``header_ok``: whether the file's header contains each mapped name exactly once;
    * ``reason``: 'header', 'field_count' or 'number' for an invalid record, otherwise null;
    * ``bad_column``: for 'number', the first column whose value could not be parsed as its type.
    """
    schema, dialect = feed.schema, feed.dialect
    layouts = _resolve_file_layouts(
        lines, [column.source for column in feed.mapping], dialect
    )
    split_df = with_fields(
        lookup(lines, materialize_keyed(layouts, "file_name")), dialect
    )
    positions = [F.get("places", index) for index in range(len(schema))]

    is_record = F.isnotnull("fields") & (F.col("line_no") > F.col("header_line"))
    reason = (
        F.when(~is_record, None)
        .when(~F.col("header_ok"), "header")
        .when(F.size("fields") != F.col("header_width"), "field_count")
        .when(F.isnotnull("misfit"), "number")
    )
    return (
        with_typed_columns(split_df, schema, positions, dialect)
        .withColumns({"is_record": is_record, "reason": reason})
        .withColumn("bad_column", F.when(F.col("reason") == "number", F.col("misfit")))
        .select(
            *lines.columns,
            *schema.names,
            "is_record",
            "header_ok",
            "reason",
            "bad_column",
        )
    )


def summarize_files(mapped_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return each file's validation status, record counts and first invalid line.

    ``extra_aggs`` are additional aggregates over each file's lines.
    """
    is_invalid = F.isnotnull("reason")
    file_stats = mapped_df.groupBy("file_name", "header_ok").agg(
        F.count_if("is_record").alias("record_count"),
        F.count_if(is_invalid).alias("bad_records"),
        F.min(F.when(is_invalid, F.col("line_no"))).alias("first_bad_line"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    header_ok = F.col("header_ok")
    status = F.when(~header_ok, "bad_header").when(
        F.col("bad_records") > 0, "bad_records"
    )
    return file_stats.select(
        "file_name",
        status.otherwise("ok").alias("status"),
        "record_count",
        F.when(header_ok, F.col("bad_records")).alias("bad_records"),
        F.when(header_ok, F.col("first_bad_line")).alias("first_bad_line"),
        *extra_aggs,
    )


def _resolve_file_layouts(
    lines: DataFrame, names: list[str], dialect: Dialect
) -> DataFrame:
    """Return each file's header line number, field count and positions (``places``) of ``names``."""
    non_empty_line_no = F.when(~is_empty_line(F.col("line_text")), F.col("line_no"))
    header_lines = lines.groupBy("file_name").agg(
        F.min(non_empty_line_no).alias("header_line"),
        F.min_by("line_text", non_empty_line_no).alias("line_text"),
    )
    expected = F.lit([name.lower() for name in names])
    # Case-fold only the expected letters; ``lower`` would load Unicode tables in every executor.
    letters = "".join(
        sorted({c for c in "".join(names).lower() if len(c.upper()) == 1})
    )
    actual = F.transform(
        "fields", lambda name: F.translate(name, letters.upper(), letters)
    )
    header_ok = F.forall(
        expected,
        lambda name: F.size(F.filter(actual, lambda field: field == name)) == 1,
    )
    positions = F.transform(
        expected, lambda name: (F.array_position(actual, name) - 1).cast("int")
    )
    return with_fields(header_lines, dialect).select(
        "file_name",
        "header_line",
        F.size("fields").alias("header_width"),
        F.coalesce(header_ok, F.lit(False)).alias("header_ok"),
        positions.alias("places"),
    )
