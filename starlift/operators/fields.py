"""Split text lines into fields and parse the fields into typed columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starlift.functions.delimited import Dialect, is_empty_line
from starlift.functions.reuse import built_once
from starlift.functions.values import parse_as


def with_fields(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Split ``line_text`` into a ``fields`` column, which is null for empty lines."""
    split_df = lines.withColumn("_split", _split_line(dialect))
    return _with_columns_once(split_df, {"fields": F.col("_split")}).drop("_split")


@built_once
def _split_line(dialect: Dialect) -> Column:
    line = F.col("line_text")
    return F.when(~is_empty_line(line), dialect.split(line))


def with_typed_columns(
    df: DataFrame,
    schema: StructType,
    positions: Sequence[Column | int],
    dialect: Dialect,
) -> DataFrame:
    """Parse the fields at ``positions`` into ``schema`` columns, using null if missing or invalid.

    ``misfit`` names the first column whose field had a value that could not be parsed as its type.
    """
    raw_cols, parsed_cols = {}, {}
    for column, position in zip(schema, positions, strict=True):
        field = F.get("fields", position)
        is_string = isinstance(column.dataType, StringType)
        name = column.name if is_string else _raw_column_name(column.name)
        raw_cols[name] = F.when(dialect.has_value(field), field)
        if not is_string:
            parsed_cols[column.name] = parse_as(F.col(name), column.dataType)

    parse_errors = [
        F.when(F.isnull(name) & F.isnotnull(_raw_column_name(name)), name)
        for name in parsed_cols
    ]
    return (
        _with_columns_once(_with_columns_once(df, raw_cols), parsed_cols)
        .withColumn("misfit", F.coalesce(*parse_errors, F.lit(None).cast("string")))
        .drop(*map(_raw_column_name, parsed_cols))
    )


def _raw_column_name(column: str) -> str:
    return f"_text_of_{column}"


def _with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced.

    Catalyst inlines a column's expression into every filter that references it. Exploding a
    single-element array prevents that without changing the rows.
    """
    if not columns:
        return df
    record = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(record)))
