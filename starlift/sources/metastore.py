"""Register external tables and views in the Spark catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starlift.sources import filesystem


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a schema if it does not exist."""
    quoted_location = _quote_string_literal(filesystem.qualify_path(spark, location))
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_qualified_name(name)} LOCATION {quoted_location}"
    )


def get_table_type(spark: SparkSession, name: str) -> str | None:
    """Return 'EXTERNAL', 'MANAGED' or 'VIEW', or None if ``name`` is not in the catalog."""
    quoted_name = _quote_qualified_name(name)
    return (
        spark.catalog.getTable(quoted_name).tableType
        if spark.catalog.tableExists(quoted_name)
        else None
    )


def read(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(_quote_qualified_name(name))


def register(
    spark: SparkSession,
    name: str,
    base_path: str,
    folders: list[str],
    schema: StructType,
    as_view: bool = False,
) -> None:
    """Point ``name`` at Parquet folders under ``base_path``, switching over in a single statement.

    A new name is created as an external table, or as a view if ``as_view`` is set. Use a view for a
    growing list of folders: a table stores the list as a glob in its location, whose length some
    catalogs limit. An existing table or view keeps its type and is never dropped. Missing columns
    are added to an existing table.
    """
    quoted_name = _quote_qualified_name(name)
    base_path = filesystem.qualify_path(spark, base_path)
    table_type = get_table_type(spark, name)
    location = _build_folder_glob(base_path, folders)
    if table_type == "VIEW" or (table_type is None and as_view):
        query = f"SELECT {', '.join(map(_quote_identifier, schema.names))} FROM {parquet_relation(location)}"
        spark.sql(
            f"{'ALTER' if table_type else 'CREATE'} VIEW {quoted_name} AS {query}"
        )
    elif table_type is None:
        spark.catalog.createTable(
            quoted_name, path=location, source="parquet", schema=schema
        )
    elif table_type == "EXTERNAL":
        _add_missing_columns(spark, name, schema)
        spark.sql(
            f"ALTER TABLE {quoted_name} SET LOCATION {_quote_string_literal(location)}"
        )
        spark.catalog.refreshTable(quoted_name)
    else:
        raise ValueError(
            f"{name} is already a {table_type.lower()} table, which owns its own data"
        )


def _add_missing_columns(spark: SparkSession, name: str, schema: StructType) -> None:
    existing_types = {
        column.name.lower(): column.dataType for column in read(spark, name).schema
    }
    if mismatched_cols := [
        c.name
        for c in schema
        if existing_types.get(c.name.lower(), c.dataType) != c.dataType
    ]:
        raise ValueError(f"{name} holds {', '.join(mismatched_cols)} with another type")
    missing_cols = [
        column for column in schema if column.name.lower() not in existing_types
    ]
    if columns_ddl := ", ".join(
        f"{_quote_identifier(c.name)} {c.dataType.simpleString()}" for c in missing_cols
    ):
        spark.sql(
            f"ALTER TABLE {_quote_qualified_name(name)} ADD COLUMNS ({columns_ddl})"
        )


def parquet_relation(path: str) -> str:
    """Return the SQL relation for querying a Parquet folder directly by path."""
    return f"parquet.{_quote_identifier(path)}"


def _build_folder_glob(base_path: str, folders: list[str]) -> str:
    return (
        f"{base_path}/{folders[0]}"
        if len(folders) == 1
        else f"{base_path}/{{{','.join(folders)}}}"
    )


def _quote_identifier(part: str) -> str:
    return "`" + part.replace("`", "``") + "`"


def _quote_qualified_name(name: str) -> str:
    return ".".join(map(_quote_identifier, name.split(".")))


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
