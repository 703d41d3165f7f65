"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starlift.model import DELIVERED_SALE_SCHEMA
from starlift.operators.lookup import BROADCAST_SETTING
from starlift.session import checkpoint, create_local_df

# Disable broadcast joins to exercise the join strategies used for large tables.
NO_BROADCASTS = {BROADCAST_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}

# Split small test inputs into many partitions to simulate large datasets.
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}
TINY_SPLITS = {**NO_PARTITION_COALESCING, "spark.sql.files.maxPartitionBytes": 4096}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}

_DEFAULT_SALE = {
    "branch_id": "B1",
    "dealer_id": "D1",
    "model_id": "Orb-M1",
    "revenue": 100,
    "units_sold": 1,
    "date_id": "DT00001",
    "sale_day": 1,
    "sale_month": 1,
    "sale_year": 2024,
    "branch_name": "North",
    "dealer_name": "Motors",
    "load_no": 1,
}


def make_sale(**changes) -> tuple:
    """Build a source row from the default sale, overriding the fields in ``changes``."""
    assert changes.keys() <= _DEFAULT_SALE.keys()
    return tuple({**_DEFAULT_SALE, **changes}.values())


def sales(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_local_df(spark, rows, DELIVERED_SALE_SCHEMA)


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def read_table_rows(data_dir: str, name: str) -> list[Row]:
    """Read the rows of an input table without Spark."""
    return [
        Row(**row) for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def evaluate_column_function(
    spark: SparkSession, function: Callable[[Column], Column], texts: Iterable[str]
) -> list:
    """Apply a column function to each string. Checkpointing forces evaluation on executors."""
    df = checkpoint(create_local_df(spark, [(text,) for text in texts], "text string"))
    return [value for (value,) in df.select(function(F.col("text"))).collect()]


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition in the final stage."""
    rows = df.select(F.spark_partition_id(), "*").collect()
    return max(Counter(row[0] for row in rows).values())


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, object]):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_tree(root: Path, files: dict[str, str]) -> str:
    """Write files under ``root`` without newline translation and return the root path."""
    for name, text in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(root)


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the tables with DuckDB and return the result's schema (as Spark types) and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
        schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        columns = [
            (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in schema
        ]
        return columns, connection.execute(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == columns
    actual = collect_rows(df)
    expected = Counter(expected_rows)
    extra = sorted((actual - expected).elements(), key=_non_float_key)
    missing = sorted((expected - actual).elements(), key=_non_float_key)
    assert len(extra) == len(missing), f"extra: {extra[:3]}, missing: {missing[:3]}"
    for row, other in zip(extra, missing, strict=True):
        assert all(map(_values_match, row, other)), f"got {row}, expected {other}"


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
