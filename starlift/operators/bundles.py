"""Shuffle-free lookups against tables with many narrow rows, such as id-to-key mappings.

In a broadcast hash table, a narrow row's entry overhead is several times the size of its values.
Grouping rows into bundles that share one entry fits many more within the same broadcast limit.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlift.operators.lookup import (
    KeyedTable,
    broadcast_limit,
    materialize_keyed,
    lookup,
)

# Target number of rows per bundle. A lookup scans the bundle's keys linearly.
ROWS_PER_BUNDLE = 32

# Skip bundling for tables larger than this multiple of the broadcast limit.
MAX_COMPRESSION_RATIO = 16


class _Bundles(NamedTuple):
    """A table with one row per hash bucket of ``key``: a key list and an array per value column."""

    table: KeyedTable
    key: str
    values: list[str]
    hashes: int


def bundled_lookup(
    df: DataFrame, *tables: KeyedTable, costly: bool = False
) -> DataFrame:
    """Like ``lookup``, but shuffle ``df`` only for tables that bundling can't make broadcastable."""
    bundled_tables = [_bundle_for_broadcast(table, df) for table in tables]
    unbundled_tables = [
        table
        for table, bundles in zip(tables, bundled_tables, strict=True)
        if bundles is None
    ]
    df = lookup(df, *unbundled_tables, costly=costly)
    for table, key, value_cols, num_bundles in filter(None, bundled_tables):
        df = (
            lookup(df.withColumn("_bundle", _bundle_id(key, num_bundles)), table)
            .withColumn("_place", F.find_in_set(_encode_key(key), F.col("_labels")) - 1)
            .withColumns({name: F.get(name, "_place") for name in value_cols})
            .drop("_bundle", "_labels", "_place")
        )
    return df


def _bundle_for_broadcast(table: KeyedTable, df: DataFrame) -> _Bundles | None:
    """Bundle ``table`` if it can be broadcast only in that form; otherwise return None."""
    is_too_large = table.size > MAX_COMPRESSION_RATIO * broadcast_limit(df.sparkSession)
    if table.fits_broadcast or is_too_large or not _is_string_comparable_key(table, df):
        return None
    (key,) = table.keys
    value_cols = [name for name in table.rows.columns if name != key]
    num_bundles = table.rows.count() // ROWS_PER_BUNDLE + 1
    bundled_df = (
        table.rows.where(F.isnotnull(key))
        .groupBy(_bundle_id(key, num_bundles).alias("_bundle"))
        .agg(
            F.collect_list(
                F.struct(_encode_key(key).alias("_label"), *value_cols)
            ).alias("_rows")
        )
        .select(
            "_bundle",
            F.array_join("_rows._label", ",").alias("_labels"),
            *(F.col("_rows")[name].alias(name) for name in value_cols),
        )
    )
    bundles = materialize_keyed(bundled_df, "_bundle")
    return (
        _Bundles(bundles, key, value_cols, num_bundles)
        if bundles.fits_broadcast
        else None
    )


def _is_string_comparable_key(table: KeyedTable, df: DataFrame) -> bool:
    """Return whether the join key is a single column that can safely be compared as a string."""
    if len(table.keys) > 1 or table.null_safe:
        return False
    key_types = {
        dtype
        for side in (table.rows, df)
        for _, dtype in side.select(*table.keys).dtypes
    }
    return key_types == {"string"} or key_types <= {"int", "bigint"}


def _bundle_id(key: str, num_bundles: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(num_bundles))


def _encode_key(key: str) -> Column:
    """Percent-encode the key as a comma-free string. Distinct keys have distinct encodings."""
    escaped = F.replace(F.col(key).cast("string"), F.lit("%"), F.lit("%25"))
    return F.replace(escaped, F.lit(","), F.lit("%2C"))
