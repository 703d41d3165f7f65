"""Skew-aware many-to-one joins against lookup tables of any size.

A table whose measured size is small enough is broadcast, so the input is not shuffled. Larger
tables use a salted shuffle join: input rows with hot keys are distributed across all tasks, and
only the few matching lookup rows are replicated.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlift.functions.reuse import built_once
from starlift.functions.sizes import estimate_text_rows_bytes, total_bytes
from starlift.operators.skew import build_hot_key_predicates
from starlift.session import (
    checkpoint_with_metrics,
    create_local_df,
    get_shuffle_partitions,
    stage,
)

BROADCAST_SETTING = "spark.starlift.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Keys with more than this fraction of the rows are salted. At most 1 / threshold keys are selected.
HOT_KEY_THRESHOLD = 0.001

_SALT = "_salt"


@dataclass(frozen=True)
class KeyedTable:
    """A materialized table with at most one row per key, and its measured size in bytes.

    Null keys match each other if ``null_safe``; otherwise they match nothing and may repeat.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    size: int
    null_safe: bool = False

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= broadcast_limit(self.rows.sparkSession)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def materialize_keyed(df: DataFrame, *keys: str, null_safe: bool = False) -> KeyedTable:
    """Materialize ``df`` and measure its size in the same pass."""
    return materialize_keyed_with_metrics(df, *keys, null_safe=null_safe)[0]


def materialize_keyed_with_metrics(
    df: DataFrame, *keys: str, null_safe: bool = False, **metrics: Column
) -> tuple[KeyedTable, dict[str, Any]]:
    """Like ``materialize_keyed``, but also compute the given aggregates in the same pass."""
    checkpointed_df, metric_values = checkpoint_with_metrics(
        df, size=total_bytes(df.schema), **metrics
    )
    return (
        KeyedTable(checkpointed_df, keys, metric_values["size"], null_safe),
        metric_values,
    )


def keyed_from_names(spark: SparkSession, names: Sequence[str], key: str) -> KeyedTable:
    """Build a table from distinct driver-side strings, estimating its size without a Spark job."""
    df = create_local_df(spark, [(name,) for name in names], f"{key} string")
    return KeyedTable(df, (key,), estimate_text_rows_bytes(names))


def keyed_without_broadcast(df: DataFrame, *keys: str) -> KeyedTable:
    """Wrap a table that is known to grow with the input. It is never materialized or broadcast."""
    return KeyedTable(df, keys, sys.maxsize)


def lookup(df: DataFrame, *tables: KeyedTable, costly: bool = False) -> DataFrame:
    """Left join each table's non-key columns onto ``df``, keeping every input row exactly once.

    If any table is large, one extra pass over the key columns detects hot keys. Set ``costly`` if
    ``df`` is expensive to recompute (it involves parsing or a shuffle) to stage it before that pass.
    """
    small_tables = [table for table in tables if table.fits_broadcast]
    large_tables = [table for table in tables if not table.fits_broadcast]
    if large_tables and costly:
        df = stage(df)
    hot_key_predicates = build_hot_key_predicates(
        df, [table.keys for table in large_tables], HOT_KEY_THRESHOLD
    )
    for table, is_hot in zip(large_tables, hot_key_predicates, strict=True):
        df = _salted_join(df, table, is_hot)
    for table in small_tables:
        df = join_on(df, F.broadcast(table.rows), table.keys, "left", table.null_safe)
    return df


def semi_join(df: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``table``."""
    flags_df = table.rows.select(*table.keys, F.lit(True).alias("_found"))
    return lookup(df, replace(table, rows=flags_df)).where("_found").drop("_found")


def prune_lookup_table(table: KeyedTable, df: DataFrame) -> KeyedTable:
    """Filter a large table to the keys in ``df`` if they can be broadcast; else return it as is.

    Pruning only scans the table, whereas a lookup against the full table would shuffle it.
    """
    if table.fits_broadcast:
        return table
    required_keys = materialize_keyed(
        df.select(*table.keys).distinct(), *table.keys, null_safe=table.null_safe
    )
    if not required_keys.fits_broadcast:
        return table
    return materialize_keyed(
        semi_join(table.rows, required_keys), *table.keys, null_safe=table.null_safe
    )


def get_unmatched_rows(table: KeyedTable, df: DataFrame) -> DataFrame:
    """Return the rows of ``table`` whose key doesn't occur in ``df``.

    If ``table`` is small, so is the set of matching keys, and ``df`` needs no shuffle.
    """
    keys_df = df.select(*table.keys)
    if table.fits_broadcast:
        keys_df = F.broadcast(semi_join(keys_df, table).distinct())
    else:
        keys_df = keys_df.distinct()
    return join_on(table.rows, keys_df, table.keys, "left_anti", table.null_safe)


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    """Join on identically named columns, keeping one copy of each join key."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        _keys_equal(key, alias, null_safe) for key, alias in right_aliases.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


@built_once
def _keys_equal(left: str, right: str, null_safe: bool) -> Column:
    return F.equal_null(left, right) if null_safe else F.col(left) == F.col(right)


def _salted_join(df: DataFrame, table: KeyedTable, is_hot: Column) -> DataFrame:
    """Left join, salting hot keys by input partition, which spreads duplicates and is retry-safe."""
    num_salts = get_shuffle_partitions(df.sparkSession)
    salt = F.coalesce(F.when(is_hot, F.spark_partition_id() % num_salts), F.lit(0))
    salted_df = df.withColumn(_SALT, salt)
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    # Equal numbers of different types hash differently, so ``is_hot`` needs the key types of ``df``.
    key_fields = zip(
        table.keys, *(side.select(*table.keys).schema for side in (df, table.rows))
    )
    key_casts = {
        k: F.col(k).try_cast(a.dataType)
        for k, a, b in key_fields
        if a.dataType != b.dataType
    }
    replicated_df = (
        table.rows.withColumns(
            {f"_own_{key}": F.col(key) for key in key_casts} | key_casts
        )
        .withColumn(_SALT, F.explode(F.sequence(F.lit(0), max_salt)))
        .drop(*key_casts)
        .withColumnsRenamed({f"_own_{key}": key for key in key_casts})
    )
    join_keys = [*table.keys, _SALT]
    return join_on(
        salted_df, replicated_df.hint("merge"), join_keys, "left", table.null_safe
    ).drop(_SALT)
