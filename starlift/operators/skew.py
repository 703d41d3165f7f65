"""Detect hot keys (heavy hitters) without counting every distinct key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SKETCHES = 10_000


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to at most ``MAX_SKETCHES`` partitions.

    Approximate aggregates build one sketch per partition, and a single task merges them all.
    """
    return df.coalesce(MAX_SKETCHES)


def build_hot_key_predicates(
    df: DataFrame, keys: Sequence[Sequence[str]], share: float
) -> list[Column]:
    """Build one predicate per key that matches its frequent values.

    Each matches every value found in more than ``share`` of the rows, with up to ``1 / share``
    false positives. All keys are processed in one pass, with a fixed number of counters per key.
    """
    if not keys:
        return []
    hash_exprs = [
        f"xxhash64({', '.join(f'`{column}`' for column in key)})" for key in keys
    ]
    hashed = df.selectExpr(
        *(f"{expr} AS key_{index}" for index, expr in enumerate(hash_exprs))
    )
    frequent_items = (
        limit_sketch_partitions(hashed).freqItems(hashed.columns, share).first()
    )
    return [
        _is_in(expr, hot_hashes)
        for expr, hot_hashes in zip(hash_exprs, frequent_items, strict=True)
    ]


def _is_in(expr: str, values: Sequence[int]) -> Column:
    """Build an IN predicate in SQL, because ``isin`` makes one JVM call per value."""
    if not values:
        return F.lit(False)
    return F.expr(f"{expr} IN ({', '.join(f'{value}L' for value in values)})")
