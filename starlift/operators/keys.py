"""Gap-free surrogate keys and running totals without a single-partition sort."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlift.session import checkpoint, checkpoint_with_metrics

ROWS_PER_RANGE = 200_000
MAX_RANGES = 20_000


def running_total(
    rows: DataFrame, row_count: int, order_col: str, amount: Column, name: str
) -> DataFrame:
    """Add the inclusive cumulative sum of ``amount``, ordered by the unique column ``order_col``.

    Rows are range-partitioned based on the approximate ``row_count``. Each partition computes its
    own running total and adds the totals of the preceding partitions. Range boundaries are sampled,
    so the partitioned data is checkpointed to keep them consistent across both passes.
    """
    num_partitions = min(max(math.ceil(row_count / ROWS_PER_RANGE), 1), MAX_RANGES)
    partitioned_df = rows.repartitionByRange(num_partitions, order_col)
    partitioned_df = partitioned_df.withColumn("_range", F.spark_partition_id())
    offset = F.lit(0)
    if num_partitions > 1:
        partitioned_df = checkpoint(partitioned_df)
        totals = dict(partitioned_df.groupBy("_range").agg(F.sum(amount)).collect())
        offsets = accumulate(
            (totals.get(i, 0) for i in range(num_partitions)), initial=0
        )
        offset = F.get(
            F.expr(f"array({', '.join(f'{n}L' for n in offsets)})"), "_range"
        )
    window = (
        Window.partitionBy("_range")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.withColumn(name, offset + F.sum(amount).over(window)).drop(
        "_range"
    )


def assign_keys(
    members: DataFrame, key: str, order_col: str, reserved: int = 0
) -> DataFrame:
    """Fill nulls in ``key`` with sequential values that continue from its current maximum.

    New keys exceed ``reserved`` and are ordered by the unique column ``order_col``, so they are
    deterministic for the same members regardless of partitioning.
    """
    is_new = F.isnull(key)
    members, metrics = checkpoint_with_metrics(
        members, new=F.count_if(is_new), top=F.max(key)
    )
    if not metrics["new"]:
        return members
    last_key = max(metrics["top"] or 0, reserved, 0)
    new_members = assign_sequential_keys(
        members.where(is_new), metrics["new"], order_col, key, last_key
    )
    return (
        members.where(~is_new).unionByName(new_members)
        if metrics["top"] is not None
        else new_members
    )


def assign_sequential_keys(
    rows: DataFrame, row_count: int, order_col: str, key: str, last: int
) -> DataFrame:
    """Assign ``key`` sequentially from ``last + 1``, ordered by the unique column ``order_col``."""
    numbered_df = running_total(rows, row_count, order_col, F.lit(1), key)
    return numbered_df.withColumn(key, F.col(key) + F.lit(last))
