"""Fixed-capacity sharding that never splits a group, using best-fit-decreasing bin packing.

Groups of equal size are interchangeable, so packing runs on the size histogram and allocates a run
of equal-sized groups in one step. Spark then ranks the groups of each size and looks up their
shards in the resulting plan. Neither groups nor documents are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlift.llm.documents import ID, text_bytes
from starlift.llm.ranking import (
    assign_plan_slots,
    build_plan_table,
    rank_within_group,
    stage_with_salt,
)
from starlift.llm.room_tree import BinCapacityTree
from starlift.operators.lookup import lookup, keyed_without_broadcast
from starlift.session import stage

# Sizes are rounded up to this many significant bits, which adds less than 0.013%. This limits the
# histogram to 8,192 rows per power of two, and to fewer than 420,000 rows for any corpus.
SIZE_BITS = 14

# The capacity search stops at a relative tolerance of 1 / CAPACITY_PRECISION.
CAPACITY_PRECISION = 100_000


class ShardAllocation(NamedTuple):
    """An allocation of ``count`` groups of the same ``size`` to one shard."""

    size: int
    count: int
    shard: int


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shard_count: int | None = None,
    group: Column | None = None,
    overhead: int = 16,
    payload: Column | None = None,
) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``shard``, ``slot`` and optional ``payload``.

    Size is the text's length in UTF-8 bytes plus ``overhead``. Documents with the same ``group``
    (by default, the same text) share a shard. Slots are numbered from 0 within each shard, in a
    deterministic pseudo-random order. Pass either ``capacity`` in bytes, to use as few shards as
    the heuristic can, or ``shard_count``, to use the smallest capacity that fits and get nearly
    equal shards. A group that exceeds the capacity gets its own shard. If there are too few groups,
    some shards remain empty.

    Null text is treated as empty, and null group keys form one group. Rows with null or duplicate
    ids get slots as usual. Ties in size are broken by a hash of the group key. Other columns are
    ignored.
    """
    limits = [limit for limit in (capacity, shard_count) if limit is not None]
    if len(limits) != 1 or min(*limits, overhead) < 1:
        raise ValueError(
            "give a positive overhead, and either a positive capacity or shard count"
        )
    group_key = (
        text_bytes() if group is None else F.to_json(F.struct(group.alias("group")))
    )
    rows = stage_with_salt(
        docs.select(
            ID,
            (F.length(text_bytes()).cast("bigint") + overhead).alias("size"),
            F.unhex(F.sha2(group_key, 256)).alias("group"),
            (F.lit(True) if payload is None else payload).alias("payload"),
        ),
        [ID, "group"],
    )
    groups = stage(
        rows.groupBy("group").agg(_round_up_size(F.sum("size")).alias("weight"))
    )
    histogram = dict(groups.groupBy("weight").count().collect())
    if capacity is None:
        capacity = find_min_capacity(histogram, shard_count)
    plan = build_plan_table(
        best_fit_decreasing(histogram, capacity), ShardAllocation._fields
    )
    group_shards = assign_plan_slots(groups, "weight", ["group"], plan).select(
        "group", F.col("run.shard").cast("int").alias("shard")
    )
    sharded = lookup(rows, keyed_without_broadcast(group_shards, "group"))
    ranked = rank_within_group(sharded, "shard", [ID, "group"], "slot")
    return ranked.select(
        ID, "size", "shard", "slot", *([] if payload is None else ["payload"])
    )


def write_shards(
    docs: DataFrame, path: str, rows_per_file: int = 100_000, **options
) -> None:
    """Write ``slot`` and the full ``document`` as Parquet, partitioned by ``shard``.

    ``options`` are passed to ``assign_shards``. A large shard is written by multiple tasks.
    """
    sharded = assign_shards(docs, payload=F.struct("*"), **options)
    rows = sharded.select("shard", "slot", F.col("payload").alias("document"))
    repartitioned = rows.repartition("shard", F.floor(F.col("slot") / rows_per_file))
    repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[ShardAllocation]:
    """Assign each group, largest first, to the shard with the least remaining capacity that fits.

    That shard remains the best fit for groups of the same size until it cannot hold another.
    """
    open_shards = BinCapacityTree()
    shard_count = 0
    allocations = []
    for size, count in sorted(histogram.items(), reverse=True):
        while count:
            available, shard = open_shards.take_tightest(size) or (
                max(capacity, size),
                shard_count,
            )
            shard_count = max(shard_count, shard + 1)
            num_assigned = min(count, available // size)
            allocations.append(ShardAllocation(size, num_assigned, shard))
            open_shards.add(available - num_assigned * size, shard)
            count -= num_assigned
    return allocations


def find_min_capacity(histogram: Mapping[int, int], shard_count: int) -> int:
    """Find the approximate minimum capacity that fits the groups into ``shard_count`` shards.

    Uses exponential search from the balanced shard size, followed by binary search.
    """

    def fits(capacity: int) -> bool:
        return all(
            run.shard < shard_count for run in best_fit_decreasing(histogram, capacity)
        )

    low = _balanced_shard_size(histogram, shard_count) - 1
    step = tolerance = max(1, low // CAPACITY_PRECISION)
    while not fits(low + step):
        low, step = low + step, step * 2
    high = low + step
    while high - low > tolerance:
        mid = (low + high) // 2
        low, high = (low, mid) if fits(mid) else (mid, high)
    return high


def _balanced_shard_size(histogram: Mapping[int, int], shard_count: int) -> int:
    """Return the mean shard size, excluding oversized groups and their dedicated shards."""
    total = sum(size * count for size, count in histogram.items())
    for size, count in sorted(histogram.items(), reverse=True):
        if count >= shard_count or size * shard_count <= total:
            break
        total = total - size * count
        shard_count = shard_count - count
    return max(1, -(-total // shard_count))


def _round_up_size(size: Column) -> Column:
    excess_bits = F.greatest(F.length(F.bin(size)) - SIZE_BITS, F.lit(0))
    return size + F.pmod(-size, F.pow(F.lit(2), excess_bits).cast("bigint"))
