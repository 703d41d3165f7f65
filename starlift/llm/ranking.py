"""Row numbering and plan-based slot assignment that scale to arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlift.llm.batches import sizes_to_offsets, ship_library
from starlift.session import stage

# Number of hash buckets per group. It is fixed so that ranks don't depend on the cluster.
NUM_BUCKETS = 4096

# A bucket is skewed if it exceeds both this row count and this fraction of all rows.
CROWDED_ROWS = 100_000
SKEW_THRESHOLD = 0.002

SALT_COLUMN = "_part"


def stage_with_salt(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Stage and salt rows that may have duplicate keys (e.g. null ids) for ``rank_within_group``.

    Rows with the same ``key_cols`` hash to one bucket. ``SALT_COLUMN`` splits a skewed bucket by
    source partition id, so only the order within skewed buckets depends on the partitioning.
    """
    staged = stage(rows.withColumn(SALT_COLUMN, F.spark_partition_id() % NUM_BUCKETS))
    sizes = dict(staged.groupBy(_cell(key_cols)).count().collect())
    limit = max(CROWDED_ROWS, SKEW_THRESHOLD * sum(sizes.values()))
    is_skewed = _cell(key_cols).isin(
        [bucket for bucket, size in sizes.items() if size > limit]
    )
    return staged.withColumn(
        SALT_COLUMN, F.when(is_skewed, F.col(SALT_COLUMN)).otherwise(0)
    )


def _cell(key_cols: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*key_cols), F.lit(NUM_BUCKETS))


def rank_within_group(
    rows: DataFrame, group: str, key_cols: Sequence[str], name: str
) -> DataFrame:
    """Number each group's rows consecutively from 0, in a deterministic pseudo-random order.

    Rows are bucketed by a hash of ``key_cols``, and further by ``SALT_COLUMN`` if present. They are
    numbered within each bucket, then offset by the total size of the preceding buckets. ``rows``
    is read twice, so it should be materialized.

    Ties on the key are broken by a hash of all columns. A retried task may receive the rows in a
    different order and must still assign the same ranks.
    """
    salt = F.col(SALT_COLUMN) if SALT_COLUMN in rows.columns else 0
    rows = rows.withColumn("_cell", _cell(key_cols) * NUM_BUCKETS + salt).drop(
        SALT_COLUMN
    )
    rows = rows.withColumn("_content", F.xxhash64(F.struct("*").cast("string")))
    group_window = Window.partitionBy(group).orderBy("_cell")
    offset = (F.sum("count").over(group_window) - F.col("count")).alias("_before")
    bucket_offsets = rows.groupBy(group, "_cell").count().select(group, "_cell", offset)
    bucket_window = Window.partitionBy(group, "_cell").orderBy(*key_cols, "_content")
    ranked = rows.withColumn(name, F.row_number().over(bucket_window) - 1).drop(
        "_content"
    )
    ranked = ranked.join(bucket_offsets.hint("merge"), [group, "_cell"])
    return ranked.withColumn(name, F.col(name) + F.col("_before")).drop(
        "_cell", "_before"
    )


def assign_plan_slots(
    rows: DataFrame, size: str, key_cols: Sequence[str], runs: pa.Table
) -> DataFrame:
    """Assign each row to one of the slots that the plan reserves for its ``size``.

    Each row of ``runs`` represents ``count`` slots of one ``size``, and the plan has exactly one
    slot per input row. The added ``run`` struct contains the integer columns of the assigned run
    and the row's zero-based position in it, ``place``. The plan is broadcast, so the caller must
    bound its size.
    """
    ship_library(rows.sparkSession)
    runs = runs.sort_by("size")
    columns = {name: runs[name].to_numpy() for name in runs.column_names}
    plan = rows.sparkSession.sparkContext.broadcast(
        (columns, sizes_to_offsets(columns["count"]))
    )

    def find_run(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        columns, offsets = plan.value
        slots = (
            offsets[np.searchsorted(columns["size"], sizes.to_numpy())]
            + ranks.to_numpy()
        )
        run_ids = np.searchsorted(offsets, slots, "right") - 1
        values = [column[run_ids] for column in columns.values()]
        return pa.StructArray.from_arrays(
            [*values, slots - offsets[run_ids]], [*columns, "place"]
        )

    fields = ", ".join(f"{name}: bigint" for name in [*columns, "place"])
    run = F.arrow_udf(find_run, f"struct<{fields}>")(size, "_rank")
    return (
        rank_within_group(rows, size, key_cols, "_rank")
        .withColumn("run", run)
        .drop("_rank")
    )


def build_plan_table(runs: Sequence[Sequence[int]], names: Sequence[str]) -> pa.Table:
    """Convert integer run records to the Arrow table expected by ``assign_plan_slots``."""
    return pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(names)).T), names=list(names)
    )
