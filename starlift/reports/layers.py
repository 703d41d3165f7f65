"""Post-load checks on the persisted warehouse tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlift.functions.conditions import any_null, any_of
from starlift.model import FACT_KEYS, SALE_DIMENSIONS, SALE_IDS, Dimension
from starlift.operators.lookup import (
    KeyedTable,
    materialize_keyed,
    materialize_keyed_with_metrics,
    lookup,
)
from starlift.plans.bronze import Bronze
from starlift.plans.star import FACT_TABLE, StarSchema, StarVersion
from starlift.plans.warehouse import Warehouse
from starlift.session import map_concurrently, run_concurrently
from starlift.sources.snapshots import SnapshotTable

_POLL_INTERVAL_SECONDS = 0.5


def summarize_layers(warehouse: Warehouse) -> DataFrame:
    """Summarize rows, revenue and rows with a null id or key for bronze, silver and gold tables."""

    def read_table(table: SnapshotTable) -> DataFrame:
        return warehouse.spark.table(table.name) if table.name else table.read()

    star = warehouse.star
    layers = [
        ("bronze", warehouse.bronze.read(), SALE_IDS),
        ("silver", warehouse.silver.read(), SALE_IDS),
        *((d.table, read_table(star.dimension(d)), ()) for d in SALE_DIMENSIONS),
        (FACT_TABLE, read_table(star.fact), FACT_KEYS),
    ]
    summaries = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.sum("revenue" if key_columns else F.lit(None).cast("bigint")).alias(
                "revenue"
            ),
            F.count_if(any_null(key_columns)).alias("incomplete_rows"),
        )
        for name, df, key_columns in layers
    ]
    watermark = F.lit(warehouse.control.read()).cast("string")
    return reduce(DataFrame.unionByName, summaries).withColumn("stored_mark", watermark)


def check_star_consistency(star: StarVersion, bronze: Bronze) -> DataFrame:
    """Return one row of consistency metrics for a star schema version.

    A version is consistent if ``fact_rows`` equals ``bronze_rows``, the row count of its source
    batches, and no fact row has a key missing from its dimensions (``dangling_rows``).
    """
    watermark = F.lit(star.fact.notes["mark"]).cast("string")
    dimension_dfs = {
        dimension: snapshot.read() for dimension, snapshot in star.members.items()
    }
    fact_df = _flag_dangling_keys(star.fact.read(), dimension_dfs).select(
        F.lit(True).alias("is_fact"), "dangling"
    )
    bronze_df = bronze.read(star.fact.notes["batches"])
    return fact_df.union(bronze_df.select(F.lit(False), F.lit(False))).agg(
        F.lit(star.fact.version).alias("version"),
        watermark.alias("mark"),
        F.count_if("is_fact").alias("fact_rows"),
        F.count_if(~F.col("is_fact")).alias("bronze_rows"),
        F.count_if("dangling").alias("dangling_rows"),
    )


def poll_catalog_tables(
    star: StarSchema, operation: Callable[[], object]
) -> set[tuple[int, int]]:
    """Run ``operation`` and poll the gold tables by catalog name until it finishes.

    Returns the observed (fact row count, dangling row count) pairs. The fact table is opened first,
    which is safe because dimensions are published before it and never lose keys.
    """
    done, observations = threading.Event(), set()

    def poll_once() -> None:
        fact_df = star.spark.table(star.fact.name)
        dimension_dfs = {
            d: star.spark.table(star.dimension(d).name) for d in SALE_DIMENSIONS
        }
        observations.add(
            tuple(
                _flag_dangling_keys(fact_df, dimension_dfs)
                .agg(F.count("*"), F.count_if("dangling"))
                .first()
            )
        )

    def poll_until_done() -> None:
        while not done.wait(_POLL_INTERVAL_SECONDS):
            poll_once()
        poll_once()

    def run_operation() -> None:
        try:
            operation()
        finally:
            done.set()

    run_concurrently(star.spark, run_operation, poll_until_done)
    return observations


def _flag_dangling_keys(
    fact_df: DataFrame, dimension_dfs: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Join facts to their dimensions and flag each row with an unmatched key as ``dangling``."""
    checks = map_concurrently(
        fact_df.sparkSession,
        lambda d: _build_key_bitmap_check(dimension_dfs[d], d),
        dimension_dfs,
    )
    tables, dangling_predicates = zip(*checks, strict=True)
    fact_df = fact_df.select("*", *map(_bitmap_block_index, dimension_dfs))
    return lookup(fact_df, *tables).select(
        any_of(dangling_predicates).alias("dangling")
    )


def _build_key_bitmap_check(
    dimension_df: DataFrame, dimension: Dimension
) -> tuple[KeyedTable, Column]:
    """Return a lookup table and a predicate for fact keys that resolve to no dimension id.

    The table is a bitmap with one bit per surrogate key. Keys are dense, so it can be broadcast
    even for a very large dimension. If there are duplicate keys, the dimension rows are joined
    instead, so that the resulting fan-out is visible.
    """
    key = dimension.key
    bitmap_column = f"_{dimension.name}_bits"
    bitmask = F.expr(f"shiftleft(1L, int(bigint({key}) & 63))")
    bitmap_df = dimension_df.groupBy(_bitmap_block_index(dimension)).agg(
        F.bit_or(F.when(F.isnotnull(dimension.id), bitmask)).alias(bitmap_column),
        (F.count(key) > F.bit_count(F.bit_or(bitmask))).alias(
            duplicate_flag := f"_{dimension.name}_repeats"
        ),
    )
    table, metrics = materialize_keyed_with_metrics(
        bitmap_df, bitmap_df.columns[0], repeats=F.count_if(duplicate_flag)
    )
    if metrics["repeats"]:
        is_unmatched = F.isnull(dimension.id)
        table = materialize_keyed(dimension_df.select(key, dimension.id), key)
    else:
        is_unmatched = F.coalesce(bitmap_column, F.lit(0)).bitwiseAND(bitmask) == 0
    return table, F.isnotnull(key) & is_unmatched


def _bitmap_block_index(dimension: Dimension) -> Column:
    """Return the key's bitmap block index. Each block packs 64 keys into one integer."""
    return F.shiftright(F.col(dimension.key).cast("bigint"), 6).alias(
        f"_{dimension.name}_block"
    )


def get_member_keys(star: StarVersion) -> DataFrame:
    """Return ``dimension``, ``member_id`` and ``member_key`` for every dimension member."""
    member_dfs = [
        snapshot.read().select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.id).alias("member_id"),
            F.col(dimension.key).alias("member_key"),
        )
        for dimension, snapshot in star.members.items()
    ]
    return reduce(DataFrame.unionByName, member_dfs)


def find_changed_keys(before: StarVersion, after: StarVersion) -> DataFrame:
    """Return members of ``before`` that are missing or have a new surrogate key in ``after``."""
    before_df = get_member_keys(before)
    return before_df.join(get_member_keys(after), before_df.columns, "left_anti")
