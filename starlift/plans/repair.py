"""Repair a legacy dimension that has multiple surrogate keys for the same natural key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlift.model import Dimension
from starlift.operators.dimension import get_latest_members
from starlift.operators.lookup import materialize_keyed, lookup
from starlift.sources.snapshots import Snapshot, SnapshotTable


def repair_keys(
    existing_df: DataFrame,
    sales_df: DataFrame | None,
    dimension: Dimension,
    repaired_table: SnapshotTable,
    key_map_table: SnapshotTable,
) -> None:
    """Deduplicate ``existing_df`` by natural key, keeping the row with the lowest surrogate key.

    Rows with a null natural key are dropped. Surviving rows take their latest attributes from
    ``sales_df`` if they have a match there. ``key_map_table`` records every old key with its
    ``outcome`` ('kept', 'merged' or 'dropped'), its ``surviving_key`` and the surviving row's
    attributes. It is published first, so no key is removed before it can be remapped.
    """
    surrogate_key = dimension.key
    natural_key = dimension.id
    attributes = dimension.attributes
    latest_df = (
        existing_df.where(F.lit(False))
        if sales_df is None
        else get_latest_members(sales_df, dimension)
    )
    latest_df = latest_df.select(
        natural_key, F.struct(natural_key, *attributes).alias("current")
    )
    deduplicated_df = (
        existing_df.where(F.isnotnull(natural_key))
        .groupBy(natural_key)
        .agg(
            F.min(surrogate_key).alias("surviving_key"),
            F.min_by(F.struct(natural_key, *attributes), surrogate_key).alias("stored"),
        )
        .join(latest_df, natural_key, "left")
        .select("surviving_key", F.coalesce("current", "stored").alias("survivor"))
        .select("surviving_key", "survivor.*")
    )
    outcome = (
        F.when(F.isnull(natural_key), "dropped")
        .when(F.col(surrogate_key) == F.col("surviving_key"), "kept")
        .otherwise("merged")
    )
    mapped_df = lookup(
        existing_df.select(surrogate_key, natural_key),
        materialize_keyed(deduplicated_df, natural_key),
    )
    key_map_df = key_map_table.overwrite(
        mapped_df.withColumn("outcome", outcome)
    ).read()
    repaired_table.overwrite(
        key_map_df.where("outcome = 'kept'").select(
            surrogate_key, natural_key, *attributes
        )
    )


def rekey_facts(
    facts_df: DataFrame, key_map_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Remap fact foreign keys to the surviving keys, or to null if there is no surviving key."""
    return with_surviving_key(facts_df, key_map_df, dimension).select(*facts_df.columns)


def with_surviving_key(
    facts_df: DataFrame, key_map_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Remap like ``rekey_facts``, adding audit columns ``old_<name>_key`` and ``<name>_outcome``.

    The outcome comes from the key map, or is 'no_key' (null key) or 'orphan' (not in the key map).
    """
    key = dimension.key
    outcome = F.when(F.isnull(key), "no_key").otherwise(
        F.coalesce("outcome", F.lit("orphan"))
    )
    audit_cols = {
        f"old_{dimension.name}_key": F.col(key),
        f"{dimension.name}_outcome": outcome,
    }
    mapped_df = lookup(
        facts_df,
        materialize_keyed(key_map_df.select(key, "outcome", "surviving_key"), key),
    )
    rekeyed_df = mapped_df.withColumns(audit_cols | {key: F.col("surviving_key")})
    return rekeyed_df.drop("outcome", "surviving_key")


def rekey_fact_table(
    fact_table: SnapshotTable, key_maps: Mapping[Dimension, DataFrame]
) -> Snapshot:
    """Atomically remap a fact table's keys for multiple dimensions, adding the audit columns."""
    base = fact_table.existing()
    facts_df = base.read()
    for dimension, key_map_df in key_maps.items():
        facts_df = with_surviving_key(facts_df, key_map_df, dimension)
    return fact_table.publish(facts_df, base, **(base.notes | {"unique_by": None}))
