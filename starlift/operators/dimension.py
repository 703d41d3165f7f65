"""SCD Type 1 dimensions: one member per business id, with a stable surrogate key."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlift.model import Dimension
from starlift.operators.keys import assign_keys, assign_sequential_keys
from starlift.operators.lookup import (
    KeyedTable,
    broadcast_limit,
    join_on,
    materialize_keyed,
    lookup,
    semi_join,
)
from starlift.operators.merge import (
    UpdateFn,
    merge,
    merge_unique,
    take_greatest,
    take_incoming,
)
from starlift.operators.repeats import get_max_row_per_key
from starlift.session import checkpoint, checkpoint_with_metrics, observe
from starlift.sources.snapshots import Snapshot, SnapshotTable

_CHANGED = "_changed"


def get_latest_members(rows: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per non-null id, with the attributes of its latest row.

    That row's recency columns are kept as ``last_<column>`` so that later loads can determine
    whether their incoming rows are newer.
    """
    non_null_df = rows.where(F.isnotnull(dimension.id))
    if not dimension.recency:
        return non_null_df.select(dimension.id, *dimension.attributes).distinct()
    latest_df = get_max_row_per_key(
        non_null_df, [dimension.id], dimension.recency + dimension.attributes
    )
    return latest_df.withColumnsRenamed(
        {column: f"last_{column}" for column in dimension.recency}
    )


def load_dimension(
    table: SnapshotTable,
    rows: DataFrame,
    dimension: Dimension,
    whole_history: bool = True,
) -> Snapshot:
    """Create the dimension table from ``rows``, or upsert their members into it.

    Existing members are updated, new members get keys above the current maximum, and nothing is
    deleted. A full-history load always overwrites attributes. An incremental load overwrites them
    only with newer values, so late-arriving rows never restore stale ones. An incremental load that
    changes nothing does not publish a new version.

    A table registered under the same name by another loader is imported first. It may contain
    several surrogate keys for one id; all of those rows are updated.
    """
    members = get_latest_members(rows, dimension)
    id_cols = [dimension.id]
    base = table.current() or import_existing_dimension(table, dimension)
    if base is None:
        unkeyed_df = members.withColumn(dimension.key, F.lit(None).cast("bigint"))
        return table.publish(
            assign_keys(unkeyed_df, dimension.key, dimension.id),
            None,
            unique_by=id_cols,
        )
    reserved = base.notes.get("reserved", 0)
    upserted_df = _upsert_members(base, members, dimension, whole_history, reserved)
    if upserted_df is None:
        table.register(base)
        return base
    unique_by = id_cols if base.is_unique_by(id_cols) else None
    return table.publish(upserted_df, base, unique_by=unique_by, reserved=reserved)


def _upsert_members(
    base: Snapshot,
    members: DataFrame,
    dimension: Dimension,
    whole_history: bool,
    reserved: int,
) -> DataFrame | None:
    """Return all members and their keys after the upsert, or None for a no-op incremental load."""
    existing_df = base.read()
    unaffected_df = None
    id_cols = [dimension.id]
    update_fn = (
        take_greatest if dimension.recency and not whole_history else take_incoming
    )
    detect_changes = not whole_history and set(members.columns) <= set(base.columns)
    if detect_changes:
        members = members.withColumn(_CHANGED, F.lit(True))
        update_fn = _with_change_detection(update_fn)
    if whole_history:
        # Reset recency so that members missing from the full history accept their next update.
        existing_df = existing_df.drop(
            *(f"last_{column}" for column in dimension.recency)
        )

    is_unique = base.is_unique_by(id_cols)
    if is_unique and (whole_history or base.size <= broadcast_limit(base.table.spark)):
        merged_df = merge_unique(existing_df, members, id_cols, update_fn)
    else:
        incoming = materialize_keyed(members, *id_cols)
        if detect_changes and incoming.fits_broadcast:
            # For a small increment, avoid shuffling or checkpointing the unaffected rows.
            reserved = max(
                reserved, existing_df.agg(F.max(dimension.key)).first()[0] or 0
            )
            incoming_ids = F.broadcast(incoming.rows.select(*id_cols))
            unaffected_df = join_on(
                existing_df, incoming_ids, id_cols, "left_anti", null_safe=False
            )
            existing_df = checkpoint(semi_join(existing_df, incoming))
        merged_df = merge(existing_df, incoming, update_fn, unique_target=is_unique)

    merged_df = merged_df.select(*dict.fromkeys([*base.columns, *merged_df.columns]))
    is_changed = F.col(_CHANGED) | F.isnull(dimension.key)
    merged_df, observation = (
        observe(merged_df, changes=F.count_if(is_changed))
        if detect_changes
        else (merged_df, None)
    )
    keyed_df = assign_keys(
        merged_df.drop(_CHANGED), dimension.key, dimension.id, reserved
    )
    if observation and not observation.get["changes"]:
        return None
    return keyed_df if unaffected_df is None else unaffected_df.unionByName(keyed_df)


def _with_change_detection(update_fn: UpdateFn) -> UpdateFn:
    """Wrap ``update_fn`` to clear the change flag when the existing values are unchanged."""

    def update_and_flag(existing: Column, incoming: Column) -> Column:
        flagged = existing.withField(_CHANGED, F.lit(True))
        updated = update_fn(flagged, incoming)
        return updated.withField(_CHANGED, ~F.equal_null(updated, flagged))

    return update_and_flag


def import_existing_dimension(
    table: SnapshotTable, dimension: Dimension, reserved: int = 0
) -> Snapshot | None:
    """Import the members and keys already registered under the table's name, if any.

    New members get keys above ``reserved``, since facts may contain orphaned keys up to that value.
    """
    existing_df = table.inherited()
    if existing_df is None:
        return None
    canonical_names = {
        name: name for name in (dimension.key, dimension.id, *dimension.attributes)
    }
    members = existing_df.withColumnsRenamed(canonical_names)
    duplicate_ids = (
        members.dropna(subset=dimension.id)
        .groupBy(dimension.id)
        .count()
        .where("count > 1")
    )
    unique_by = [dimension.id] if duplicate_ids.isEmpty() else None
    return table.adopt(members, unique_by=unique_by, reserved=reserved)


def assign_new_member_keys(
    existing_df: DataFrame, rows: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the new ids in ``rows``, with keys continuing from the maximum in ``existing_df``."""
    incoming_ids = rows.select(dimension.id).dropna()
    keys_df = (
        incoming_ids.unionByName(
            existing_df.select(dimension.id, dimension.key), allowMissingColumns=True
        )
        .groupBy(dimension.id)
        .agg(F.max(dimension.key).alias(dimension.key))
    )
    is_new = F.isnull(dimension.key)
    keys_df, metrics = checkpoint_with_metrics(
        keys_df, new=F.count_if(is_new), top=F.max(dimension.key)
    )
    return assign_sequential_keys(
        keys_df.where(is_new),
        metrics["new"],
        dimension.id,
        dimension.key,
        metrics["top"] or 0,
    )


def keys_by_id(snapshot: Snapshot, dimension: Dimension) -> KeyedTable:
    """Return a lookup from business id to surrogate key."""
    if not snapshot.is_unique_by([dimension.id]):
        return min_keys_by_id(snapshot.read(), dimension)
    return KeyedTable(
        snapshot.read().select(dimension.id, dimension.key),
        (dimension.id,),
        snapshot.size,
    )


def members_by_key(
    snapshot: Snapshot, dimension: Dimension, ids_only: bool = False
) -> KeyedTable:
    """Return a lookup from surrogate key to business id and, unless ``ids_only``, attributes."""
    attributes = () if ids_only else dimension.attributes
    members = snapshot.read().select(dimension.key, dimension.id, *attributes)
    return KeyedTable(members, (dimension.key,), snapshot.size)


def min_keys_by_id(dimension_df: DataFrame, dimension: Dimension) -> KeyedTable:
    """Map each id to its minimum key, so that duplicate ids don't cause join fan-out."""
    non_null_df = dimension_df.where(F.isnotnull(dimension.id))
    min_keys = non_null_df.groupBy(dimension.id).agg(
        F.min(dimension.key).alias(dimension.key)
    )
    return materialize_keyed(min_keys, dimension.id)


def key_aliases(dimension_df: DataFrame, dimension: Dimension) -> KeyedTable:
    """Map the extra keys of each duplicate id to its minimum key, as ``alias_of``."""
    min_keys = min_keys_by_id(dimension_df, dimension)
    min_keys = replace(
        min_keys, rows=min_keys.rows.withColumnRenamed(dimension.key, "alias_of")
    )
    keys_df = lookup(dimension_df.select(dimension.id, dimension.key), min_keys).drop(
        dimension.id
    )
    return materialize_keyed(
        keys_df.where(F.col(dimension.key) != F.col("alias_of")), dimension.key
    )
