"""MERGE (upsert) for plain DataFrames: update rows with a matching key and insert the rest."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlift.functions.conditions import any_null
from starlift.operators.lookup import (
    KeyedTable,
    join_on,
    materialize_keyed,
    lookup,
    semi_join,
    get_unmatched_rows,
)
from starlift.session import checkpoint_with_metrics
from starlift.sources.snapshots import Snapshot, SnapshotTable

# Takes the stored and incoming values, as structs of the source's non-key columns in source order,
# and returns the struct to store.
UpdateFn = Callable[[Column, Column], Column]


class AmbiguousMergeError(ValueError):
    """Raised when the source has duplicate keys, so the result would depend on row order.

    ``conflicts`` contains each duplicate key with its ``row_count``.
    """

    def __init__(self, conflicts: DataFrame, count: int) -> None:
        super().__init__(f"the merge source holds {count} of its keys more than once")
        self.conflicts = conflicts


def take_incoming(stored: Column, incoming: Column) -> Column:
    return incoming


def take_greatest(stored: Column, incoming: Column) -> Column:
    """Return the greater struct, compared field by field, so arrival order doesn't matter."""
    return F.greatest(stored, incoming)


def validate_merge_source(
    df: DataFrame, *keys: str, null_safe: bool = False
) -> KeyedTable:
    """Return ``df`` as a merge source; raise ``AmbiguousMergeError`` on duplicate matchable keys."""
    matchable = df if null_safe else df.dropna(subset=list(keys))
    key_counts = matchable.groupBy(*keys).agg(F.count("*").alias("row_count"))
    conflicts, metrics = checkpoint_with_metrics(
        key_counts.where("row_count > 1"), count=F.count("*")
    )
    if metrics["count"]:
        raise AmbiguousMergeError(conflicts, metrics["count"])
    return materialize_keyed(df, *keys, null_safe=null_safe)


def merge(
    target: DataFrame,
    source: KeyedTable,
    update_fn: UpdateFn = take_incoming,
    unique_target: bool = False,
) -> DataFrame:
    """Upsert ``source`` into ``target`` and return the result. No rows are deleted.

    Every target row with a matching key is updated, including duplicates. Target-only columns keep
    their values and are null in inserted rows. This uses a lookup and an anti join, because a full
    outer join can neither broadcast a small source nor split a hot key. The full outer join is
    used only when the source is large and ``unique_target`` declares the target's keys unique.
    """
    if unique_target and not source.fits_broadcast:
        return merge_unique(
            target, source.rows, source.keys, update_fn, source.null_safe
        )
    updated = _update_matches(target, source, update_fn)
    return updated.unionByName(
        get_unmatched_rows(source, target), allowMissingColumns=True
    )


def merge_unique(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_fn: UpdateFn = take_incoming,
    null_safe: bool = False,
) -> DataFrame:
    """Upsert with one full outer join. Assumes unique keys on both sides, so there is no skew."""
    value_cols = [name for name in source.columns if name not in keys]
    stored = _add_missing_columns(target, source).withColumn("_is_stored", F.lit(True))
    joined = join_on(
        stored, _pack_values(source, keys, value_cols), keys, "full", null_safe
    )

    def upsert(old: Column, new: Column) -> Column:
        return F.when(F.col("_is_stored"), update_fn(old, new)).otherwise(new)

    return _apply_update(joined, value_cols, upsert).drop("_is_stored")


def merge_into(
    table: SnapshotTable,
    source: KeyedTable,
    update_fn: UpdateFn = take_incoming,
    aliases: Sequence[KeyedTable] = (),
    **notes: object,
) -> Snapshot:
    """Upsert ``source`` into a snapshot table, creating the table if it doesn't exist.

    One scan of the stored keys finds the matches. Only folders containing a match are rewritten;
    unmatched source rows are appended. If the table is partitioned (``section_by``), partitions
    must be derived from the keys, and the scan is pruned to those the source touches. A large
    source would shuffle all of those anyway, so if the table's keys are guaranteed unique, they
    are merged and rewritten in a single join.

    Each table in ``aliases`` maps values of one key column to their canonical value, ``alias_of``.
    Stored rows match on the canonical key but keep their original key values. Keys are guaranteed
    unique if the table has only ever received null-safe merges. Existing snapshot metadata is
    preserved unless overridden by ``notes``.
    """
    base = table.current()
    is_unique = (
        source.null_safe
        and not aliases
        and (not base or base.is_unique_by(source.keys))
    )
    notes["unique_by"] = source.keys if is_unique else None
    if base is None:
        return table.publish(source.rows, None, **notes)
    if base.section_by != table.section_by:
        base = table.publish(base.read(), base, **base.notes)

    has_aliased_partition_key = any(
        alias.keys[0] in (base.section_by or "") for alias in aliases
    )
    candidate_folders = (
        base.folders if has_aliased_partition_key else base.folders_near(source.rows)
    )
    if is_unique and candidate_folders and not source.fits_broadcast:
        merged = merge(
            base.read(candidate_folders), source, update_fn, unique_target=True
        )
        return table.publish(
            merged, base, replacing=candidate_folders, **(base.notes | notes)
        )
    source_with_folders, matched_folders = _located(
        source, base, candidate_folders, aliases
    )
    merged = base.read([])
    if matched_folders:
        matched = source_with_folders.where(F.isnotnull("_folders")).drop("_folders")
        updates = replace(source, rows=matched)
        if not updates.fits_broadcast:
            updates = materialize_keyed(
                matched, *source.keys, null_safe=source.null_safe
            )
        merged = _update_matches(
            _resolve_key_aliases(base.read(matched_folders), aliases),
            updates,
            update_fn,
        )
        original_key_cols = {
            key: f"_stored_{key}" for alias in aliases for key in alias.keys
        }
        merged = merged.withColumns(
            {key: F.col(original) for key, original in original_key_cols.items()}
        )
        merged = merged.drop(*original_key_cols.values())
    inserts = source_with_folders.where(F.isnull("_folders")).drop("_folders")
    merged = merged.unionByName(inserts, allowMissingColumns=True)
    return table.publish(
        merged, base, replacing=matched_folders, **(base.notes | notes)
    )


def _located(
    source: KeyedTable,
    base: Snapshot,
    candidate_folders: Sequence[str],
    aliases: Sequence[KeyedTable],
) -> tuple[DataFrame, list[str]]:
    """Return source rows with the ``_folders`` containing their key, and all matched folders."""
    null_folders = F.lit(None).cast("array<string>")
    if not candidate_folders:
        return source.rows.withColumn("_folders", null_folders), []
    stored = base.read(candidate_folders).select(
        *source.keys, base.folder_of_row().alias("_folder")
    )
    stored = _resolve_key_aliases(stored, aliases)
    if source.fits_broadcast:
        stored = semi_join(stored, source)
    folders_by_key = stored.groupBy(*source.keys).agg(
        F.collect_set("_folder").alias("_folders")
    )
    # Exclude rows with unmatchable null keys from the join, since they could cause skew.
    is_unmatchable = F.lit(False) if source.null_safe else any_null(source.keys)
    joined = join_on(
        source.rows.where(~is_unmatchable),
        folders_by_key,
        source.keys,
        "left",
        source.null_safe,
    )
    checkpointed, metrics = checkpoint_with_metrics(
        joined, folders=F.collect_set(F.array_join("_folders", ","))
    )
    folders = sorted(
        {
            folder
            for folder_csv in metrics["folders"]
            for folder in folder_csv.split(",")
        }
    )
    return (
        checkpointed.unionByName(
            source.rows.where(is_unmatchable).withColumn("_folders", null_folders)
        ),
        folders,
    )


def _resolve_key_aliases(stored: DataFrame, aliases: Sequence[KeyedTable]) -> DataFrame:
    """Map aliased keys to the source's canonical keys, keeping originals in ``_stored_<key>``."""
    for alias in aliases:
        (key,) = alias.keys
        key_exprs = {f"_stored_{key}": F.col(key), key: F.coalesce("alias_of", key)}
        stored = lookup(stored, alias).withColumns(key_exprs).drop("alias_of")
    return stored


def _update_matches(
    target: DataFrame, source: KeyedTable, update_fn: UpdateFn
) -> DataFrame:
    value_cols = [name for name in source.rows.columns if name not in source.keys]
    incoming = replace(source, rows=_pack_values(source.rows, source.keys, value_cols))
    return _apply_update(
        lookup(_add_missing_columns(target, source.rows), incoming),
        value_cols,
        update_fn,
    )


def _add_missing_columns(target: DataFrame, source: DataFrame) -> DataFrame:
    """Add columns that exist only in ``source`` to ``target`` as typed nulls."""
    missing_fields = [
        column for column in source.schema if column.name not in target.columns
    ]
    return target.withColumns(
        {c.name: F.lit(None).cast(c.dataType) for c in missing_fields}
    )


def _pack_values(
    source: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Pack value columns into a struct to distinguish unmatched rows from all-null matches."""
    return source.select(*keys, F.struct(*value_cols).alias("_incoming"))


def _apply_update(
    joined: DataFrame, value_cols: Sequence[str], update_fn: UpdateFn
) -> DataFrame:
    stored = F.struct(*value_cols)
    incoming = F.col("_incoming")
    merged = F.when(incoming.isNull(), stored).otherwise(update_fn(stored, incoming))
    return (
        joined.withColumn("_merged", merged)
        .withColumns({name: F.col("_merged")[name] for name in value_cols})
        .drop("_incoming", "_merged")
    )
