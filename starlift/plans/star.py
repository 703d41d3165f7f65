"""Gold layer: four dimensions and a sales fact table with only measures and surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlift.functions.conditions import any_null
from starlift.functions.sales import revenue_per_unit
from starlift.model import (
    DATE,
    FACT_KEYS,
    MEASURES,
    SALE_DIMENSIONS,
    SALE_IDS,
    Dimension,
)
from starlift.operators.bundles import bundled_lookup
from starlift.operators.dimension import (
    import_existing_dimension,
    key_aliases,
    keys_by_id,
    load_dimension,
    members_by_key,
)
from starlift.operators.lookup import KeyedTable, materialize_keyed, prune_lookup_table
from starlift.operators.merge import merge_into, take_greatest, validate_merge_source
from starlift.operators.repeats import get_max_row_per_key
from starlift.session import map_concurrently
from starlift.sources.snapshots import Snapshot, SnapshotTable

FACT_TABLE = "factsales"
FACT_COLUMNS = (*MEASURES, *FACT_KEYS)

# About two weeks per partition, so corrections rewrite little more than the affected dates.
DATES_PER_PARTITION = 16

# Orders sales that share all four natural keys; the highest-ranked row is the latest correction.
CORRECTION_ORDER = ("load_no", *MEASURES)

DimensionSnapshots = Mapping[Dimension, Snapshot]


def with_surrogate_keys(df: DataFrame, dim_snapshots: DimensionSnapshots) -> DataFrame:
    """Add each dimension's surrogate key, or null where the natural key is null or unmatched."""
    return bundled_lookup(
        df, *(keys_by_id(snapshot, d) for d, snapshot in dim_snapshots.items())
    )


def with_dimension_columns(
    facts_df: DataFrame, dim_snapshots: DimensionSnapshots, ids_only: bool = False
) -> DataFrame:
    """Join on surrogate keys to add natural keys and, unless ``ids_only``, dimension attributes."""
    lookup_tables = (
        members_by_key(snapshot, d, ids_only) for d, snapshot in dim_snapshots.items()
    )
    return bundled_lookup(facts_df, *lookup_tables)


@dataclass(frozen=True)
class StarVersion:
    """A fact table snapshot and the dimension snapshots used to resolve its surrogate keys.

    It stays readable and consistent while later loads run.
    """

    fact: Snapshot
    members: DimensionSnapshots

    def sales(self, *dimensions: Dimension, ids_only: bool = False) -> DataFrame:
        """Return the fact rows joined to the given dimensions (all by default).

        With ``ids_only``, larger dimensions can be joined without shuffling the fact table.
        """
        dim_snapshots = {
            dimension: self.members[dimension]
            for dimension in dimensions or self.members
        }
        return with_dimension_columns(self.fact.read(), dim_snapshots, ids_only)


@dataclass(frozen=True)
class StarSchema:
    """The five gold tables under ``folder``, registered in the catalog ``schema`` if one is given.

    For merge loads, set ``dates_per_section`` to partition the fact table by date key. Date keys
    increase over time, so an incremental load then rewrites a few recent partitions rather than
    the full history. For append loads, set ``fact_grows``.
    """

    spark: SparkSession
    folder: str
    schema: str | None = None
    dates_per_section: int | None = None
    fact_grows: bool = False

    @property
    def fact(self) -> SnapshotTable:
        partition_expr = (
            f"{DATE.key} div {self.dates_per_section}"
            if self.dates_per_section
            else None
        )
        return replace(
            self._table(FACT_TABLE), section_by=partition_expr, grows=self.fact_grows
        )

    def dimension(self, dimension: Dimension) -> SnapshotTable:
        return self._table(dimension.table)

    def adopt(self, **notes: Any) -> None:
        """Take over a star that another loader has registered under these names, if there is one.

        Its rows are copied here once, with all members and keys, and each name is then switched.
        New members get keys above all that the fact holds, so that no stray key gains a meaning.
        """
        facts_df = self.fact.inherited()
        if facts_df is None:
            return
        max_keys = dict(
            zip(
                SALE_DIMENSIONS,
                facts_df.agg(*map(F.max, FACT_KEYS)).first(),
                strict=True,
            )
        )
        tables = {dimension: self.dimension(dimension) for dimension in SALE_DIMENSIONS}
        if missing := [
            t.name for t in tables.values() if not t.current() and t.inherited() is None
        ]:
            raise ValueError(
                f"{self.fact.name} can't be continued without {', '.join(missing)}"
            )
        snapshots = map_concurrently(
            self.spark,
            lambda d: tables[d].current()
            or import_existing_dimension(tables[d], d, max_keys[d] or 0),
            SALE_DIMENSIONS,
        )
        versions = _get_dimension_versions(
            dict(zip(SALE_DIMENSIONS, snapshots, strict=True))
        )
        facts_df = facts_df.withColumnsRenamed({name: name for name in FACT_COLUMNS})
        if "rev_per_unit" not in facts_df.columns:
            facts_df = facts_df.withColumn("rev_per_unit", revenue_per_unit())
        self.fact.adopt(facts_df, adopted=True, **versions, **notes)

    def adopted_facts(self) -> DataFrame | None:
        """The facts as they were taken over from another loader, if any were."""
        first_snapshot = self.fact.at(1) if self.fact.current() else None
        return (
            first_snapshot.read()
            if first_snapshot and first_snapshot.notes.get("adopted")
            else None
        )

    def load_dimensions(
        self, silver_df: DataFrame, whole_history: bool = True
    ) -> DimensionSnapshots:
        """Create or upsert the four dimensions concurrently. Each reads only its own columns."""
        snapshots = map_concurrently(
            self.spark,
            lambda d: load_dimension(self.dimension(d), silver_df, d, whole_history),
            SALE_DIMENSIONS,
        )
        return dict(zip(SALE_DIMENSIONS, snapshots, strict=True))

    def rebuild_fact(
        self, silver_df: DataFrame, dim_snapshots: DimensionSnapshots, **notes: Any
    ) -> StarVersion:
        """Overwrite the fact table with one row per ``silver_df`` row, plus any imported facts."""
        facts_df = with_surrogate_keys(silver_df, dim_snapshots).select(*FACT_COLUMNS)
        if (imported_df := self.adopted_facts()) is not None:
            facts_df = imported_df.unionByName(facts_df, allowMissingColumns=True)
        return StarVersion(
            self.fact.overwrite(
                facts_df, **_get_dimension_versions(dim_snapshots), **notes
            ),
            dim_snapshots,
        )

    def append_fact(
        self, silver_df: DataFrame, dim_snapshots: DimensionSnapshots, **notes: Any
    ) -> StarVersion:
        """Append one fact row per ``silver_df`` row, leaving existing rows unchanged."""
        facts_df = bundled_lookup(
            silver_df, *_build_key_lookups(silver_df, dim_snapshots)
        ).select(*FACT_COLUMNS)
        return StarVersion(
            self.fact.append(
                facts_df, **_get_dimension_versions(dim_snapshots), **notes
            ),
            dim_snapshots,
        )

    def merge_fact(
        self,
        silver_df: DataFrame,
        dim_snapshots: DimensionSnapshots,
        newest_wins: bool = False,
        **notes: Any,
    ) -> StarVersion:
        """Upsert sales into the fact table on its four surrogate keys.

        Sales with a null natural key are always inserted. Sales that share all four natural keys
        raise ``AmbiguousMergeError`` unless ``newest_wins`` is set, which keeps the one with the
        highest ``load_no``. If a natural key has multiple surrogate keys in a dimension, existing
        facts match on any of them and new facts use the lowest.
        """
        key_lookups = _build_key_lookups(silver_df, dim_snapshots)
        if newest_wins:
            sales_df = silver_df.select(*SALE_IDS, *CORRECTION_ORDER)
            has_null_id = any_null(SALE_IDS)
            latest_df = get_max_row_per_key(
                sales_df.where(~has_null_id), SALE_IDS, CORRECTION_ORDER
            )
            facts_df = bundled_lookup(
                latest_df.unionByName(sales_df.where(has_null_id)),
                *key_lookups,
                costly=True,
            )
            source = materialize_keyed(facts_df.select(*FACT_COLUMNS), *FACT_KEYS)
        else:
            source = validate_merge_source(
                bundled_lookup(silver_df, *key_lookups).select(*FACT_COLUMNS),
                *FACT_KEYS,
            )
        non_unique_dims = [
            d
            for d, snapshot in dim_snapshots.items()
            if not snapshot.is_unique_by([d.id])
        ]
        aliases = [
            key_aliases(dim_snapshots[dimension].read(), dimension)
            for dimension in non_unique_dims
        ]
        fact_snapshot = merge_into(
            self.fact,
            source,
            aliases=aliases,
            **_get_dimension_versions(dim_snapshots),
            **notes,
        )
        return StarVersion(fact_snapshot, dim_snapshots)

    def keep_newest(
        self, silver_df: DataFrame, dim_snapshots: DimensionSnapshots
    ) -> StarVersion:
        """Upsert sales, keeping only the latest fact row for each combination of the four keys.

        The fact table stores each row's ``load_no`` and keys are matched null-safely, so
        out-of-order or replayed sales can neither revert a correction nor create duplicates.
        """
        facts_df = bundled_lookup(
            silver_df, *_build_key_lookups(silver_df, dim_snapshots)
        )
        latest_df = get_max_row_per_key(facts_df, FACT_KEYS, CORRECTION_ORDER)
        source = materialize_keyed(
            latest_df.select(*CORRECTION_ORDER, *FACT_KEYS), *FACT_KEYS, null_safe=True
        )
        fact_snapshot = merge_into(
            self.fact, source, take_greatest, **_get_dimension_versions(dim_snapshots)
        )
        return StarVersion(fact_snapshot, dim_snapshots)

    def read(self, version: int | None = None) -> StarVersion:
        """Return the star schema as of ``version``, defaulting to the latest completed load."""
        fact_snapshot = (
            self.fact.existing() if version is None else self.fact.at(version)
        )
        dim_snapshots = {
            d: self.dimension(d).at(fact_snapshot.notes[d.table])
            for d in SALE_DIMENSIONS
        }
        return StarVersion(fact_snapshot, dim_snapshots)

    def register(self) -> None:
        """Register the latest star schema version's tables, for a session with a fresh catalog."""
        latest = self.read()
        for snapshot in (*latest.members.values(), latest.fact):
            snapshot.table.register(snapshot)

    def superseded_folders(self, keep_versions: int) -> list[str]:
        """List folders unused by the latest ``keep_versions`` versions, without deleting them."""
        oldest_retained = self.read(
            max(self.fact.existing().version - keep_versions + 1, 1)
        )
        snapshots = (*oldest_retained.members.values(), oldest_retained.fact)
        return [
            folder
            for s in snapshots
            for folder in s.table.superseded_folders(s.version)
        ]

    def _table(self, name: str) -> SnapshotTable:
        qualified_name = f"{self.schema}.{name}" if self.schema else None
        return SnapshotTable(self.spark, f"{self.folder}/{name}", qualified_name)


def _build_key_lookups(
    increment_df: DataFrame, dim_snapshots: DimensionSnapshots
) -> list[KeyedTable]:
    """Build surrogate key lookup tables, pruned to the members referenced by ``increment_df``."""
    return [
        prune_lookup_table(keys_by_id(snapshot, d), increment_df)
        for d, snapshot in dim_snapshots.items()
    ]


def _get_dimension_versions(dim_snapshots: DimensionSnapshots) -> dict[str, int]:
    return {
        dimension.table: snapshot.version
        for dimension, snapshot in dim_snapshots.items()
    }
