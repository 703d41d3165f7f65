"""The scheduled load: from the source through bronze and silver into the gold star schema."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlift.plans.bronze import Batch, Bronze, Source
from starlift.plans.compaction import (
    TARGET_FILE_BYTES,
    CompactionReport,
    compact,
    compact_partitions,
)
from starlift.plans.ingest import ingest_files_idempotent
from starlift.plans.lease import Lease
from starlift.plans.silver import Silver, to_silver
from starlift.plans.star import DATES_PER_PARTITION, StarSchema
from starlift.sources import metastore
from starlift.sources.control import ControlTable, WatermarkStore
from starlift.sources.feeds import SALES_FEED, Feed
from starlift.sources.journal import Journal
from starlift.sources.lines import FinishedFiles
from starlift.sources.sales import SalesSource
from starlift.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")


class LoadStep(Enum):
    """The steps of a load, in order."""

    BRONZE = "bronze"
    MARK = "mark"
    SILVER = "silver"
    DIMENSIONS = "dimensions"
    FACT = "fact"


@dataclass(frozen=True)
class Warehouse:
    """Orchestrates loads across the warehouse layers. Stateless between calls.

    * ``root`` holds the control data and any layer ('bronze', 'silver' or 'gold') whose path is
      not overridden in ``locations``.
    * ``schema_prefix`` (which may be empty) registers the tables in the catalog schemas
      ``<prefix>silver`` and ``<prefix>gold``. Gold tables that another loader has registered there
      are adopted, and later loads build on them.
    * ``mark_store`` stores the watermark outside the warehouse's own control table, for example
      in the source database.
    * ``incremental`` appends new bronze batches to silver and the fact table instead of rebuilding
      them. The result is the same, but cost scales with the increment rather than the history.
    * ``merging`` is like ``incremental``, but upserts new sales into the fact table on their four
      ids, so the latest correction replaces the stored measures.
    * ``proper_dates_only`` keeps malformed date ids from advancing the watermark; see ``Bronze``.
    """

    spark: SparkSession
    root: str
    schema_prefix: str | None = None
    mark_store: WatermarkStore | None = None
    incremental: bool = False
    proper_dates_only: bool = False
    merging: bool = False
    locations: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := sorted(self.locations.keys() - set(LAYERS)):
            raise ValueError(f"there is no layer called {', '.join(unknown)}")

    def location(self, layer: str) -> str:
        return self.locations.get(layer) or f"{self.root}/{layer}"

    @property
    def control(self) -> WatermarkStore:
        return self.mark_store or self._control_table

    @property
    def bronze(self) -> Bronze:
        return Bronze(
            self.spark, self.location("bronze"), self.control, self.proper_dates_only
        )

    @property
    def silver(self) -> Silver:
        return Silver(self.spark, self.location("silver"))

    @property
    def star(self) -> StarSchema:
        dates_per_partition = DATES_PER_PARTITION if self.merging else None
        schema = self.catalog_name("gold")
        return StarSchema(
            self.spark,
            self.location("gold"),
            schema,
            dates_per_partition,
            self.incremental,
        )

    @property
    def ingested_files(self) -> FinishedFiles:
        return FinishedFiles(Journal(self.spark, f"{self.root}/control/ingested_files"))

    @property
    def _control_table(self) -> ControlTable:
        name = self.catalog_name("silver.water_table")
        return ControlTable(
            SnapshotTable(self.spark, f"{self.root}/control/water_table", name)
        )

    def catalog_name(self, name: str) -> str | None:
        return None if self.schema_prefix is None else f"{self.schema_prefix}{name}"

    def lease(self) -> Lease:
        """Return the lease to hold when modifying the warehouse outside its own methods."""
        return Lease(Journal(self.spark, f"{self.root}/control/lease"))

    def start_from(self, watermark: str | None) -> None:
        """Set up a warehouse that continues where another loader has stopped."""
        with self.lease():
            self._set_up(watermark)

    def load(self, source: Source, stop_after: LoadStep = LoadStep.FACT) -> Batch:
        """Copy the source's new rows to bronze, and bring silver and gold up to date with bronze.

        Every step starts from persisted state, so rerunning the load recovers from a failure at
        any point. For that reason gold is brought up to date even if there are no new rows.
        Concurrent loads run serially. Returns the copied batch.
        """
        with self.lease() as lease:
            self._set_up()
            batch = self.bronze.write_increment(source)
            for completed_step in self._steps_from(batch):
                log.info("finished step %s in %s", completed_step.value, self.root)
                if completed_step is stop_after:
                    break
                lease.confirm()
        return batch

    def backfill(self, source: DataFrame) -> Batch:
        """Add rows that earlier loads missed to bronze. The next load propagates them to gold."""
        with self.lease():
            return self.bronze.backfill(source)

    def replay(self, source: DataFrame) -> DataFrame:
        """Load as if a run had followed each delivery of ``source``, and return the run log."""
        with self.lease() as lease:
            self._set_up()
            run_log = self.bronze.replay(source)
            self._follow_bronze(lease)
        return run_log

    def withdraw(self, load_no: int, source: DataFrame) -> bool:
        """Roll back a delivery from all layers and the watermark; see ``Bronze.withdraw``.

        Dimension members and their keys are retained. If interrupted, retry or run a load.
        """
        with self.lease() as lease:
            changed = self.bronze.withdraw(load_no, source)
            fact = self.star.fact.current()
            if changed or (
                fact and set(fact.notes["batches"]) != set(self.bronze.batches())
            ):
                self._set_up()
                self._follow_bronze(lease)
        return changed

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> CompactionReport:
        """Compact all bronze batches except the latest. Silver and gold are not affected."""
        with self.lease():
            return compact(self.bronze, target_bytes)

    def compact_fact(self, target_bytes: int = TARGET_FILE_BYTES) -> CompactionReport:
        """Compact the small folders that merge loads have appended to the fact partitions."""
        with self.lease():
            return compact_partitions(self.star.fact, target_bytes)

    def _follow_bronze(self, lease: Lease) -> None:
        for _ in self._steps_after_mark(self.control.read()):
            lease.confirm()

    def _set_up(self, watermark: str | None = None) -> None:
        for layer in ("silver", "gold"):
            if schema := self.catalog_name(layer):
                metastore.create_schema(self.spark, schema, self.location(layer))
        if self.mark_store is None:
            self._control_table.create()
        if watermark is not None:
            self.control.advance(watermark)
        self.star.adopt(batches=[], mark=watermark)

    def _steps_from(self, batch: Batch) -> Iterator[LoadStep]:
        """Continue the load after ``batch`` is written, yielding each completed step."""
        yield LoadStep.BRONZE
        self.control.advance(batch.upper)
        yield LoadStep.MARK
        yield from self._steps_after_mark(batch.upper)

    def _steps_after_mark(self, watermark: str | None) -> Iterator[LoadStep]:
        batches = self.bronze.batches()
        if self.incremental or self.merging:
            self.silver.catch_up(self.bronze)
        else:
            self.silver.refresh(self.bronze.read(batches))
        if schema := self.catalog_name("silver"):
            self.silver.register(schema)
        yield LoadStep.SILVER
        yield from self._gold_steps(batches, watermark)

    def _gold_steps(
        self, batches: list[str], watermark: str | None
    ) -> Iterator[LoadStep]:
        """Load gold. The fact table commits its list of loaded batches atomically with the rows."""
        star = self.star
        snapshot = star.fact.current() if self.incremental or self.merging else None
        loaded_batches = set(snapshot.notes["batches"]) if snapshot else set()
        full_refresh = snapshot is None or not loaded_batches <= set(batches)
        pending = batches if full_refresh else sorted(set(batches) - loaded_batches)
        if not full_refresh and not pending:
            star.register()
            return
        if full_refresh and not self.merging:
            sales = self.silver.read()
        else:
            sales = to_silver(self.bronze.stored(pending))
        dimensions = star.load_dimensions(sales, whole_history=full_refresh)
        yield LoadStep.DIMENSIONS
        if self.merging:
            if full_refresh and snapshot:
                # Merged measures can't be rolled back, so all sales are merged again. The catalog
                # entry points to the old fact data until the merge completes.
                unregistered_star = replace(star, schema=None)
                unregistered_star.rebuild_fact(
                    sales.where(F.lit(False)), dimensions, batches=[], mark=None
                )
            star.merge_fact(
                sales, dimensions, newest_wins=True, batches=batches, mark=watermark
            )
        else:
            write_fact = star.rebuild_fact if full_refresh else star.append_fact
            write_fact(sales, dimensions, batches=batches, mark=watermark)
        yield LoadStep.FACT


def run_scheduled_load(
    warehouse: Warehouse,
    source: SalesSource,
    landing_folder: str | None = None,
    file_names: Sequence[str] | None = None,
    feed: Feed = SALES_FEED,
) -> Batch:
    """Append newly landed files to the source table, then load the warehouse.

    Files that fail validation are logged and skipped without failing the run. Each file is appended
    exactly once, even if a run is interrupted, so files may stay in the landing folder.
    """
    if landing_folder is not None:
        with warehouse.lease():
            ingest_files_idempotent(
                source, landing_folder, warehouse.ingested_files, file_names, feed
            )
    return warehouse.load(source.read_after)
