"""Bronze layer: raw source rows, stored as one Parquet folder per load."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlift.functions.sales import has_valid_date_id
from starlift.model import BRONZE_SCHEMA, SALE_COLUMNS
from starlift.operators.repeats import subtract_multiset
from starlift.operators.watermark import (
    get_max_value,
    is_late,
    is_on_time,
    get_on_time_rows,
    filter_range,
    with_delivery_watermarks,
)
from starlift.session import checkpoint_with_metrics, create_local_df, observe
from starlift.sources import filesystem
from starlift.sources.control import WatermarkStore
from starlift.sources.journal import Journal

# The source table, or a function that fetches its rows above a watermark (for database sources).
Source = DataFrame | Callable[[str | None], DataFrame]


class Batch(NamedTuple):
    """Metadata for one written batch, covering rows with ``lower < date_id <= upper``."""

    name: str
    lower: str | None
    upper: str | None
    rows: int


@dataclass(frozen=True)
class Amendments:
    """Metadata for changes to bronze other than appending batches.

    * ``withdrawn`` lists the rolled-back deliveries, and ``set_aside`` their archive folders.
    * Each withdrawal starts a new series of batch names, since the watermark may revert to an
      earlier value. ``carried`` lists the batches from earlier series that are still active.
    * ``due_mark`` holds the post-withdrawal watermark until it is written to the control table.
    * ``compacted`` maps each compacted folder to its ``batches`` and ``first`` and ``last`` dates.
    """

    withdrawn: list[int] = field(default_factory=list)
    set_aside: list[str] = field(default_factory=list)
    carried: list[str] = field(default_factory=list)
    due_mark: list[str | None] = field(default_factory=list)
    compacted: dict[str, dict] = field(default_factory=dict)
    number: int = 0

    @property
    def compacted_batches(self) -> list[str]:
        return [name for entry in self.compacted.values() for name in entry["batches"]]

    @property
    def series(self) -> str:
        return f"series{len(self.withdrawn)}-" if self.withdrawn else ""


@dataclass(frozen=True)
class Bronze:
    """The bronze folder and the watermark that tracks its load progress.

    A batch is named after its starting watermark and is committed only when the watermark advances.
    This makes retries idempotent: a load that fails before saving its watermark leaves nothing
    visible, and the next load starts from the same watermark and overwrites that batch.

    A malformed date ID such as 'dt04050' sorts above all valid ones and, as the watermark, would
    exclude every later delivery. With ``proper_dates_only``, such rows are left to ``backfill``.
    """

    spark: SparkSession
    folder: str
    control: WatermarkStore
    proper_dates_only: bool = False

    def copy_increment(self, source: Source) -> Batch:
        """Copy the rows above the watermark, then advance the watermark."""
        batch = self.write_increment(source)
        self.control.advance(batch.upper)
        return batch

    def write_increment(self, source: Source) -> Batch:
        """Write the batch for ``copy_increment`` without advancing the watermark.

        The source is read once, and the upper bound is the maximum date ID copied.
        """
        amendments = self._settled()
        lower = self.control.read()
        df = _exclude_withdrawn(
            source(lower) if callable(source) else source, amendments.withdrawn
        )
        name = amendments.series + _get_batch_folder_name(lower)
        pending = filter_range(df.where(~self._is_held_back()), lower, None)
        count, upper = self._write(name, pending)
        return Batch(name, lower, upper if count else lower, count)

    def replay(self, source: DataFrame) -> DataFrame:
        """Replay ``source`` as one incremental load per delivery and return the run log.

        Each run's watermark is derived from the preceding deliveries, so one pass writes the
        batches of all non-empty runs. Saving the final watermark commits them all at once.
        """
        amendments = self._settled()
        lower = self.control.read()
        df = _exclude_withdrawn(source, amendments.withdrawn).where(
            ~self._is_held_back()
        )
        watermarked = with_delivery_watermarks(df, lower)
        self._write(
            amendments.series + _get_batch_folder_name(lower),
            watermarked.where(is_on_time()),
            by_run=True,
        )
        run_log = watermarked.groupBy("load_no", "mark_before", "mark_after").agg(
            F.count_if(is_on_time()).alias("rows_copied"),
            F.count_if(is_late()).alias("late_rows"),
            F.count_if(F.isnull("date_id")).alias("undated_rows"),
        )
        run_log, metrics = checkpoint_with_metrics(run_log, mark=F.max("mark_after"))
        self.control.advance(metrics["mark"])
        return run_log

    def backfill(self, source: DataFrame) -> Batch:
        """Append the source rows missed by incremental loads as a separate batch.

        Rows that the next incremental load will pick up are skipped to avoid duplicates.
        """
        amendments = self._settled()
        watermark = self.control.read()
        is_eligible = (
            F.isnull("date_id")
            | (F.col("date_id") <= F.lit(watermark))
            | self._is_held_back()
        )
        candidates = _exclude_withdrawn(source, amendments.withdrawn).where(is_eligible)
        name = f"{amendments.series}backfill-{uuid.uuid4().hex}"
        return Batch(
            name,
            None,
            watermark,
            self._write(name, _find_missing_rows(candidates, self.stored()))[0],
        )

    def copy_history(self, source: DataFrame) -> None:
        """Load all rows, even late or undated, into an empty bronze as one batch per delivery."""
        if self.batches():
            raise ValueError(f"{self.folder} already holds batches")
        name = f"{self._settled().series}backfill-history"
        self.control.advance(self._write(name, source, by_run=True)[1])

    def withdraw(self, load_no: int, source: DataFrame) -> bool:
        """Roll back a delivery and load the rows that were late only because of it.

        Only batches containing its rows are rewritten, and the removed rows remain available via
        ``withdrawn_rows``. The watermark is lowered if this delivery set it, and later loads skip
        the delivery. Returns False, changing nothing, if it was already withdrawn or never arrived.
        """
        amendments = self._settled()
        watermark = self.control.read()
        batches = self.batches()
        is_withdrawn = F.col("load_no").eqNullSafe(load_no)
        if load_no in amendments.withdrawn or source.where(is_withdrawn).isEmpty():
            return False
        withdrawn = [*amendments.withdrawn, load_no]
        stored = self.stored(batches)
        withdrawn_rows, observation = observe(
            stored.where(is_withdrawn),
            batches=F.collect_set("batch"),
            top=F.max("date_id"),
        )
        archive_folder = f"_withdrawn/delivery{load_no}-{uuid.uuid4().hex}"
        withdrawn_rows.write.parquet(f"{self.folder}/{archive_folder}")
        affected_batches = list(observation.get["batches"])
        date_id = F.col("date_id")

        remaining = _exclude_withdrawn(source, withdrawn).where(~self._is_held_back())
        was_skipped = (F.col("load_no") > load_no) & (
            date_id <= F.lit(observation.get["top"])
        )
        recovered_rows = _find_missing_rows(
            get_on_time_rows(remaining).where(was_skipped), stored.where(was_skipped)
        )
        retained_rows = (
            self.stored(affected_batches)
            .where(~is_withdrawn)
            .select(*recovered_rows.columns)
        )
        name = f"amended-{uuid.uuid4().hex}"
        self._write(name, retained_rows.union(recovered_rows))
        self.amend(
            amendments,
            withdrawn=withdrawn,
            set_aside=[*amendments.set_aside, archive_folder],
            carried=[
                *(batch for batch in batches if batch not in affected_batches),
                name,
            ],
            due_mark=[
                get_max_value(remaining.where(date_id <= F.lit(watermark)), "date_id")
            ],
        )
        self._settled()
        return True

    def withdrawn_rows(self, load_no: int) -> DataFrame:
        amendments = self.amendments()
        return self._scan([amendments.set_aside[amendments.withdrawn.index(load_no)]])

    def batches(self) -> list[str]:
        """Return the names of the active, committed batches. Compaction doesn't change them."""
        amendments = self.amendments()
        uncommitted = amendments.series + _get_batch_folder_name(self.control.read())
        prefixes = tuple(
            amendments.series + prefix for prefix in ("first", "after-", "backfill-")
        )
        runs = (
            filesystem.find(self.spark, self.folder, "*/run=*")
            + amendments.compacted_batches
        )
        parents = {name.split("/")[0] for name in runs if "/" in name}
        top_level_names = {
            entry.name for entry in filesystem.list_folder(self.spark, self.folder)
        }
        current = {
            name
            for name in {*top_level_names, *runs} - parents
            if name.startswith(prefixes)
        }
        return sorted(
            {
                *amendments.carried,
                *(n for n in current if n.split("/")[0] != uncommitted),
            }
        )

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the sales from the given batches, defaulting to all active batches."""
        return self.stored(batches).select(*SALE_COLUMNS)

    def stored(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Like ``read``, but include each row's ``batch``, ``file`` and, if known, ``load_no``."""
        uncompacted = set(self.batches() if batches is None else batches)
        file_path, dfs = F.col("_metadata.file_path"), []
        for folder, entry in self.amendments().compacted.items():
            if matched_batches := sorted(uncompacted.intersection(entry["batches"])):
                df = self._scan([folder]).where(F.col("batch").isin(matched_batches))
                dfs.append(df.withColumn("file", file_path))
                uncompacted -= set(matched_batches)
        if uncompacted:
            batch = F.regexp_extract(
                file_path, r"/((?!run=)[^/]+(?:/run=[^/]+)?)/[^/]+$", 1
            )
            dfs.append(
                self._scan(sorted(uncompacted)).withColumns(
                    {"batch": batch, "file": file_path}
                )
            )
        return reduce(
            DataFrame.union, dfs or [create_local_df(self.spark, [], BRONZE_SCHEMA)]
        )

    def amendments(self) -> Amendments:
        return Amendments(**(self._journal.last() or {}))

    def amend(self, base: Amendments, **changes: object) -> Amendments:
        """Commit changes to the journal, or raise ``ConcurrentUpdateError`` if ``base`` is stale."""
        updated = replace(base, number=base.number + 1, **changes)
        self._journal.write(updated.number, asdict(updated))
        return updated

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.folder}/_amendments")

    def _settled(self) -> Amendments:
        """Apply any watermark reset pending from a withdrawal, then return the amendments."""
        amendments = self.amendments()
        if not amendments.due_mark:
            return amendments
        self.control.reset(*amendments.due_mark)
        return self.amend(amendments, due_mark=[])

    def _is_held_back(self) -> Column:
        if not self.proper_dates_only:
            return F.lit(False)
        return F.isnotnull("date_id") & ~has_valid_date_id()

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(BRONZE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(f"{self.folder}/{name}" for name in folders))

    def _write(
        self, name: str, df: DataFrame, by_run: bool = False
    ) -> tuple[int, str | None]:
        """Write a batch and return its row count and maximum watermark-eligible date ID."""
        df = df.select(
            *_get_sale_columns(df), *[F.col("load_no").alias("run")] * by_run
        )
        max_date_id = F.max(F.when(~self._is_held_back(), F.col("date_id")))
        observed_df, observation = observe(df, count=F.count("*"), top=max_date_id)
        writer = observed_df.write.partitionBy(["run"] * by_run)
        writer.parquet(f"{self.folder}/{name}", mode="overwrite", compression="snappy")
        return observation.get["count"], observation.get["top"]


def _get_sale_columns(df: DataFrame) -> list[str]:
    return [*SALE_COLUMNS, *({"load_no"} & set(df.columns))]


def _find_missing_rows(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return rows missing from ``stored``, comparing ``load_no`` only if all stored rows have it."""
    columns = (
        _get_sale_columns(df)
        if stored.where("load_no IS NULL").isEmpty()
        else SALE_COLUMNS
    )
    return subtract_multiset(df.select(*columns), stored.select(*columns))


def _exclude_withdrawn(source: DataFrame, withdrawn: Sequence[int]) -> DataFrame:
    if not withdrawn:
        return source
    return source.where(F.isnull("load_no") | ~F.col("load_no").isin(withdrawn))


def _get_batch_folder_name(watermark: str | None) -> str:
    """Return the batch folder name, hashing the watermark because it can be any string."""
    return (
        "first"
        if watermark is None
        else f"after-{hashlib.sha256(watermark.encode()).hexdigest()[:32]}"
    )
