"""Streaming daily totals over deduplicated sales."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starlift.functions.sales import model_category
from starlift.model import SALE_COLUMNS
from starlift.operators.lookup import materialize_keyed, semi_join, get_unmatched_rows
from starlift.plans.compaction import compact_partitions
from starlift.sources.snapshots import Snapshot, SnapshotTable
from starlift.streaming.runner import BATCHES_PER_COMPACTION, start_foreach_batch

_GROUP_COLUMNS = ("date_id", "model_category")
_MEASURE_COLUMNS = ("sale_count", "revenue", "units_sold")
_DAY_NUMBER_EXPR = "try_cast(right(date_id, 5) AS INT)"


@dataclass(frozen=True)
class DailyTotals:
    """Totals by date and model category, stored under ``folder``.

    Duplicates can arrive arbitrarily late, so a watermark can't bound the streaming state.
    Previously seen sales are stored in a table instead. It is partitioned by date range, and each
    batch is deduplicated only against sales with the same dates. The partitions are compacted
    every ``compact_every`` batches.
    """

    spark: SparkSession
    folder: str
    days_per_section: int = 16
    compact_every: int = BATCHES_PER_COMPACTION

    @property
    def totals(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.folder}/totals")

    @property
    def seen(self) -> SnapshotTable:
        partition_expr = f"{_DAY_NUMBER_EXPR} div {self.days_per_section}"
        return SnapshotTable(
            self.spark, f"{self.folder}/seen", section_by=partition_expr
        )

    def follow(
        self, sales_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            sales_df.select(*SALE_COLUMNS), self.add_batch, self.folder, interval
        )

    def add_batch(self, sales_df: DataFrame, batch_id: int) -> None:
        """Append the batch's new sales to ``seen``, then add them to the totals.

        Each table records its last committed batch ID, so a replay skips completed writes.
        """
        seen = self.seen.current()
        totals = self.totals.current()
        if not _contains_batch(seen, batch_id):
            seen = self.seen.append(
                _filter_unseen_sales(sales_df, seen), batch_id=batch_id
            )
        if not _contains_batch(totals, batch_id):
            # If a partitioning change rewrote the whole table, recompute the totals from scratch.
            previous_df = (
                totals.read() if totals and seen.new_folders() != seen.folders else None
            )
            updated_df = _add(previous_df, seen.read(seen.new_folders()))
            self.totals.publish(updated_df, totals, batch_id=batch_id)
        # Compact last: the batch's folders must stay separate until the totals are committed.
        if (batch_id + 1) % self.compact_every == 0:
            compact_partitions(self.seen)


def _filter_unseen_sales(sales_df: DataFrame, seen: Snapshot | None) -> DataFrame:
    """Return the distinct sales that are not in ``seen``.

    Small batches are broadcast; large ones use ``exceptAll``, which runs as an aggregation.
    """
    distinct_df = sales_df.select(*SALE_COLUMNS).distinct()
    if seen is None:
        return distinct_df
    batch = materialize_keyed(distinct_df, *SALE_COLUMNS, null_safe=True)
    dates = materialize_keyed(
        batch.rows.select("date_id").distinct(), "date_id", null_safe=True
    )
    seen_df = semi_join(seen.read(seen.folders_near(dates.rows)), dates)
    return (
        get_unmatched_rows(batch, seen_df)
        if batch.fits_broadcast
        else batch.rows.exceptAll(seen_df)
    )


def _contains_batch(snapshot: Snapshot | None, batch_id: int) -> bool:
    return snapshot is not None and snapshot.notes["batch_id"] >= batch_id


def _add(totals_df: DataFrame | None, sales_df: DataFrame) -> DataFrame:
    sale_count = F.lit(1).cast("bigint")
    measures_df = sales_df.withColumns(
        {"model_category": model_category(), "sale_count": sale_count}
    )
    measures_df = measures_df.select(*_GROUP_COLUMNS, *_MEASURE_COLUMNS)
    if totals_df is not None:
        measures_df = measures_df.unionByName(totals_df)
    return measures_df.groupBy(*_GROUP_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _MEASURE_COLUMNS)
    )
