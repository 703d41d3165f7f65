"""Incremental loads of the silver, dimension and fact tables from a sales stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starlift.model import SALE_COLUMNS, Dimension
from starlift.operators.dimension import load_dimension
from starlift.plans.compaction import compact_partitions
from starlift.plans.silver import Silver, to_silver
from starlift.plans.star import StarSchema
from starlift.sources.snapshots import SnapshotTable
from starlift.streaming.runner import BATCHES_PER_COMPACTION, start_foreach_batch, start


def append_to_silver(
    sales_df: DataFrame, silver: Silver, interval: str | None = None
) -> StreamingQuery:
    """Append every sale to silver exactly once. No watermark applies, so late rows are kept."""
    writer = to_silver(sales_df.select(*SALE_COLUMNS)).writeStream.format("parquet")
    return start(writer.option("path", silver.folder), silver.layer, interval)


def upsert_dimension(
    sales_df: DataFrame,
    table: SnapshotTable,
    dimension: Dimension,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert dimension members, keeping the latest attributes regardless of batch order."""
    members_df = to_silver(sales_df).select(
        dimension.id, *dimension.recency, *dimension.attributes
    )
    return start_foreach_batch(
        members_df,
        lambda batch_df, batch_id: load_dimension(
            table, batch_df, dimension, whole_history=False
        ),
        table.path,
        interval,
    )


def maintain_star(
    sales_df: DataFrame,
    star: StarSchema,
    interval: str | None = None,
    compact_every: int = BATCHES_PER_COMPACTION,
) -> StreamingQuery:
    """Upsert one fact row per combination of the four dimension IDs, keeping the latest measures.

    The fact table's partitions are compacted every ``compact_every`` batches.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        star.keep_newest(batch_df, star.load_dimensions(batch_df, whole_history=False))
        if (batch_id + 1) % compact_every == 0:
            compact_partitions(star.fact)

    return start_foreach_batch(to_silver(sales_df), merge_batch, star.folder, interval)
