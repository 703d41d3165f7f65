"""Queries that replay a table through the streaming jobs in batches.

After each batch lands, the stream starts, processes the new data and stops. Every batch after the
first is therefore processed by a stream that has resumed from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starlift.model import DEALER, MEASURES, SALE_IDS
from starlift.operators.watermark import filter_range
from starlift.plans.ingest import SalesIntake
from starlift.plans.silver import Silver
from starlift.plans.star import DATES_PER_PARTITION, StarSchema
from starlift.queries.conversion import build_retail_conversion
from starlift.queries.inputs import (
    FIRST_RUN_DELIVERIES,
    export_lines,
    read_feed_lines,
    create_scratch_table,
    read_source_sales,
)
from starlift.reports.estimates import estimate_range_bounds
from starlift.session import create_scratch_folder
from starlift.sources.lines import write_files
from starlift.streaming.files import start_conversion_stream, start_ingest_stream
from starlift.streaming.runner import read_sales_stream
from starlift.streaming.sales import append_to_silver, maintain_star, upsert_dimension
from starlift.streaming.totals import DailyTotals

# Sales land in three batches: the large first delivery, the rest of the first run, and later ones.
_DELIVERY_BATCH_BOUNDS = (1, FIRST_RUN_DELIVERIES)
_NUM_FILE_BATCHES = 3


def _split_into_batches(
    df: DataFrame, column: str, upper_bounds: Iterable
) -> list[DataFrame]:
    bounds = pairwise([None, *upper_bounds, None])
    return [filter_range(df, lower, upper, column) for lower, upper in bounds]


def _stream_sales(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    landing_dir = create_scratch_folder(spark, "landing")
    for batch_df in _split_into_batches(
        read_source_sales(spark, data_dir), "load_no", _DELIVERY_BATCH_BOUNDS
    ):
        batch_df.write.parquet(landing_dir, mode="append")
        start_query(read_sales_stream(spark, landing_dir)).awaitTermination()


def _stream_files(
    lines: DataFrame, start_query: Callable[[str], StreamingQuery]
) -> None:
    landing_dir = create_scratch_folder(lines.sparkSession, "landing")
    for batch_df in _split_into_batches(
        lines, "file_name", _get_file_batch_bounds(lines)
    ):
        write_files(batch_df, landing_dir)
        start_query(landing_dir).awaitTermination()


def _get_file_batch_bounds(lines: DataFrame) -> list[str]:
    """Return the file name boundaries that give each batch roughly the same number of files."""
    ranges = estimate_range_bounds(
        lines.select("file_name").distinct(), "file_name", _NUM_FILE_BATCHES
    )
    return sorted({row.upper_bound for row in ranges.collect()})[:-1]


def stream_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales into the silver table, appending each source row exactly once."""
    silver = Silver(spark, create_scratch_folder(spark, "silver"))
    _stream_sales(spark, data_dir, lambda sales: append_to_silver(sales, silver))
    return silver.read()


def stream_dim_dealer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream upserts into the dealer dimension, tracking each dealer's latest sale date."""
    table = create_scratch_table(spark, DEALER.table)
    _stream_sales(spark, data_dir, lambda sales: upsert_dimension(sales, table, DEALER))
    return table.read().select(DEALER.id, "dealer_name", "last_date_id", DEALER.key)


def stream_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed sales into the fact table, keeping the latest measures per composite key."""
    star = StarSchema(
        spark,
        create_scratch_folder(spark, "gold"),
        dates_per_section=DATES_PER_PARTITION,
    )
    _stream_sales(spark, data_dir, lambda sales: maintain_star(sales, star))
    return star.read().sales(ids_only=True).select(*SALE_IDS, "load_no", *MEASURES)


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed sales into daily totals by model category, deduplicating resent rows."""
    daily_totals = DailyTotals(spark, create_scratch_folder(spark, "daily_totals"))
    _stream_sales(spark, data_dir, daily_totals.follow)
    return daily_totals.totals.read()


def stream_ingest_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest sales files as they land, returning valid records and quarantining the rest."""
    ingestor = SalesIntake(spark, create_scratch_folder(spark, "intake"))
    _stream_files(
        read_feed_lines(spark, data_dir),
        lambda landing_dir: start_ingest_stream(ingestor, landing_dir),
    )
    return ingestor.read_sales()


def stream_convert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert order files to JSON records as they land, ignoring non-data files."""
    conversion = build_retail_conversion(spark, "orders")
    lines = export_lines(spark, data_dir).where(F.col("dataset") == conversion.dataset)
    _stream_files(
        lines, lambda landing_dir: start_conversion_stream(conversion, landing_dir)
    )
    return conversion.read_output()
