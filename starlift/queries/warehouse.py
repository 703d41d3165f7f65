"""End-to-end warehouse loads: initial, repeated, interrupted and concurrent."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlift.model import DATE, MEASURES
from starlift.plans.warehouse import LoadStep, Warehouse, run_scheduled_load
from starlift.queries.inputs import (
    FIRST_RUN_DELIVERIES,
    filter_through_delivery,
    restore_feed,
    read_source_sales,
    read_stored_watermark,
)
from starlift.reports.layers import (
    summarize_layers,
    check_star_consistency,
    poll_catalog_tables,
)
from starlift.session import map_concurrently, run_concurrently, create_scratch_folder
from starlift.sources.sales import ParquetSource

SALE_DETAILS = (
    "branch_id",
    "branch_name",
    "dealer_id",
    "dealer_name",
    "model_id",
    "model_category",
    "date_id",
    *MEASURES,
)

DELIVERY_TO_WITHDRAW = 11

# Example analyst query. Aggregate the fact table before joining to avoid skew on hot dealer keys.
REVENUE_BY_DEALER_AND_CATEGORY = """
SELECT dealer_id, dealer_name, model_category, sum(sales) AS sales, sum(revenue) AS revenue
FROM (
    SELECT dim_dealer_key, dim_model_key, count(*) AS sales, sum(revenue) AS revenue
    FROM IDENTIFIER(:gold || '.factsales') GROUP BY ALL
)
LEFT JOIN IDENTIFIER(:gold || '.dim_model') USING (dim_model_key)
LEFT JOIN IDENTIFIER(:gold || '.dim_dealer') USING (dim_dealer_key)
GROUP BY ALL
"""


def create_empty_warehouse(
    spark: SparkSession, registered: bool = False, incremental: bool = False
) -> Warehouse:
    """Create a warehouse in a scratch folder, with its own catalog schemas if ``registered``."""
    root = create_scratch_folder(spark, "warehouse")
    schema_prefix = f"cars_{root[-12:]}_" if registered else None
    return Warehouse(spark, root, schema_prefix, incremental=incremental)


def star_load_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled load from landed CSV files to the star schema and return its sales.

    Files are appended to a working copy of the source. The load starts from the stored watermark.
    """
    warehouse = create_empty_warehouse(spark)
    source = ParquetSource(spark, f"{warehouse.root}/source")
    landing_dir, _, _ = run_concurrently(
        spark,
        lambda: restore_feed(spark, data_dir),
        lambda: source.append(read_source_sales(spark, data_dir)),
        lambda: warehouse.control.advance(read_stored_watermark(spark, data_dir)),
    )
    run_scheduled_load(warehouse, source, landing_dir)
    return warehouse.star.read().sales().select(*SALE_DETAILS)


def star_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty warehouse, run the initial full load, and summarize each layer."""
    warehouse = create_empty_warehouse(spark, registered=True)
    warehouse.load(read_source_sales(spark, data_dir))
    return summarize_layers(warehouse)


def star_two_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two successive loads. Surrogate keys are stable, so name changes apply to old facts."""
    source = read_source_sales(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    warehouse.load(filter_through_delivery(source))
    warehouse.load(source)
    return warehouse.star.read().sales().select(*SALE_DETAILS)


def star_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two successive loads, the second appending only new rows to silver and the fact table."""
    source = read_source_sales(spark, data_dir)
    warehouse = create_empty_warehouse(spark, incremental=True)
    warehouse.load(filter_through_delivery(source))
    warehouse.load(source)
    return warehouse.star.read().sales().select(*SALE_DETAILS)


def star_backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving and undated rows before the second load so no sales are missed."""
    source = read_source_sales(spark, data_dir)
    warehouse = create_empty_warehouse(spark, incremental=True)
    warehouse.load(filter_through_delivery(source))
    warehouse.backfill(source)
    warehouse.load(source)
    return warehouse.star.read().sales().select(*SALE_DETAILS)


def gold_sql_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, then query its catalog tables for revenue by dealer and category."""
    warehouse = create_empty_warehouse(spark, registered=True)
    warehouse.load(read_source_sales(spark, data_dir))
    return spark.sql(
        REVENUE_BY_DEALER_AND_CATEGORY, args={"gold": warehouse.star.schema}
    )


def star_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover from two interrupted loads and return daily totals from the fact table.

    One load stops before saving its watermark, the other before writing the fact table. Each run
    uses a new ``Warehouse``, so it relies only on persisted state.
    """
    source = read_source_sales(spark, data_dir)
    root = create_scratch_folder(spark, "warehouse")
    open_warehouse = partial(Warehouse, spark, root, incremental=True)
    open_warehouse().load(filter_through_delivery(source))
    open_warehouse().load(
        filter_through_delivery(source, FIRST_RUN_DELIVERIES + 1),
        stop_after=LoadStep.BRONZE,
    )
    open_warehouse().load(source, stop_after=LoadStep.DIMENSIONS)
    open_warehouse().load(source)
    sales = open_warehouse().star.read().sales(DATE)
    return sales.groupBy("date_id").agg(
        F.count("*").alias("fact_rows"),
        F.sum("revenue").alias("revenue"),
        F.sum("units_sold").alias("units_sold"),
    )


def star_withdraw_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries, roll back a bad one, and return the remaining sales."""
    source = read_source_sales(spark, data_dir)
    warehouse = create_empty_warehouse(spark, incremental=True)
    warehouse.replay(source)
    warehouse.withdraw(DELIVERY_TO_WITHDRAW, source)
    sales = warehouse.star.read().sales()
    watermark = F.lit(warehouse.control.read()).cast("string").alias("stored_mark")
    return sales.select(*SALE_DETAILS, watermark).drop("model_category", "rev_per_unit")


def star_load_overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two concurrent loads after an initial load and validate every star schema version.

    The lease holder copies the new rows; the other load waits and is then a no-op. The initial
    version is opened before both loads and read after them to simulate a long-running report.
    Meanwhile, another reader polls the gold tables by catalog name, and the query fails if it sees
    an inconsistent snapshot. Each output row reports whether a version's fact table matches the
    corresponding bronze rows and whether all its foreign keys resolve to dimension rows.
    """
    source = read_source_sales(spark, data_dir)
    warehouse = create_empty_warehouse(spark, registered=True, incremental=True)
    warehouse.load(filter_through_delivery(source))
    initial_snapshot = warehouse.star.read()
    observed_counts = poll_catalog_tables(
        warehouse.star, lambda: map_concurrently(spark, warehouse.load, [source] * 2)
    )

    newer_versions = range(
        initial_snapshot.fact.version + 1, warehouse.star.fact.existing().version + 1
    )
    snapshots = [initial_snapshot, *map(warehouse.star.read, newer_versions)]
    if inconsistent_counts := observed_counts - {
        (star.fact.read().count(), 0) for star in snapshots
    }:
        raise RuntimeError(
            f"a report by name saw these numbers of facts and stray keys: {inconsistent_counts}"
        )
    checks = (check_star_consistency(star, warehouse.bronze) for star in snapshots)
    return reduce(DataFrame.unionByName, checks)
