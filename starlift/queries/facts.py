"""Queries that build, merge and refresh the fact table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlift.model import BRANCH, DEALER, FACT_KEYS, MEASURES, SALE_IDS, Dimension
from starlift.operators.dimension import min_keys_by_id
from starlift.operators.lookup import materialize_keyed, lookup, semi_join
from starlift.operators.merge import (
    AmbiguousMergeError,
    merge_into,
    validate_merge_source,
)
from starlift.plans.compaction import compact_partitions
from starlift.plans.monthly import MONTH_COLUMNS, MonthlyFact
from starlift.plans.repair import rekey_fact_table, repair_keys
from starlift.plans.star import DATES_PER_PARTITION, FACT_TABLE, StarSchema, StarVersion
from starlift.queries.dimensions import read_legacy_dimension
from starlift.queries.inputs import (
    filter_after_delivery,
    filter_through_delivery,
    read_table,
    create_scratch_table,
    read_silver_sales,
    read_source_sales,
)
from starlift.reports.quality import find_duplicate_merge_keys
from starlift.session import (
    create_local_df,
    map_concurrently,
    run_concurrently,
    create_scratch_folder,
)

log = logging.getLogger(__name__)

# The monthly fact table is built from deliveries up to this one, then refreshed with the rest.
MONTHLY_FACT_DELIVERIES = 11


def fact_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from silver and return fact rows with surrogate and natural keys."""
    silver = read_silver_sales(spark, data_dir)
    star = StarSchema(spark, create_scratch_folder(spark, "gold"))
    loaded_star = star.rebuild_fact(silver, star.load_dimensions(silver))
    return loaded_star.sales().select(*MEASURES, *FACT_KEYS, *SALE_IDS)


def fact_sales_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge later deliveries into an existing fact table, updating corrected measures."""
    return _build_merged_star(spark, data_dir).sales().select(*SALE_IDS, *MEASURES)


def fact_section_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small folders a merge leaves in the fact partitions and return all fact rows."""
    merged_star = _build_merged_star(spark, data_dir)
    log.info("compacted the fact: %s", compact_partitions(merged_star.fact.table))
    compacted_star = StarVersion(merged_star.fact.table.existing(), merged_star.members)
    return compacted_star.sales().select(*SALE_IDS, *MEASURES)


def _build_merged_star(spark: SparkSession, data_dir: str) -> StarVersion:
    silver = read_silver_sales(spark, data_dir)
    initial_df = filter_through_delivery(silver)
    incremental_df = filter_after_delivery(silver)
    star = StarSchema(
        spark,
        create_scratch_folder(spark, "gold"),
        dates_per_section=DATES_PER_PARTITION,
    )
    initial_dimensions = star.load_dimensions(initial_df)
    _, updated_dimensions = run_concurrently(
        spark,
        lambda: star.rebuild_fact(initial_df, initial_dimensions),
        lambda: star.load_dimensions(incremental_df, whole_history=False),
    )
    return star.merge_fact(incremental_df, updated_dimensions, newest_wins=True)


def merge_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to merge the raw source into a table and report duplicate keys that block the merge."""
    sales = read_source_sales(spark, data_dir).select(
        *SALE_IDS, "revenue", "units_sold", "load_no"
    )
    conflicts_df = create_local_df(spark, [], sales.schema)
    target = create_scratch_table(spark, "merge_target")
    target.overwrite(conflicts_df)
    try:
        merge_into(target, validate_merge_source(sales, *SALE_IDS))
    except AmbiguousMergeError as error:
        log.warning("merge refused, target left unchanged: %s", error)
        conflicts_df = semi_join(sales, materialize_keyed(error.conflicts, *SALE_IDS))
    return find_duplicate_merge_keys(conflicts_df)


def fact_lookup_prior_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up surrogate keys in the legacy dimensions without dropping or duplicating sales."""
    lookup_tables = map_concurrently(
        spark,
        lambda d: min_keys_by_id(read_legacy_dimension(spark, data_dir, d), d),
        (BRANCH, DEALER),
    )
    sales = read_source_sales(spark, data_dir)
    sales = sales.select(BRANCH.id, DEALER.id, "date_id", "revenue", "units_sold")
    missing_branch = F.isnull(BRANCH.key)
    missing_dealer = F.isnull(DEALER.key)
    unmatched = (
        F.when(missing_branch & missing_dealer, "both")
        .when(missing_branch, "branch")
        .when(missing_dealer, "dealer")
        .otherwise("none")
    )
    return lookup(sales, *lookup_tables).select(
        *sales.columns, BRANCH.key, DEALER.key, unmatched.alias("unmatched")
    )


def fact_rekey_after_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair both legacy dimensions and remap the legacy fact table to the surviving keys."""

    def build_key_map(dimension: Dimension) -> DataFrame:
        legacy_df = read_legacy_dimension(spark, data_dir, dimension)
        key_map = create_scratch_table(spark, "key_map")
        repair_keys(
            legacy_df,
            None,
            dimension,
            create_scratch_table(spark, dimension.table),
            key_map,
        )
        return key_map.read()

    fact_table = create_scratch_table(spark, FACT_TABLE)
    branch_key_map, dealer_key_map, _ = run_concurrently(
        spark,
        lambda: build_key_map(BRANCH),
        lambda: build_key_map(DEALER),
        lambda: fact_table.overwrite(read_table(spark, data_dir, "prior_fact_sales")),
    )
    rekeyed_df = rekey_fact_table(
        fact_table, {BRANCH: branch_key_map, DEALER: dealer_key_map}
    ).read()
    audit_columns = [
        "old_branch_key",
        "old_dealer_key",
        "branch_outcome",
        "dealer_outcome",
    ]
    sale_columns = ["model_id", "date_id", "revenue", "units_sold"]
    return rekeyed_df.select(BRANCH.key, DEALER.key, *sale_columns, *audit_columns)


def fact_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the latest deliveries to a month-partitioned fact table and report rewritten months."""
    facts = read_silver_sales(spark, data_dir).select(
        *SALE_IDS, *MEASURES, "load_no", *MONTH_COLUMNS
    )
    table = MonthlyFact(spark, create_scratch_folder(spark, "gold"), facts.schema)
    table.replace_months(filter_through_delivery(facts, MONTHLY_FACT_DELIVERIES))
    table.refresh(facts, filter_after_delivery(facts, MONTHLY_FACT_DELIVERIES))

    added_count = F.count_if(F.col("load_no") > MONTHLY_FACT_DELIVERIES)
    return (
        table.read()
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.count("*").alias("fact_rows"),
            F.sum("revenue").alias("revenue"),
            added_count.alias("added_rows"),
            (added_count > 0).alias("refreshed"),
        )
    )
