"""Building, upserting, auditing and repairing dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlift.model import BRANCH, DATE, DEALER, MODEL, Dimension
from starlift.operators.dimension import load_dimension, assign_new_member_keys
from starlift.operators.lookup import materialize_keyed, lookup
from starlift.plans.repair import repair_keys
from starlift.queries.inputs import (
    filter_through_delivery,
    read_table,
    create_scratch_table,
    read_silver_sales,
    read_source_sales,
)
from starlift.reports import members


def read_legacy_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    """Read a legacy dimension, which has sparse keys, duplicate and null ids, and stale names."""
    return read_table(spark, data_dir, f"prior_{dimension.table}")


def _load_twice(spark: SparkSession, data_dir: str, dimension: Dimension) -> DataFrame:
    """Build a dimension from the early deliveries, upsert all deliveries, and compare versions."""
    silver = read_silver_sales(spark, data_dir)
    table = create_scratch_table(spark, dimension.table)
    first_run = load_dimension(table, filter_through_delivery(silver), dimension).read()
    second_run = load_dimension(table, silver, dimension).read()

    mutable_attributes = dimension.attributes if dimension.recency else ()
    first_run_by_id = first_run.select(dimension.id, F.struct("*").alias("first"))
    return second_run.join(first_run_by_id, dimension.id, "left").select(
        dimension.id,
        *dimension.attributes,
        *(F.col("first")[name].alias("first_run_name") for name in mutable_attributes),
        F.when(F.isnull("first"), 2).otherwise(1).alias("added_in_run"),
        dimension.key,
        F.col("first")[dimension.key].alias("first_run_key"),
    )


def dim_branch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch dimension after two loads, with each member's first-run name and key."""
    return _load_twice(spark, data_dir, BRANCH)


def dim_dealer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dealer dimension after two loads, with each member's first-run name and key."""
    return _load_twice(spark, data_dir, DEALER)


def dim_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model dimension after two loads, with each member's first-run key."""
    return _load_twice(spark, data_dir, MODEL)


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension after two loads, with each member's first-run key."""
    return _load_twice(spark, data_dir, DATE)


def dim_upsert_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current dealers into the legacy dimension and report each row's outcome."""
    source = read_source_sales(spark, data_dir)
    table = create_scratch_table(spark, DEALER.table)
    prior = table.overwrite(read_legacy_dimension(spark, data_dir, DEALER)).read()
    merged = load_dimension(table, source, DEALER).read()

    prior = prior.select(DEALER.key, "dealer_name").toDF("prior_key", "prior_name")
    source_dealers = (
        source.select(DEALER.id).distinct().withColumn("sells", F.lit(True))
    )
    outcome = (
        F.when(F.isnull("prior_key"), "inserted")
        .when(F.isnull("sells"), "absent")
        .when(F.equal_null("dealer_name", "prior_name"), "unchanged")
        .otherwise("updated")
    )
    return (
        lookup(merged, materialize_keyed(source_dealers, DEALER.id))
        .join(prior, F.col(DEALER.key) == F.col("prior_key"), "left")
        .select(
            DEALER.id, "prior_key", "dealer_name", outcome.alias("outcome"), DEALER.key
        )
    )


def surrogate_keys_continue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new branches consecutive surrogate keys after the legacy dimension's maximum key."""
    legacy_dim = read_legacy_dimension(spark, data_dir, BRANCH)
    return assign_new_member_keys(
        legacy_dim, read_source_sales(spark, data_dir), BRANCH
    )


def dim_known_new_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a branch load, classifying ids and names as known or new to the legacy dimension."""
    legacy_dim = read_legacy_dimension(spark, data_dir, BRANCH)
    return members.preview_dimension_load(
        read_source_sales(spark, data_dir), legacy_dim, BRANCH
    )


def dim_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate branches with multiple surrogate keys and return the old-to-surviving key map."""
    key_map = create_scratch_table(spark, "key_map")
    repair_keys(
        read_legacy_dimension(spark, data_dir, BRANCH),
        read_source_sales(spark, data_dir),
        BRANCH,
        create_scratch_table(spark, BRANCH.table),
        key_map,
    )
    surviving_name = F.col("branch_name").alias("surviving_name")
    return key_map.read().select(
        BRANCH.key, BRANCH.id, "outcome", "surviving_key", surviving_name
    )


def dim_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both legacy dimensions before they are used for fact table surrogate key lookups."""
    source = read_source_sales(spark, data_dir)
    branches, dealers = (
        members.audit_dimension_integrity(
            source, read_legacy_dimension(spark, data_dir, dimension), dimension
        )
        for dimension in (BRANCH, DEALER)
    )
    return branches.unionByName(dealers)


def dim_incremental_vs_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the branches and names that incremental loads miss by skipping late-arriving rows."""
    return members.compare_incremental_to_rebuild(
        read_source_sales(spark, data_dir), BRANCH
    )


def member_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branches and dealers with conflicting names, and the current name of each."""
    source = read_source_sales(spark, data_dir)
    branches, dealers = (
        members.find_name_conflicts(source, d) for d in (BRANCH, DEALER)
    )
    return branches.unionByName(dealers)


def dealer_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's name history as SCD Type 2 validity periods."""
    return members.build_name_history(read_source_sales(spark, data_dir), DEALER)


def dealer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve dealer ids to business entities across name and id changes, with total revenue."""
    return members.resolve_identity_groups(read_source_sales(spark, data_dir), DEALER)
