"""Dimension audits, and the member history that an SCD Type 1 table overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlift.functions.conditions import sum_if
from starlift.model import Dimension
from starlift.operators.components import connected_components
from starlift.operators.lookup import materialize_keyed, lookup
from starlift.operators.repeats import get_max_row_per_key
from starlift.operators.watermark import is_on_time, with_delivery_watermarks
from starlift.session import checkpoint

ROWS_PER_BLOCK = 50_000


def preview_dimension_load(
    source: DataFrame, dimension_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Preview a load by joining each distinct id and name in ``source`` to that id's existing rows.

    An id may have many names and many surrogate keys. Both sides of a skewed id are therefore
    salted into blocks, and each pair of blocks is joined in its own task.
    """
    id_column, (name_column,) = dimension.id, dimension.attributes
    pairs_df = checkpoint(source.select(id_column, name_column).distinct())
    incoming_df = pairs_df.where(F.isnotnull(id_column))
    existing_df = dimension_df.where(F.isnotnull(id_column)).select(
        id_column, dimension.key, name_column
    )
    existing_df = existing_df.withColumnRenamed(name_column, "stored_name")

    combined_df = incoming_df.select(id_column, F.lit(True)).union(
        existing_df.select(id_column, F.lit(False))
    )
    block_counts_df = (
        combined_df.toDF(id_column, "named")
        .groupBy(id_column)
        .agg(
            F.ceil(F.count_if("named") / ROWS_PER_BLOCK).alias("name_blocks"),
            F.ceil(F.count_if(~F.col("named")) / ROWS_PER_BLOCK).alias("key_blocks"),
        )
    )
    skewed_ids = materialize_keyed(
        block_counts_df.where("name_blocks > 1 OR key_blocks > 1"), id_column
    )
    joined_df = _salt_for_block_join(
        lookup(incoming_df, skewed_ids), name_column, "name_blocks", "key_blocks"
    ).join(
        _salt_for_block_join(
            lookup(existing_df, skewed_ids), dimension.key, "key_blocks", "name_blocks"
        ),
        [id_column, "name_blocks", "key_blocks"],
        "left",
    )

    is_known = F.isnotnull(dimension.key)
    return joined_df.unionByName(
        pairs_df.where(F.isnull(id_column)), allowMissingColumns=True
    ).select(
        id_column,
        name_column,
        dimension.key,
        F.when(is_known, "known").otherwise("new").alias("status"),
        "stored_name",
        (is_known & ~F.equal_null(name_column, "stored_name")).alias("name_differs"),
    )


def _salt_for_block_join(
    rows: DataFrame, hash_column: str, salt_column: str, other: str
) -> DataFrame:
    """Replace block counts with salts: hash into ``salt_column``, replicate across ``other``."""
    min_blocks = F.lit(1)
    salt = F.pmod(F.xxhash64(hash_column), F.greatest(salt_column, min_blocks))
    other_salts = F.explode(F.sequence(F.lit(0), F.greatest(other, min_blocks) - 1))
    return rows.withColumn(salt_column, salt).withColumn(other, other_salts)


def audit_dimension_integrity(
    source: DataFrame, dimension_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return one row counting the issues that would affect key lookups against ``dimension_df``.

    Both sides are counted by id, so the fan-out of a plain join is never materialized.
    """
    member_id = F.col(dimension.id)
    combined_df = dimension_df.select(member_id, F.lit(True).alias("stored")).union(
        source.select(member_id, F.lit(False))
    )
    counts_df = combined_df.groupBy(member_id).agg(
        F.count_if("stored").alias("held"), F.count_if(~F.col("stored")).alias("sales")
    )
    stored_count = F.col("held")
    sales_count = F.col("sales")
    has_id = member_id.isNotNull()
    return counts_df.agg(
        F.lit(dimension.name).alias("dimension"),
        F.coalesce(F.sum(stored_count), F.lit(0)).alias("stored_rows"),
        sum_if(~has_id, stored_count).alias("null_id_rows"),
        F.count_if(has_id & (stored_count > 1)).alias("repeated_ids"),
        sum_if(has_id & (sales_count == 0), stored_count).alias("unused_rows"),
        sum_if(has_id & (stored_count == 0), sales_count).alias("unmatched_sales"),
        sum_if(has_id & (stored_count > 1), sales_count * (stored_count - 1)).alias(
            "extra_fact_rows"
        ),
    )


def find_name_conflicts(source: DataFrame, dimension: Dimension) -> DataFrame:
    """Return members that have multiple names, along with the name the dimension retains."""
    (name_column,) = dimension.attributes
    names_df = (
        source.where(F.isnotnull(dimension.id))
        .groupBy(
            F.col(dimension.id).alias("member_id"), F.col(name_column).alias("name")
        )
        .agg(F.max("date_id").alias("last_used"), F.count("*").alias("rows"))
    )
    members_df = names_df.groupBy("member_id").agg(
        F.count("*").alias("name_count"),
        F.sum("rows").alias("row_count"),
        F.max(F.struct("last_used", "name", "rows")).alias("current"),
    )
    return members_df.where("name_count > 1").select(
        F.lit(dimension.name).alias("dimension"),
        "member_id",
        "name_count",
        "row_count",
        F.col("current.name").alias("current_name"),
        (F.col("row_count") - F.col("current.rows")).alias("other_name_rows"),
    )


def compare_incremental_to_rebuild(
    source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Compare member names from a full rebuild and from incremental loads that skip late rows."""
    (name_column,) = dimension.attributes
    version = F.struct("date_id", F.col(name_column).alias("name"))
    members_df = (
        with_delivery_watermarks(source)
        .where(F.isnotnull(dimension.id))
        .groupBy(dimension.id)
        .agg(
            F.max(version).alias("rebuilt"),
            F.max(F.when(is_on_time(), version)).alias("loaded"),
        )
    )
    status = (
        F.when(F.isnull("loaded"), "missing")
        .when(F.equal_null("rebuilt.name", "loaded.name"), "same")
        .otherwise("other_name")
    )
    return members_df.select(
        dimension.id,
        F.col("rebuilt.name").alias("rebuilt_name"),
        F.col("loaded.name").alias("incremental_name"),
        status.alias("status"),
    )


def build_name_history(source: DataFrame, dimension: Dimension) -> DataFrame:
    """Build an SCD Type 2 name history with inclusive ``valid_from`` and exclusive ``valid_to``.

    A member's name on a date is its most frequent name that day. The window functions run after
    this aggregation, so even a hot key contributes only one row per date.
    """
    id_column, (name_column,) = dimension.id, dimension.attributes
    name_counts_df = (
        source.dropna(subset=[id_column, "date_id", name_column])
        .groupBy(id_column, "date_id", name_column)
        .count()
    )
    daily_names_df = get_max_row_per_key(
        name_counts_df, [id_column, "date_id"], ["count", name_column]
    )
    window = Window.partitionBy(id_column).orderBy("date_id")
    changes_df = daily_names_df.withColumn(
        "earlier", F.lag(name_column).over(window)
    ).where(~F.equal_null(name_column, "earlier"))
    return changes_df.select(
        id_column,
        F.row_number().over(window).alias("version_no"),
        name_column,
        F.col("date_id").alias("valid_from"),
        F.lead("date_id").over(window).alias("valid_to"),
    )


def resolve_identity_groups(source: DataFrame, dimension: Dimension) -> DataFrame:
    """Group ids into one business entity if they share a name, directly or transitively.

    Each id is linked only to the minimum id for each of its names, so a name shared by n ids
    produces n edges rather than one for every pair.
    """
    id_column, (name_column,) = dimension.id, dimension.attributes
    non_null_df = source.where(F.isnotnull(id_column))
    pairs_df = checkpoint(
        non_null_df.groupBy(id_column, name_column).agg(
            F.sum("revenue").alias("revenue")
        )
    )

    candidates_df = pairs_df.where(
        (F.col(id_column) != "") & (F.col(name_column) != "")
    )
    name_stats_df = candidates_df.groupBy(name_column).agg(
        F.min(id_column).alias("first"), F.count("*").alias("ids")
    )
    edges_df = lookup(
        candidates_df,
        materialize_keyed(name_stats_df.where("ids > 1").drop("ids"), name_column),
    )
    components_df = connected_components(
        edges_df, id_column, "first"
    ).withColumnRenamed("node", id_column)

    members_df = checkpoint(
        pairs_df.groupBy(id_column)
        .agg(F.sum("revenue").alias("revenue"))
        .join(components_df, id_column, "left")
        .select(id_column, F.coalesce("root", id_column).alias("group_id"), "revenue")
    )
    groups_df = members_df.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("revenue").alias("group_revenue")
    )
    return lookup(members_df.drop("revenue"), materialize_keyed(groups_df, "group_id"))
