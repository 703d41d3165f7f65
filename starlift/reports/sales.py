"""Business reports built on the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlift.model import BRANCH, DEALER, MEASURES, SALE_IDS
from starlift.operators.dimension import get_latest_members
from starlift.operators.lookup import materialize_keyed, lookup, semi_join
from starlift.operators.medians import exact_medians
from starlift.session import checkpoint


def build_sales_rollup(silver_df: DataFrame) -> DataFrame:
    """Roll up sales at ``depth`` 0 (grand total), 1 (dealer), 2 (+ branch), 3 (+ model category).

    Pre-aggregating by model turns the distinct model count into a plain count. Each model has one
    category, so the two deepest levels can share that aggregate. The other levels are derived from
    it and Spark reuses its shuffle, so the sales are scanned only once.
    """
    levels = ["dealer_id", "branch_id", "model_category"]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("row_count", "revenue", "units_sold")
    ]
    base_agg_df = (
        silver_df.withColumn("row_count", F.lit(1))
        .groupBy(*levels, "model_id")
        .agg(*sum_exprs)
    )

    def aggregate_by_model(*columns: str) -> DataFrame:
        return base_agg_df.groupBy(*columns, "model_id").agg(*sum_exprs)

    total_exprs = [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.sum("revenue").alias("revenue"),
        F.sum("units_sold").alias("units_sold"),
        F.count("model_id").alias("model_count"),
    ]
    depth = (len(levels) - F.grouping("model_category")).alias("depth")
    detail_df = base_agg_df.groupingSets([levels[:2], levels], *levels).agg(
        depth, *total_exprs
    )
    dealer_df = (
        aggregate_by_model("dealer_id")
        .groupBy("dealer_id")
        .agg(F.lit(1).alias("depth"), *total_exprs)
    )
    grand_total_df = aggregate_by_model().agg(F.lit(0).alias("depth"), *total_exprs)
    return (
        detail_df.unionByName(dealer_df, allowMissingColumns=True)
        .unionByName(grand_total_df, allowMissingColumns=True)
        .select("depth", *levels, "row_count", "revenue", "units_sold", "model_count")
    )


def get_top_dealers(silver_df: DataFrame, places: int = 10) -> DataFrame:
    """Return the top dealers by revenue per year and model category, with their current names.

    Spark applies the ``places`` rank limit within each task before the shuffle, and names are
    resolved only for the top dealers.
    """
    group_cols = ["sale_year", "model_category"]
    dealer_revenue_df = (
        silver_df.dropna(subset=[*group_cols, DEALER.id, "revenue"])
        .groupBy(*group_cols, DEALER.id)
        .agg(F.sum("revenue").alias("revenue"))
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc("revenue"), DEALER.id)
    totals_df = dealer_revenue_df.groupBy(*group_cols).agg(
        F.sum("revenue").alias("total")
    )
    top_dealers_df = checkpoint(
        dealer_revenue_df.withColumn("dealer_rank", F.row_number().over(rank_window))
        .where(F.col("dealer_rank") <= places)
        .join(totals_df, group_cols)
    )
    top_dealer_sales_df = semi_join(
        silver_df,
        materialize_keyed(top_dealers_df.select(DEALER.id).distinct(), DEALER.id),
    )
    return top_dealers_df.join(
        get_latest_members(top_dealer_sales_df, DEALER), DEALER.id
    ).select(
        *group_cols,
        "dealer_rank",
        DEALER.id,
        "dealer_name",
        "revenue",
        F.try_divide("revenue", "total").alias("revenue_share"),
    )


def compute_branch_growth(silver_df: DataFrame) -> DataFrame:
    """Compute each branch's annual revenue, units sold and year-over-year revenue growth.

    The same aggregation finds the latest branch name per year, so the current name needs no join.
    """
    yearly_df = (
        silver_df.where(F.isnotnull(BRANCH.id))
        .groupBy(BRANCH.id, "sale_year")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("units_sold").alias("units_sold"),
            F.max(F.struct("date_id", "branch_name")).alias("newest"),
        )
    )
    branch_window = Window.partitionBy(BRANCH.id)
    prior_year_window = branch_window.orderBy(
        F.col("sale_year").cast("bigint")
    ).rangeBetween(-1, -1)
    prev_revenue = F.col("previous_revenue")
    return (
        yearly_df.select(
            BRANCH.id,
            "sale_year",
            F.max("newest").over(branch_window)["branch_name"].alias("branch_name"),
            "revenue",
            "units_sold",
            F.max("revenue").over(prior_year_window).alias("previous_revenue"),
        )
        .where(F.isnotnull("sale_year"))
        .withColumn(
            "growth",
            F.when(prev_revenue > 0, (F.col("revenue") - prev_revenue) / prev_revenue),
        )
    )


def find_price_outliers(silver_df: DataFrame, factor: float = 5.0) -> DataFrame:
    """Return sales whose unit price is over ``factor`` times above or below the model's median."""
    priced_df = silver_df.where(
        "model_id IS NOT NULL AND revenue > 0 AND units_sold > 0"
    )
    medians = materialize_keyed(
        exact_medians(priced_df, "model_id", "rev_per_unit"), "model_id"
    )
    price = F.col("rev_per_unit")
    median = F.col("median")
    direction = F.when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        lookup(priced_df, medians)
        .select(
            *SALE_IDS,
            *MEASURES,
            median.alias("median_price"),
            direction.alias("direction"),
        )
        .where(F.isnotnull("direction"))
    )
