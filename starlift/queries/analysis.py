"""Data quality checks, business reports, estimates and models for the sales data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlift.model import DEALER, SALE_COLUMNS, SALE_IDS
from starlift.operators.dimension import load_dimension
from starlift.operators.repeats import split_resent_rows
from starlift.operators.watermark import get_on_time_rows
from starlift.plans.monthly import CategorySummary
from starlift.plans.star import with_surrogate_keys
from starlift.queries.inputs import (
    filter_after_delivery,
    filter_through_delivery,
    create_scratch_table,
    read_silver_sales,
    read_source_sales,
    write_and_read_back,
)
from starlift.reports import estimates, quality, sales
from starlift.reports.demand import forecast_demand
from starlift.reports.pricing import PriceModel, evaluate_estimates
from starlift.session import run_concurrently

ERROR_VIEW = "revenue_estimate_errors"


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per delivery that would cause null keys, null ratios or an incorrect watermark."""
    return quality.check_delivery_quality(read_source_sales(spark, data_dir))


def date_calendar_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each date id to a calendar date and count the conflicting rows."""
    return quality.find_calendar_conflicts(read_source_sales(spark, data_dir))


def source_drop_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the source across deliveries, writing resent rows to a separate table."""
    deduplicated, resent = split_resent_rows(
        read_source_sales(spark, data_dir), SALE_COLUMNS, "load_no"
    )
    cleaned, _ = run_concurrently(
        spark,
        lambda: write_and_read_back(deduplicated, "cleaned_source"),
        lambda: write_and_read_back(resent, "resent_rows"),
    )
    return cleaned


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table as if loaded after each delivery, and reconcile it with the source."""
    source = read_source_sales(spark, data_dir)
    on_time = get_on_time_rows(source)
    dealers = load_dimension(create_scratch_table(spark, DEALER.table), on_time, DEALER)
    fact = write_and_read_back(
        with_surrogate_keys(on_time, {DEALER: dealers}).select("revenue", DEALER.key),
        "fact",
    )
    return quality.reconcile_by_dealer(source, fact, dealers.read())


def category_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly totals by model category, then merge in the later deliveries."""
    silver = read_silver_sales(spark, data_dir)
    summary = CategorySummary(create_scratch_table(spark, "category_summary"))
    summary.fold_in(filter_through_delivery(silver))
    summary.fold_in(filter_after_delivery(silver))
    return summary.read()


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by dealer, branch and model category, with subtotals and a grand total."""
    return sales.build_sales_rollup(read_silver_sales(spark, data_dir))


def top_dealers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten dealers by revenue for each year and model category."""
    return sales.get_top_dealers(read_silver_sales(spark, data_dir))


def branch_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's yearly revenue, units and year-over-year growth."""
    return sales.compute_branch_growth(read_silver_sales(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely data entry errors: unit prices above 5x or below 1/5 of the model's median."""
    return sales.find_price_outliers(read_silver_sales(spark, data_dir))


def approx_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the row counts of the dimensions and the merged fact table after each delivery."""
    return estimates.estimate_member_growth(read_source_sales(spark, data_dir))


def approx_unit_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unit price quantiles for each model category."""
    return estimates.estimate_price_quantiles(read_silver_sales(spark, data_dir))


def approx_hot_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: branches, dealers, models and dates with at least 1% of all sales rows."""
    return estimates.find_hot_keys(read_source_sales(spark, data_dir))


def approx_extract_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate date id bounds that split a full extract into 16 roughly equal partitions."""
    return estimates.estimate_range_bounds(
        read_source_sales(spark, data_dir), "date_id", 16
    )


def revenue_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a price model on the early deliveries and predict revenue for the later sales.

    Error metrics for the model and its baseline are stored as the view ``revenue_estimate_errors``.
    """
    silver = read_silver_sales(spark, data_dir)
    model = PriceModel.fit(filter_through_delivery(silver))
    predictions = model.estimate(filter_after_delivery(silver).where("units_sold > 0"))
    write_and_read_back(
        evaluate_estimates(predictions), ERROR_VIEW
    ).createOrReplaceTempView(ERROR_VIEW)
    return predictions.select(*SALE_IDS, "units_sold", "revenue", "estimated_revenue")


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's units for July to December 2024 from the preceding 30 months."""
    forecast = forecast_demand(
        read_silver_sales(spark, data_dir), first_year=2022, training_months=30
    )
    return forecast.drop("sale_year")
