"""A price model that estimates sale revenue, to impute missing values and check reported figures.

Log unit price is modeled as a price level per car model plus a shared drift over time. Levels are
medians, so they are robust to revenue entry errors. An unseen car model falls back to its category
level, then to the overall level.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlift.operators.lookup import KeyedTable, materialize_keyed, lookup
from starlift.operators.skew import limit_sketch_partitions
from starlift.session import map_concurrently

_MEDIAN_ACCURACY = 2000

# Sales further than this from their model's median log price or month are treated as entry errors.
_MAX_LOG_DEVIATION = 0.5
_MAX_MONTHS_APART = 60


@dataclass(frozen=True)
class PriceModel:
    """A fitted price model. Each level holds a ``log_price`` and its reference ``month``."""

    models: KeyedTable
    categories: KeyedTable
    overall_log_price: float | None
    overall_month: int | None
    monthly_drift: float

    @classmethod
    def fit(cls, silver_df: DataFrame) -> PriceModel:
        """Fit the model on sales with positive revenue and units."""
        training_df = limit_sketch_partitions(
            silver_df.where("revenue > 0 AND units_sold > 0")
        )
        log_price = F.log("rev_per_unit")
        level = F.struct(
            _approx_median(log_price).alias("log_price"),
            _approx_median(_month_index()).alias("month"),
        )

        def fit_levels(column: str) -> KeyedTable:
            non_null_df = training_df.where(F.isnotnull(column))
            return materialize_keyed(
                non_null_df.groupBy(column).agg(level.alias(f"{column}_level")), column
            )

        group_columns = ["model_id", "model_category"]
        models, categories = map_concurrently(
            silver_df.sparkSession, fit_levels, group_columns
        )
        model_level = F.col("model_id_level")
        deviation = log_price - model_level["log_price"]
        slope = F.regr_slope(
            F.when(F.abs(deviation) <= _MAX_LOG_DEVIATION, deviation),
            _months_since(model_level),
        )
        overall_level, drift = lookup(training_df, models).agg(level, slope).first()
        return cls(
            models,
            categories,
            overall_level.log_price,
            overall_level.month,
            drift or 0.0,
        )

    def estimate(self, silver_df: DataFrame) -> DataFrame:
        """Add ``estimated_revenue``, and ``baseline_revenue`` at the median price without drift."""
        model_level = F.col("model_id_level")
        overall_level = F.struct(
            F.lit(self.overall_log_price).cast("double").alias("log_price"),
            F.lit(self.overall_month).cast("int").alias("month"),
        )
        level = F.coalesce(model_level, "model_category_level", overall_level)
        drift = F.coalesce(_months_since(level), F.lit(0)) * self.monthly_drift
        units = F.col("units_sold")
        return lookup(silver_df, self.models, self.categories).select(
            *silver_df.columns,
            (units * F.exp(level["log_price"] + drift)).alias("estimated_revenue"),
            (units * F.exp(F.coalesce(model_level, overall_level)["log_price"])).alias(
                "baseline_revenue"
            ),
        )


def evaluate_estimates(estimates_df: DataFrame) -> DataFrame:
    """Return one row of median relative errors for model and baseline where revenue is positive."""
    revenue = F.col("revenue")
    return limit_sketch_partitions(estimates_df.where(revenue > 0)).agg(
        _approx_median(F.abs(F.col("estimated_revenue") - revenue) / revenue).alias(
            "model_error"
        ),
        _approx_median(F.abs(F.col("baseline_revenue") - revenue) / revenue).alias(
            "baseline_error"
        ),
    )


def _approx_median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, _MEDIAN_ACCURACY)


def _month_index() -> Column:
    year = F.col("sale_year")
    month = F.col("sale_month")
    return F.when(year.between(1000, 9999) & month.between(1, 12), year * 12 + month)


def _months_since(level: Column) -> Column:
    months = _month_index() - level["month"]
    return F.when(F.abs(months) <= _MAX_MONTHS_APART, months)
