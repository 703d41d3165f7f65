"""Forecast monthly units sold by model category.

A single category has too few sales to estimate seasonality, so trend and seasonality are fitted to
total demand. The forecast is then allocated top-down by each category's recent share.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlift.session import checkpoint

# Monthly exponential decay factor for the weights used to compute a category's share.
_SHARE_DECAY = 0.97

# Ridge penalty on seasonal effects, as each calendar month is observed only two or three times.
_SEASON_PENALTY = 0.25

# Ridge penalty that avoids overfitting annual growth to a few months. Negligible with two years.
_TREND_PENALTY = 0.1


def forecast_demand(
    silver_df: DataFrame, first_year: int, training_months: int, horizon: int = 6
) -> DataFrame:
    """Train on the months from January of ``first_year`` and forecast the next ``horizon`` months.

    Each forecast includes the month's ``actual_units`` and ``baseline_units``, the demand in the
    same month of the previous year. Demand is the sum of positive ``units_sold``.
    """
    month_index = (
        (F.col("sale_year").cast("bigint") - first_year) * 12 + F.col("sale_month") - 1
    )
    demand_df = checkpoint(
        silver_df.where("model_category IS NOT NULL AND units_sold > 0")
        .where(F.col("sale_month").between(1, 12))
        .where(month_index.between(-12, training_months + horizon - 1))
        .groupBy("model_category", month_index.alias("month"))
        .agg(F.sum("units_sold").alias("units"))
    )
    is_training = F.col("month").between(0, training_months - 1)
    totals = dict(
        demand_df.where(is_training).groupBy("month").agg(F.sum("units")).collect()
    )
    history = np.array(
        [totals.get(index, 0) for index in range(training_months)], dtype=float
    )
    weighted_total = history @ _SHARE_DECAY ** np.arange(training_months, 0, -1)
    scale_factors = _extrapolate(history, horizon) / (weighted_total or 1.0)

    def sum_units_for_month(index: int) -> Column:
        return F.sum(F.when(F.col("month") == index, F.col("units")).otherwise(0))

    weight = F.pow(_SHARE_DECAY, training_months - F.col("month"))
    weighted_units = F.sum(F.when(is_training, F.col("units") * weight))
    monthly_forecasts = [
        F.struct(
            F.lit(first_year + index // 12).alias("sale_year"),
            F.lit(index % 12 + 1).alias("sale_month"),
            sum_units_for_month(index).alias("actual_units"),
            sum_units_for_month(index - 12).alias("baseline_units"),
            (weighted_units * float(factor)).alias("forecast_units"),
        )
        for index, factor in enumerate(scale_factors, training_months)
    ]
    return (
        demand_df.groupBy("model_category")
        .agg(F.array(*monthly_forecasts).alias("ahead"))
        .select("model_category", F.inline("ahead"))
        .where(F.isnotnull("forecast_units"))
    )


def _extrapolate(history: np.ndarray, horizon: int) -> np.ndarray:
    """Extrapolate a monthly series using a log-linear trend and multiplicative seasonality.

    Months with zero demand are treated as missing data and excluded from the fit.
    """
    observed = np.flatnonzero(history)
    index = np.arange(len(history) + horizon)
    design = np.column_stack([np.ones(len(index)), index / 12, np.eye(12)[index % 12]])
    x_train = design[observed]
    penalty = np.diag([0.0, _TREND_PENALTY] + [_SEASON_PENALTY] * 12)
    coefs = (
        np.linalg.pinv(x_train.T @ x_train + penalty)
        @ x_train.T
        @ np.log(history[observed])
    )
    return np.exp(design[len(history) :] @ coefs)
