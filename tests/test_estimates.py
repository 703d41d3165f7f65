"""Tests that approximations stay within their error bounds and models beat their baselines."""

import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starlift.model import SALE_IDS
from starlift.plans.silver import to_silver
from starlift.queries import analysis
from starlift.reports.demand import forecast_demand
from starlift.reports.pricing import PriceModel
from tests.support import collect_rows, make_sale, sales, read_table_rows


def read_source_rows(data_dir):
    return read_table_rows(data_dir, "source_cars_data")


def category(row):
    return row.model_id and row.model_id.split("-")[0]


def all_positive(*amounts):
    return all(amount is not None and amount > 0 for amount in amounts)


def test_approx_member_counts_are_within_tolerance(spark, any_tables):
    source_rows = read_source_rows(any_tables)
    estimates = analysis.approx_member_counts(spark, any_tables).collect()
    assert sorted(row.load_no for row in estimates) == sorted(
        {row.load_no for row in source_rows}
    )
    columns_by_metric = {
        "branches": ["branch_id"],
        "dealers": ["dealer_id"],
        "models": ["model_id"],
        "fact_keys": SALE_IDS,
    }
    for estimate in estimates:
        cumulative_rows = [
            row for row in source_rows if row.load_no <= estimate.load_no
        ]
        assert estimate.row_count == len(cumulative_rows)
        for metric, columns in columns_by_metric.items():
            distinct_ids = {
                tuple(row[column] for column in columns) for row in cumulative_rows
            }
            exact_count = sum(None not in ids for ids in distinct_ids)
            assert estimate[metric] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_price_quantiles_are_within_one_percent_rank_error(spark, any_tables):
    prices_by_category = defaultdict(list)
    for row in read_source_rows(any_tables):
        if row.revenue is not None and row.units_sold:
            prices_by_category[category(row)].append(row.revenue / row.units_sold)
    estimates = analysis.approx_unit_price_quantiles(spark, any_tables).collect()
    assert Counter(estimate.model_category for estimate in estimates) == Counter(
        prices_by_category.keys()
    )
    for estimate in estimates:
        prices = prices_by_category[estimate.model_category]
        assert estimate.row_count == len(prices)
        for quantile, value in (
            (0.05, estimate.p05),
            (0.5, estimate.p50),
            (0.95, estimate.p95),
        ):
            assert value in prices
            assert sum(price < value for price in prices) <= (quantile + 0.01) * len(
                prices
            )
            assert sum(price <= value for price in prices) >= (quantile - 0.01) * len(
                prices
            )


def test_every_holdout_sale_has_positive_revenue_estimate(spark, any_tables):
    columns = [*SALE_IDS, "units_sold", "revenue"]
    holdout_rows = [
        r
        for r in read_source_rows(any_tables)
        if r.load_no > 9 and all_positive(r.units_sold)
    ]
    estimates_df = analysis.revenue_estimate_model(spark, any_tables)
    assert collect_rows(estimates_df, *columns) == Counter(
        tuple(r[c] for c in columns) for r in holdout_rows
    )
    assert all(
        0 < value < math.inf
        for (value,) in collect_rows(estimates_df, "estimated_revenue")
    )


def test_revenue_estimates_beat_median_price_baseline_on_holdout(spark, larger_tables):
    prices_by_model = defaultdict(list)
    for row in read_source_rows(larger_tables):
        if row.load_no <= 9 and all_positive(row.revenue, row.units_sold):
            for model_id in {row.model_id, None}:
                prices_by_model[model_id].append(row.revenue / row.units_sold)
    medians = {
        model_id: statistics.median(prices)
        for model_id, prices in prices_by_model.items()
    }
    holdout_rows = (
        analysis.revenue_estimate_model(spark, larger_tables)
        .where("revenue > 0")
        .collect()
    )

    def median_relative_error(predict):
        return statistics.median(
            abs(predict(row) / row.revenue - 1) for row in holdout_rows
        )

    baseline_error = median_relative_error(
        lambda row: row.units_sold * medians.get(row.model_id, medians[None])
    )
    assert median_relative_error(lambda row: row.estimated_revenue) < baseline_error


def test_unseen_model_falls_back_to_category_or_global_price(spark):
    training_prices = (
        [("Orb-M1", 100)] * 4 + [("Orb-M1", 100_000)] + [("Hex-M1", 900)] * 2
    )
    train_df = to_silver(
        sales(spark, *(make_sale(model_id=m, revenue=r) for m, r in training_prices))
    )
    expected = {"Orb-M1": 200, "Hex-M2": 1800, "New-M1": 200, None: 200}
    test_df = to_silver(
        sales(
            spark, *(make_sale(model_id=m, units_sold=2, revenue=1) for m in expected)
        )
    )

    estimates_df = (
        PriceModel.fit(train_df)
        .estimate(test_df)
        .select("model_id", "estimated_revenue")
    )
    assert dict(estimates_df.collect()) == pytest.approx(expected)
    untrained_estimates_df = PriceModel.fit(train_df.where("revenue < 0")).estimate(
        test_df
    )
    assert collect_rows(untrained_estimates_df, "estimated_revenue") == Counter(
        {(None,): 4}
    )


def test_forecast_includes_actual_demand_for_each_category(spark, any_tables):
    demand = Counter()
    for row in read_source_rows(any_tables):
        if row.model_id is not None and all_positive(row.units_sold):
            demand[category(row), row.sale_year, row.sale_month] += row.units_sold
    training_months = {(2022 + index // 12, index % 12 + 1) for index in range(30)}
    categories = {name for name, *month in demand if tuple(month) in training_months}

    forecast = analysis.category_demand_forecast(spark, any_tables).collect()
    assert Counter(row[:4] for row in forecast) == Counter(
        (name, month, demand[name, 2024, month], demand[name, 2023, month])
        for name in categories
        for month in range(7, 13)
    )
    assert all(0 <= row.forecast_units < math.inf for row in forecast)


def test_forecast_beats_prior_year_baseline_on_holdout(spark, larger_tables):
    forecast = analysis.category_demand_forecast(spark, larger_tables).collect()
    model_error = sum(abs(row.forecast_units - row.actual_units) for row in forecast)
    baseline_error = sum(abs(row.baseline_units - row.actual_units) for row in forecast)
    assert model_error < baseline_error


def test_forecast_extrapolates_growth_without_holdout_leakage(spark):
    growth_rows = (
        make_sale(
            sale_year=2022 + n // 12,
            sale_month=n % 12 + 1,
            units_sold=round(10_000 * 1.02**n),
        )
        for n in range(36)
    )
    silver_df = to_silver(sales(spark, *growth_rows))
    is_holdout = (F.col("sale_year") == 2024) & (F.col("sale_month") > 6)
    with_holdout, without_holdout = (
        dict(
            forecast_demand(df, 2022, 30)
            .select("sale_month", "forecast_units")
            .collect()
        )
        for df in (silver_df, silver_df.where(~is_holdout))
    )
    assert with_holdout == pytest.approx(without_holdout)
    assert with_holdout == pytest.approx(
        {n - 23: 10_000 * 1.02**n for n in range(30, 36)}, rel=0.01
    )


@pytest.mark.parametrize("months", [1, 6, 12, 13])
def test_forecast_handles_short_history(spark, months):
    history = [round(1000 * 1.03**n) for n in range(months)]
    rows = (
        make_sale(sale_year=2022 + n // 12, sale_month=n % 12 + 1, units_sold=units)
        for n, units in enumerate(history)
    )
    (row,) = forecast_demand(
        to_silver(sales(spark, *rows)), 2022, months, horizon=1
    ).collect()
    assert 0.999 * sum(history) / months < row.forecast_units < 1000 * 1.03**months


def test_reports_model_and_baseline_errors(spark, sample_tables):
    rows = (
        analysis.revenue_estimate_model(spark, sample_tables)
        .where("revenue > 0")
        .collect()
    )
    errors = sorted(
        abs(row.estimated_revenue - row.revenue) / row.revenue for row in rows
    )
    (metrics,) = spark.table(analysis.ERROR_VIEW).collect()
    assert metrics.model_error == pytest.approx(errors[len(errors) // 2], rel=0.03)
    assert metrics.model_error < metrics.baseline_error < 1
