"""Tests for incremental, idempotent updates to monthly tables."""

from collections import Counter
from pathlib import Path

import pytest

from starlift.plans import monthly
from starlift.plans.monthly import CategorySummary, MonthlyFact
from starlift.plans.silver import to_silver
from starlift.sources.snapshots import SnapshotTable
from tests.support import collect_rows, make_sale, sales


@pytest.mark.parametrize(
    "max_listed", [monthly.MAX_LISTED_MONTHS, 1], ids=["filter", "join"]
)
def test_refresh_rewrites_only_affected_months(
    spark, tmp_path, monkeypatch, max_listed
):
    monkeypatch.setattr(monthly, "MAX_LISTED_MONTHS", max_listed)
    existing_rows = [
        make_sale(sale_month=1),
        make_sale(sale_month=2),
        make_sale(sale_month=None),
    ]
    new_rows = [
        make_sale(sale_month=2),
        make_sale(sale_month=13),
        make_sale(sale_month=None),
    ]
    all_sales_df = sales(spark, *existing_rows, *new_rows)
    table = MonthlyFact(spark, str(tmp_path), all_sales_df.schema)
    table.replace_months(sales(spark, *existing_rows))
    files_before = set(Path(table.folder).rglob("*.parquet"))

    for _ in range(2):
        table.refresh(all_sales_df, sales(spark, *new_rows))
        assert collect_rows(table.read(), *all_sales_df.columns) == Counter(
            existing_rows + new_rows
        )
    unchanged_files = files_before & set(Path(table.folder).rglob("*.parquet"))
    assert [path.parent.name for path in unchanged_files] == ["sale_month=1"]


def test_summary_aggregates_each_batch_once(spark, tmp_path):
    summary = CategorySummary(SnapshotTable(spark, str(tmp_path)))
    first_batch = [make_sale(revenue=100, units_sold=1)]
    second_batch = [
        make_sale(revenue=500, units_sold=3, load_no=2),
        make_sale(units_sold=None, load_no=2),
    ]
    for rows in (first_batch, first_batch + second_batch, second_batch):
        summary.fold_in(to_silver(sales(spark, *rows)))
    assert collect_rows(summary.read()) == Counter([(2024, 1, "Orb", 3, 700, 4, 150.0)])


def test_summary_includes_out_of_order_batches(spark, tmp_path):
    summary = CategorySummary(SnapshotTable(spark, str(tmp_path)))
    for load_no in (3, 1, 2, 1):
        summary.fold_in(
            to_silver(sales(spark, make_sale(revenue=10**load_no, load_no=load_no)))
        )
    assert collect_rows(summary.read(), "row_count", "revenue") == Counter([(3, 1110)])
