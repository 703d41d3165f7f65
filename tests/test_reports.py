"""Test reports on small sales datasets against hand-computed results, including ties and nulls."""

from collections import Counter
from datetime import date

from starlift.model import BRANCH, DEALER
from starlift.plans.silver import to_silver
from starlift.queries.inputs import write_and_read_back
from starlift.reports import members, quality
from starlift.reports.feed import detect_duplicate_files
from starlift.reports.sales import (
    compute_branch_growth,
    build_sales_rollup,
    find_price_outliers,
    get_top_dealers,
)
from starlift.session import create_local_df
from tests.support import collect_rows, make_sale, sales


def make_silver_sales(spark, columns, *rows):
    """Build silver rows from the default sale, overriding the given columns."""
    row_overrides = (dict(zip(columns.split(), row, strict=True)) for row in rows)
    return to_silver(
        sales(spark, *(make_sale(**overrides) for overrides in row_overrides))
    )


def make_branches(spark, *rows):
    return create_local_df(
        spark, rows, "dim_branch_key bigint, branch_id string, branch_name string"
    )


def assert_rows(df, *expected):
    assert collect_rows(df) == Counter(expected)


def test_sales_rollup(spark):
    rows = [
        ("D1", "A-1", 10),
        ("D1", "A-2", None),
        ("D1", "A-1", 5),
        (None, None, None),
    ]
    assert_rows(
        build_sales_rollup(
            make_silver_sales(spark, "dealer_id model_id revenue", *rows)
        ),
        (0, None, None, None, 4, 15, 4, 2),
        (1, "D1", None, None, 3, 15, 3, 2),
        (1, None, None, None, 1, None, 1, 0),
        (2, "D1", "B1", None, 3, 15, 3, 2),
        (2, None, "B1", None, 1, None, 1, 0),
        (3, "D1", "B1", "A", 3, 15, 3, 2),
        (3, None, "B1", None, 1, None, 1, 0),
    )


def test_top_dealers_break_ties_by_id_and_use_latest_name(spark):
    rows = [("c", 30, "C", "DT1"), ("b", 30, "B", "DT1"), ("a", 40, "Old", "DT1")]
    rows += [("a", None, "New", "DT2"), (None, 999, "None", "DT1")]
    assert_rows(
        get_top_dealers(
            make_silver_sales(spark, "dealer_id revenue dealer_name date_id", *rows),
            places=2,
        ),
        (2024, "Orb", 1, "a", "New", 40, 0.4),
        (2024, "Orb", 2, "b", "B", 30, 0.3),
    )


def test_growth_requires_positive_prior_year_revenue(spark):
    rows = [
        (2019, 0, "A"),
        (2020, 100, "A"),
        (2021, 150, "A"),
        (2023, 10, "A"),
        (None, 1, "Z"),
    ]
    assert_rows(
        compute_branch_growth(
            make_silver_sales(spark, "sale_year revenue branch_name", *rows)
        ),
        ("B1", 2019, "Z", 0, 1, None, None),
        ("B1", 2020, "Z", 100, 1, 0, None),
        ("B1", 2021, "Z", 150, 1, 100, 0.5),
        ("B1", 2023, "Z", 10, 1, None, None),
    )


def test_price_outlier_thresholds_are_exclusive(spark):
    rows = [(revenue,) for revenue in (19, 20, 90, 110, 500, 501, None, 0, -900)]
    outliers_df = find_price_outliers(make_silver_sales(spark, "revenue", *rows))
    outliers_df = outliers_df.select("revenue", "median_price", "direction")
    assert_rows(outliers_df, (19, 100, "low"), (501, 100, "high"))


def test_watermark_status(spark):
    source_df = make_silver_sales(
        spark, "date_id", ("DT00001",), ("DT00002",), ("DT00003",), ("dt1",), (None,)
    )
    assert_rows(
        quality.get_watermark_status(source_df, "DT00002"),
        ("DT00002", "dt1", "DT00003", 2, 2, 1, 1),
    )
    assert_rows(
        quality.get_watermark_status(source_df, None),
        (None, "dt1", "DT00003", 4, 0, 1, 1),
    )


def test_delivery_quality(spark):
    rows = [
        ("", 0, "DT1", 31, 1),
        ("B ", -1, None, 32, 1),
        ("B", None, "DT00001", None, 2),
    ]
    source_df = make_silver_sales(
        spark, "branch_id units_sold date_id sale_day load_no", *rows
    )
    assert_rows(
        quality.check_delivery_quality(source_df),
        (1, 2, 2, 1, 0, 1, 1, 1, 1),
        (2, 1, 0, 0, 1, 0, 0, 0, 1),
    )


def test_calendar_conflicts_break_ties_by_earliest_date(spark):
    rows = [("a", 3), ("a", 2), ("a", 32), ("a", 32), ("b", None), (None, 1)]
    assert_rows(
        quality.find_calendar_conflicts(
            make_silver_sales(spark, "date_id sale_day", *rows)
        ),
        ("a", date(2024, 1, 2), 2, 1, 1, 2),
        ("b", None, 0, 0, 0, 1),
    )


def test_duplicate_merge_keys_exclude_null_ids(spark):
    rows = [
        ("B1", 1, 1),
        ("B1", 1, 2),
        ("B1", None, 4),
        (None, 1, 1),
        (None, 1, 1),
        ("B2", 1, 1),
    ]
    duplicates_df = quality.find_duplicate_merge_keys(
        make_silver_sales(spark, "branch_id revenue load_no", *rows)
    )
    assert_rows(duplicates_df, ("Orb-M1", "B1", "D1", "DT00001", 3, 2, 1, 4))


def test_reconciliation_reports_fact_table_discrepancies(spark):
    rows = [
        ("D1", "DT2", 10, 1),
        ("D1", "DT2", 20, 1),
        ("D1", "DT1", 4, 2),
        (None, None, 3, 2),
    ]
    source_df = make_silver_sales(spark, "dealer_id date_id revenue load_no", *rows)
    dealers_df = create_local_df(
        spark, [(1, "D1"), (2, "ghost")], "dim_dealer_key long, dealer_id string"
    )
    inconsistent_rows = [(1, 10), (2, 7), (99, 5), (None, 1)]
    fact_df = create_local_df(
        spark, inconsistent_rows, "dim_dealer_key long, revenue long"
    )
    assert_rows(
        quality.reconcile_by_dealer(
            source_df, write_and_read_back(fact_df, "fact"), dealers_df
        ),
        ("D1", 3, 1, 1, 0, 34, 10, 4),
        ("ghost", 0, 1, 0, 0, 0, 7, 0),
        (None, 1, 2, 0, 1, 3, 6, 3),
    )


def test_dimension_load_preview_and_integrity_audit(spark):
    rows = [("a", "X"), ("a", "X"), ("a", None), ("b", "Y"), (None, "Z")]
    source_df = make_silver_sales(spark, "branch_id branch_name", *rows)
    dim_df = make_branches(
        spark, (1, "a", "X"), (2, "a", None), (3, None, "Z"), (4, "idle", "I")
    )
    assert_rows(
        members.preview_dimension_load(source_df, dim_df, BRANCH),
        ("a", "X", 1, "known", "X", False),
        ("a", "X", 2, "known", None, True),
        ("a", None, 1, "known", "X", True),
        ("a", None, 2, "known", None, False),
        ("b", "Y", None, "new", None, False),
        (None, "Z", None, "new", None, False),
    )
    assert_rows(
        members.audit_dimension_integrity(source_df, dim_df, BRANCH),
        ("branch", 4, 1, 1, 1, 1, 3),
    )


def test_name_conflicts_and_history_break_ties_by_max_name(spark):
    rows = [
        ("DT1", "A"),
        ("DT2", "A"),
        ("DT2", "B"),
        ("DT3", "B"),
        ("DT4", "A"),
        ("DT4", None),
    ]
    source_df = make_silver_sales(spark, "date_id dealer_name", *rows, (None, "Z"))
    assert_rows(
        members.find_name_conflicts(source_df, DEALER), ("dealer", "D1", 4, 7, "A", 4)
    )
    assert_rows(
        members.build_name_history(source_df, DEALER),
        ("D1", 1, "A", "DT1", "DT2"),
        ("D1", 2, "B", "DT2", "DT4"),
        ("D1", 3, "A", "DT4", None),
    )


def test_incremental_load_misses_late_arriving_members_and_names(spark):
    rows = [("a", "M", 1), ("a", "Z", 2), ("b", None, 1), ("c", "L", 2), (None, "N", 1)]
    source_df = make_silver_sales(spark, "branch_id branch_name load_no", *rows)
    assert_rows(
        members.compare_incremental_to_rebuild(source_df, BRANCH),
        ("a", "Z", "M", "other_name"),
        ("b", None, None, "same"),
        ("c", "L", None, "missing"),
    )


def test_identity_groups_are_transitive_and_ignore_empty_names(spark):
    rows = [
        ("c", "X"),
        ("b", "X"),
        ("b", "Y"),
        ("a", "Y"),
        ("a", ""),
        ("d", ""),
        ("e", None),
    ]
    assert_rows(
        members.resolve_identity_groups(
            make_silver_sales(spark, "dealer_id dealer_name", *rows), DEALER
        ),
        *((member, "a", 3, 500) for member in "abc"),
        ("d", "d", 1, 100),
        ("e", "e", 1, 100),
    )


def test_duplicate_files_require_same_lines_in_same_order(spark):
    files = {"b": "xy", "a": "xy", "c": "yx"}
    rows = [
        (name, n, line) for name, lines in files.items() for n, line in enumerate(lines)
    ]
    lines_df = create_local_df(
        spark, rows, "file_name string, line_no bigint, line_text string"
    )
    result_df = detect_duplicate_files(lines_df)
    assert_rows(
        result_df, ("a", 2, "a", False), ("b", 2, "a", True), ("c", 2, "c", False)
    )
