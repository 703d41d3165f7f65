"""Test retail checks and tables on small synthetic exports against hand-computed results."""

from collections import Counter

import pytest

from starlift.plans.retail import CurrentOrders, load_order_item_star
from starlift.reports import exports
from starlift.session import create_local_df
from starlift.sources.catalog import Catalog, CatalogColumn
from tests.support import collect_rows

SHOP_FILES = {
    ("departments", "part-0"): ["1,Old", "1,Yard"],
    ("categories", "part-0"): ["1,1,Pots", "2,9,Lost"],
    ("products", "part-0"): ["1,1,Pot", "2,2,Saw", "1,1,Big pot"],
    ("customers", "part-0"): ["7,,,,,,,XY"],
    ("orders", "part-1"): [
        "1,2024-01-05,7,NEW",
        "2,2024-01-06,8,NEW",
        "2,2024-01-06,8,PAID",
    ],
    ("orders", "part-2"): [
        "1,2024-02-05,7",
        ",2024-01-01,7,NEW",
        "3,x,y,NEW",
        "4,,,,extra",
    ],
    ("order_items", "part-0"): [
        "1,1,1,1,9",
        "1,1,1,2,10",
        "2,1,1,1,5",
        "3,2,2,1,4",
        "4,,5,1,NA",
    ],
}
GOODS_FILES = {
    ("goods", "part-0"): ["1,2024-01-01 00:00:00", "2.5,NA", "", "x,y,z", "3"],
    ("goods", "part-1"): ["b,2024-02-30 00:00:00"],
    ("goods", "notes"): ["é"],
    ("stray", "part-0"): ["1"],
}
COLUMNS = [CatalogColumn(1, "id", "integer"), CatalogColumn(2, "at", "timestamp")]
CATALOG = Catalog({"goods": COLUMNS, "absent": COLUMNS[:1]})


def make_lines(spark, files):
    rows = [
        (*file, n, text)
        for file, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]
    schema = "dataset string, file_name string, line_no long, line_text string"
    return create_local_df(spark, rows, schema)


def test_file_discovery_and_field_count_mismatches(spark):
    lines_df = make_lines(spark, GOODS_FILES)
    assert collect_rows(exports.discover_files(lines_df, CATALOG)) == Counter(
        [
            ("goods", "part-0", "read", 5, 38),
            ("goods", "part-1", "read", 1, 22),
            ("goods", "notes", "ignored", 1, 3),
            ("stray", "part-0", "unknown_dataset", 1, 2),
            ("absent", None, "no_folder", 0, 0),
        ]
    )
    assert collect_rows(
        exports.find_field_count_mismatches(lines_df, CATALOG).drop(
            "dataset", "file_name"
        )
    ) == Counter([(4, "too_many", 3, 2, "x,y,z"), (5, "too_few", 1, 2, "3")])


def test_type_inference_and_type_mismatches(spark):
    lines_df = make_lines(spark, GOODS_FILES)
    inferred_df = exports.infer_types(lines_df, CATALOG)
    assert collect_rows(inferred_df.drop("dataset", "column_position")) == Counter(
        [
            ("part-0", "id", "float", 3, 0, 3),
            ("part-0", "at", "string", 1, 2, 19),
            ("part-1", "id", "string", 1, 0, 1),
            ("part-1", "at", "string", 1, 0, 19),
        ]
    )
    assert collect_rows(exports.find_type_mismatches(lines_df, CATALOG)) == Counter(
        [
            ("goods", 1, "id", "integer", 4, 2, 2, "2.5"),
            ("goods", 2, "at", "timestamp", 2, 1, 1, "2024-02-30 00:00:00"),
            ("absent", 1, "id", "integer", 0, 0, 0, None),
        ]
    )


def test_referential_integrity_violations(spark):
    assert collect_rows(
        exports.check_referential_integrity(make_lines(spark, SHOP_FILES))
    ) == Counter(
        [
            ("category_department_id", 2, 0, 1, 1),
            ("product_cateogry_id", 3, 0, 0, 0),
            ("order_customer_id", 7, 2, 2, 1),
            ("order_item_order_id", 5, 1, 0, 0),
            ("order_item_product_id", 5, 0, 1, 1),
        ]
    )


def test_department_revenue_uses_latest_records(spark):
    assert collect_rows(
        exports.aggregate_department_revenue(make_lines(spark, SHOP_FILES))
    ) == Counter(
        [
            ("2024-02", 1, "Yard", 2, 1, 15),
            ("2024-01", None, None, 1, 1, 4),
            (None, None, None, 1, 0, None),
        ]
    )


def test_load_order_item_star(spark, tmp_path):
    items_df = load_order_item_star(
        make_lines(spark, SHOP_FILES), str(tmp_path)
    ).sales()
    columns = [
        "order_item_id",
        "subtotal",
        "order_date",
        "product_name",
        "customer_state",
    ]
    assert collect_rows(
        items_df, *columns, "dim_product_key", "dim_customer_key"
    ) == Counter(
        [
            (1, 10, "2024-02-05", "Big pot", "XY", 1, 1),
            (2, 5, "2024-02-05", "Big pot", "XY", 1, 1),
            (3, 4, "2024-01-06", "Saw", None, 2, None),
            (4, None, None, None, None, None, None),
        ]
    )


@pytest.mark.parametrize("arrivals", ["1212", "2121"])
def test_current_orders_are_independent_of_arrival_order(spark, tmp_path, arrivals):
    orders = CurrentOrders(spark, str(tmp_path))
    lines_df = make_lines(spark, SHOP_FILES)
    for part_number in arrivals:
        orders.upsert(lines_df.where(f"file_name = 'part-{part_number}'"))
    assert collect_rows(orders.table.read()) == Counter(
        [
            (1, "part-2", 1, "2024-02-05", 7, None, 2),
            (2, "part-1", 3, "2024-01-06", 8, "PAID", 2),
        ]
    )
    assert collect_rows(orders.read_quarantine()) == Counter(
        [
            ("part-2", 2, "missing_id", ",2024-01-01,7,NEW"),
            ("part-2", 3, "bad_type", "3,x,y,NEW"),
            ("part-2", 4, "extra_fields", "4,,,,extra"),
        ]
    )
