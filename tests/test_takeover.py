"""Continuing gold tables that another loader has registered."""

from collections import Counter

import pytest

from starlift.model import BRANCH
from starlift.operators.dimension import load_dimension
from starlift.plans.warehouse import Warehouse
from starlift.session import create_local_df
from starlift.sources.snapshots import SnapshotTable
from tests.support import collect_rows, make_sale, sales

KEYS_SCHEMA = (
    "dim_model_key long, dim_branch_key long, dim_dealer_key long, dim_date_key long"
)

# Branch B1 has two surrogate keys, and one fact row has an orphaned branch key (9).
LEGACY_TABLES = {
    "dim_branch": (
        "Branch_ID string, Branch_Name string, dim_branch_key long",
        [("B1", "Old", 4), ("B1", None, 7), (None, "Lost", 8)],
    ),
    "dim_dealer": (
        "dealer_id string, dealer_name string, dim_dealer_key long",
        [("D1", "Old", 2**40)],
    ),
    "dim_model": (
        "model_id string, model_category string, dim_model_key long",
        [("Orb-M1", "Orb", 3)],
    ),
    "dim_date": (
        "date_id string, dim_date_key long",
        [("DT00001", 1), ("DT00002", 50)],
    ),
    "factsales": (
        f"Revenue long, units_sold long, {KEYS_SCHEMA}",
        [
            (1, 1, 3, 4, 2**40, 1),
            *((2, 1, 3, branch_key, 2**40, 50) for branch_key in (4, 7, 8, 9)),
        ],
    ),
}


def register(spark, schema, base_dir, table_names):
    spark.sql(f"CREATE SCHEMA {schema}")
    for name in table_names:
        columns, rows = LEGACY_TABLES[name]
        df = create_local_df(spark, rows, columns)
        df.write.saveAsTable(f"{schema}.{name}", path=f"{base_dir}/{name}")


def test_standalone_legacy_dimension_preserves_surrogate_keys(spark, tmp_path):
    register(spark, "single_gold", tmp_path / "theirs", ["dim_branch"])
    table = SnapshotTable(spark, str(tmp_path / "ours"), "single_gold.dim_branch")
    load_dimension(table, sales(spark, make_sale(branch_id="A")), BRANCH)
    assert collect_rows(spark.table(table.name), BRANCH.key, BRANCH.id) == Counter(
        [(4, "B1"), (7, "B1"), (8, None), (9, "A")]
    )


def test_rejects_legacy_fact_with_missing_dimensions(spark, tmp_path):
    register(spark, "partial_gold", tmp_path / "theirs", ["factsales", "dim_branch"])
    with pytest.raises(ValueError, match="without partial_gold.dim_model"):
        Warehouse(spark, str(tmp_path / "ours"), "partial_").load(
            sales(spark, make_sale())
        )
