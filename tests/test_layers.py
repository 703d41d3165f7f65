"""Tests for star schema consistency checks with small and large dimensions."""

from starlift.model import BRANCH
from starlift.operators.lookup import BROADCAST_SETTING
from starlift.plans.star import StarVersion
from starlift.plans.warehouse import Warehouse
from starlift.reports.layers import check_star_consistency, poll_catalog_tables
from starlift.session import create_local_df
from tests.support import collect_rows, make_sale, sales, settings


def test_key_check_does_not_shuffle_facts_for_large_dimension(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path), "watched_")
    warehouse.load(sales(spark, *(make_sale(branch_id=f"B{n}") for n in range(500))))
    monkeypatch.delattr("starlift.operators.lookup._salted_join")
    with settings(spark, {BROADCAST_SETTING: 2000}):
        assert poll_catalog_tables(warehouse.star, lambda: None) == {(500, 0)}
        report_df = check_star_consistency(warehouse.star.read(), warehouse.bronze)
    assert collect_rows(report_df) == {(1, "DT00001", 500, 500, 0): 1}


def test_detects_dangling_and_duplicate_keys(spark, tmp_path, either_join):
    def get_consistency_counts(*dim_rows):
        dim_df = create_local_df(
            spark, dim_rows, f"{BRANCH.key} bigint, {BRANCH.id} string"
        )
        star = StarVersion(
            fact, {BRANCH: warehouse.star.dimension(BRANCH).overwrite(dim_df)}
        )
        return collect_rows(
            check_star_consistency(star, warehouse.bronze), "fact_rows", "dangling_rows"
        )

    warehouse = Warehouse(spark, str(tmp_path))
    valid_keys = [-(2**63), -1, 0, 63, 64, 2**40 + 1]
    dangling_keys = [-64, 1, 5, 31, 127, 128, 2**63 - 1]
    keys_df = create_local_df(
        spark,
        [(key,) for key in (*valid_keys, *dangling_keys, None)],
        f"{BRANCH.key} bigint",
    )
    fact = warehouse.star.fact.overwrite(keys_df, mark=None, batches=[])
    members = [*((key, f"B{key}") for key in valid_keys), (5, None), (None, "keyless")]
    assert get_consistency_counts(*members) == {(14, 7): 1}
    assert get_consistency_counts(*members, (63, "twice")) == {(15, 7): 1}
    assert get_consistency_counts() == {(14, 13): 1}
