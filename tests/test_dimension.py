"""Tests for surrogate keys, SCD Type 1 loads and legacy dimension repair."""

import pytest
from pyspark.sql import functions as F

from starlift.model import BRANCH
from starlift.operators import dimension, keys
from starlift.operators.dimension import (
    keys_by_id,
    load_dimension,
    assign_new_member_keys,
)
from starlift.operators.lookup import BROADCAST_SETTING
from starlift.plans.repair import rekey_facts, repair_keys
from starlift.session import create_local_df
from starlift.sources.snapshots import SnapshotTable
from tests.support import get_executed_plan, collect_rows, make_sale, sales, settings

COLUMNS = (BRANCH.key, BRANCH.id, "branch_name")


@pytest.fixture
def table(spark, tmp_path):
    return SnapshotTable(spark, str(tmp_path / "dimension"))


def stored(spark, *rows):
    return create_local_df(
        spark, rows, "dim_branch_key bigint, branch_id string, branch_name string"
    )


def members(snapshot):
    return sorted(collect_rows(snapshot.read(), *COLUMNS).elements())


def test_assigns_consecutive_keys_in_id_order_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_RANGE", 100)
    source_df = sales(spark, *(make_sale(branch_id=f"B{n % 900}") for n in range(2000)))
    expected_ids = sorted(f"B{n}" for n in range(1, 900))
    for num_partitions in (1, 7):
        existing_df = stored(spark, (3, "B0", None), (2**40, None, None))
        new_keys_df = assign_new_member_keys(
            existing_df, source_df.repartition(num_partitions), BRANCH
        )
        assert dict(new_keys_df.collect()) == {
            b: n for n, b in enumerate(expected_ids, 2**40 + 1)
        }
    assert "SinglePartition" not in get_executed_plan(new_keys_df)


def test_members_keep_their_keys_and_are_never_deleted(spark, table):
    first_df = sales(
        spark,
        make_sale(branch_id="b"),
        make_sale(branch_id="gone"),
        make_sale(branch_id=None),
    )
    snapshot = load_dimension(table, first_df, BRANCH)
    assert members(snapshot) == [(1, "b", "North"), (2, "gone", "North")]

    second_df = sales(
        spark,
        make_sale(branch_id="b", branch_name="Zenith"),
        make_sale(branch_id="b", branch_name="Apex", date_id="DT00002"),
        make_sale(branch_id="", branch_name=None),
    )
    expected = [(1, "b", "Apex"), (2, "gone", "North"), (3, "", None)]
    assert members(load_dimension(table, second_df, BRANCH)) == expected
    assert members(load_dimension(table, second_df, BRANCH)) == expected


def test_late_arriving_increment_does_not_overwrite_newer_name(spark, table):
    for date_id, name in (("DT00005", "New"), ("DT00001", "Old"), (None, "Undated")):
        increment_df = sales(spark, make_sale(date_id=date_id, branch_name=name))
        snapshot = load_dimension(table, increment_df, BRANCH, whole_history=False)
    assert members(snapshot) == [(1, "B1", "New")]


def test_incremental_load_creates_version_only_when_members_change(
    spark, table, either_join
):
    def load_and_get_version(*rows):
        return load_dimension(
            table, sales(spark, *rows), BRANCH, whole_history=False
        ).version

    sale = make_sale(date_id="DT00005", branch_name=None)
    assert (
        load_and_get_version(sale)
        == load_and_get_version(sale)
        == load_and_get_version(make_sale())
        == 1
    )
    assert load_and_get_version() == 1
    assert load_and_get_version(make_sale(date_id="DT00006")) == 2
    assert load_and_get_version(sale, make_sale(branch_id="B2")) == 3
    assert members(table.existing()) == [(1, "B1", "North"), (2, "B2", "North")]


def test_small_increment_merges_only_affected_members(spark, table, monkeypatch):
    def assign_keys_spy(merged_df, *args):
        merged_row_counts.append(merged_df.count())
        return keys.assign_keys(merged_df, *args)

    load_dimension(
        table,
        sales(spark, *(make_sale(branch_id=f"B{n:03}") for n in range(500))),
        BRANCH,
    )
    increment_df = sales(
        spark, make_sale(branch_id="B000", branch_name="South"), make_sale()
    )
    merged_row_counts = []
    monkeypatch.setattr(dimension, "assign_keys", assign_keys_spy)
    with settings(spark, {BROADCAST_SETTING: 10_000}):
        snapshot, rerun_snapshot = (
            load_dimension(table, increment_df, BRANCH, False) for _ in range(2)
        )
    unchanged_rows = [(n + 1, f"B{n:03}", "North") for n in range(1, 500)]
    assert members(snapshot) == [
        (1, "B000", "South"),
        *unchanged_rows,
        (501, "B1", "North"),
    ]
    assert (
        merged_row_counts == [2, 2] and rerun_snapshot.version == snapshot.version == 2
    )


def test_incremental_load_updates_all_rows_with_duplicate_legacy_id(spark, table):
    table.overwrite(
        stored(spark, (9, "B1", "Stale"), (4, "B1", None), (20, None, "Lost"))
    )
    for new_rows in (
        [make_sale()],
        [make_sale(branch_name="South"), make_sale(branch_id="B2")],
    ):
        snapshot = load_dimension(
            table, sales(spark, *new_rows), BRANCH, whole_history=False
        )
    updated_rows = [(4, "B1", "South"), (9, "B1", "South")]
    assert members(snapshot) == [*updated_rows, (20, None, "Lost"), (21, "B2", "North")]


def test_load_preserves_duplicate_ids_in_legacy_dimension(spark, table, either_join):
    table.overwrite(
        stored(spark, (9, "B1", "Stale"), (4, "B1", None), (20, None, "Lost"))
    )
    snapshot = load_dimension(
        table, sales(spark, make_sale(), make_sale(branch_id="B2")), BRANCH
    )
    assert members(snapshot) == [
        (4, "B1", "North"),
        (9, "B1", "North"),
        (20, None, "Lost"),
        (21, "B2", "North"),
    ]
    assert dict(keys_by_id(snapshot, BRANCH).rows.collect()) == {"B1": 4, "B2": 21}


def test_facts_are_remapped_to_surviving_keys_after_repair(spark, table, tmp_path):
    legacy_df = stored(
        spark, (9, "B1", "a"), (4, "B1", "b"), (5, "shut", "c"), (6, None, "d")
    )
    key_map = SnapshotTable(spark, str(tmp_path / "key_map"))
    repair_keys(legacy_df, sales(spark, make_sale()), BRANCH, table, key_map)
    assert members(table.existing()) == [(4, "B1", "North"), (5, "shut", "c")]

    facts_df = legacy_df.select(F.col(BRANCH.key).alias("before"), BRANCH.key)
    assert dict(rekey_facts(facts_df, key_map.read(), BRANCH).collect()) == {
        9: 4,
        4: 4,
        5: 5,
        6: None,
    }
