"""Tests for MERGE on DataFrames and snapshot tables."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starlift.operators.lookup import BROADCAST_SETTING, materialize_keyed
from starlift.operators.merge import (
    AmbiguousMergeError,
    merge,
    merge_into,
    merge_unique,
    take_greatest,
    validate_merge_source,
)
from starlift.plans.compaction import CompactionReport, compact_partitions
from starlift.plans.silver import to_silver
from starlift.plans.star import StarSchema
from starlift.session import create_local_df
from starlift.sources.snapshots import SnapshotTable
from tests.support import collect_rows, make_sale, sales, settings

KEYS = ("day", "shop")


def make_frame(spark, *rows):
    return create_local_df(spark, rows, "day int, shop string, amount int")


def expected_merge_result(target, source, null_safe):
    def keys_match(row, other):
        return row[:2] == other[:2] and (null_safe or None not in row[:2])

    updated = [
        next((new for new in source if keys_match(old, new)), old) for old in target
    ]
    inserted = [
        new for new in source if not any(keys_match(old, new) for old in target)
    ]
    return Counter(updated + inserted)


def random_rows(rng, count):
    days = [None, 1, 2, 3, 4]
    shops = [None, "", "a", "A", "a "]
    return [
        (rng.choice(days), rng.choice(shops), rng.choice([None, 1, 2]))
        for _ in range(count)
    ]


def deduplicate_by_key(rows):
    return list({row[:2]: row for row in rows}.values())


@pytest.mark.parametrize("null_safe", [False, True])
def test_merge_matches_python_reference(spark, either_join, null_safe):
    rng = random.Random(1)
    target = random_rows(rng, 25)
    source = deduplicate_by_key(random_rows(rng, 25))
    merged_df = merge(
        make_frame(spark, *target),
        materialize_keyed(make_frame(spark, *source), *KEYS, null_safe=null_safe),
    )
    assert collect_rows(merged_df) == expected_merge_result(target, source, null_safe)


@pytest.mark.parametrize("null_safe", [False, True])
def test_merge_unique_matches_python_reference(spark, null_safe):
    rng = random.Random(2)
    target, source = (deduplicate_by_key(random_rows(rng, 25)) for _ in range(2))
    merged_df = merge_unique(
        make_frame(spark, *target),
        make_frame(spark, *source),
        KEYS,
        null_safe=null_safe,
    )
    assert collect_rows(merged_df) == expected_merge_result(target, source, null_safe)


def test_merge_preserves_target_only_columns(spark):
    target_df = make_frame(spark, (1, "a", 1)).withColumn("note", F.lit("kept"))
    source = materialize_keyed(make_frame(spark, (1, "a", None), (2, "b", 2)), *KEYS)
    assert collect_rows(merge(target_df, source)) == Counter(
        [(1, "a", None, "kept"), (2, "b", 2, None)]
    )


def test_duplicate_source_keys_are_rejected(spark):
    source_df = make_frame(
        spark, (1, "a", 1), (1, "a", 2), (2, None, 1), (2, None, 1), (3, "a", 1)
    )
    with pytest.raises(AmbiguousMergeError) as exc_info:
        validate_merge_source(source_df, *KEYS)
    assert collect_rows(exc_info.value.conflicts) == Counter([(1, "a", 2)])
    assert validate_merge_source(source_df.where("day > 1"), *KEYS).rows.count() == 3


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    merge_into(table, materialize_keyed(make_frame(spark, (1, "a", 1)), *KEYS))

    def fail_on_update(target, source):
        return source.withField("amount", F.raise_error("broke off").cast("int"))

    with pytest.raises(Exception, match="broke off"):
        merge_into(
            table,
            materialize_keyed(make_frame(spark, (1, "a", 2)), *KEYS),
            fail_on_update,
        )
    assert collect_rows(table.read()) == Counter([(1, "a", 1)])


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, either_join):
    table = SnapshotTable(spark, str(tmp_path), section_by="day div 10")

    def upsert(*rows):
        return merge_into(
            table,
            materialize_keyed(make_frame(spark, *rows), *KEYS, null_safe=True),
            take_greatest,
        )

    before = upsert((1, "a", 1), (11, "a", 5), (12, None, 1))
    after = upsert((11, "a", 2), (12, None, 2), (21, "a", 2))
    assert [f.split("/")[1] for f in set(before.folders) & set(after.folders)] == [
        "section=0"
    ]
    expected = [(1, "a", 1), (11, "a", 5), (12, None, 2), (21, "a", 2)]
    assert collect_rows(after.read()) == Counter(expected)


def test_inserts_only_append_and_update_rewrites_one_partition(
    spark, tmp_path, either_join
):
    table = SnapshotTable(spark, str(tmp_path), section_by="day div 10")
    existing_rows = [
        (day, shop, 1) for day in (None, 1, 11, 21) for shop in (None, "a")
    ]
    initial = table.overwrite(make_frame(spark, *existing_rows))
    assert len(list(tmp_path.rglob("*.parquet"))) == len(initial.folders) == 4

    new_rows = [(None, "a", 2), (1, None, 2), (11, "b", 2), (31, "a", 2)]
    after_insert = merge_into(
        table, materialize_keyed(make_frame(spark, *new_rows), *KEYS)
    )
    assert set(initial.folders) < set(after_insert.folders)
    assert collect_rows(after_insert.read(after_insert.new_folders())) == Counter(
        new_rows
    )

    after_update = merge_into(
        table, materialize_keyed(make_frame(spark, (21, "a", 3)), *KEYS)
    )
    assert collect_rows(after_update.read(after_update.new_folders())) == Counter(
        [(21, None, 1), (21, "a", 3)]
    )
    assert collect_rows(after_update.read()) == expected_merge_result(
        existing_rows + new_rows, [(21, "a", 3)], False
    )


def test_large_sales_batch_is_merged_in_one_join(spark, tmp_path, monkeypatch):
    def make_branch_sales(branches, **overrides):
        return [
            make_sale(branch_id=branch, branch_name="North " * 20, **overrides)
            for branch in branches
        ]

    def upsert_latest(*rows):
        return star.keep_newest(to_silver(sales(spark, *rows)), members)

    star = StarSchema(spark, str(tmp_path), dates_per_section=1)
    branches = [None, *(f"B{n}" for n in range(299))]
    first_batch = [
        *make_branch_sales(branches[:200], revenue=1, load_no=2),
        make_sale(date_id="DT00002"),
    ]
    second_batch = make_branch_sales(
        branches[:100], revenue=2, load_no=3
    ) * 2 + make_branch_sales(branches, revenue=3)
    members = star.load_dimensions(to_silver(sales(spark, *first_batch, *second_batch)))
    # Remove these helpers so that a merge or read fails if it adds another shuffle of the facts.
    monkeypatch.delattr("starlift.operators.lookup._salted_join")
    monkeypatch.delattr("starlift.operators.merge._located")
    with settings(spark, {BROADCAST_SETTING: 12_000}):
        before = upsert_latest(*first_batch)
        after = upsert_latest(*second_batch)
        actual = collect_rows(after.sales(ids_only=True), "branch_id", "revenue")
    revenues = [2] * 100 + [1] * 100 + [3] * 100
    assert actual == Counter([*zip(branches, revenues, strict=True), ("B1", 100)])
    assert len(set(before.fact.folders) & set(after.fact.folders)) == 1


def test_compaction_combines_only_small_folders_within_a_partition(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), section_by="day div 10")
    assert compact_partitions(table) == CompactionReport()
    existing_rows = [(1, str(random.Random(n).random()), n) for n in range(2000)] + [
        (21, "a", 1)
    ]
    new_rows = [(None, "a", 2), (1, None, 2), (11, "b", 2)]
    initial = table.overwrite(make_frame(spark, *existing_rows))
    table.append(make_frame(spark, *new_rows))
    fragmented = table.append(make_frame(spark, *new_rows), mark="DT00011")

    report = compact_partitions(table, 10_000)
    compacted = table.existing()
    assert (report.files_before, report.files_after) == (6, 3)
    assert set(initial.folders) < set(compacted.folders) and len(compacted.folders) == 5
    assert (
        collect_rows(compacted.read())
        == collect_rows(fragmented.read())
        == Counter(existing_rows + 2 * new_rows)
    )
    assert compacted.notes == {"mark": "DT00011"}
    assert compact_partitions(table, 10_000) == CompactionReport()
    assert table.existing().version == compacted.version
