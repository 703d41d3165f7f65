"""Tests for load replay, load withdrawal and compaction in the bronze layer."""

from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import pytest

from starlift.model import BRANCH
from starlift.plans.bronze import Bronze
from starlift.plans.compaction import (
    CompactionReport,
    compact,
    list_compacted_batch_folders,
)
from starlift.plans.warehouse import Warehouse
from starlift.reports.layers import find_changed_keys
from starlift.sources.control import ControlTable
from tests.support import max_partition_rows, collect_rows, make_sale, sales

FIRST_LOAD = [
    make_sale(date_id="DT00001", revenue=1),
    make_sale(date_id="DT00002", revenue=2),
]
BAD_LOAD = [
    make_sale(date_id="DT00009", revenue=3, branch_name="Wrong", load_no=2),
    make_sale(
        date_id="DT00009", revenue=4, branch_id="B2", branch_name="Wrong", load_no=2
    ),
]
THIRD_LOAD = [make_sale(date_id="DT00003", revenue=5, load_no=3)] * 2 + [
    make_sale(revenue=6, load_no=3)
]
FOURTH_LOAD = [
    make_sale(
        date_id="DT00004", revenue=7, branch_id="B2", branch_name="Right", load_no=4
    )
]


def collect_revenues(df):
    return sorted(row.revenue for row in df.collect())


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def stop(*args, **options):
    raise RuntimeError("stopped")


def assert_ranges_do_not_overlap(file_date_pairs):
    dates_by_file = defaultdict(list)
    for file, date_id in file_date_pairs:
        if date_id is not None:
            dates_by_file[file].append(date_id)
    ranges = sorted(
        (min(date_ids), max(date_ids)) for date_ids in dates_by_file.values()
    )
    assert all(earlier[1] <= later[0] for earlier, later in pairwise(ranges))


def test_replay_writes_one_batch_per_non_empty_run(spark, tmp_path):
    bronze = Warehouse(spark, str(tmp_path)).bronze
    run_log = bronze.replay(
        sales(
            spark,
            *FIRST_LOAD,
            *THIRD_LOAD,
            *FOURTH_LOAD,
            make_sale(date_id=None, load_no=5),
        )
    )
    assert collect_rows(run_log) == Counter(
        [
            (1, None, "DT00002", 2, 0, 0),
            (3, "DT00002", "DT00003", 2, 1, 0),
            (4, "DT00003", "DT00004", 1, 0, 0),
            (5, "DT00004", "DT00004", 0, 0, 1),
        ]
    )
    assert [collect_revenues(bronze.read([name])) for name in bronze.batches()] == [
        [1, 2],
        [5, 5],
        [7],
    ]


@pytest.mark.parametrize("mode", ["incremental", "merging"])
def test_withdraw_rolls_back_load_but_keeps_dimension_members(spark, tmp_path, mode):
    warehouse = Warehouse(spark, str(tmp_path), f"withdrawn_{mode}_", **{mode: True})
    source_df = sales(spark, *FIRST_LOAD, *BAD_LOAD, *THIRD_LOAD)
    warehouse.load(sales(spark, *FIRST_LOAD))
    first_load_mtimes = get_parquet_mtimes(warehouse.bronze.folder)
    warehouse.load(sales(spark, *FIRST_LOAD, *BAD_LOAD))
    star_before = warehouse.star.read()
    recovered_revenues = [5] if mode == "merging" else [5, 5]

    assert warehouse.withdraw(2, source_df)
    assert warehouse.control.read() == "DT00003"
    assert collect_revenues(warehouse.silver.read()) == [1, 2, 5, 5]
    assert collect_revenues(spark.table(warehouse.star.fact.name)) == [
        1,
        2,
        *recovered_revenues,
    ]
    assert collect_revenues(warehouse.bronze.withdrawn_rows(2)) == [3, 4]
    assert (
        first_load_mtimes.items() <= get_parquet_mtimes(warehouse.bronze.folder).items()
    )

    all_mtimes = get_parquet_mtimes(tmp_path)
    assert not warehouse.withdraw(2, source_df) and not warehouse.withdraw(
        77, source_df
    )
    assert get_parquet_mtimes(tmp_path) == all_mtimes

    warehouse.load(sales(spark, *FIRST_LOAD, *BAD_LOAD, *THIRD_LOAD, *FOURTH_LOAD))
    assert collect_rows(
        warehouse.star.read().sales(BRANCH), "revenue", "branch_name"
    ) == Counter(
        [*((revenue, "North") for revenue in (1, 2, *recovered_revenues)), (7, "Right")]
    )
    assert find_changed_keys(star_before, warehouse.star.read()).isEmpty()


def test_next_copy_completes_interrupted_withdrawal_from_shared_batch(
    spark, tmp_path, monkeypatch
):
    bronze = Warehouse(spark, str(tmp_path)).bronze
    source_df = sales(spark, *FIRST_LOAD, *BAD_LOAD)
    bronze.copy_increment(source_df)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(ControlTable, "reset", stop)
        bronze.withdraw(2, source_df)
    bronze.copy_increment(sales(spark, *FIRST_LOAD, *BAD_LOAD, *FOURTH_LOAD))
    assert bronze.backfill(source_df).rows == 0
    assert collect_revenues(bronze.read()) == [1, 2, 7]


def test_compaction_preserves_rows_and_splits_skewed_date(spark, tmp_path, monkeypatch):
    rows = [
        make_sale(date_id=f"DT{n % 40:05}", revenue=n, load_no=n % 5)
        for n in range(400)
    ]
    rows += [
        make_sale(date_id=date_id, load_no=n % 4)
        for n in range(300)
        for date_id in ("DT00020", None)
    ]
    bronze = Warehouse(spark, str(tmp_path)).bronze
    bronze.copy_history(sales(spark, *rows))
    batches = bronze.batches()
    original_mtimes = get_parquet_mtimes(bronze.folder)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Bronze, "amend", stop)
        compact(bronze)
    assert collect_rows(bronze.stored().drop("batch", "file")) == Counter(rows)

    report = compact(bronze, target_bytes=12_000)
    assert (
        4 < report.files_after < report.files_before
        and report.bytes_after < report.bytes_before
    )
    assert collect_rows(bronze.stored().drop("batch", "file")) == Counter(rows)
    file_date_pairs = (
        bronze.stored().where("load_no < 4").select("file", "date_id").collect()
    )
    assert_ranges_do_not_overlap(file_date_pairs)
    assert len({file for file, date_id in file_date_pairs if date_id == "DT00020"}) > 1
    assert (
        bronze.batches() == batches
        and original_mtimes.items() <= get_parquet_mtimes(bronze.folder).items()
    )
    assert bronze.read(batches[:1]).count() == sum(row[-1] == 0 for row in rows)
    assert (
        len(list_compacted_batch_folders(bronze)) == 4
        and compact(bronze) == CompactionReport()
    )


@pytest.mark.parametrize("dates", [1, 40])
def test_compaction_sorts_each_file_across_multiple_tasks(
    spark, tmp_path, monkeypatch, dates
):
    def sort_spy(df, *columns):
        max_row_counts.append(max_partition_rows(df))
        return original_sort(df, *columns)

    rows = [make_sale(date_id=f"DT{n % dates:05}", revenue=n) for n in range(3000)] + [
        make_sale(load_no=2)
    ]
    source_df = sales(spark, *rows)
    bronze = Warehouse(spark, str(tmp_path)).bronze
    bronze.copy_history(source_df.coalesce(1))
    total_bytes = sum(path.stat().st_size for path in get_parquet_mtimes(bronze.folder))
    original_sort = type(source_df).sortWithinPartitions
    max_row_counts = []
    monkeypatch.setattr(type(source_df), "sortWithinPartitions", sort_spy)
    monkeypatch.setattr("starlift.plans.compaction.SORT_BYTES", 80_000, raising=False)

    assert compact(bronze, target_bytes=total_bytes // 2).files_after == 2
    assert max(max_row_counts) < 500
    assert collect_rows(bronze.stored().drop("batch", "file")) == Counter(rows)
    assert_ranges_do_not_overlap(
        bronze.stored().where("load_no = 1").select("file", "date_id").collect()
    )


def test_load_and_withdraw_work_after_compaction(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), incremental=True)
    warehouse.replay(sales(spark, *FIRST_LOAD, *THIRD_LOAD))
    warehouse.compact()
    warehouse.load(source_df := sales(spark, *FIRST_LOAD, *THIRD_LOAD, *FOURTH_LOAD))
    warehouse.compact()
    assert len(warehouse.bronze.amendments().compacted) == 2
    assert collect_revenues(warehouse.star.read().sales()) == [1, 2, 5, 5, 7]
    warehouse.withdraw(3, source_df)
    assert (
        collect_revenues(warehouse.star.read().sales())
        == collect_revenues(warehouse.bronze.read())
        == [1, 2, 7]
    )
