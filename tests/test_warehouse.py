"""Tests for source-to-star loads: watermarks, recovery, idempotency, backfills and concurrency."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from starlift.model import BRANCH, FACT_KEYS, MEASURES, SALE_COLUMNS
from starlift.operators.lookup import BROADCAST_SETTING
from starlift.operators.merge import AmbiguousMergeError
from starlift.plans.silver import Silver, to_silver
from starlift.plans.star import StarSchema
from starlift.plans.warehouse import LoadStep, Warehouse
from starlift.reports.layers import find_changed_keys, check_star_consistency
from starlift.session import map_concurrently
from tests.support import get_executed_plan, collect_rows, make_sale, sales, settings

FIRST_LOAD = [
    make_sale(date_id="DT00002", revenue=1),
    make_sale(date_id="DT00002", revenue=1),
]
SECOND_LOAD = [
    make_sale(date_id="DT00003", revenue=2, branch_name="Renamed"),
    make_sale(date_id="DT00002", revenue=3, branch_id="late"),
    make_sale(date_id=None, revenue=4),
]
THIRD_LOAD = [
    make_sale(date_id="DT00004", revenue=5, branch_id="A0"),
    make_sale(date_id="DT00004", revenue=6, branch_id=None),
]


def collect_revenues(df):
    return sorted(row.revenue for row in df.select("revenue").collect())


@pytest.mark.parametrize(
    "incremental", [False, True], ids=["rebuilding", "incremental"]
)
def test_load_recovers_from_interruption_after_any_step(spark, tmp_path, incremental):
    def interrupt_and_recover(step):
        warehouse = Warehouse(
            spark, str(tmp_path / step.value), incremental=incremental
        )
        warehouse.load(sales(spark, *FIRST_LOAD))
        before = warehouse.star.read()
        warehouse.load(sales(spark, *FIRST_LOAD, *SECOND_LOAD), stop_after=step)
        assert collect_rows(warehouse.star.read().sales(BRANCH), "branch_name") == {
            ("North",): 2
        }

        warehouse.load(sales(spark, *FIRST_LOAD, *SECOND_LOAD, *THIRD_LOAD))
        after = warehouse.star.read()
        assert collect_rows(after.sales(BRANCH), "revenue", "branch_name") == Counter(
            [(1, "Renamed"), (1, "Renamed"), (2, "Renamed"), (5, "North"), (6, None)]
        )
        assert collect_revenues(warehouse.silver.read()) == [1, 1, 2, 5, 6]
        assert find_changed_keys(before, after).isEmpty()
        assert warehouse.control.read() == "DT00004"

    map_concurrently(
        spark,
        interrupt_and_recover,
        [LoadStep.BRONZE, LoadStep.MARK, LoadStep.SILVER, LoadStep.DIMENSIONS],
    )


def test_concurrent_loads_copy_each_row_exactly_once(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "overlap_", incremental=True)
    batches = map_concurrently(
        spark, warehouse.load, [sales(spark, *FIRST_LOAD, *THIRD_LOAD)] * 3
    )
    assert sorted(batch.rows for batch in batches) == [0, 0, 4]
    consistency_df = check_star_consistency(warehouse.star.read(), warehouse.bronze)
    assert collect_rows(consistency_df) == Counter([(1, "DT00004", 4, 4, 0)])
    assert spark.table("overlap_gold.factsales").columns == [*MEASURES, *FACT_KEYS]
    assert collect_revenues(spark.table("overlap_silver.sales")) == [1, 1, 5, 6]
    assert collect_rows(spark.table("overlap_silver.water_table")) == Counter(
        [("DT00004",)]
    )


def test_load_is_idempotent_on_redelivery(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load(sales(spark, *FIRST_LOAD, *THIRD_LOAD))
    before = warehouse.star.read()
    assert warehouse.load(sales(spark, *FIRST_LOAD, *THIRD_LOAD, *THIRD_LOAD)).rows == 0
    assert collect_rows(warehouse.star.read().sales()) == collect_rows(before.sales())


def test_backfill_leaves_new_rows_for_next_incremental_copy(spark, tmp_path):
    bronze = Warehouse(spark, str(tmp_path)).bronze
    source_df = sales(spark, *FIRST_LOAD, *SECOND_LOAD)
    bronze.copy_increment(sales(spark, *FIRST_LOAD))
    assert [bronze.backfill(source_df).rows, bronze.backfill(source_df).rows] == [2, 0]
    assert bronze.copy_increment(source_df)[1:] == ("DT00002", "DT00003", 1)
    assert collect_rows(bronze.read()) == collect_rows(source_df, *SALE_COLUMNS)


@pytest.mark.parametrize(
    ("guarded", "copied"), [(False, [1, 1, 9]), (True, [1, 1, 5, 6])]
)
def test_malformed_date_corrupts_watermark_unless_validated(
    spark, tmp_path, guarded, copied
):
    bronze = Warehouse(spark, str(tmp_path), proper_dates_only=guarded).bronze
    initial_sales = [*FIRST_LOAD, make_sale(date_id="dt00002", revenue=9)]
    bronze.copy_increment(sales(spark, *initial_sales))
    bronze.copy_increment(sales(spark, *initial_sales, *THIRD_LOAD))
    assert collect_revenues(bronze.read()) == copied


def test_ambiguous_merge_leaves_fact_unchanged(spark, tmp_path):
    star = StarSchema(spark, str(tmp_path))
    silver_df = to_silver(sales(spark, *FIRST_LOAD))
    dimension_snapshots = star.load_dimensions(silver_df)
    star.merge_fact(silver_df.limit(1), dimension_snapshots)
    with pytest.raises(AmbiguousMergeError):
        star.merge_fact(silver_df, dimension_snapshots)
    assert collect_revenues(star.read().sales()) == [1]


def test_incremental_load_continues_after_merged_correction(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), incremental=True)
    warehouse.load(sales(spark, *FIRST_LOAD))
    correction_df = to_silver(sales(spark, make_sale(date_id="DT00002", revenue=7)))
    warehouse.star.merge_fact(correction_df, warehouse.star.read().members)
    warehouse.load(sales(spark, *FIRST_LOAD, *THIRD_LOAD))
    assert collect_revenues(warehouse.star.read().sales()) == [5, 6, 7, 7]


@pytest.mark.parametrize(
    "write", [StarSchema.append_fact, StarSchema.merge_fact, StarSchema.keep_newest]
)
def test_small_increment_avoids_shuffling_large_dimension(
    spark, tmp_path, monkeypatch, write
):
    star = StarSchema(spark, str(tmp_path))
    history = (make_sale(branch_id=f"B{n:03}", date_id="DT00002") for n in range(500))
    star.load_dimensions(to_silver(sales(spark, *history)))
    increment_df = sales(
        spark,
        make_sale(branch_id="B000", branch_name="Renamed", date_id="DT00003"),
        make_sale(branch_id="B001", branch_name="Outdated", date_id="DT00001"),
        make_sale(branch_id="A", branch_name="Opened"),
        make_sale(branch_id=None),
    )
    # Remove both fallbacks so any lookup or merge that falls back to a shuffle fails.
    monkeypatch.delattr("starlift.operators.lookup._salted_join")
    monkeypatch.delattr("starlift.operators.merge.merge_unique")
    with settings(spark, {BROADCAST_SETTING: 2000}):
        silver_df = to_silver(increment_df)
        snapshot = write(
            star, silver_df, star.load_dimensions(silver_df, whole_history=False)
        )
    assert collect_rows(snapshot.sales(BRANCH), BRANCH.key, "branch_name") == Counter(
        [(1, "Renamed"), (2, "North"), (501, "Opened"), (None, None)]
    )
    assert snapshot.members[BRANCH].read().count() == 501


def test_silver_refresh_overwrites_and_sql_binds_parameters(spark, tmp_path):
    silver = Silver(spark, str(tmp_path))
    for _ in range(2):
        silver.refresh(
            sales(
                spark,
                make_sale(model_id="Solo", units_sold=0),
                make_sale(date_id="it's"),
            )
        )
    query = "SELECT Model_Category, REV_PER_UNIT FROM {silver} WHERE date_id = :day"
    assert collect_rows(silver.sql(query, day="DT00001")) == Counter([("Solo", None)])
    assert collect_rows(silver.sql(query, day="it's")) == Counter([("Orb", 100.0)])
    assert silver.sql(query, day="' OR '1' = '1").isEmpty()
    assert "EqualTo(date_id,DT00001)" in get_executed_plan(
        silver.sql(query, day="DT00001")
    )


def test_rebuild_avoids_shuffling_sales_when_dimension_keys_are_small(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    monkeypatch.delattr("starlift.operators.lookup._salted_join")
    with settings(spark, {BROADCAST_SETTING: 15_000}):
        warehouse.load(
            sales(
                spark, *(make_sale(branch_id=f"B{n:03}", revenue=n) for n in range(500))
            )
        )
    snapshot = warehouse.star.read()
    assert snapshot.members[BRANCH].size > 5 * 15_000
    assert collect_rows(snapshot.fact.read(), "revenue", BRANCH.key) == {
        (n, n + 1): 1 for n in range(500)
    }


def test_rebuilt_layers_use_stronger_compression_than_bronze(spark, tmp_path):
    def get_codecs(layer):
        footers = map(pq.read_metadata, (tmp_path / layer).rglob("*.parquet"))
        return {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }

    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load(sales(spark, *FIRST_LOAD))
    assert get_codecs("bronze") == {"SNAPPY"} and get_codecs("silver") == get_codecs(
        "gold"
    ) == {"ZSTD"}
    with settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        warehouse.silver.refresh(warehouse.bronze.read())
    assert get_codecs("silver") == {"SNAPPY"}
