"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from starlift.model import BRANCH, RETAIL_SCHEMAS
from starlift.operators.dimension import get_latest_members
from starlift.operators.mapping import summarize_files, map_columns
from starlift.operators.records import parse_retail_records
from starlift.operators.watermark import filter_range
from starlift.queries import analysis, facts
from starlift.queries.inputs import (
    export_lines,
    read_feed_lines,
    read_silver_sales,
    read_source_sales,
)
from tests.support import get_executed_plan, settings

# Methods with more bytes of bytecode than this are not JIT-compiled and run about ten times slower.
JIT_METHOD_SIZE_LIMIT = 8000


def test_both_range_bounds_are_pushed_down(spark, sample_tables):
    filtered_df = filter_range(read_source_sales(spark, sample_tables), "DT1", "DT2")
    assert (
        "GreaterThan(date_id,DT1), LessThanOrEqual(date_id,DT2)"
        in get_executed_plan(filtered_df)
    )


def test_dimension_uses_column_pruning_and_partial_aggregation(spark, sample_tables):
    plan = get_executed_plan(
        get_latest_members(read_silver_sales(spark, sample_tables), BRANCH)
    )
    assert (
        "ReadSchema: struct<branch_id:string,date_id:string,branch_name:string>" in plan
    )
    assert "partial_max" in plan
    assert plan.count("Exchange") == 1


def test_small_dimensions_are_broadcast_joined_without_shuffle(spark, sample_tables):
    plan = get_executed_plan(facts.fact_lookup_prior_dims(spark, sample_tables))
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 2


def test_filters_do_not_reparse_lines(spark, sample_tables):
    orders_df = parse_retail_records(export_lines(spark, sample_tables), "orders")
    filtered_df = orders_df.where(F.isnull("reason") & (F.col("order_id") > 0))
    plan = get_executed_plan(filtered_df)
    assert plan.count("regexp_extract_all") == 1
    assert plan.count("RLIKE") == get_executed_plan(orders_df).count("RLIKE") == 2
    assert "EqualTo(dataset,orders)" in plan
    assert "Python" not in plan


@pytest.mark.parametrize("dataset", [*RETAIL_SCHEMAS, "feed", "ledger"])
def test_parser_codegen_stays_under_jit_limit(spark, sample_tables, capsys, dataset):
    if dataset in RETAIL_SCHEMAS:
        parsed_df = parse_retail_records(export_lines(spark, sample_tables), dataset)
    else:
        mapped_df = map_columns(read_feed_lines(spark, sample_tables))
        parsed_df = summarize_files(mapped_df) if dataset == "ledger" else mapped_df
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        parsed_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


def test_rollup_scans_sales_once(spark, sample_tables):
    assert (
        get_executed_plan(analysis.sales_rollup(spark, sample_tables)).count("FileScan")
        == 1
    )
