"""Tests for how query plans scan, shuffle and partition text when nothing can be broadcast."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starlift.llm import batches, queries, ranking
from starlift.llm.exact_dedup import exact_duplicates
from starlift.llm.packing import pack_pieces
from starlift.llm.sharding import assign_shards
from starlift.llm.simhash import near_duplicates
from starlift.llm.substring_dedup import remove_repeats
from starlift.session import stage
from tests.llm.corpus import generate_prose
from tests.support import TINY_SPLITS, get_executed_plan, max_partition_rows, settings


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES[:-1]))
def test_filter_stage_shuffles_text_once(
    spark, sample_tables, without_broadcasts, name
):
    docs = queries.read_documents(spark, sample_tables)
    plan = get_executed_plan(
        dict(corpus_pipeline.STAGES)[name](spark, docs, sample_tables)
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*text#", plan)) == 1
    assert not re.search("Broadcast|Cartesian|SinglePartition", plan)


@pytest.mark.parametrize(
    "operator",
    [
        exact_duplicates,
        near_duplicates,
        remove_repeats,
        lambda df: assign_shards(df, shard_count=2),
    ],
    ids=["exact", "near", "repeats", "shards"],
)
def test_heavily_duplicated_text_does_not_skew_partitions(
    spark, without_broadcasts, operator
):
    text = F.when(F.col("id") % 2 == 0, generate_prose(1, 80)).otherwise(
        F.md5(F.col("id").cast("string"))
    )
    docs = stage(spark.range(0, 4000, 1, 32).select("id", text).toDF("doc_id", "text"))
    with settings(spark, TINY_SPLITS | {"spark.sql.shuffle.partitions": 64}):
        assert max_partition_rows(operator(docs)) < 1000


@pytest.fixture
def half_without_ids(spark, monkeypatch):
    """Yield a DataFrame in which half the rows are identical and have a null doc_id."""
    monkeypatch.setattr(ranking, "CROWDED_ROWS", 100)
    ids = spark.range(0, 4000, 1, 32).selectExpr("if(id % 2 = 0, id, NULL) AS doc_id")
    df = stage(
        ids.selectExpr("*", "string(doc_id) AS text", "0 AS piece", "4L AS length")
    )
    with settings(spark, TINY_SPLITS | {"spark.sql.shuffle.partitions": 64}):
        yield df


def test_slot_assignment_spreads_duplicate_rows_across_tasks(half_without_ids):
    assignments = assign_shards(half_without_ids, shard_count=1)
    assert max_partition_rows(assignments) < 1000
    assert sorted(row.slot for row in assignments.collect()) == list(range(4000))


def test_packing_spreads_null_ids_across_tasks(half_without_ids):
    packed = pack_pieces(half_without_ids, 8)
    assert max_partition_rows(packed) < 1000
    global_offsets = sorted(
        8 * row.sequence_id + row.offset for row in packed.collect()
    )
    assert global_offsets == list(range(0, 16_000, 4))


def test_default_batch_limit_applies_unless_set_in_session(spark, sample_tables):
    with settings(spark, {batches.BATCH_SETTING: 12345}):
        queries.license_scan(spark, sample_tables)
        assert spark.conf.get(batches.BATCH_SETTING) == "12345"
        spark.conf.unset(batches.BATCH_SETTING)
        queries.license_scan(spark, sample_tables)
        assert spark.conf.get(batches.BATCH_SETTING) == str(batches.BATCH_BYTES)
