"""Tests for lookup joins: row preservation, broadcast thresholds and skew handling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starlift.operators.bundles import bundled_lookup
from starlift.operators.lookup import (
    BROADCAST_SETTING,
    materialize_keyed,
    lookup,
    semi_join,
    prune_lookup_table,
    get_unmatched_rows,
)
from starlift.operators.skew import build_hot_key_predicates
from starlift.session import create_local_df
from tests.support import (
    NO_PARTITION_COALESCING,
    get_executed_plan,
    max_partition_rows,
    collect_rows,
    settings,
)


def ids(spark, *values):
    return create_local_df(spark, [(value,) for value in values], "id string")


def names(spark, null_safe=False):
    rows = [("a", "first"), ("z", "unused"), (None, "nameless")]
    return materialize_keyed(
        create_local_df(spark, rows, "id string, name string"),
        "id",
        null_safe=null_safe,
    )


def make_skewed_frame(spark, hot_key=0):
    """Return 30,000 rows in eight partitions, with a third of the rows sharing `hot_key`."""
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    return spark.range(30_000, numPartitions=8).select(key.alias("id"))


def test_lookup_returns_each_input_row_once(spark, either_join):
    result_df = lookup(ids(spark, "a", "a", "A", None), names(spark))
    assert collect_rows(result_df) == Counter(
        [("a", "first"), ("a", "first"), ("A", None), (None, None)]
    )


def test_null_keys_match_only_when_null_safe(spark, either_join):
    df = ids(spark, "a", "a", "b", None)
    assert collect_rows(semi_join(df, names(spark))) == Counter([("a",), ("a",)])
    assert collect_rows(semi_join(df, names(spark, True))) == Counter(
        [("a",), ("a",), (None,)]
    )
    assert collect_rows(get_unmatched_rows(names(spark), df), "id") == Counter(
        [("z",), (None,)]
    )
    assert collect_rows(get_unmatched_rows(names(spark, True), df), "id") == Counter(
        [("z",)]
    )


def test_broadcast_depends_on_measured_table_size(spark):
    wide_table = materialize_keyed(
        spark.range(10).withColumn("text", F.repeat(F.lit("x"), 1000)), "id"
    )
    assert 10_000 < wide_table.size < 12_000
    for threshold, is_broadcast in (
        (wide_table.size, True),
        (wide_table.size - 1, False),
    ):
        with settings(spark, {BROADCAST_SETTING: threshold}):
            assert (
                "Broadcast" in get_executed_plan(lookup(spark.range(5), wide_table))
            ) == is_broadcast


def test_large_lookup_table_is_pruned_only_for_small_key_sets(spark):
    table = materialize_keyed(
        spark.range(1000).withColumn("twice", F.col("id") * 2), "id"
    )
    with settings(spark, {BROADCAST_SETTING: table.size // 10}):
        pruned = prune_lookup_table(table, spark.range(998, 1005))
        assert pruned.fits_broadcast
        assert collect_rows(pruned.rows) == Counter([(998, 1996), (999, 1998)])
        assert prune_lookup_table(table, spark.range(500)) is table


def test_hot_key_is_distributed_across_tasks(spark, without_broadcasts):
    table = materialize_keyed(
        spark.range(30_000).withColumn("twice", F.col("id") * 2), "id"
    )
    with settings(spark, NO_PARTITION_COALESCING):
        for hot_key in (0, None):
            joined_df = lookup(make_skewed_frame(spark, hot_key), table)
            assert max_partition_rows(joined_df) < 30_000 / 8 * 2
            assert joined_df.where("twice <=> id * 2").count() == 30_000


def test_hot_keys_are_always_detected(spark):
    df = make_skewed_frame(spark)
    (is_hot,) = build_hot_key_predicates(df, [["id"]], share=0.1)
    hot_keys = {key for (key,) in df.where(is_hot).distinct().collect()}
    assert 0 in hot_keys
    assert len(hot_keys) <= 10


@pytest.mark.parametrize(
    ("share", "is_shuffled"), [(2, False), (10, True), (100, True)]
)
def test_bundled_lookup_matches_keys_exactly(spark, share, is_shuffled):
    table_keys = ["", ",", "a,b", "%2C", "a ", "é", *(f"k{n}" for n in range(20))]
    values_by_key = {
        key: (n, None if n % 3 else key) for n, key in enumerate(table_keys)
    }
    table_rows = [
        (None, -1, "nameless"),
        *((key, *values) for key, values in values_by_key.items()),
    ]
    table = materialize_keyed(
        create_local_df(spark, table_rows, "id string, n int, note string"), "id"
    )
    probe_keys = [*table_keys, *table_keys, None, "a", "b", "%", "%252C", "K1", "k1,k2"]
    with settings(spark, {BROADCAST_SETTING: table.size // share}):
        result_df = bundled_lookup(ids(spark, *probe_keys), table)
        assert ("SortMergeJoin" in get_executed_plan(result_df)) == is_shuffled
    assert collect_rows(result_df) == Counter(
        (key, *values_by_key.get(key, (None, None))) for key in probe_keys
    )


@pytest.mark.parametrize("kind", ["int", "bigint", "double"])
def test_bundled_lookup_matches_keys_across_numeric_types(spark, kind):
    table = materialize_keyed(
        spark.range(-100, 100).withColumn("twice", F.col("id") * 2), "id"
    )
    with settings(spark, {BROADCAST_SETTING: table.size // 2}):
        result_df = bundled_lookup(
            spark.range(-100, 110).select(F.col("id").cast(kind)), table
        )
    assert collect_rows(result_df) == Counter(
        (n, n * 2 if n < 100 else None) for n in range(-100, 110)
    )
