import math
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starlift.llm import queries
from starlift.llm.ranking import rank_within_group
from starlift.llm.room_tree import BinCapacityTree
from starlift.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    find_min_capacity,
    write_shards,
)
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    with_clashing_columns,
    make_corpus,
    generate_prose,
    read_document_texts,
)
from tests.support import NO_PARTITION_COALESCING, max_partition_rows, collect_rows

SIZES = st.lists(st.integers(1, 30), max_size=80)


def validate_and_measure_shards(rows, get_group_key):
    """Assert that slots are contiguous and no group spans shards, then return each shard's size."""
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[get_group_key(row)].add(row.shard)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    return sizes


@settings(database=None)
@given(SIZES, st.integers(10, 60))
def test_run_length_packing_matches_naive_best_fit(sizes, capacity):
    free_space, expected = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (remaining, shard)
            for shard, remaining in enumerate(free_space)
            if remaining >= size
        ]
        remaining, shard = min(candidates, default=(capacity, len(free_space)))
        free_space[shard : shard + 1] = [remaining - size]
        expected.append((size, shard))
    runs = best_fit_decreasing(Counter(sizes), capacity)
    assert [(run.size, run.shard) for run in runs for _ in range(run.count)] == expected


@settings(database=None)
@given(SIZES, st.integers(1, 12))
def test_min_capacity_fits_groups_within_shard_count(sizes, shard_count):
    runs = best_fit_decreasing(
        Counter(sizes), find_min_capacity(Counter(sizes), shard_count)
    )
    assert all(run.shard < shard_count for run in runs)


def test_capacity_tree_stays_balanced_on_sorted_input():
    tree = BinCapacityTree()
    for capacity in range(4000):
        tree.add(capacity, capacity)
    assert [tree.take_tightest(1000).room for _ in range(2000)] == list(
        range(1000, 3000)
    )
    assert tree.height <= 1.45 * math.log2(2000) and tree.take_tightest(4000) is None


def test_ranking_spreads_large_group_across_tasks(spark):
    with support.settings(spark, NO_PARTITION_COALESCING):
        df = spark.range(20_000).withColumn("group", F.lit(1))
        ranked = rank_within_group(df, "group", ["id"], "n")
        assert sorted(row.n for row in ranked.collect()) == list(range(20_000))
        assert max_partition_rows(ranked) < 4000


def test_query_produces_forty_balanced_shards(spark, larger_tables):
    texts = {
        doc_id: text.encode() for doc_id, text in read_document_texts(larger_tables)
    }
    rows = queries.balanced_shards(spark, larger_tables).collect()
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == [
        (doc_id, len(text) + 16, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    sizes = validate_and_measure_shards(rows, lambda row: texts[row.doc_id])
    assert sorted(sizes) == list(range(40)) and max(sizes.values()) < 1.02 * min(
        sizes.values()
    )


def test_hot_group_gets_own_shard_and_others_stay_balanced(spark, either_join):
    rows = [
        (i, generate_prose(i if i % 3 else 0, 5 + i % 3 * (i % 20))) for i in range(900)
    ]
    assignments = assign_shards(
        make_corpus(spark, rows), shard_count=20, payload=F.col("text")
    ).collect()
    hot_size, *other_sizes = sorted(
        validate_and_measure_shards(assignments, lambda row: row.payload).values(),
        reverse=True,
    )
    assert hot_size == 300 * (len(rows[0][1].encode()) + 16)
    assert len(other_sizes) == 19 and other_sizes[0] < 1.1 * other_sizes[-1]


def test_respects_fixed_capacity_with_custom_group_key(spark):
    docs = make_corpus(spark, [(i, "x" * (i % 50)) for i in range(300)])
    assignments = assign_shards(
        docs, capacity=1000, group=F.nullif(F.col("doc_id") % 100, F.lit(0))
    )
    sizes = validate_and_measure_shards(
        assignments.collect(), lambda row: row.doc_id % 100
    )
    assert max(sizes.values()) <= 1000 and len(sizes) == math.ceil(sizes.total() / 1000)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, rows):
    docs = with_clashing_columns(make_corpus(spark, rows))
    assignments = assign_shards(docs, shard_count=3, payload=F.col("text"))
    assert validate_and_measure_shards(
        assignments.collect(), lambda row: row.payload or ""
    ).keys() <= {0, 1, 2}
    assert collect_rows(assignments, "doc_id", "size") == Counter(
        (doc_id, len((text or "").encode()) + 16) for doc_id, text in rows
    )
    repartitioned = assign_shards(
        docs.repartition(3), shard_count=3, payload=F.col("text")
    )
    assert collect_rows(repartitioned) == collect_rows(assignments)


def test_slots_for_null_ids_are_independent_of_input_order(spark):
    def collect_assignments(rows):
        docs = make_corpus(spark, rows)
        text = F.col("text")
        return collect_rows(
            assign_shards(docs, shard_count=1, group=F.lit("all"), payload=text)
        )

    rows = [(None, letter) for letter in "abcdefgh"]
    assert collect_assignments(rows) == collect_assignments(rows[::-1])


def test_written_shards_contain_all_rows(spark, tmp_path):
    write_shards(
        make_corpus(spark, EDGE_CASE_ROWS), str(tmp_path / "shards"), shard_count=3
    )
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_rows(written, "document.*") == Counter(EDGE_CASE_ROWS)
    assert collect_rows(written, "shard").keys() == {(0,), (1,), (2,)}


@pytest.mark.parametrize(
    "options", [{}, {"capacity": 0}, {"capacity": 9, "shard_count": 2}]
)
def test_rejects_invalid_sizing_options(spark, options):
    with pytest.raises(ValueError):
        assign_shards(make_corpus(spark, []), **options)
