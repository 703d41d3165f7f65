"""Test operators for groups too large for one task against plain Python, with lowered thresholds."""

import random
import statistics
from collections import Counter

import pytest

from starlift.model import BRANCH
from starlift.operators import medians, repeats
from starlift.operators.components import connected_components
from starlift.reports import members
from starlift.session import create_local_df
from tests.support import (
    NO_PARTITION_COALESCING,
    max_partition_rows,
    collect_rows,
    make_sale,
    sales,
    settings,
)


@pytest.mark.parametrize("few_candidates", [0, medians.FEW_CANDIDATES])
def test_medians_are_exact(spark, monkeypatch, few_candidates):
    monkeypatch.setattr(medians, "FEW_CANDIDATES", few_candidates)
    rng = random.Random(4)
    groups = {
        "spread": [rng.lognormvariate(0, 20) for _ in range(500)],
        "close": [1000 + rng.random() * 1e-9 for _ in range(301)],
        "equal": [7.0] * 200,
        "apart": [1e-300, 1e300],
        "single": [0.5],
        None: [1.0, 1.0, 2.0, 9.0],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    result_df = medians.exact_medians(
        create_local_df(spark, rows, "g string, v double"), "g", "v"
    )
    assert dict(result_df.collect()) == {
        g: statistics.median(values) for g, values in groups.items()
    }


def test_connected_components_match_python_reference(spark):
    rng = random.Random(6)
    chain = rng.sample(range(60), 60)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(199, leaf) for leaf in range(100, 150)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    edges += [(400, 400), (401, None)]

    components = {}
    for left, right in edges[:-1]:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    expected = Counter(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )
    result_df = connected_components(
        create_local_df(spark, edges, "a int, b int"), "a", "b"
    )
    assert collect_rows(result_df) == expected


def test_hot_row_replication_is_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COPIES_PER_CHUNK", 10)
    counts = {"hot": 2001, "even": 20, "edge": 10, "one": 1, "none": 0}
    replicated_df = repeats.replicate_rows(
        create_local_df(spark, counts.items(), "v string, n bigint"), "n"
    )
    assert collect_rows(replicated_df) == +Counter(
        {(value,): count for value, count in counts.items()}
    )
    assert max_partition_rows(replicated_df) < 600


def test_subtract_multiset_matches_counter_difference(spark):
    rng = random.Random(8)
    left_rows, right_rows = (
        [(rng.choice([None, "", "a"]), rng.choice([None, 1, 2])) for _ in range(count)]
        for count in (80, 60)
    )
    dfs = (
        create_local_df(spark, rows, "name string, n int")
        for rows in (left_rows, right_rows)
    )
    assert collect_rows(repeats.subtract_multiset(*dfs)) == Counter(
        left_rows
    ) - Counter(right_rows)


def test_every_row_is_classified_as_original_or_resent(spark):
    rows = [("a", 2), ("a", 2), ("a", 3), ("a", 5), (None, 1), (None, 4), ("b", 9)]
    original_df, resent_df = repeats.split_resent_rows(
        create_local_df(spark, rows, "v string, no int"), ["v"], "no"
    )
    assert collect_rows(original_df) == Counter(
        [("a", 2, 2), ("a", 2, 2), (None, 1, 1), ("b", 9, 0)]
    )
    assert collect_rows(resent_df) == Counter([("a", 3, 2), ("a", 5, 2), (None, 4, 1)])


def test_id_with_many_names_and_keys_is_joined_in_blocks(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(members, "ROWS_PER_BLOCK", 5)
    names = [f"Name {n}" for n in range(30)]
    source_df = sales(
        spark,
        *(make_sale(branch_id=b, branch_name=n) for b in ("B1", "B2") for n in names),
    )
    dim_rows = [(key, "B1", "North") for key in range(30)]
    dim_df = create_local_df(
        spark, dim_rows, "dim_branch_key bigint, branch_id string, branch_name string"
    )
    with settings(spark, NO_PARTITION_COALESCING):
        preview_df = members.preview_dimension_load(source_df, dim_df, BRANCH)
        assert max_partition_rows(preview_df) < 900 / 3
    expected = [("B1", name, key) for name in names for key in range(30)]
    expected += [("B2", name, None) for name in names]
    assert collect_rows(preview_df, BRANCH.id, "branch_name", BRANCH.key) == Counter(
        expected
    )
