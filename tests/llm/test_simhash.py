import random
import re
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64

from starlift.llm import queries
from starlift.llm.simhash import (
    block_masks,
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicates,
)
from starlift.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    with_clashing_columns,
    make_corpus,
    generate_prose,
    read_document_texts,
)
from tests.support import collect_rows

ALL_BITS = 2**64 - 1


@cache
def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: frozenset(members) for node, members in components.items()}


def components_within_distance(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    edges = [
        (a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]
    return connected_components(fingerprints, edges)


def brute_force_clusters(rows):
    components = components_within_distance([fingerprint(text) for _, text in rows], 2)
    for doc_id, text in rows:
        member_ids = [
            i
            for i, other in rows
            if fingerprint(other) in components[fingerprint(text)]
        ]
        min_id = min((i for i in member_ids if i is not None), default=None)
        yield doc_id, fingerprint(text), min_id, len(member_ids)


def test_every_bit_pair_is_excluded_by_some_block_mask_at_each_depth():
    for fixed_mask in (0, block_masks(0, 2)[-1]):
        masks, free_bits = block_masks(fixed_mask, 2), [
            bit for bit in range(64) if not fixed_mask >> bit & 1
        ]
        for bit_a, bit_b in combinations(free_bits, 2):
            assert any(not mask & (1 << bit_a | 1 << bit_b) for mask in masks)


@pytest.mark.parametrize(("distance", "limit"), [(0, 1), (2, 2048), (2, 4), (3, 40)])
def test_components_match_brute_force_for_any_bucket_limit(spark, distance, limit):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(4):
        centre = rng.getrandbits(64)
        for _ in range(150):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 6))
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)
    df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = find_near_duplicate_edges(df, distance, limit).collect()
    assert connected_components(fingerprints, edges) == components_within_distance(
        fingerprints, distance
    )


def test_query_matches_brute_force(spark, larger_tables):
    clusters = brute_force_clusters(read_document_texts(larger_tables))
    expected = [
        (doc_id, f"{value:016x}", min_id) for doc_id, value, min_id, _ in clusters
    ]
    assert collect_rows(queries.simhash_components(spark, larger_tables)) == Counter(
        expected
    )


NEAR_DUPLICATES = [
    (10 + i, f"{generate_prose(7, 3000)} ending {i % 9}") for i in range(30)
]
SHORT_TEXTS = [
    (50, "One  TWO"),
    (51, "one\ttwo"),
    (52, "one\xa0two"),
    (53, "É"),
    (54, "é"),
]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + NEAR_DUPLICATES + SHORT_TEXTS, []], ids=["odd", "empty"]
)
def test_handles_edge_case_rows(spark, either_join, rows):
    docs = with_clashing_columns(make_corpus(spark, rows))
    expected = list(brute_force_clusters(rows))
    actual = [
        (i, value & ALL_BITS, *rest)
        for i, value, *rest in near_duplicates(docs).collect()
    ]
    assert Counter(actual) == Counter(expected)
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    representatives = {
        row
        for row, (i, _, min_id, _) in zip(rows, expected, strict=True)
        if i == min_id
    }
    assert collect_rows(deduped, "doc_id", "text") == Counter(representatives)
