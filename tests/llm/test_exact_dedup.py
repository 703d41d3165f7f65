import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlift.llm import queries, queries_sql
from starlift.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    find_duplicate_fingerprints,
)
from starlift.llm.quotient_filter import CountingQuotientFilter
from starlift.session import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    with_clashing_columns,
    make_corpus,
)
from tests.support import assert_matches_sql, collect_rows


def assert_matches_brute_force(spark, rows, bits=64):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        groups[text or ""].append((doc_id, text))
    expected = Counter(
        (
            doc_id,
            group[-1][0],
            len(group),
            i == len(group),
            hashlib.sha256(text.encode()).digest(),
        )
        for text, group in groups.items()
        for i, (doc_id, _) in enumerate(group, 1)
    )
    docs_df = with_clashing_columns(make_corpus(spark, rows))
    assert collect_rows(exact_duplicates(docs_df, bits)) == expected
    deduplicated_df = drop_exact_duplicates(docs_df, bits)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_rows(deduplicated_df, "doc_id", "text") == Counter(
        group[-1] for group in groups.values()
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 9) | st.integers(0, 2**60)), min_size=1),
    st.integers(1, 60),
)
def test_quotient_filters_of_any_size_merge_losslessly(partitions, bits):
    partitions = [[value % 2**bits for value in values] for values in partitions]
    filters = [
        CountingQuotientFilter.of(np.array(values, np.uint64), bits)
        for values in partitions
    ]
    merged = CountingQuotientFilter.merged(
        [CountingQuotientFilter.from_bytes(cqf.to_bytes()) for cqf in filters]
    )
    expected = sorted(
        Counter(value for values in partitions for value in values).items()
    )
    assert (
        list(zip(*(column.tolist() for column in merged.entries()), strict=True))
        == expected
    )


def test_quotient_filter_stores_a_million_duplicates_in_two_slots():
    cqf = CountingQuotientFilter.of(np.full(10**6, 5, np.uint64), 60)
    assert np.count_nonzero(cqf.slots) == 2 and len(cqf.to_bytes()) < 40


def test_returns_only_duplicate_fingerprints(spark):
    rows = [
        (value,)
        for value in [*range(-500, 500), -(2**63), -(2**63), 2**63 - 1, -1, 7, 7]
    ]
    df = create_local_df(spark, rows, "fingerprint bigint").repartition(5)
    assert dict(find_duplicate_fingerprints(df, 64).rows.collect()) == {
        -(2**63): 2,
        -1: 2,
        7: 3,
    }


@pytest.mark.parametrize("bits", [3, 64])
def test_deduplication_is_byte_exact_with_hash_collisions_and_skew(
    spark, either_join, bits
):
    texts = ["same" if i % 3 == 0 else f"text {i % 170}" for i in range(300)]
    texts += ["Same", "same ", "é", "é"]
    assert_matches_brute_force(spark, list(enumerate(texts)), bits)


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (8, f"{LONG_TEXT}!")], []], ids=["odd", "empty"]
)
def test_handles_edge_cases(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_query_matches_reference_sql(spark, larger_tables):
    result_df = queries.exact_copies(spark, larger_tables)
    assert_matches_sql(result_df, queries_sql.EXACT_COPY_GROUPS, larger_tables)
