from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlift.llm import queries
from starlift.llm.batches import TextBatch
from starlift.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from starlift.llm.licenses import LicenseScanner, scan_licenses
from starlift.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    with_clashing_columns,
    make_corpus,
    generate_prose,
    read_document_texts,
)
from tests.support import get_executed_plan, collect_rows

NOTICES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
}


def scan(*texts, templates=STANDARD_TEMPLATES):
    return (
        LicenseScanner(templates, 0.8).scan(TextBatch.of(pa.array(texts))).to_pylist()
    )


def licenses_in(text):
    return [match["license"] for match in scan(text)[0]]


@settings(database=None)
@given(st.permutations(range(7)))
def test_finds_longest_increasing_subsequence(values):
    result = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert result == sorted(result) and tuple(result) in combinations(
        values, len(result)
    )
    assert all(
        list(longer) != sorted(longer)
        for longer in combinations(values, len(result) + 1)
    )


@settings(database=None)
@given(st.text("abcdef", max_size=20), st.text("abcdef", max_size=20))
def test_align_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[a] == template[b] for a, b in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(text, text)) == len(text)


def test_align_matches_locally_unique_words_within_gaps():
    pairs = align("x the A y the B".split(), "the A the B".split())
    assert pairs == [(1, 0), (2, 1), (4, 2), (5, 3)]


def test_detects_every_template_with_correct_license_and_span():
    prefix = generate_prose(1, 50)
    suffix = generate_prose(2, 50)
    texts = [
        f"{prefix}{template.text.upper()} {suffix}" for template in STANDARD_TEMPLATES
    ]
    for template, text, (match,) in zip(
        STANDARD_TEMPLATES, texts, scan(*texts), strict=True
    ):
        assert (match["license"], match["coverage"]) == (template.license, 1)
        matched_text = text.encode()[match["start"] : match["end"]].decode()
        assert matched_text == template.text.upper().rstrip(".")


def test_edits_reduce_coverage_until_below_match_threshold():
    template = LicenseTemplate(
        "Own", "permissive", " ".join(f"w{i}" for i in range(50))
    )

    def get_coverages(num_edits):
        words = [
            f"w{i}" if i % 4 or i >= 4 * num_edits else "other words" for i in range(50)
        ]
        return [
            match["coverage"]
            for match in scan(" ".join(words), templates=[template])[0]
        ]

    assert [get_coverages(num_edits) for num_edits in (0, 5, 10, 11)] == [
        [1],
        [0.9],
        [0.8],
        [],
    ]


def test_similar_shuffled_or_scattered_words_do_not_match():
    assert licenses_in("Released under the Frobnitz License.") == []
    assert licenses_in(" ".join(sorted(STANDARD_TEMPLATES[0].text.split()))) == []
    assert (
        licenses_in(generate_prose(1, 20).join(["all ", "rights ", "reserved"])) == []
    )
    assert scan("Released under the", "MIT License") == [[], []]


def test_detects_all_adjacent_notices():
    assert licenses_in("Released under the MIT License. " * 30) == ["MIT"] * 30
    assert licenses_in(" ".join(NOTICES)) == list(NOTICES.values())


def test_query_detects_expected_licenses_without_shuffle(spark, larger_tables):
    result_df = queries.license_scan(spark, larger_tables)
    assert {row.doc_id: row.licenses for row in result_df.collect()} == {
        doc_id: sorted(
            license_id for notice, license_id in NOTICES.items() if notice in text
        )
        for doc_id, text in read_document_texts(larger_tables)
    }
    assert "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_cases(spark, rows):
    result_df = scan_licenses(with_clashing_columns(make_corpus(spark, rows)))
    expected = Counter((doc_id, "unknown", 0) for doc_id, _ in rows)
    assert collect_rows(result_df, "doc_id", "category", "coverage") == expected


def test_uses_most_restrictive_category_even_at_end_of_long_text(spark):
    text = f"Released under the MIT License. {LONG_TEXT} Licensed under CC BY-NC-SA 4.0"
    (row,) = scan_licenses(make_corpus(spark, [(None, text)])).collect()
    assert (row.licenses, row.category) == (["CC-BY-NC-SA-4.0", "MIT"], "restricted")
