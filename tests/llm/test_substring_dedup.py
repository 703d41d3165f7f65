import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlift.llm import queries
from starlift.llm.anchors import split_segments
from starlift.llm.batches import TextBatch
from starlift.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from starlift.llm.substring_dedup import remove_repeats
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    with_clashing_columns,
    make_corpus,
    generate_prose,
    read_document_texts,
)
from tests.support import collect_rows


def brute_force_dedup(rows, min_length):
    """Count all sliding windows and yield each row's id, size, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(t[i : i + min_length]) for i in range(len(t) - min_length + 1)]
        for t in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for (doc_id, _), text, doc_hashes in zip(rows, texts, window_hashes, strict=True):
        is_removed = np.zeros(len(text), bool)
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                is_removed[start : start + min_length] = True
        spans = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        remaining = np.frombuffer(text, np.uint8)[~is_removed].tobytes()
        yield doc_id, len(text), tuple(map(tuple, spans.tolist())), remaining


def assert_matches_brute_force(spark, rows, min_length, **options):
    actual = remove_repeats(
        with_clashing_columns(make_corpus(spark, rows)), min_length, **options
    ).collect()
    actual = [
        (i, size, tuple(map(tuple, spans)), bytes(remaining))
        for i, size, spans, remaining in actual
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, min_length))


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from([1, 2, 256]), max_size=60), st.integers(1, 12))
def test_lcp_array_matches_brute_force_up_to_threshold(text, threshold):
    text = [*text, 0]
    symbols = np.array(text, np.uint16)
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(symbols).tolist() == suffix_array
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    actual = build_lcp_array(symbols[np.array(suffix_array) - 1], threshold)
    assert actual.tolist() == [-1, *(min(n, threshold) for n in lcp_lengths)]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=60), min_size=1),
    st.integers(1, 12),
    st.integers(0, 8),
)
def test_each_window_is_in_one_segment_and_equal_windows_share_anchor(
    strings, anchor_bytes, extra_bytes
):
    batch = TextBatch.of(pa.array(strings))
    window_size = anchor_bytes + extra_bytes
    positions = []
    anchors_by_window = defaultdict(set)
    for text_index, start, end, anchor in zip(
        *split_segments(batch, window_size, anchor_bytes), strict=True
    ):
        assert window_size <= end - start < 2 * window_size
        for offset in range(start, end - window_size + 1):
            positions.append((text_index, offset - batch.bounds[text_index]))
            anchors_by_window[batch.data[offset : offset + window_size].tobytes()].add(
                anchor
            )
    assert positions == [
        (i, offset)
        for i, s in enumerate(strings)
        for offset in range(len(s) - window_size + 1)
    ]
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


def test_handles_length_threshold_overlaps_and_document_boundaries(spark, either_join):
    ascii_text = generate_prose(1, 900).encode("ascii", "ignore").decode()
    at_threshold = ascii_text[:400]
    too_short = ascii_text[500:899]
    split = ascii_text[1000:1600]
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{too_short}>",
        f"[{too_short}]",
        split[:300],
        split[300:],
        split,
    ]
    texts += ["x" * 400, "y" * 401, "ab" * 201, "qrs" * 5000]
    texts += [generate_prose(2, 99) * 2, "é" * 150 + "è" * 300]
    assert_matches_brute_force(spark, list(enumerate(texts)), 400)


@pytest.mark.parametrize("length", [1, 9])
def test_short_thresholds_on_a_small_alphabet(spark, length):
    rng = np.random.default_rng(length)
    rows = [(i, "".join(rng.choice(list("abé"), i))) for i in range(60)]
    assert_matches_brute_force(spark, rows, length, block_bytes=200)


def test_passage_exceeding_block_size_is_split_without_loss(spark, either_join):
    passage = generate_prose(0, 12)
    rows = [
        (
            i,
            generate_prose(i % 150 + 1, 9)
            + passage[i % 7 :]
            + generate_prose(i + 500, 9),
        )
        for i in range(200)
    ]
    rows += [(i, rows[0][1]) for i in range(200, 300)]
    assert_matches_brute_force(spark, rows, 50, block_bytes=400)


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (8, LONG_TEXT[-700:])], []], ids=["odd", "empty"]
)
def test_handles_edge_case_rows(spark, rows):
    assert_matches_brute_force(spark, rows, 400)


def test_query_matches_brute_force(spark, larger_tables):
    assert collect_rows(queries.repeated_substrings(spark, larger_tables)) == Counter(
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_dedup(
            read_document_texts(larger_tables), 400
        )
    )
