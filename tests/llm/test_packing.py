import os
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starlift.llm import queries
from starlift.llm.linear_grouping import split_equal_groups, plan_layouts
from starlift.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from starlift.llm.tokenizer import pack_token_ids
from starlift.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    with_clashing_columns,
    make_corpus,
    library_ids,
    generate_prose,
    read_document_texts,
)
from tests.support import collect_rows


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = [*library_ids(text), 2]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, zlib.crc32(
                pack_token_ids(token_ids[start:end])
            )


def validate_and_count_sequences(packed_rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the count."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def test_groups_have_equal_size_and_round_lengths_up():
    groups = split_equal_groups({9: 1, 8: 3, 5: 1, 4: 4}, 3)
    assert groups == {9: {9: 1, 8: 2}, 8: {8: 1, 5: 1, 4: 1}, 4: {4: 3}}


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**11)),
    st.integers(0, 20),
    st.integers(1, 30),
)
def test_plan_assigns_every_piece_exactly_once(histogram, small_length, group_count):
    assigned_counts = Counter()
    for layout in plan_layouts(histogram, 40, small_length, group_count):
        assert layout.copies > 0 and 0 < layout.filled <= 40
        for length, count in layout.pieces:
            assigned_counts[length] += count * layout.copies
    assert assigned_counts == histogram


def test_plan_is_optimal_on_first_fit_decreasing_worst_case():
    histogram = {510: 6000, 270: 6000, 260: 6000, 230: 12_000}
    assert (
        sum(layout.copies for layout in plan_layouts(histogram, 1000, 125, 5)) == 9000
    )


def test_plan_for_billions_of_pieces_has_few_layouts_and_little_padding():
    lengths = (
        np.random.default_rng(0).lognormal(6.2, 0.9, 200_000).astype(int) % 1024 + 1
    )
    histogram = {
        length: count * 50_000 for length, count in Counter(lengths.tolist()).items()
    }
    layouts = plan_layouts(histogram, 1024, 128, 256)
    assert len(layouts) < 3000
    assert (
        sum(layout.copies for layout in layouts) < 1.01 * lengths.sum() * 50_000 / 1024
    )


def test_planning_does_not_hang_after_fork():
    script = (
        "import os; from starlift.llm.linear_grouping import plan_layouts;"
        "os.fork() or os._exit(0); os.wait();"
        "layouts = plan_layouts(dict.fromkeys(range(385, 640), 2), 1024, 256, 256);"
        "print(sum(layout.copies for layout in layouts))"
    )
    repo_root = Path(__file__).parents[2]
    env = os.environ | {"OPENBLAS_NUM_THREADS": "8"}
    command = [sys.executable, "-c", script]
    assert (
        int(subprocess.check_output(command, cwd=repo_root, env=env, timeout=30)) == 255
    )


def test_query_matches_reference_tokenizer_with_little_padding(spark, larger_tables):
    packed_rows = queries.packed_sequences(spark, larger_tables).collect()
    expected = expected_pieces(read_document_texts(larger_tables), 1024)
    assert Counter(row[:5] for row in packed_rows) == Counter(expected)
    assert (
        validate_and_count_sequences(packed_rows, 1024)
        < 1.01 * sum(row.length for row in packed_rows) / 1024
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_cases(spark, rows):
    packed_rows = queries.packing_manifest(
        with_clashing_columns(make_corpus(spark, rows))
    ).collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        expected_pieces(rows, 1024)
    )
    validate_and_count_sequences(packed_rows, 1024)


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(i, generate_prose(i, i)) for i in range(40)] + [
        (40, " a" * 31),
        (41, " a" * 32),
    ]
    pieces_df = split_into_pieces(
        make_corpus(spark, rows), queries.TOKENIZER_FILE, 32, 2
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"offset": F.lit(-1), "run": F.lit("own")}), 32
    )
    assert collect_rows(packed_df, "run").keys() == {("own",)}
    tokens_by_piece = {}
    for sequence in assemble_sequences(packed_df, 32, pad_id=7).collect():
        token_ids, num_tokens = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for offset, length, doc_id, piece_index in sequence.pieces:
            tokens_by_piece[doc_id, piece_index], num_tokens = (
                token_ids[offset : offset + length],
                num_tokens + length,
            )
        assert token_ids[num_tokens:] == [7] * (32 - num_tokens)
    reconstructed = [
        token for _, token_ids in sorted(tokens_by_piece.items()) for token in token_ids
    ]
    assert reconstructed == [
        token for _, text in rows for token in (*library_ids(text), 2)
    ]


def test_packing_with_null_doc_ids_is_independent_of_input_order(spark):
    def pack_and_collect(rows):
        pieces_df = create_local_df(
            spark, rows, "doc_id long, piece int, length long, ids binary"
        )
        return collect_rows(pack_pieces(pieces_df, 2))

    rows = [(None, 0, 1, pack_token_ids([token])) for token in range(200, 208)]
    assert pack_and_collect(rows) == pack_and_collect(rows[::-1])


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = create_local_df(
        spark, [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, 8)
