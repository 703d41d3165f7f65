import os
import tracemalloc
from collections import Counter
from functools import cache
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from starlift.llm import batches, queries
from starlift.llm.batches import TextBatch
from starlift.llm.token_counts import count_tokens
from starlift.llm.tokenizer import pack_token_ids, prove_encoder
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    with_clashing_columns,
    make_corpus,
    library_ids,
    read_document_texts,
)
from tests.support import get_executed_plan, collect_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0　'sStrevmld1²!é字😀́",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1
)


@cache
def encoder_and_library(name):
    definition = Path(os.environ["TOKENIZER_DIR"], name).read_bytes()
    if name.endswith(".model"):
        return (
            prove_encoder(definition),
            SentencePieceProcessor(model_proto=definition).encode,
        )
    encode = Tokenizer.from_buffer(definition).encode
    return (
        prove_encoder(definition),
        lambda text: encode(text, add_special_tokens=False).ids,
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
@settings(max_examples=400, deadline=None, database=None)
@given(TEXTS)
@example(
    [
        word * count
        for word in ("a", "ab", "=", "0")
        for count in (7, 31, 32, 63, 64, 65)
    ]
)
@example(["a<|endof", "text|>b", "it'", "s ", "so", "", " ", "<s> The  end</s>  "])
def test_token_ids_and_counts_match_reference_tokenizer(name, texts):
    (encoder, encode), batch = encoder_and_library(name), TextBatch.of(pa.array(texts))
    assert list(encoder.encode(batch).strings()) == [
        pack_token_ids(encode(text)) for text in texts
    ]
    assert encoder.count(batch).tolist() == [len(encode(text)) for text in texts]
    assert encoder.whole_tokens.index(b" the").as_py() >= 0


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
@settings(max_examples=150, deadline=None, database=None)
@given(TEXTS, st.integers(1, 6))
@example(["it 's  a \n b <|endoftext|> c \xa0d ", "", "so it is"], 1)
def test_chunking_does_not_change_token_ids(name, texts, chunk_bytes):
    (encoder, encode), batch = encoder_and_library(name), TextBatch.of(pa.array(texts))
    with patch.object(batches, "CHUNK_BYTES", chunk_bytes):
        assert list(encoder.encode(batch).strings()) == [
            pack_token_ids(encode(text)) for text in texts
        ]
        assert encoder.count(batch).tolist() == [len(encode(text)) for text in texts]


def test_counting_long_text_keeps_peak_memory_below_text_size(monkeypatch):
    (encoder, _), batch = encoder_and_library("byte_bpe_50k.json"), TextBatch.of(
        pa.array([LONG_TEXT])
    )
    monkeypatch.setattr(batches, "CHUNK_BYTES", 20_000)
    tracemalloc.start()
    try:
        (count,) = encoder.count(batch)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert count == len(library_ids(LONG_TEXT)) and peak < len(batch.data)


def test_special_token_containing_space_is_never_split(monkeypatch):
    vocabulary = {
        token: i for i, token in enumerate(pre_tokenizers.ByteLevel.alphabet())
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, []))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_special_tokens(["<new page>"])
    monkeypatch.setattr(batches, "CHUNK_BYTES", 1)
    encoder = prove_encoder(tokenizer.to_str().encode())
    assert encoder.count(TextBatch.of(pa.array(["a <new page>"]))).tolist() == [3]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_non_default_tokenizers_are_distributed_to_executors(
    spark, sample_tables, name
):
    (_, encode), rows = encoder_and_library(name), read_document_texts(sample_tables)
    counts = count_tokens(queries.read_documents(spark, sample_tables), name)
    assert collect_rows(counts, "doc_id", "n_tokens") == Counter(
        (i, len(encode(t))) for i, t in rows
    )


def test_whole_tokens_exclude_entries_unreachable_by_merges():
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), "bc", "ab", "abc"]
    vocabulary = {token: i for i, token in enumerate(tokens)}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    encoder = prove_encoder(tokenizer.to_str().encode())
    assert {token for token in encoder.whole_tokens.to_pylist() if len(token) > 1} == {
        b"bc",
        b"ab",
    }
    assert encoder.count(TextBatch.of(pa.array(["abc", "ab"]))).tolist() == [2, 1]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        prove_encoder(Tokenizer(models.BPE()).to_str().encode())


def test_query_matches_reference_tokenizer_without_shuffle(spark, larger_tables):
    counts = queries.token_counts(spark, larger_tables)
    assert collect_rows(counts) == Counter(
        (
            doc_id,
            len(text.encode()),
            len(library_ids(text)),
            len(library_ids(text)) > 512,
        )
        for doc_id, text in read_document_texts(larger_tables)
    )
    assert "Exchange" not in get_executed_plan(counts)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, rows):
    counts = count_tokens(
        with_clashing_columns(make_corpus(spark, rows)), queries.TOKENIZER_FILE
    )
    assert collect_rows(counts) == Counter(
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in rows
    )
