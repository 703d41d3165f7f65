"""Exact token counts, for corpus token budgets and finding texts that exceed a context window."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlift.llm.batches import map_texts
from starlift.llm.documents import ID, valid_utf8_text, text_or_empty
from starlift.llm.tokenizer import broadcast_encoder


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` in a single pass.

    Pre-tokens verified to be single tokens count as one; only the rest go through merging. No
    special tokens, truncation or padding are applied, so long texts are counted in full. Null and
    empty texts have zero tokens. Returns one row per input row, regardless of id. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_file)
    token_count = map_texts(
        spark,
        valid_utf8_text(),
        lambda texts: pa.array(encoder.value.count(texts)),
        "bigint",
    )
    byte_count = F.octet_length(text_or_empty()).cast("bigint")
    return docs.select(ID, byte_count.alias("n_bytes"), token_count.alias("n_tokens"))
