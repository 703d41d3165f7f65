"""Pack tokenized documents into training sequences, splitting only those that are too long.

Run ``split_into_pieces``, ``pack_pieces`` and ``assemble_sequences`` in that order. Token ids are
serialized as little-endian unsigned 32-bit integers, the format that training jobs read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlift.llm.batches import TextBatch, map_texts, sizes_to_offsets, spread
from starlift.llm.documents import ID, valid_utf8_text
from starlift.llm.linear_grouping import SequenceLayout, plan_layouts
from starlift.llm.ranking import assign_plan_slots, build_plan_table, stage_with_salt
from starlift.llm.tokenizer import ID_BYTES, pack_token_ids, broadcast_encoder

_RUN_COLUMNS = ("size", "count", "first_sequence", "per_sequence", "first_offset")


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, 0-based ``piece``, ``start``, ``length`` and ``ids``.

    Each document is tokenized and terminated with ``eos_id``, so null or empty text yields one
    single-token piece. Documents longer than ``capacity`` are split into full-length pieces, of
    which only the first may be shorter. Rows are split independently, regardless of id, and other
    columns are ignored.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_file)
    pieces = map_texts(
        spark,
        valid_utf8_text(),
        lambda texts: _split_token_ids(encoder.value.encode(texts), capacity, eos_id),
        "array<struct<start: bigint, length: bigint, ids: binary>>",
    )
    return docs.select(ID, F.posexplode_outer(pieces).alias("piece", "cut")).select(
        ID, "piece", "cut.*"
    )


def _split_token_ids(encoded: TextBatch, capacity: int, eos_id: int) -> pa.Array:
    eos, separator = (
        pa.scalar(value, pa.large_binary()) for value in (pack_token_ids([eos_id]), b"")
    )
    ids = TextBatch.of(pc.binary_join_element_wise(encoded.to_arrow(), eos, separator))
    token_counts = np.diff(ids.bounds) // ID_BYTES
    piece_counts = -(-token_counts // capacity)
    doc_idx, piece_idx = spread(piece_counts)
    ends = token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    lengths = np.minimum(ends, capacity)
    piece_tokens = (
        TextBatch(ids.data, sizes_to_offsets(lengths) * ID_BYTES)
        .to_arrow()
        .cast(pa.binary())
    )
    fields = {"start": ends - lengths, "length": lengths, "ids": piece_tokens}
    pieces = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(sizes_to_offsets(piece_counts), pieces)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    small_fraction: float = 0.25,
    group_count: int = 256,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Lengths above ``small_fraction`` of the capacity are rounded up within ``group_count`` groups of
    equal cardinality. The best bin configurations for the rounded sizes are filled with actual
    pieces, and small pieces are placed by best fit. A single plan covers the whole corpus, but is
    computed from a histogram of at most ``capacity`` entries.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` between 1 and the capacity. Other
    columns pass through, but existing ``sequence_id`` and ``offset`` columns are overwritten.
    Pieces of equal length are assigned by a hash of id and piece number. Null ids and duplicate
    rows get slots like any other row and do not skew tasks, however many there are.
    """
    input_df = pieces.drop("sequence_id", "offset")
    df = input_df.select(ID, "piece", "length", F.struct("*").alias("row"))
    df = stage_with_salt(df, [ID, "piece"])
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    layouts = plan_layouts(
        histogram, capacity, int(capacity * small_fraction), group_count
    )
    assigned_df = assign_plan_slots(
        df,
        "length",
        [ID, "piece"],
        build_plan_table(list(_iter_plan_runs(layouts)), _RUN_COLUMNS),
    )
    return assigned_df.selectExpr(
        "row.*",
        "run.first_sequence + run.place div run.per_sequence AS sequence_id",
        "run.first_offset + run.place % run.per_sequence * run.size AS offset",
    )


def _iter_plan_runs(layouts: Sequence[SequenceLayout]) -> Iterator[tuple[int, ...]]:
    first_sequence = 0
    for sequence_count, pieces in layouts:
        offset = 0
        for length, count in pieces:
            yield length, sequence_count * count, first_sequence, count, offset
            offset += length * count
        first_sequence += sequence_count


def assemble_sequences(packed_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and its ``pieces`` metadata."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", ID, "piece", "ids"))
    )
    token_ids = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    return packed_df.groupBy("sequence_id").agg(
        F.rpad(token_ids, capacity * ID_BYTES, F.lit(pack_token_ids([pad_id]))).alias(
            "ids"
        ),
        F.transform(sorted_pieces, lambda piece: piece.dropFields("ids")).alias(
            "pieces"
        ),
    )
