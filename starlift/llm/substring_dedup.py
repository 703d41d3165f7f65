"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

A full corpus index would not fit on one machine, so it is built in blocks without losing matches:

1. Split texts into segments so that identical windows share an anchor. Only offsets and hashes
   are shuffled. A window with a unique anchor cannot be a duplicate.
2. Fetch the bytes of the remaining segments, once per distinct segment.
3. Put all segments with the same anchor into one block, and find repeated windows by interval
   expansion on the block's Burrows-Wheeler transform.
4. Split skewed anchors that have too many distinct segments (e.g. around a widely quoted passage)
   by repeating these steps on their segments with longer anchors. The longest anchor is the window
   itself, at which point all of an anchor's segments are identical.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlift.llm.anchors import split_segments
from starlift.llm.batches import TextBatch, ship_library, chunk_ranges
from starlift.llm.burrows_wheeler import MAX_BLOCK_BYTES, find_repeated_windows
from starlift.llm.documents import (
    ID,
    KEY,
    join_on_row_key,
    let,
    merge_spans,
    row_key,
    text_bytes,
)
from starlift.operators.lookup import materialize_keyed, lookup, semi_join
from starlift.session import stage

BLOCK_BYTES = 256 * 1024
_DIGEST_BYTES = 16

_SEGMENTS_SCHEMA = (
    f"{KEY} binary, start int, length int, weight int, anchor bigint, digest binary"
)
_REPEATS_SCHEMA = "digest binary, first int, last int"


def remove_repeats(
    docs: DataFrame, min_length: int = 400, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, ``removed_spans`` and ``kept_bytes``.

    A byte is removed if it is part of a ``min_length``-byte substring that also occurs elsewhere in
    the input, including within the same text or overlapping itself. All occurrences are removed.
    Spans are the maximal removed ranges, as (start, end) UTF-8 byte offsets. They may split a
    character, so decode ``kept_bytes`` leniently. ``block_bytes`` limits the index size per task
    and doesn't affect the result.

    Null and empty texts have no kept or removed bytes, and long texts are not truncated. A
    duplicate row counts as a second occurrence, so the text is removed from both rows. Returns one
    row per input row, including those with null or duplicate ids. Other columns are ignored.
    """
    if not 1 <= min_length <= block_bytes <= MAX_BLOCK_BYTES // 2:
        raise ValueError(
            f"1 <= min_length <= block_bytes <= {MAX_BLOCK_BYTES // 2} must hold"
        )
    ship_library(docs.sparkSession)
    texts = docs.select(
        ID, row_key(), text_bytes().alias("content"), F.lit(1).alias("weight")
    )
    anchor_lengths = {
        -(-min_length // 3),
        min_length + 1 - math.isqrt(min_length),
        min_length,
    }
    repeats = _find_repeated_spans(
        texts.drop(ID), min_length, sorted(anchor_lengths), block_bytes
    )
    spans = (
        repeats.distinct().groupBy(KEY).agg(merge_spans("start", "end").alias("spans"))
    )
    removed_spans = F.coalesce("spans", F.array())
    return join_on_row_key(texts, spans).select(
        ID,
        F.length("content").cast("bigint").alias("n_bytes"),
        removed_spans.alias("removed_spans"),
        _remove_spans(F.col("content"), removed_spans).alias("kept_bytes"),
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_lengths: Sequence[int], block_bytes: int
) -> DataFrame:
    """Return (``row_key``, ``start``, ``end``) spans that together cover all repeated windows.

    ``texts`` has ``row_key``, ``content`` and ``weight`` columns. The weight is 2 if the row
    represents multiple occurrences.
    """
    segmenter = partial(_segment_batches, window=window, anchor_bytes=anchor_lengths[0])
    segments = stage(
        texts.mapInArrow(segmenter, f"{_SEGMENTS_SCHEMA}, may_overlap boolean")
    )
    occurrences = F.sum(F.col("weight") + F.col("may_overlap").cast("int"))
    shared = (
        segments.groupBy("anchor")
        .agg(occurrences.alias("n"))
        .where("n > 1")
        .select("anchor")
    )
    segments = stage(
        semi_join(segments.drop("may_overlap"), materialize_keyed(shared, "anchor"))
    )

    distinct_segments = segments.groupBy("anchor", "digest", "length").agg(
        F.least(F.sum("weight"), F.lit(2)).cast("int").alias("weight"),
        F.min(F.struct(KEY, "start")).alias("source"),
    )
    distinct_segments = stage(
        distinct_segments.select("anchor", "digest", "length", "weight", "source.*")
    )
    candidates = _fetch_segment_content(texts, distinct_segments)
    anchor_sizes = distinct_segments.groupBy("anchor").agg(
        F.sum("length").alias("excess")
    )
    skewed_anchors = materialize_keyed(
        anchor_sizes.where(F.col("excess") > block_bytes), "anchor"
    )
    if len(anchor_lengths) == 1 or not skewed_anchors.size:
        matches = _find_segment_repeats(candidates, window, block_bytes)
    else:
        candidates = lookup(stage(candidates), skewed_anchors)
        skewed = candidates.where("excess > 0").selectExpr(
            f"digest AS {KEY}", "content", "weight"
        )
        spans = _find_repeated_spans(
            stage(skewed.distinct()), window, anchor_lengths[1:], block_bytes
        )
        matches = _find_segment_repeats(
            candidates.where(F.isnull("excess")), window, block_bytes
        ).union(spans.groupBy(KEY).agg(F.min("start"), F.max("end") - window))
    repeated = lookup(segments, materialize_keyed(matches, "digest")).where(
        F.isnotnull("first")
    )
    return repeated.selectExpr(
        KEY, "start + first AS start", f"start + last + {window} AS end"
    )


def _segment_batches(batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int):
    for batch in batches:
        row_offset = 0
        for texts in TextBatch.of(batch["content"]).chunks():
            text_indices, starts, ends, anchors = split_segments(
                texts, window, anchor_bytes
            )
            data = texts.data.tobytes()
            segments = [
                data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ]
            digests = [
                hashlib.sha256(segment).digest()[:_DIGEST_BYTES] for segment in segments
            ]
            may_overlap = [_may_overlap(segment, window) for segment in segments]
            yield pa.record_batch(
                {
                    KEY: batch[KEY].take(row_offset + text_indices),
                    "start": (starts - texts.bounds[text_indices]).astype(np.int32),
                    "length": (ends - starts).astype(np.int32),
                    "weight": batch["weight"].take(row_offset + text_indices),
                    "anchor": anchors,
                    "digest": pa.array(digests, pa.binary()),
                    "may_overlap": pa.array(may_overlap, pa.bool_()),
                }
            )
            row_offset += len(texts.bounds) - 1


def _may_overlap(segment: bytes, window: int) -> bool:
    """Check whether a segment could contain two identical windows.

    If it does, the bytes shared by all of its windows must occur again in the segment.
    """
    last_start = len(segment) - window
    return segment.find(segment[last_start:window], last_start + 1) >= 0


def _fetch_segment_content(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Extract the ``content`` of each distinct segment from one of the texts that contain it."""
    ranges = F.collect_list(F.struct("anchor", "digest", "weight", "start", "length"))
    sources = join_on_row_key(
        texts, segments.groupBy(KEY).agg(ranges.alias("wanted")), "inner"
    )

    def extract(content: Column) -> Column:
        return F.transform(
            "wanted",
            lambda seg: seg.withField(
                "content", content.substr(seg["start"] + 1, seg["length"])
            ),
        )

    return sources.select(F.inline_outer(let(F.col("content"), extract))).drop(
        "start", "length"
    )


def _find_segment_repeats(
    segments: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return the ``first`` and ``last`` repeated window offsets for each segment that has any.

    All windows in a segment overlap, so these two cover every window between them.
    """
    segment_set = F.collect_set(F.struct("digest", "weight", "content")).alias(
        "segments"
    )
    groups = segments.groupBy("anchor").agg(segment_set).select("segments")
    return groups.mapInArrow(
        partial(_search_batches, window=window, block_bytes=block_bytes),
        _REPEATS_SCHEMA,
    )


def _search_batches(batches: Iterator[pa.RecordBatch], window: int, block_bytes: int):
    for batch in batches:
        groups = batch["segments"]
        offsets = TextBatch.of(groups.values.field("content")).bounds[
            groups.offsets.to_numpy()
        ]
        for start, end in chunk_ranges(offsets, block_bytes):
            yield _search_block(groups[start:end].flatten(), window)


def _search_block(segments: pa.StructArray, window: int) -> pa.RecordBatch:
    data, offsets = TextBatch.of(segments.field("content"))
    lengths = np.diff(offsets)
    is_window_start = np.arange(len(data)) <= np.repeat(offsets[1:] - window, lengths)
    weights = np.repeat(segments.field("weight").to_numpy(), lengths) * is_window_start
    repeat_starts = np.flatnonzero(find_repeated_windows(data, weights, window))
    ranges = np.searchsorted(repeat_starts, offsets)
    matched = np.flatnonzero(np.diff(ranges))
    return pa.record_batch(
        {
            "digest": segments.field("digest").take(matched),
            "first": (repeat_starts[ranges[matched]] - offsets[matched]).astype(
                np.int32
            ),
            "last": (repeat_starts[ranges[matched + 1] - 1] - offsets[matched]).astype(
                np.int32
            ),
        }
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return ``content`` with the given byte spans removed.

    ``array_join`` only accepts strings, but doesn't validate their bytes, so the casts are safe.
    """

    def concat_gaps(content: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(content)))
        gaps = F.zip_with(
            starts, ends, lambda a, b: content.substr(a + 1, b - a).cast("string")
        )
        return F.array_join(gaps, "").cast("binary")

    return let(content, concat_gaps)
