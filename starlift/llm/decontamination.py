"""Detect benchmark contamination in documents using a prefix-filtered set similarity join.

See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008). Each
window of a benchmark item is a set of n shingles. A passage containing k of them must contain at
least one of any n - k + 1, so the join uses only that prefix, taking the shingles that are rarest
in the corpus. Each join match gives a candidate start position. Candidates are dropped if the
document is too short or the window is out of bounds; the rest are verified by comparing words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlift.llm.batches import TextBatch, WordBatch, map_texts
from starlift.llm.documents import (
    ID,
    KEY,
    join_on_row_key,
    let,
    merge_spans,
    row_key,
    valid_utf8_text,
    exclude_documents,
)
from starlift.operators.lookup import materialize_keyed, lookup
from starlift.session import checkpoint_with_metrics, stage

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A bitmap of the benchmark's shingles filters out non-matching shingles map-side.
# It is capped at 32 MiB, so larger benchmarks send more false positives to the join.
BITMAP_BITS_PER_SHINGLE = 1024
MAX_BITMAP_WORDS = 1 << 22

_SHINGLES_SCHEMA = (
    "struct<n_words: bigint, shingles: array<struct<place: int, token: bigint>>>"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2 ** 64 divided by the golden ratio


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for detecting benchmark contamination.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches an equal-length passage with at least ``min_containment`` of its shingles at the same
    positions. At 1 the words must match exactly, and ``shingle_words`` only affects performance.
    """

    window_words: int = 10
    shingle_words: int = 5
    min_containment: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "lengths must be positive, and the containment above 0 and at most 1"
            )

    def shingle_count(self, length: Column) -> Column:
        return F.greatest(length - self.shingle_words + 1, F.lit(1))

    def needed(self, length: Column) -> Column:
        threshold = self.shingle_count(length) * self.min_containment
        return F.greatest(F.ceil(threshold - 1e-9), F.lit(1))


def find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_spans`` and ``item_ids`` for each document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased. Spans are the merged word ranges of
    matching windows, as zero-based (start, end) pairs. Their item ids are deduplicated and sorted.

    In both tables, null and empty texts have no words, and long texts are not truncated. An item
    with a null id produces hits but is omitted from ``item_ids``. Each document row produces one
    output row, even if its id is null or duplicated. Other columns are ignored.
    """
    word_counts, hits = _find_contamination(docs, benchmark, overlap)
    hit_cols = (
        F.coalesce(name, F.array()).alias(name) for name in ("hit_spans", "item_ids")
    )
    return join_on_row_key(word_counts, hits).select(ID, "n_words", *hit_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents flagged by ``find_benchmark_hits``, leaving the columns unchanged."""
    return exclude_documents(docs, _find_contamination(docs, benchmark, overlap)[1])


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return word counts for all documents and hits for the contaminated ones."""
    spark = docs.sparkSession
    width = F.least("length", F.lit(overlap.shingle_words))
    windows, metrics = checkpoint_with_metrics(
        _windows(benchmark, overlap.window_words),
        widths=F.collect_set(width),
        shingles=F.sum(overlap.shingle_count(F.col("length"))),
    )
    shingle_fn = partial(_compute_shingles, widths=sorted(metrics["widths"]))
    window_shingles = map_texts(spark, F.col("phrase"), shingle_fn, _SHINGLES_SCHEMA)[
        "shingles"
    ]
    tokens = stage(windows.select("phrase", "length", F.inline_outer(window_shingles)))
    bitmap = _build_bitmap_filter(tokens, metrics["shingles"] or 0)

    doc_shingles = map_texts(
        spark, valid_utf8_text(), partial(shingle_fn, sieve=bitmap), _SHINGLES_SCHEMA
    )
    shingled_docs = stage(
        docs.select(ID, row_key(), doc_shingles.alias("found")).select(
            ID, KEY, "found.*"
        )
    )
    probes = shingled_docs.select(KEY, "n_words", F.inline("shingles"))
    candidates = _find_candidates(probes, _build_prefix_index(tokens, probes, overlap))
    matches = stage(_verify_candidates(docs, candidates, overlap))
    matches = lookup(matches, materialize_keyed(windows, "phrase"))
    hits = matches.groupBy(KEY).agg(
        merge_spans("start", F.col("start") + F.col("length")).alias("hit_spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    return shingled_docs.select(ID, KEY, "n_words"), hits


def _extract_words() -> Column:
    lowercased = F.translate(valid_utf8_text(), _UPPER_CASE, _UPPER_CASE.lower())
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the ``phrase``, ``length`` and ``item_ids`` of each distinct sliding window."""

    def build_phrases(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda pos: F.array_join(F.slice(words, pos, window_words), " ")
        )

    items = benchmark.select(
        "item_id", F.explode_outer(let(_extract_words(), build_phrases)).alias("phrase")
    )
    windows = items.where(F.col("phrase") != "").groupBy("phrase")
    length = F.size(F.split("phrase", " ")).alias("length")
    return windows.agg(length, F.collect_set("item_id").alias("item_ids"))


def _build_bitmap_filter(tokens: DataFrame, num_shingles: int) -> Broadcast[np.ndarray]:
    """Build and broadcast a bitmap with each token's bit set. Its size is a power of two."""
    size = min(
        MAX_BITMAP_WORDS,
        1 << (num_shingles * BITMAP_BITS_PER_SHINGLE // 64).bit_length(),
    )
    grouped = tokens.groupBy(F.expr(f"(token >> 6) & {size - 1}").alias("word"))
    bitmasks = grouped.agg(
        F.expr("bit_or(shiftleft(1L, int(token & 63)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(size, np.int64)
    bitmap[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return tokens.sparkSession.sparkContext.broadcast(bitmap)


def _build_prefix_index(
    tokens: DataFrame, probes: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Build an inverted index from ``token`` to ``windows`` over each window's rarest tokens."""
    frequencies = materialize_keyed(probes.groupBy("token").count(), "token")
    by_frequency = Window.partitionBy("phrase").orderBy(
        F.asc_nulls_first("count"), "token", "place"
    )
    ranked = lookup(tokens, frequencies).withColumn(
        "rank", F.row_number().over(by_frequency)
    )
    length = F.col("length")
    prefix_length = overlap.shingle_count(length) - overlap.needed(length) + 1
    prefixes = ranked.where((F.col("rank") <= prefix_length) & F.isnotnull("count"))
    window = F.struct("phrase", "length", F.col("place").alias("offset"))
    return prefixes.groupBy("token").agg(F.collect_list(window).alias("windows"))


def _find_candidates(probes: DataFrame, prefix_index: DataFrame) -> DataFrame:
    """Return the candidate windows and their start positions for each document."""
    joined = lookup(probes, materialize_keyed(prefix_index, "token")).select(
        "*", F.inline("windows")
    )
    start = F.col("place") - F.col("offset")
    long_enough = F.col("n_words") >= F.col("length")
    in_bounds = start.between(0, F.col("n_words") - F.col("length"))
    candidates = F.collect_set(F.struct(start.alias("start"), "phrase")).alias(
        "candidates"
    )
    return joined.where(long_enough & in_bounds).groupBy(KEY).agg(candidates)


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return ``row_key``, ``start`` and ``phrase`` for candidates that match the actual words."""

    def meets_containment(passage: Column, window: Column) -> Column:
        def shingle_matches(pos: Column) -> Column:
            width = overlap.shingle_words
            return F.slice(passage, pos, width) == F.slice(window, pos, width)

        positions = F.sequence(F.lit(1), overlap.shingle_count(F.size(window)))
        return F.size(F.filter(positions, shingle_matches)) >= overlap.needed(
            F.size(window)
        )

    def filter_candidates(words: Column) -> Column:
        return F.filter(
            "candidates",
            lambda candidate: let(
                F.split(candidate["phrase"], " "),
                lambda window: meets_containment(
                    F.slice(words, candidate["start"] + 1, F.size(window)), window
                ),
            ),
        )

    candidate_docs = join_on_row_key(
        docs.select(row_key(), "text"), candidates, "inner"
    )
    matches = candidate_docs.select(
        KEY, F.inline_outer(let(_extract_words(), filter_candidates))
    )
    return matches.where(F.isnotnull("phrase")).distinct()


def _compute_shingles(
    texts: TextBatch, widths: Sequence[int], sieve: Broadcast[np.ndarray] | None = None
) -> pa.Array:
    """Return each text's word count and the positions and hashes of its shingles.

    For documents, emit shingles of all ``widths`` that pass the bitmap filter ``sieve``. For
    benchmark windows (``sieve`` is None), emit only shingles of the largest width that fits.
    """
    words = WordBatch.of(texts)
    word_counts = np.diff(words.firsts)
    word_hashes = hashes = _hash_words(words.spelling)
    starts = [np.empty(0, np.int64)]
    tokens = [np.empty(0, np.int64)]
    for width in range(1, max(widths, default=0) + 1):
        if width > 1:
            hashes = _mix_hashes(hashes[:-1]) + word_hashes[width - 1 :]
        if width not in widths:
            continue
        candidates = (
            np.arange(len(hashes))
            if sieve is None
            else _probe_bitmap_filter(hashes, sieve.value)
        )
        text_idx = np.searchsorted(words.firsts, candidates, "right") - 1
        is_valid = candidates + width <= words.firsts[text_idx + 1]
        if sieve is None:
            is_valid &= np.minimum(word_counts[text_idx], max(widths)) == width
        starts.append(candidates[is_valid])
        tokens.append(hashes[candidates[is_valid]].view(np.int64))
    order = np.argsort(np.concatenate(starts), kind="stable")
    starts = np.concatenate(starts)[order]
    tokens = np.concatenate(tokens)[order]
    offsets = np.searchsorted(starts, words.firsts)
    positions = (starts - np.repeat(words.firsts[:-1], np.diff(offsets))).astype(
        np.int32
    )
    shingles = pa.StructArray.from_arrays([positions, tokens], ["place", "token"])
    shingle_lists = pa.ListArray.from_arrays(offsets, shingles)
    return pa.StructArray.from_arrays(
        [word_counts, shingle_lists], ["n_words", "shingles"]
    )


def _hash_words(words: TextBatch) -> np.ndarray:
    """Hash each word's length and first and last eight bytes. Filtering tolerates collisions."""
    padded = np.append(words.data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts = words.bounds[:-1]
    lengths = np.diff(words.bounds)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    head = uint64_view[starts] << excess_bits >> excess_bits
    tail = uint64_view[starts + np.maximum(lengths - 8, 0)] << excess_bits
    return _mix_hashes(
        _mix_hashes(_mix_hashes(head) + tail) + lengths.astype(np.uint64)
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> 32)


def _probe_bitmap_filter(hashes: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    tokens = hashes.view(np.int64)
    return np.flatnonzero(sieve[(tokens >> 6) & (len(sieve) - 1)] >> (tokens & 63) & 1)
