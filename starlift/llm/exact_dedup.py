"""Exact deduplication using counting quotient filters and byte-for-byte verification.

Each partition builds a counting filter per slice of the fingerprint range, and each slice's filters
are merged in one task. Texts whose fingerprint occurs once are unique and skip verification. The
rest are grouped by their bytes, so fingerprint collisions affect performance but not correctness.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlift.llm.batches import ship_library
from starlift.llm.documents import ID, TEXT, text_bytes, row_struct
from starlift.llm.quotient_filter import CountingQuotientFilter
from starlift.operators.lookup import KeyedTable, materialize_keyed, lookup, semi_join
from starlift.session import stage

# Approximate upper bound on entries per filter, in both the build and merge tasks.
FILTER_ENTRIES = 1 << 20
MIN_SLICE_BITS = 4


def exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``sha256`` for each document.

    Texts are compared byte for byte in full, with null treated as empty. Exactly one row per group
    is kept: the one with the largest id, with ties broken arbitrarily. A null id is kept only if
    all ids in its group are null. Other columns are ignored. Lowering ``fingerprint_bits`` gives
    smaller filters and more comparisons without changing the result.
    """
    fingerprint = _fingerprint(fingerprint_bits)
    digest = F.unhex(F.sha2(text_bytes(), 256)).alias("sha256")
    hashed_docs = stage(docs.select(ID, fingerprint, digest))
    duplicate_fingerprints = find_duplicate_fingerprints(hashed_docs, fingerprint_bits)
    unique_docs = lookup(hashed_docs, duplicate_fingerprints).where(F.isnull("count"))
    unique_docs = unique_docs.selectExpr(
        ID, f"{ID} AS keep_id", "1L AS group_size", "true AS kept", "sha256"
    )

    candidates = semi_join(docs.select(ID, fingerprint, TEXT), duplicate_fingerprints)
    precedence = F.struct(ID, F.monotonically_increasing_id().alias("row")).alias(
        "precedence"
    )
    candidates = stage(candidates.select(ID, "fingerprint", TEXT, digest, precedence))
    groups = candidates.groupBy(
        "fingerprint", "sha256", text_bytes().alias("content")
    ).agg(F.max("precedence").alias("keeper"), F.count("*").alias("group_size"))
    members = lookup(
        candidates.drop(TEXT),
        materialize_keyed(groups.drop("content"), "fingerprint", "sha256"),
    )
    canonical = F.col("keeper")
    members = members.withColumns(
        {"keep_id": canonical[ID], "kept": canonical == F.col("precedence")}
    )
    return unique_docs.unionByName(members.select(unique_docs.columns))


def drop_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, leaving the columns unchanged.

    Ties between rows with the same text and id are broken by a hash of the full row.
    """
    fingerprint = _fingerprint(fingerprint_bits)
    duplicate_fingerprints = find_duplicate_fingerprints(
        stage(docs.select(fingerprint)), fingerprint_bits
    )
    joined = lookup(docs.select(row_struct(), fingerprint), duplicate_fingerprints)
    unique_docs = joined.where(F.isnull("count")).select("row")
    candidates = joined.where(F.isnotnull("count")).select(
        "row", f"row.{ID}", f"row.{TEXT}"
    )
    precedence = F.struct(ID, F.xxhash64(F.col("row").cast("string")))
    deduplicated = candidates.groupBy(text_bytes()).agg(
        F.max_by("row", precedence).alias("row")
    )
    return unique_docs.union(deduplicated.select("row")).select("row.*")


def find_duplicate_fingerprints(df: DataFrame, bits: int) -> KeyedTable:
    """Return each duplicated ``fingerprint`` in the materialized ``df``, with its ``count``."""
    ship_library(df.sparkSession)
    slice_bits = min(
        bits - 1, max(MIN_SLICE_BITS, (df.count() // FILTER_ENTRIES).bit_length())
    )
    build_fn = partial(_build_filters, bits=bits - slice_bits)
    filters = df.select("fingerprint").mapInArrow(
        build_fn, "slice bigint, filter binary"
    )
    duplicates = filters.groupBy("slice").applyInArrow(
        _merge_and_find_duplicates, "fingerprint bigint, count bigint"
    )
    return materialize_keyed(duplicates, "fingerprint")


def _fingerprint(bits: int) -> Column:
    if not 2 <= bits <= 64:
        raise ValueError("a fingerprint has from 2 to 64 bits")
    return F.shiftrightunsigned(F.xxhash64(text_bytes()), 64 - bits).alias(
        "fingerprint"
    )


def _build_filters(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    """Build a partition's filters. The low ``bits`` bits are stored; the rest form the slice id."""
    for fingerprints in _iter_sorted_chunks(batches):
        slice_ids, starts = np.unique(fingerprints >> bits, return_index=True)
        fingerprints &= (1 << bits) - 1
        filters = [
            CountingQuotientFilter.of(fingerprints[start:end], bits).to_bytes()
            for start, end in pairwise([*starts, len(fingerprints)])
        ]
        yield pa.record_batch({"slice": slice_ids.astype(np.int64), "filter": filters})


def _iter_sorted_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield a partition's fingerprints in sorted chunks of about ``FILTER_ENTRIES``."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy().view(np.uint64))
        count += len(batch)
        if count >= FILTER_ENTRIES:
            yield np.sort(np.concatenate(buffer))
            buffer, count = [], 0
    if count:
        yield np.sort(np.concatenate(buffer))


def _merge_and_find_duplicates(filters: pa.Table) -> pa.Table:
    """Merge one slice's filters and return the duplicated fingerprints with their counts."""
    serialized = filters["filter"].to_pylist()
    merged = CountingQuotientFilter.merged(
        list(map(CountingQuotientFilter.from_bytes, serialized))
    )
    fingerprints, counts = merged.entries()
    fingerprints |= filters["slice"][0].as_py() << (
        merged.quotient_bits + merged.remainder_bits
    )
    return pa.table(
        {
            "fingerprint": fingerprints[counts > 1].view(np.int64),
            "count": counts[counts > 1],
        }
    )
