"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Manku, Jain
and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007). If two fingerprints differ in at
most d bits and are split into d + k blocks, at least k blocks match exactly. Joining on every
combination of k blocks therefore puts them in a common bucket, where their Hamming distance is
verified. Oversized buckets are split recursively on the remaining bits, which bounds the bucket
size without losing any edges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starlift.llm.batches import TextBatch, map_texts, chunk_ranges, iter_word_chunks
from starlift.llm.documents import (
    ID,
    KEY,
    join_on_row_key,
    row_key,
    row_struct,
    text_or_empty,
)
from starlift.operators.components import connected_components
from starlift.operators.lookup import materialize_keyed, lookup
from starlift.session import create_local_df, stage

HASH_SEED = 42

# Number of blocks in a bucket key. At a distance of 2, this gives 10 tables with 38-bit keys, so
# collisions are rare even among tens of billions of unrelated fingerprints.
KEY_BLOCKS = 3
BUCKET_LIMIT = 2048

_MEMBERS_PER_CHUNK = 1 << 15


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    Text is split on ASCII whitespace, with A-Z lowercased. Each of the 64 fingerprint bits is set
    if it is set in the XXH64 hash of more than half of the full text's shingles. A text with fewer
    than ``shingle_words`` words forms one shingle. Null or blank text has fingerprint 0, which is
    matched like any other. Documents are connected if their Hamming distance is at most
    ``max_distance``, and each component is identified by its smallest non-null id. Returns one row
    per input row, including duplicates. Other columns are ignored.
    """
    rows = _compute_fingerprints(docs, shingle_words)
    members, components = _assign_components(rows, max_distance, bucket_limit)
    return lookup(members, materialize_keyed(components.drop("keeper"), "root")).select(
        ID,
        "fingerprint",
        F.coalesce("component_id", ID).alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Keep one row per ``near_duplicates`` component, with its columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by hash.
    """
    rows = _compute_fingerprints(docs, shingle_words)
    members, components = _assign_components(rows, max_distance, bucket_limit)
    candidates = lookup(
        members, materialize_keyed(components.select("root", "keeper"), "root")
    )
    keep_flags = candidates.where(F.isnotnull("keeper")).selectExpr(
        KEY, f"keeper = {KEY} AS stays"
    )
    flagged_docs = join_on_row_key(
        docs.select(row_struct(), row_key()), keep_flags.distinct()
    )
    canonical_row = F.max_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
        "row"
    )
    canonical_docs = flagged_docs.where("stays").groupBy(KEY).agg(canonical_row)
    unique_docs = flagged_docs.where(F.isnull("stays"))
    return unique_docs.select("row").union(canonical_docs.select("row")).select("row.*")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def fingerprint_batch(texts: TextBatch) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in texts.strings()], pa.int64()
        )

    fingerprint = map_texts(
        docs.sparkSession, text_or_empty(), fingerprint_batch, "bigint"
    )
    return stage(docs.select(ID, row_key(), fingerprint.alias("fingerprint")))


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer."""
    bit_sums, count = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
        bit_sums += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        count += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_sums > count).tobytes(), "big", signed=True
    )


def _iter_shingle_chunks(text: bytes, width: int) -> Iterator[Iterable[bytes]]:
    words, count = [], 0
    for chunk in iter_word_chunks(text):
        words, count = words[max(len(words) - width + 1, 0) :] + chunk, count + len(
            chunk
        )
        yield map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    if 0 < count < width:
        yield [b" ".join(words)]


def _assign_components(
    rows: DataFrame, max_distance: int, bucket_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their component's ``root`` fingerprint, and the multi-row components."""
    edges = find_near_duplicate_edges(
        rows.select("fingerprint").distinct(), max_distance, bucket_limit
    )
    roots = connected_components(edges, "fingerprint", "other").toDF(
        "fingerprint", "root"
    )
    members = lookup(rows, materialize_keyed(roots, "fingerprint"))
    members = stage(members.withColumn("root", F.coalesce("root", "fingerprint")))
    components = members.groupBy("root").agg(
        F.min(ID).alias("component_id"),
        F.count("*").alias("component_size"),
        F.min(F.struct(F.isnull(ID), ID, KEY))[KEY].alias("keeper"),
    )
    return members, components.where("component_size > 1")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return (``fingerprint``, ``other``) edges that span the near-duplicate components.

    The edges give exactly the same components as all pairs within ``max_distance`` would. The
    fingerprints must be distinct. Each bucket emits fewer edges than it has members.
    """
    if not 0 <= max_distance < 32 or bucket_limit < 2**max_distance:
        raise ValueError(
            "the distance must be from 0 to 31, and a bucket must hold 2 ** distance"
        )
    spark = fingerprints.sparkSession
    key_cols = ["mask", "blocks"]
    pending, masks, edges = stage(fingerprints).withColumn("parent", F.lit(0)), [0], []
    while masks:
        # The tables depend only on the distance: a few for each table with an oversized bucket.
        tables = [
            (mask, child) for mask in masks for child in block_masks(mask, max_distance)
        ]
        tables = F.broadcast(
            create_local_df(spark, tables, "parent bigint, mask bigint")
        )
        entries = pending.join(tables, "parent").selectExpr(
            "mask", "fingerprint & mask AS blocks", "fingerprint"
        )
        if edges:
            entries = stage(entries.distinct())
        sizes = materialize_keyed(
            entries.groupBy(*key_cols).count().where("count > 1"), *key_cols
        )
        entries = lookup(entries, sizes)
        oversized = F.col("count") > bucket_limit
        buckets = (
            entries.where(~oversized)
            .groupBy(*key_cols)
            .agg(F.collect_list("fingerprint"))
        )
        verify = partial(_verify_buckets, max_distance=max_distance)
        edges.append(
            buckets.drop(*key_cols).mapInArrow(
                verify, "fingerprint bigint, other bigint"
            )
        )
        pending = entries.where(oversized).selectExpr("mask AS parent", "fingerprint")
        masks = [
            mask
            for (mask,) in sizes.rows.where(oversized)
            .select("mask")
            .distinct()
            .collect()
        ]
    return reduce(DataFrame.union, edges)


def block_masks(base_mask: int, max_distance: int) -> list[int]:
    """Extend ``base_mask`` with each combination of unused blocks that may match exactly."""
    bits = [
        -(1 << 63) if bit == 63 else 1 << bit
        for bit in range(64)
        if not base_mask >> bit & 1
    ]
    num_blocks = min(len(bits), max_distance + KEY_BLOCKS)
    blocks = [sum(bits[i::num_blocks]) for i in range(num_blocks)]
    return [
        base_mask + sum(subset)
        for subset in combinations(blocks, num_blocks - max_distance)
    ]


def _verify_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = batch.column(0)
        for start, end in chunk_ranges(buckets.offsets.to_numpy(), _MEMBERS_PER_CHUNK):
            members = buckets[start:end].flatten().to_numpy()
            sizes = buckets[start:end].value_lengths().to_numpy()
            roots = _find_bucket_roots(members.view(np.uint64), sizes, max_distance)
            linked = np.flatnonzero(roots != np.arange(len(members)))
            yield pa.record_batch(
                {"fingerprint": members[linked], "other": members[roots[linked]]}
            )


def _find_bucket_roots(
    members: np.ndarray, sizes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Map each member of the flattened buckets to the lowest index in its in-bucket component."""
    ends = np.repeat(np.cumsum(sizes), sizes)
    roots = np.arange(len(members))
    left = np.arange(len(members))
    for offset in range(1, sizes.max()):
        left = left[left + offset < ends[left]]
        matches = left[
            np.bitwise_count(members[left] ^ members[left + offset]) <= max_distance
        ]
        while len(matches := matches[roots[matches] != roots[matches + offset]]):
            left_roots = roots[matches]
            right_roots = roots[matches + offset]
            roots[np.maximum(left_roots, right_roots)] = np.minimum(
                left_roots, right_roots
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return roots
