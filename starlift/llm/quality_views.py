"""Feature extraction for the content and metadata views used by the quality classifiers."""

from __future__ import annotations

import operator
import string
import zlib
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starlift.llm.batches import CHUNK_BYTES, TextBatch, iter_word_chunks

# Byte classes. The first is the default for unlisted bytes, such as lowercase and non-ASCII letters.
_BYTE_CLASSES = (
    "",
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES)
            if chr(byte) in members
        ),
        0,
    )
    for byte in range(256)
)
_NUM_CLASS_PAIRS = len(_BYTE_CLASSES) ** 2
_WORD_LENGTH_BUCKETS = 16
_WORD_HASH_BUCKETS = 64
_NUM_WORD_FEATURES = _WORD_LENGTH_BUCKETS + _WORD_HASH_BUCKETS + 3
_NUM_LAYOUT_FEATURES = 3

NUM_CONTENT_FEATURES = _NUM_CLASS_PAIRS + _NUM_WORD_FEATURES + _NUM_LAYOUT_FEATURES
NUM_METADATA_FEATURES = 256


def content_view(texts: TextBatch) -> pa.Array:
    """Compute content features over each full text, quantized to one byte per feature.

    Each feature is the square root of a ratio, scaled to 0-255. The ratios cover byte class
    bigrams, word lengths, hashed words and repetition.
    """
    ratios = np.array([_compute_content_ratios(text) for text in texts.strings()])
    quantized = np.rint(255 * np.sqrt(ratios)).astype(np.uint8)
    return pa.array(map(bytes, quantized), pa.binary())


def _compute_content_ratios(text: bytes) -> np.ndarray:
    """Compute the content feature ratios for one text.

    Very long texts are processed in chunks, so repeated words are only detected within a chunk.
    """
    bigram_counts = np.zeros(_NUM_CLASS_PAIRS)
    for start in range(0, len(text), CHUNK_BYTES):
        chunk = text[start : start + CHUNK_BYTES + 1]
        classes = np.frombuffer(chunk.translate(_BYTE_TO_CLASS), np.uint8)
        bigram_counts += np.bincount(
            classes[:-1] * len(_BYTE_CLASSES) + classes[1:], minlength=_NUM_CLASS_PAIRS
        )
    word_features = sum(
        map(_word_counts, iter_word_chunks(text)), np.zeros(_NUM_WORD_FEATURES)
    )
    word_count = word_features[:_WORD_LENGTH_BUCKETS].sum()
    lines = text.splitlines()
    word_features = np.append(word_features, [1, min(len(lines), word_count)])
    duplicate_line_ratio = (len(lines) - len(set(lines))) / (len(lines) + 1)
    return np.concatenate(
        [
            bigram_counts / (len(text) + 1),
            word_features / (word_count + 1),
            [duplicate_line_ratio],
        ]
    )


def _word_counts(words: list[bytes]) -> np.ndarray:
    """Return word counts by length and by hash bucket, followed by three repetition counts.

    These are total repeats, repeats of the most frequent word, and consecutive repeats.
    """
    frequencies = Counter(words)
    counts = np.fromiter(frequencies.values(), np.int64, len(frequencies))
    lengths = (
        np.fromiter(map(len, frequencies), np.int64, len(frequencies)).clip(
            max=_WORD_LENGTH_BUCKETS
        )
        - 1
    )
    buckets = (
        np.fromiter(map(zlib.crc32, frequencies), np.int64, len(frequencies))
        % _WORD_HASH_BUCKETS
    )
    consecutive_repeats = sum(map(operator.eq, words, words[1:]))
    return np.concatenate(
        [
            np.bincount(lengths, counts, _WORD_LENGTH_BUCKETS),
            np.bincount(buckets, counts, _WORD_HASH_BUCKETS),
            [
                len(words) - len(frequencies),
                counts.max(initial=1) - 1,
                consecutive_repeats,
            ],
        ]
    )


def metadata_view(fields: Sequence[Column], url: Column) -> Column:
    """Hash the metadata fields and URL tokens into an array of distinct feature indices."""
    url_tokens = F.split(F.regexp_replace(F.lower(url), "[0-9]+", "0"), "[^a-z0]+")
    field_tokens = [
        F.concat(F.lit(f"{i}="), field.cast("string")) for i, field in enumerate(fields)
    ]
    tokens = F.array_compact(
        F.concat(F.array(*field_tokens), F.coalesce(url_tokens, F.array()))
    )
    return F.array_distinct(
        F.transform(tokens, lambda token: F.pmod(F.hash(token), NUM_METADATA_FEATURES))
    )


def build_feature_matrices(
    content: pa.Array, metadata: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Convert both views to dense matrices with one row per document and values in [0, 1]."""
    multi_hot = np.zeros((len(metadata), NUM_METADATA_FEATURES), np.float32)
    row_indices = np.repeat(
        np.arange(len(metadata)), metadata.value_lengths().to_numpy()
    )
    multi_hot[row_indices, metadata.flatten().to_numpy()] = 1
    return (
        TextBatch.of(content).data.reshape(-1, NUM_CONTENT_FEATURES) / np.float32(255),
        multi_hot,
    )
