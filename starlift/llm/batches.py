"""Vectorized text processing inside Spark tasks, in chunks of bounded size."""

from __future__ import annotations

import io
import re
import threading
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import starlift
from starlift.session import create_scratch_folder
from starlift.sources import filesystem

CHUNK_BYTES = 2 * 1024 * 1024
BATCH_BYTES = 4_000_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_WORD_CHUNK_BYTES = 64 * 1024
_WHITE_SPACE = re.compile(rb"\s")

# Words are runs of ASCII letters, digits and non-ASCII characters. All other bytes map to zero.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


class TextBatch(NamedTuple):
    """Concatenated byte strings, where string ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Create a view of an Arrow string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def strings(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.bounds.tolist())
        )

    def chunks(self) -> Iterator[TextBatch]:
        """Yield the strings in chunks of up to ``CHUNK_BYTES``. A longer one gets its own chunk."""
        for start, end in chunk_ranges(self.bounds, CHUNK_BYTES):
            bounds = self.bounds[start : end + 1]
            yield TextBatch(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def cut(self, boundary_pattern: re.Pattern[bytes]) -> tuple[TextBatch, np.ndarray]:
        """Split strings into parts ending at the first ``boundary_pattern`` after ``CHUNK_BYTES``.

        Returns the parts and ``part_offsets``, where string ``i`` consists of the parts from
        ``part_offsets[i]`` up to ``part_offsets[i + 1]``.
        """
        split_points = []
        for index in np.flatnonzero(np.diff(self.bounds) > CHUNK_BYTES):
            start, end = self.bounds[index : index + 2].tolist()
            while match := boundary_pattern.search(self.data, start + CHUNK_BYTES, end):
                start = match.start()
                split_points.append(start)
        bounds = np.insert(
            self.bounds, np.searchsorted(self.bounds, split_points), split_points
        )
        part_offsets = np.arange(len(self.bounds)) + np.searchsorted(
            split_points, self.bounds
        )
        return TextBatch(self.data, bounds), part_offsets


class WordBatch(NamedTuple):
    """The words of a batch of texts, with ASCII letters lowercased.

    Text ``i`` contains the words from ``firsts[i]`` up to ``firsts[i + 1]``. ``places`` holds each
    word's starting byte offset in the concatenated texts.
    """

    spelling: TextBatch
    places: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> WordBatch:
        normalized = np.frombuffer(
            texts.data.tobytes().translate(_WORD_TRANSLATION_TABLE), np.uint8
        )
        in_word = normalized != 0
        prev_in_word = np.concatenate([[False], in_word])
        prev_in_word[texts.bounds] = False
        is_word_start = in_word & ~prev_in_word[:-1]
        word_bytes = normalized[in_word]
        bounds = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
        offsets = np.flatnonzero(is_word_start)
        return cls(
            TextBatch(word_bytes, bounds),
            offsets,
            np.searchsorted(offsets, texts.bounds),
        )


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Lowercase ASCII letters, split on ASCII whitespace, and yield words in bounded-size lists."""
    start = 0
    while start < len(text):
        match = _WHITE_SPACE.search(text, start + _WORD_CHUNK_BYTES)
        end = match.start() if match else len(text)
        yield text[start:end].lower().split()
        start = end


def chunk_ranges(bounds: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges totalling at most ``max_size``, given the items' cumulative sizes.

    An oversized item gets its own range.
    """
    start = 0
    while start < len(bounds) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(bounds, int(bounds[start]) + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Explode items into ``counts`` parts; return each part's item index and position within it."""
    item_idx = np.repeat(np.arange(len(counts)), counts)
    return item_idx, np.arange(len(item_idx)) - (np.cumsum(counts) - counts)[item_idx]


def map_texts(
    spark: SparkSession,
    text: Column,
    func: Callable[[TextBatch], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func``, which returns one value per text in a chunk, to a column as an Arrow UDF.

    Several copies of each Arrow batch are held off-heap on the executor, so this sets
    ``BATCH_SETTING`` to the size of a few chunks unless the session already configures it.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)

    def map_chunks(column: pa.Array) -> pa.Array:
        # Workers are reused across tasks, and Arrow's default allocator would retain peak memory.
        pool = pa.system_memory_pool()
        pa.set_memory_pool(pool)
        results = pa.concat_arrays(
            [func(chunk) for chunk in TextBatch.of(column).chunks()]
        )
        pool.release_unused()
        return results

    return F.arrow_udf(map_chunks, return_type)(text.cast("binary"))


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so executors can import it without having it installed.

    If the package was itself imported from an archive, distribution is left to ``--py-files``.
    """
    package_dir = Path(starlift.__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{create_scratch_folder(spark, 'library')}/starlift-modules.zip"
        filesystem.create_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(filesystem.qualify_path(spark, path))
        _shipped_app_ids.add(sc.applicationId)
