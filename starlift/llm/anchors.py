"""Split texts into segments so that identical windows fall in segments with the same anchor.

A window's anchor (minimizer) is the minimum hash of its fixed-length substrings, so it depends only
on the window's bytes. See Roberts, Hayes, Hunt, Mount and Yorke, "Reducing storage requirements for
biological sequence comparison" (2004). Adjacent windows usually share an anchor and form a segment.
"""

from __future__ import annotations

import numpy as np

from starlift.llm.batches import TextBatch, spread

_WINDOWS_PER_CHUNK = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2 ** 64 divided by the golden ratio


def split_segments(
    texts: TextBatch, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, start and end offsets in ``texts.data``, and anchor.

    Every window of every text lies in exactly one segment. A segment is shorter than two windows.
    """
    change_offsets, anchors = _find_anchor_changes(texts.data, window, anchor_bytes)
    split_points = np.union1d(change_offsets, texts.bounds)
    starts = split_points[:-1]
    text_idx = np.searchsorted(texts.bounds, starts, "right") - 1
    stops = np.minimum(split_points[1:], texts.bounds[text_idx + 1] - window + 1)
    # One substring appears in at most this many windows; only periodic text keeps an anchor longer.
    max_windows = window - anchor_bytes + 1
    run_idx, segment_idx = spread(-(-np.maximum(stops - starts, 0) // max_windows))
    starts = starts[run_idx] + segment_idx * max_windows
    ends = np.minimum(starts + max_windows, stops[run_idx]) + window - 1
    return (
        text_idx[run_idx],
        starts,
        ends,
        anchors[np.searchsorted(change_offsets, starts, "right") - 1],
    )


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the offsets and anchors of windows whose anchor differs from the previous window's."""
    offsets = [np.empty(0, np.int64)]
    values = [np.empty(0, np.uint64)]
    prev_anchor = None
    for start in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK):
        chunk = data[start : start + _WINDOWS_PER_CHUNK + window - 1]
        anchors = _sliding_minimum(
            _rolling_hashes(chunk, anchor_bytes), window - anchor_bytes + 1
        )
        change_idx = np.flatnonzero(
            np.append(anchors[0] != prev_anchor, anchors[1:] != anchors[:-1])
        )
        offsets.append(start + change_idx)
        values.append(anchors[change_idx])
        prev_anchor = anchors[-1]
    return np.concatenate(offsets), np.concatenate(values).view(np.int64)


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position by combining the hashes of two halves."""
    span = 8 if length >= 8 else 1
    words = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=(1,))
    hashes = words.astype(np.uint64) * _HASH_MULTIPLIER
    while span < length:
        step = min(span, length - span)
        mixed = hashes[:-step] >> 29
        mixed ^= hashes[:-step]
        mixed += hashes[step:]
        mixed *= _HASH_MULTIPLIER
        hashes, span = mixed, span + step
    return hashes


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    span = 1
    while span < length:
        step = min(span, length - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
