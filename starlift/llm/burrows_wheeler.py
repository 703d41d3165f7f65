"""Find repeated substrings in a byte block by interval expansion on its Burrows-Wheeler transform.

See Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the
Burrows-Wheeler transform" (2013). Sorted suffixes that share a prefix form an interval. Extending
all intervals backward by one symbol, breadth first, finds the boundaries between adjacent suffixes
in order of longest common prefix (LCP) length: 0, 1, 2 and so on. The search stops at a threshold,
so adjacent suffixes with no boundary between them share at least that many bytes.
"""

from __future__ import annotations

import numpy as np

from starlift.llm.batches import spread

# Two ranks and a position are packed into one 64-bit sort key.
_FIELD_BITS = 21
MAX_BLOCK_BYTES = (1 << _FIELD_BITS) - 1


def find_repeated_windows(
    data: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions whose ``length``-byte window occurs at least twice in total.

    ``weights`` is the number of occurrences each position represents, or 0 if no window may start
    there.
    """
    symbols = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols[suffix_array - 1], length)
    group_starts = np.flatnonzero(lcp < length)
    counts = np.add.reduceat(np.append(weights, 0)[suffix_array], group_starts)
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[suffix_array] = np.repeat(
        counts > 1, np.diff(group_starts, append=len(symbols))
    )
    return is_repeated[:-1] & (weights > 0)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Symbols must be below 512; only the last is 0."""
    size = len(symbols)
    if size > MAX_BLOCK_BYTES + 1:
        raise ValueError(f"a block holds at most {MAX_BLOCK_BYTES} bytes")
    padded = np.append(symbols.astype(np.int64), [0, 0, 0])
    keys = padded[:-3] << 27 | padded[1:-2] << 18 | padded[2:-1] << 9 | padded[3:]
    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int32)
    rows = starts = np.arange(size)
    prefix_length = 4
    while len(rows):
        keys = keys << _FIELD_BITS | starts
        keys.sort()
        starts = suffix_array[rows] = keys & MAX_BLOCK_BYTES
        keys >>= _FIELD_BITS
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_ranks = ranks[starts] = np.maximum.accumulate(rows * is_boundary[:-1])
        tied_idx = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, starts = rows[tied_idx], starts[tied_idx]
        keys = group_ranks[tied_idx] << _FIELD_BITS | ranks[starts + prefix_length]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return each sorted suffix's LCP length with its predecessor, capped at ``threshold``.

    The first entry is -1.
    """
    extender = _BackwardExtender(bwt)
    lcp = np.full(len(bwt) + 1, threshold, np.int32)
    lcp[0] = -1
    left = np.array([0])
    right = np.array([len(bwt) - 1])
    for length in range(threshold):
        left, right = extender.extend(left, right)
        # Prune intervals ending at a known boundary: they only lead to boundaries found sooner.
        new_idx = np.flatnonzero(lcp[right + 1] == threshold)
        if not len(new_idx):
            break
        left, right = left[new_idx], right[new_idx]
        lcp[right + 1] = length
    return lcp[:-1]


class _BackwardExtender:
    """Vectorized backward search over many intervals, one run of equal symbols at a time."""

    def __init__(self, bwt: np.ndarray):
        size = len(bwt)
        self._last_to_first = np.empty(size, np.int32)
        self._last_to_first[np.argsort(bwt, kind="stable")] = np.arange(size)
        is_run_start = np.concatenate([[True], bwt[1:] != bwt[:-1]])
        self._run_of = np.cumsum(is_run_start, dtype=np.int32) - 1
        self._run_bounds = np.append(np.flatnonzero(is_run_start), size)
        run_symbols = bwt[is_run_start]
        runs = np.argsort(run_symbols, kind="stable")
        same_symbol_idx = np.flatnonzero(np.diff(run_symbols[runs]) == 0)
        self._previous_alike = np.full(len(runs), -1, np.int32)
        self._next_alike = np.full(len(runs), len(runs), np.int32)
        self._previous_alike[runs[same_symbol_idx + 1]] = runs[same_symbol_idx]
        self._next_alike[runs[same_symbol_idx]] = runs[same_symbol_idx + 1]

    def extend(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given the disjoint intervals of strings w, return the intervals of all cw that occur.

        The new bounds are the LF (last-to-first) mapping of the first and last c in the interval's
        slice of the BWT.
        """
        first_runs = self._run_of[left]
        last_runs = self._run_of[right]
        interval_idx, run_offset = spread(last_runs - first_runs + 1)
        first_run = first_runs[interval_idx]
        runs = first_run + run_offset
        first_idx = np.flatnonzero(self._previous_alike[runs] < first_run)
        last_idx = np.flatnonzero(self._next_alike[runs] > last_runs[interval_idx])
        left = np.maximum(
            self._run_bounds[runs[first_idx]], left[interval_idx[first_idx]]
        )
        right = np.minimum(
            self._run_bounds[runs[last_idx] + 1] - 1, right[interval_idx[last_idx]]
        )
        return np.sort(self._last_to_first[left]), np.sort(self._last_to_first[right])
