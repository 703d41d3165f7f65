"""Vectorized byte-level BPE merges over batches of short pre-tokens."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from starlift.llm.batches import TextBatch, sizes_to_offsets, spread

_POSITION_BITS = 6
MAX_BYTES = 1 << _POSITION_BITS


class BpeMerges:
    """BPE merge table. ``merges`` maps token id pairs to their merged id, in priority order."""

    def __init__(self, byte_ids: Sequence[int], merges: Mapping[tuple[int, int], int]):
        self._byte_ids = np.array(byte_ids, np.int32)
        self._pairs = pd.Index([left << 32 | right for left, right in merges], np.int64)
        self._merged = np.array(list(merges.values()), np.int32)
        self._byte_ranks = self._ranks(
            self._byte_ids.repeat(256), np.tile(self._byte_ids, 256)
        )

    def apply(self, words: TextBatch) -> TextBatch:
        """Encode words of 1 to ``MAX_BYTES`` bytes as little-endian 32-bit token ids.

        Words with the same token count form the columns of a matrix. Each iteration merges the
        leftmost highest-priority pair in every column, and the next adds the words of the new size.
        """
        data, sizes = words.data, np.diff(words.bounds)
        tokens = self._byte_ids[data]
        counts = sizes.copy()
        byte_ranks = self._byte_ranks[data.astype(np.uint16) << 8 | np.roll(data, -1)]
        max_size = sizes.max(initial=0)
        starts = words.bounds[:-1]
        active_words, ids, ranks = np.empty(0, np.int64), *np.empty(
            (2, max_size, 0), np.int32
        )
        for size in range(max_size, 0, -1):
            rows = np.arange(size, dtype=np.int32)[:, None]
            new_words = np.flatnonzero(sizes == size)
            active_words = np.append(active_words, new_words)
            ids = np.hstack([ids, tokens[starts[new_words] + rows]])
            ranks = np.hstack([ranks, byte_ranks[starts[new_words] + rows]])
            ranks[-1] = len(self._merged)
            best = (ranks << _POSITION_BITS | rows).min(axis=0)

            done = best >> _POSITION_BITS == len(self._merged)
            tokens[starts[active_words[done]] + rows], counts[active_words[done]] = (
                ids.compress(done, 1),
                size,
            )
            active_words, ids, ranks, best = (
                a.compress(~done, -1) for a in (active_words, ids, ranks, best)
            )

            merge_pos = best % MAX_BYTES
            columns = np.arange(len(active_words))
            before_merge = rows[:-1] < merge_pos
            ids, ranks = (a[1:] + before_merge * (a[:-1] - a[1:]) for a in (ids, ranks))
            ids[merge_pos, columns] = self._merged[best >> _POSITION_BITS]
            for left in (np.maximum(merge_pos - 1, 0), merge_pos):
                right = np.minimum(left + 1, size - 2)
                ranks[left, columns] = self._ranks(
                    ids[left, columns], ids[right, columns]
                )
        word_idx, token_idx = spread(counts)
        result = tokens[starts[word_idx] + token_idx].astype("<u4")
        return TextBatch(
            result.view(np.uint8), sizes_to_offsets(counts) * result.itemsize
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair. Pairs without a merge rule rank last."""
        indices = self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )
        return np.minimum(indices, len(self._merged)).astype(np.int32)
