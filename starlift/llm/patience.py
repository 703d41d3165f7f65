"""Align two word sequences with the patience diff algorithm.

Words that occur exactly once in each sequence are anchors. The longest common subsequence of
anchors is matched, and the gaps between them are aligned recursively. More words become unique
within a gap, so frequent words are matched only where their context already matches.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the (``text``, ``template``) index pairs of matched words, increasing in both."""
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        if not text_range or not template_range:
            continue
        template_positions = _unique_word_positions(template, template_range)
        candidates = [
            (pos, template_positions[w])
            for w, pos in _unique_word_positions(text, text_range).items()
            if w in template_positions
        ]
        # A gap with only repeated words has no anchor, but its first or last words may still match.
        endpoints = [(text_range[end], template_range[end]) for end in (0, -1)]
        anchors = (
            longest_increasing_subsequence(candidates)
            or [(a, b) for a, b in endpoints if text[a] == template[b]][:1]
        )
        if anchors:
            pairs += anchors
            bounds = [
                (text_range.start - 1, template_range.start - 1),
                *anchors,
                (text_range.stop, template_range.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(bounds)
            ]
    return sorted(pairs)


def _unique_word_positions(
    words: Sequence[Hashable], positions: range
) -> dict[Hashable, int]:
    seen = {}
    for pos in positions:
        seen[words[pos]] = None if words[pos] in seen else pos
    return {word: pos for word, pos in seen.items() if pos is not None}


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Given pairs sorted by first index, return the longest subsequence increasing in the second."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]
