"""Detect license texts and notices in documents using patience alignment against templates."""

from __future__ import annotations

import math
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlift.llm.batches import TextBatch, WordBatch, map_texts, sizes_to_offsets
from starlift.llm.documents import ID, text_or_empty
from starlift.llm.license_templates import (
    CATEGORIES,
    STANDARD_TEMPLATES,
    LicenseTemplate,
)
from starlift.llm.patience import align

# To allow for insertions, pad each side by this fraction of the template length (minimum 2 words).
SLACK_RATIO = 0.25

_MATCHES_SCHEMA = "array<struct<license string, category string, coverage double, start int, end int>>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": "string",
        "category": "string",
        "coverage": "f8",
        "start": "i4",
        "end": "i4",
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``licenses``, ``category``, ``coverage`` and ``matches`` per document.

    A match aligns at least ``min_coverage`` of a template's words, in order and close together,
    ignoring ASCII case and punctuation. Overlaps are resolved by the highest score (aligned words
    minus missing words), with ties going to the earlier template. Matches are returned in text
    order with UTF-8 byte spans. ``category`` is the most restrictive one matched, and ``coverage``
    is the maximum. Texts are scanned in full in a single pass, without a shuffle.

    Texts with no match, including null and empty ones, get empty lists, category ``unknown`` and
    coverage 0. Each input row produces one output row regardless of id. Other columns are ignored.
    """
    scanner = LicenseScanner(templates, min_coverage)
    matches = map_texts(
        docs.sparkSession, text_or_empty(), scanner.scan, _MATCHES_SCHEMA
    )
    matched_categories = F.array_intersect(
        F.lit(list(CATEGORIES)), F.col("matches.category")
    )
    return docs.select(ID, matches.alias("matches")).select(
        ID,
        F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
        F.coalesce(
            F.try_element_at(matched_categories, F.lit(-1)), F.lit("unknown")
        ).alias("category"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("coverage"),
        "matches",
    )


class _CompiledTemplate(NamedTuple):
    """A template encoded as word ids. A match requires ``needed`` words and one of ``seeds``."""

    template: LicenseTemplate
    words: list[int]
    required: set[int]
    needed: int
    seeds: list[int]


class _Match(NamedTuple):
    """A template match that sorts best first. ``first`` and ``last`` index the batch's words."""

    penalty: int
    pattern: int
    first: int
    last: int
    coverage: float


class LicenseScanner:
    """Aligns each template only in windows around its rarest words that have enough overlap."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        if not 0 < min_coverage <= 1:
            raise ValueError("the coverage must be above 0 and at most 1")
        word_counts = Counter(
            word for template in templates for word in _extract_words(template.text)
        )
        word_to_id = {word: word_id for word_id, word in enumerate(word_counts)}
        self._vocabulary = pa.array(list(word_to_id), pa.large_binary())
        self._patterns = []
        for template in templates:
            words, required = _extract_words(template.text), set(
                _extract_words(template.required)
            )
            if (
                not words
                or not required <= set(words)
                or template.category not in CATEGORIES
            ):
                raise ValueError(
                    f"{template.license}: a template lacks words or a known category"
                )
            min_words = max(1, math.ceil(len(words) * min_coverage - 1e-9))
            # Assume that long words that are rare in the templates are also rare in documents.
            by_rarity = sorted(
                enumerate(words),
                key=lambda pair: word_counts[pair[1]] / 4 ** len(pair[1]),
            )
            rarest_required = next(
                (word for _, word in by_rarity if word in required), None
            )
            seeds = [pos for pos, word in by_rarity if word == rarest_required]
            seeds = seeds or [pos for pos, _ in by_rarity[: len(words) - min_words + 1]]
            word_ids, required = [word_to_id[word] for word in words], {
                word_to_id[w] for w in required
            }
            self._patterns.append(
                _CompiledTemplate(template, word_ids, required, min_words, seeds)
            )

    def scan(self, texts: TextBatch) -> pa.Array:
        """Return the license matches for each text in the batch."""
        words = WordBatch.of(texts)
        word_ids = (
            pc.index_in(words.spelling.to_arrow(), self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        matches_by_text = defaultdict(set)
        for text_idx, pattern_idx, window_start, end in self._windows(
            word_ids, words.firsts
        ):
            if match := self._align(
                pattern_idx, word_ids[window_start:end].tolist(), window_start
            ):
                matches_by_text[text_idx].add(match)
        lengths = np.diff(words.spelling.bounds)
        results = [[] for _ in texts.bounds[1:]]
        for text_idx, matches in matches_by_text.items():
            for match in _select_non_overlapping(matches):
                template = self._patterns[match.pattern].template
                start = words.places[match.first] - texts.bounds[text_idx]
                end = (
                    words.places[match.last]
                    + lengths[match.last]
                    - texts.bounds[text_idx]
                )
                results[text_idx].append((*template[:2], match.coverage, start, end))
        return pa.array(results, pa.list_(_MATCH_ARROW_TYPE))

    def _windows(
        self, word_ids: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield the text index, pattern index and word range of each candidate window."""
        vocab_positions = np.flatnonzero(word_ids >= 0)
        vocab_prefix_sums = sizes_to_offsets(word_ids >= 0)
        postings = vocab_positions[np.argsort(word_ids[vocab_positions], kind="stable")]
        offsets = sizes_to_offsets(
            np.bincount(word_ids[vocab_positions], minlength=len(self._vocabulary))
        )
        for pattern_idx, pattern in enumerate(self._patterns):
            size = len(pattern.words)
            slack, windows = max(2, int(size * SLACK_RATIO)), set()
            for seed in pattern.seeds:
                positions = postings[
                    offsets[pattern.words[seed]] : offsets[pattern.words[seed] + 1]
                ]
                if len(positions):
                    text_idx = np.searchsorted(text_offsets, positions, "right") - 1
                    starts = np.maximum(
                        positions - seed - slack, text_offsets[text_idx]
                    )
                    ends = np.minimum(
                        positions - seed + size + slack, text_offsets[text_idx + 1]
                    )
                    has_min_words = (
                        vocab_prefix_sums[ends] - vocab_prefix_sums[starts]
                        >= pattern.needed
                    )
                    windows.update(
                        map(
                            tuple,
                            np.stack([text_idx, starts, ends], 1)[
                                has_min_words
                            ].tolist(),
                        )
                    )
            yield from (
                (text_idx, pattern_idx, start, end) for text_idx, start, end in windows
            )

    def _align(
        self, pattern_idx: int, window: list[int], window_start: int
    ) -> _Match | None:
        pattern = self._patterns[pattern_idx]
        window_ids = set(window)
        if (
            pattern.required - window_ids
            or sum(w in window_ids for w in pattern.words) < pattern.needed
        ):
            return None
        positions = [pos for pos, _ in align(window, pattern.words)]
        if len(positions) < pattern.needed or pattern.required - {
            window[pos] for pos in positions
        }:
            return None
        penalty = len(pattern.words) - 2 * len(positions)
        coverage = len(positions) / len(pattern.words)
        return _Match(
            penalty,
            pattern_idx,
            window_start + positions[0],
            window_start + positions[-1],
            coverage,
        )


def _extract_words(text: str) -> list[bytes]:
    return list(WordBatch.of(TextBatch.of(pa.array([text]))).spelling.strings())


def _select_non_overlapping(matches: set[_Match]) -> list[_Match]:
    """Greedily select non-overlapping matches, best first, and return them in text order."""
    selected = []
    for match in sorted(matches):
        insert_idx = bisect(selected, match.last, key=lambda other: other.first)
        if insert_idx == 0 or selected[insert_idx - 1].last < match.first:
            selected.insert(insert_idx, match)
    return selected
