"""A counting quotient filter: a compact multiset of fingerprints that supports sorted iteration.

See Pandey, Bender, Johnson and Patro, "A General-Purpose Counting Filter" (2017). The high bits of
a fingerprint (the quotient) select a home slot, and only the remainder is stored. Remainders with
the same quotient form a sorted run that starts at the home slot or is shifted right. The quotient
and remainder reconstruct the full fingerprint, so filters of any size can be merged losslessly.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_HEADER = struct.Struct("<BBQ")
_MAX_LOAD = 0.95


@dataclass(frozen=True)
class CountingQuotientFilter:
    """A filter whose ``slots`` store remainders, each followed by its count if greater than one.

    The three rows of ``flags`` mark whether each slot is the home slot of a run, ends a run, or
    stores a count.
    """

    quotient_bits: int
    remainder_bits: int
    flags: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> CountingQuotientFilter:
        """Build a filter from unsigned ``bits``-bit fingerprints, possibly unsorted or repeated."""
        return cls._of_sorted(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merged(
        cls, filters: Sequence[CountingQuotientFilter]
    ) -> CountingQuotientFilter:
        """Merge filters, summing counts. Entries are presorted, so the stable sort only merges."""
        values, counts = map(
            np.concatenate, zip(*(cqf.entries() for cqf in filters), strict=True)
        )
        order = np.argsort(values, kind="stable")
        values = values[order]
        starts = np.flatnonzero(_differs_from_previous(values))
        bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls._of_sorted(
            values[starts], np.add.reduceat(counts[order], starts), bits
        )

    @classmethod
    def _of_sorted(
        cls, values: np.ndarray, counts: np.ndarray, bits: int
    ) -> CountingQuotientFilter:
        has_count = counts > 1
        widths = 1 + has_count
        quotient_bits = min(bits, max(1, int(widths.sum() / _MAX_LOAD).bit_length()))
        remainder_bits = bits - quotient_bits
        quotients = (values >> remainder_bits).astype(np.int64)
        offsets = np.cumsum(widths) - widths
        positions = offsets + np.maximum.accumulate(quotients - offsets)
        num_slots = int((positions + widths).max(initial=1 << quotient_bits))
        flags = np.zeros((3, num_slots), bool)
        slots = np.zeros(num_slots, "<u8")
        is_occupied, is_run_end, is_count = flags
        slots[positions] = values & ((1 << remainder_bits) - 1)
        slots[positions[has_count] + 1] = counts[has_count]
        is_count[positions[has_count] + 1] = is_occupied[quotients] = True
        is_run_end[
            (positions + has_count)[np.roll(_differs_from_previous(quotients), -1)]
        ] = True
        return cls(quotient_bits, remainder_bits, flags, slots)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all fingerprints in ascending order, with their counts.

        The n-th occupied home slot corresponds to the n-th run.
        """
        is_occupied, is_run_end, is_count = self.flags
        run_ids = np.cumsum(is_run_end) - is_run_end
        positions = np.flatnonzero((np.cumsum(is_occupied) > run_ids) & ~is_count)
        quotients = np.flatnonzero(is_occupied).astype(np.uint64)[run_ids[positions]]
        counts = np.ones(len(self.slots), np.int64)
        counts[np.flatnonzero(is_count) - 1] = self.slots[is_count]
        return (
            quotients << self.remainder_bits | self.slots[positions],
            counts[positions],
        )

    def to_bytes(self) -> bytes:
        """Serialize the filter, using the smallest byte width that fits every slot value."""
        width = max(1, -(-int(self.slots.max()).bit_length() // 8))
        header = _HEADER.pack(self.quotient_bits, self.remainder_bits, len(self.slots))
        slots = self.slots.view(np.uint8).reshape(-1, 8)[:, :width]
        return header + np.packbits(self.flags).tobytes() + slots.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CountingQuotientFilter:
        quotient_bits, remainder_bits, size = _HEADER.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        flag_bytes = -(-3 * size // 8)
        flags = (
            np.unpackbits(body[:flag_bytes], count=3 * size).view(bool).reshape(3, size)
        )
        packed_slots = body[flag_bytes:].reshape(size, -1)
        slots = np.zeros((size, 8), np.uint8)
        slots[:, : packed_slots.shape[1]] = packed_slots
        return cls(quotient_bits, remainder_bits, flags, slots.view("<u8").ravel())


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs
