"""Build a bin packing plan from a histogram of lengths using linear grouping.

See Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + epsilon in linear time"
(1981), and Gilmore and Gomory, "A linear programming approach to the cutting-stock problem" (1961).
Sequences with the same layout are planned together, so running time and plan size depend on the
capacity and the number of groups, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from starlift.llm.room_tree import BinCapacityTree

# Every basis is a feasible packing, so these iteration limits may waste space but never drop data.
MAX_PRICING_ROUNDS = 200
PIVOTS_PER_PRICING = 400
_TOLERANCE = 1e-7


class SequenceLayout(NamedTuple):
    """A layout shared by ``copies`` sequences, with ``pieces`` given as (length, count) pairs."""

    copies: int
    pieces: tuple[tuple[int, int], ...]

    @property
    def filled(self) -> int:
        return sum(length * count for length, count in self.pieces)


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, small_length: int, group_count: int
) -> list[SequenceLayout]:
    """Return layouts that pack exactly the pieces in ``histogram``, each within ``capacity``."""
    large_pieces = {
        length: n for length, n in histogram.items() if small_length < length < capacity
    }
    groups = split_equal_groups(large_pieces, group_count)
    layouts = []
    for sizes, copies in solve_configuration_lp(
        {size: members.total() for size, members in groups.items()}, capacity
    ):
        layouts += _fill_configuration([groups[size] for size in sizes], copies)
    ungrouped = Counter(
        {length: n for length, n in histogram.items() if length not in large_pieces}
    )
    return _best_fit_decreasing(layouts, sum(groups.values(), ungrouped), capacity)


def split_equal_groups(
    histogram: Mapping[int, int], group_count: int
) -> dict[int, Counter]:
    """Split the sorted pieces into groups of equal cardinality, keyed by their maximum length."""
    cardinality = -(-sum(histogram.values()) // group_count)
    groups = defaultdict(Counter)
    size = 0
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, cardinality
            assigned = min(count, free_slots)
            groups[size][length] += assigned
            count = count - assigned
            free_slots = free_slots - assigned
    return dict(groups)


def solve_configuration_lp(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the configuration LP and return (sizes, copies) pairs, with copies rounded down.

    Uses the revised simplex method with column generation from a knapsack pricing problem.
    """
    if not demand:
        return []
    sizes = np.array(list(demand))
    basis = np.diag(capacity // sizes)
    # Equal demands tie in the ratio test, so perturb them slightly to prevent cycling.
    perturbed_demand = np.array(list(demand.values()), float)
    perturbed_demand *= 1 + 1e-7 * np.random.default_rng(0).random(len(sizes))
    for _ in range(MAX_PRICING_ROUNDS):
        inverse = _invert_matrix(basis.T)
        copies = inverse @ perturbed_demand
        pool = _solve_pricing_knapsack(sizes, inverse.sum(axis=0), capacity)
        gains = pool @ inverse.sum(axis=0) - 1
        if gains.max() < _TOLERANCE:
            break
        for _ in range(PIVOTS_PER_PRICING):
            entering = gains.argmax()
            if gains[entering] < _TOLERANCE:
                break
            direction = inverse @ pool[entering]
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_rows[
                (copies[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            step_size = copies[leaving] / direction[leaving]
            pivot_row = inverse[leaving] / direction[leaving]
            copies -= step_size * direction
            inverse -= np.outer(direction, pivot_row)
            gains -= gains[entering] * (pool @ pivot_row)
            copies[leaving], inverse[leaving], basis[leaving] = (
                step_size,
                pivot_row,
                pool[entering],
            )
    int_copies = np.floor(copies + 1e-3).astype(np.int64)
    return [
        (np.repeat(sizes, basis[i]).tolist(), int(int_copies[i]))
        for i in np.flatnonzero(int_copies > 0)
    ]


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert ``matrix`` safely after a fork, such as the one that launches Spark.

    Forking shuts down the OpenBLAS thread pool, and version 0.3.30 deadlocks if an inversion has to
    restart it. Running a matrix product large enough to be multithreaded restarts it safely.
    """
    warmup = np.ones((256, 256))
    np.matmul(warmup, warmup)
    return np.linalg.inv(matrix)


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, as a row of counts."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for block_start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(
            block_start, min(block_start + sizes.min(), capacity + 1)
        )
        remaining = capacities[:, None] - sizes
        values = np.where(
            (remaining >= 0) & (prices > 0),
            best_value[np.maximum(remaining, 0)] + prices,
            0,
        )
        best_value[capacities] = values.max(axis=1)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, values.argmax(axis=1), -1
        )
    pool = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[capacities] >= 0)):
        item_idx = last_item[capacities[active_rows]]
        pool[active_rows, item_idx] += 1
        capacities[active_rows] -= sizes[item_idx]
    return pool


def _fill_configuration(slots: list[Counter], copies: int) -> list[SequenceLayout]:
    """Assign pieces to the copies of a configuration, removing them from their groups in place."""
    layouts = []
    while copies and any(slots):
        assigned = Counter()
        for slot, group in enumerate(slots):
            if group:
                first_slot = next(i for i, other in enumerate(slots) if other is group)
                assigned[first_slot, max(group)] += 1
                slots[slot] -= Counter([max(group)])
        extra_copies = min(
            copies - 1,
            *(slots[slot][length] // n for (slot, length), n in assigned.items()),
        )
        for (slot, length), n in assigned.items():
            slots[slot] -= Counter({length: n * extra_copies})
        layouts.append(
            SequenceLayout(
                1 + extra_copies,
                tuple((length, n) for (_, length), n in assigned.items()),
            )
        )
        copies -= 1 + extra_copies
    return layouts


def _best_fit_decreasing(
    layouts: list[SequenceLayout], histogram: Mapping[int, int], capacity: int
) -> list[SequenceLayout]:
    """Pack each piece, longest first, into the fullest sequence it fits in, or into a new one."""
    tree, planned = BinCapacityTree(), []

    def add_layout(layout: SequenceLayout) -> None:
        if layout.copies and layout.pieces:
            tree.add(capacity - layout.filled, len(planned))
            planned.append(layout)

    for layout in layouts:
        add_layout(layout)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            layout = SequenceLayout(count, ())
            if best_fit := tree.take_tightest(length):
                layout, planned[best_fit.number] = planned[best_fit.number], None
            per_sequence = min(count, (capacity - layout.filled) // length)
            copies = min(layout.copies, count // per_sequence)
            add_layout(SequenceLayout(copies, (*layout.pieces, (length, per_sequence))))
            add_layout(SequenceLayout(layout.copies - copies, layout.pieces))
            count -= copies * per_sequence
    return [layout for layout in planned if layout]
