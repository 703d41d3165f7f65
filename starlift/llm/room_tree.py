"""An AVL tree of open bins, ordered by remaining capacity."""

from __future__ import annotations

from typing import NamedTuple


class Bin(NamedTuple):
    room: int
    number: int


class _Node(NamedTuple):
    bin: Bin
    left: _Node | None
    right: _Node | None
    height: int


class BinCapacityTree:
    """A search tree of bins with O(log n) insertion and best-fit removal."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, remaining_capacity: int, bin_number: int) -> None:
        self._root = _insert_node(self._root, Bin(remaining_capacity, bin_number))

    def take_tightest(self, size: int) -> Bin | None:
        """Remove and return the best-fit bin for ``size``, breaking ties by lowest bin number."""
        node, best = self._root, None
        while node:
            best, node = (
                (node.bin, node.left) if node.bin.room >= size else (best, node.right)
            )
        if best:
            self._root = _remove_node(self._root, best)
        return best


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(key: Bin, left: _Node | None, right: _Node | None) -> _Node:
    return _Node(key, left, right, 1 + max(_height(left), _height(right)))


def _rebalance(key: Bin, left: _Node | None, right: _Node | None) -> _Node:
    """Join subtrees whose heights differ by at most two, rotating if they differ by two."""
    balance_factor = _height(left) - _height(right)
    if balance_factor > 1:
        inner = left.right
        if _height(inner) <= _height(left.left):
            return _make_node(left.bin, left.left, _make_node(key, inner, right))
        new_left = _make_node(left.bin, left.left, inner.left)
        return _make_node(inner.bin, new_left, _make_node(key, inner.right, right))
    if balance_factor < -1:
        inner = right.left
        if _height(inner) <= _height(right.right):
            return _make_node(right.bin, _make_node(key, left, inner), right.right)
        new_right = _make_node(right.bin, inner.right, right.right)
        return _make_node(inner.bin, _make_node(key, left, inner.left), new_right)
    return _make_node(key, left, right)


def _insert_node(node: _Node | None, key: Bin) -> _Node:
    if node is None:
        return _make_node(key, None, None)
    if key < node.bin:
        return _rebalance(node.bin, _insert_node(node.left, key), node.right)
    return _rebalance(node.bin, node.left, _insert_node(node.right, key))


def _remove_node(node: _Node, key: Bin) -> _Node | None:
    if key < node.bin:
        return _rebalance(node.bin, _remove_node(node.left, key), node.right)
    if key > node.bin:
        return _rebalance(node.bin, node.left, _remove_node(node.right, key))
    if node.left is None or node.right is None:
        return node.left or node.right
    successor = node.right
    while successor.left:
        successor = successor.left
    return _rebalance(successor.bin, node.left, _remove_node(node.right, successor.bin))
