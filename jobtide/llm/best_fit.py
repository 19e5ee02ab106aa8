"""Best-fit bin packing, with open bins kept in an AVL tree ordered by remaining capacity."""

from collections.abc import Sequence
from dataclasses import dataclass


class BestFitPacker:
    """Packs items into equal-capacity bins. Each placement is O(log n) in the number of bins."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.bins = 0
        self._tree: _Node | None = None

    def place(self, size: int) -> int:
        """Place an item in the best-fitting bin, or a new one if none fits, and return its index.

        Ties go to the oldest bin. An item larger than the capacity gets its own bin.
        """
        self._tree, best_fit = _pop_best_fit(self._tree, size)
        if best_fit is None:
            best_fit = self.capacity, self.bins
            self.bins += 1
        remaining, bin_idx = best_fit
        if remaining >= size:
            self._tree = _insert(self._tree, (remaining - size, bin_idx))
        return bin_idx


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """Pack items from largest to smallest and return their bin indices in input order."""
    packer = BestFitPacker(capacity)
    assignments = [0] * len(sizes)
    for item_idx in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        assignments[item_idx] = packer.place(sizes[item_idx])
    return assignments


def find_min_capacity(sizes: Sequence[int], num_bins: int) -> int:
    """Binary search for the capacity at which `best_fit_decreasing` just fits in `num_bins`."""
    low, high = 0, 2 * sum(sizes) // num_bins + 1
    while high - low > 1:
        capacity = (low + high) // 2
        if max(best_fit_decreasing(sizes, capacity)) < num_bins:
            high = capacity
        else:
            low = capacity
    return high


@dataclass(slots=True)
class _Node:
    """An AVL tree node keyed by (remaining capacity, bin index)."""

    key: tuple[int, int]
    left: "_Node | None"
    right: "_Node | None"
    height: int


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, key: tuple[int, int], right: _Node | None) -> _Node:
    return _Node(key, left, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: tuple[int, int], right: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most two, rotating if they differ by two."""
    if _height(left) > _height(right) + 1:
        inner = left.right
        if _height(left.left) >= _height(inner):
            return _make_node(left.left, left.key, _make_node(inner, key, right))
        new_left = _make_node(left.left, left.key, inner.left)
        return _make_node(new_left, inner.key, _make_node(inner.right, key, right))
    if _height(right) > _height(left) + 1:
        inner = right.left
        if _height(right.right) >= _height(inner):
            return _make_node(_make_node(left, key, inner), right.key, right.right)
        new_right = _make_node(inner.right, right.key, right.right)
        return _make_node(_make_node(left, key, inner.left), inner.key, new_right)
    return _make_node(left, key, right)


def _insert(tree: _Node | None, key: tuple[int, int]) -> _Node:
    if tree is None:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(_insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, _insert(tree.right, key))


def _pop_best_fit(
    tree: _Node | None, size: int
) -> tuple[_Node | None, tuple[int, int] | None]:
    """Remove the smallest key that fits `size`. Return the new tree and that key, if any."""
    if tree is None:
        return None, None
    if tree.key[0] < size:
        right, best_fit = _pop_best_fit(tree.right, size)
        return (
            (_rebalance(tree.left, tree.key, right), best_fit)
            if best_fit
            else (tree, None)
        )
    left, best_fit = _pop_best_fit(tree.left, size)
    if best_fit:
        return _rebalance(left, tree.key, tree.right), best_fit
    right, successor = _pop_best_fit(tree.right, size)
    return _rebalance(tree.left, successor, right) if successor else tree.left, tree.key
