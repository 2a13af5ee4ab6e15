"""Best-fit-decreasing bin packing over a histogram of item sizes.

Items of equal size go into the same bin until no more fit, since each one makes that bin an even
tighter fit. They can therefore be placed one run at a time, with exactly the same result as
placing them individually.
"""

from collections.abc import Mapping
from typing import NamedTuple


class Run(NamedTuple):
    """Items of equal `size`, numbered `first` through `last`, assigned to the same bin."""

    size: int
    first: int
    last: int
    bin: int


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Pack `counts[size]` items of each size. An item larger than `capacity` gets its own bin."""
    runs, open_bins, num_bins = [], None, 0
    for size in sorted(counts, reverse=True):
        num_placed = 0
        while num_placed < counts[size]:
            best_fit, open_bins = _pop_ceiling(open_bins, (size, 0))
            free_space, bin_id = best_fit or (capacity, num_bins)
            num_bins += best_fit is None
            run_length = min(counts[size] - num_placed, max(free_space // size, 1))
            runs.append(Run(size, num_placed, num_placed + run_length - 1, bin_id))
            num_placed += run_length
            if free_space > run_length * size:
                open_bins = _insert(open_bins, (free_space - run_length * size, bin_id))
    return runs


def find_bin_capacity(counts: Mapping[int, int], num_bins: int) -> int:
    """Find a capacity at which the items just fit into `num_bins` bins, to within 0.01%.

    Uses the MULTIFIT search of Coffman, Garey and Johnson (1978). It starts from the average load
    of the remaining bins once every item larger than that average has its own bin.
    """
    remaining_size = sum(size * count for size, count in counts.items())
    remaining_bins = num_bins
    for size in sorted(counts, reverse=True):
        if size * remaining_bins <= remaining_size:
            break
        remaining_size = remaining_size - size * counts[size]
        remaining_bins = remaining_bins - counts[size]

    def fits(capacity: int) -> bool:
        return all(run.bin < num_bins for run in best_fit_decreasing(counts, capacity))

    low = max(remaining_size - 1, 0) // remaining_bins
    step = tolerance = max(low // 10_000, 1)
    while not fits(low + step):
        low, step = low + step, 2 * step
    while step > tolerance:
        step //= 2
        if not fits(low + step):
            low += step
    return low + step


# Sort key of an open bin: (free space, bin id).
_Key = tuple[int, int]


class _Node(NamedTuple):
    """A node of an immutable AVL tree. The empty tree is None."""

    left: "_Node | None"
    key: _Key
    right: "_Node | None"
    height: int


def _height(tree: _Node | None) -> int:
    return tree.height if tree else 0


def _make_node(left: _Node | None, key: _Key, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: _Key, right: _Node | None) -> _Node:
    """Build a node from subtrees whose heights differ by at most two, rotating if unbalanced."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, pivot, outer),
        )
    return _make_node(left, key, right)


def _insert(tree: _Node | None, key: _Key) -> _Node:
    if tree is None:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(_insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, _insert(tree.right, key))


def _pop_ceiling(tree: _Node | None, bound: _Key) -> tuple[_Key | None, _Node | None]:
    """Return the smallest key >= `bound`, or None, and the tree with that key removed."""
    if tree is None:
        return None, None
    if tree.key < bound:
        found, right = _pop_ceiling(tree.right, bound)
        return found, _rebalance(tree.left, tree.key, right)
    found, left = _pop_ceiling(tree.left, bound)
    if found:
        return found, _rebalance(left, tree.key, tree.right)
    successor, right = _pop_ceiling(tree.right, bound)
    return tree.key, _rebalance(left, successor, right) if successor else left
