"""Pack items into bins of nearly equal load within a task, using Karmarkar-Karp multiway differencing.

Each item starts as its own partition, in which all bins but one are empty. The two partitions with the largest spread
in load are merged so that their imbalances cancel: the fullest bin of one is combined with the emptiest bin of the
other, and so on. This repeats until one partition remains.
"""

import heapq
from collections.abc import Sequence

import numpy as np

from tablewright.llm.batches import bounds_from_sizes

# If a smaller fraction of the bins is within capacity, discard the assignment and retry with more bins.
_MIN_FIT_FRACTION = 0.25


def pack_bins(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin, numbered consecutively from 0, with no bin over `capacity`. No size may exceed it.

    The number of bins starts at the lower bound and grows whenever a bin overflows: the bins that fit are kept, and
    the items in the others, which need more bins than they had, are repacked.
    """
    bin_ids = np.cumsum(sizes == capacity) - 1
    pending = np.flatnonzero(sizes < capacity)
    num_bins = len(sizes) - len(pending)
    extra_bins = 0
    while len(pending):
        assignment = balance(
            sizes[pending].tolist(),
            -(-int(sizes[pending].sum()) // capacity) + extra_bins,
        )
        fits = np.bincount(assignment, sizes[pending]) <= capacity
        if fits.mean() < _MIN_FIT_FRACTION:
            extra_bins = 2 * extra_bins + 1
            continue
        bin_ids[pending] = num_bins + np.cumsum(fits)[assignment] - 1
        num_bins = num_bins + fits.sum()
        extra_bins = 0
        pending = pending[~fits[assignment]]
    return bin_ids


def split_to_fit(
    sizes: np.ndarray, bin_ids: np.ndarray, num_bins: int, capacity: int
) -> tuple[np.ndarray, ...]:
    """Reduce a packing to `num_bins` bins by splitting the emptiest bins' items across the largest gaps in the rest.

    Returns four arrays with one entry per fragment: item index, offset within the item, length and bin.
    """
    loads = np.bincount(bin_ids, sizes).astype(np.int64)
    fullest_first = np.argsort(-loads, kind="stable")
    bin_ids = fullest_first.argsort()[bin_ids]
    gaps = capacity - loads[fullest_first[:num_bins]][::-1]
    retained = np.flatnonzero(bin_ids < num_bins)
    overflow = np.flatnonzero(bin_ids >= num_bins)

    size_bounds = bounds_from_sizes(sizes[overflow])
    gap_bounds = bounds_from_sizes(gaps)
    split_points = np.union1d(size_bounds, gap_bounds[gap_bounds < size_bounds[-1]])
    item_idx, gap_idx = (
        bounds.searchsorted(split_points[:-1], "right") - 1
        for bounds in (size_bounds, gap_bounds)
    )
    whole_items = retained, np.zeros_like(retained), sizes[retained], bin_ids[retained]
    fragments = (
        overflow[item_idx],
        split_points[:-1] - size_bounds[item_idx],
        np.diff(split_points),
        len(gaps) - 1 - gap_idx,
    )
    return tuple(map(np.concatenate, zip(whole_items, fragments, strict=True)))


def balance(sizes: Sequence[int], num_bins: int) -> np.ndarray:
    """Balance items across at most `num_bins` bins and return each item's bin, numbered consecutively from 0.

    A partition is a heap of its non-empty bins, each stored as its load and the index of a representative item, so
    the cost of a merge is proportional to the smaller partition.
    """
    parents = list(range(len(sizes)))
    partitions = sorted((-size, i, size, [(size, i)]) for i, size in enumerate(sizes))
    while len(partitions) > 1:
        (_, partition_id, max_load, bins), (_, _, other_max_load, other_bins) = (
            heapq.heappop(partitions) for _ in range(2)
        )
        if len(bins) < len(other_bins):
            bins, other_bins = other_bins, bins

        # The fuller bins of each partition pair with the other's empty bins, so only the rest need to be merged.
        overlap = range(len(bins) + len(other_bins) - num_bins)
        lightest, other_lightest = (
            [heapq.heappop(heap) for _ in overlap] for heap in (bins, other_bins)
        )
        for (load, root), (other_load, other_root) in zip(
            lightest, reversed(other_lightest), strict=True
        ):
            parents[other_root] = root
            other_bins.append((load + other_load, root))
        max_load = max(max_load, other_max_load, max(other_bins)[0])
        for entry in other_bins:
            heapq.heappush(bins, entry)
        min_load = bins[0][0] if len(bins) == num_bins else 0
        heapq.heappush(partitions, (min_load - max_load, partition_id, max_load, bins))

    roots = np.array(parents, np.int64)
    while (roots[roots] != roots).any():
        roots = roots[roots]
    return np.unique(roots, return_inverse=True)[1]
