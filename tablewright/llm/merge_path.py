"""Task-local alignment of two tokenizations of the same bytes, using merge-path partitioning.

Merging two sorted lists of token end offsets traces a path through a grid, one step per offset. A binary search along
a grid diagonal finds where the path crosses it without traversing the path (Odeh et al.). This splits the path into
independent partitions of equal work, which are processed in lockstep, one per element of a numpy vector.
"""

from typing import NamedTuple

import numpy as np

STEPS_PER_PARTITION = 64


class TokenLinks(NamedTuple):
    """All pairs of tokens with overlapping byte ranges, in order, as indices into the two token lists."""

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray
    """Index of the link's alignment group. A group ends wherever both tokens end at the same offset."""


def find_diagonal_crossings(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal d, return how many of the d smallest end offsets come from A. Ties go to A."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while (active := low < high).any():
        middle = (low + high) // 2
        a_is_first = a_ends.take(middle, mode="clip") <= b_ends.take(
            diagonals - middle - 1, mode="clip"
        )
        low = np.where(active & a_is_first, middle + 1, low)
        high = np.where(a_is_first, high, middle)
    return low


def find_token_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, steps: int = STEPS_PER_PARTITION
) -> TokenLinks:
    """Return the overlapping token pairs, given ascending end offsets. Both lists must have the same final offset."""
    total = len(a_ends) + len(b_ends)
    diagonals = np.arange(0, total, steps, dtype=np.int32)
    a = find_diagonal_crossings(a_ends, b_ends, diagonals)
    b = diagonals - a

    # At each step, every partition records its current token pair and advances past the token that ends first.
    a_indices, b_indices = np.empty((2, steps, len(diagonals)), np.int32)
    is_group_end, is_link = np.empty((2, steps, len(diagonals)), bool)
    group_ended = (a > 0) & (
        a_ends.take(a - 1, mode="clip") == b_ends.take(b, mode="clip")
    )
    for step in range(steps):
        a_end = a_ends.take(a, mode="clip")
        b_end = b_ends.take(b, mode="clip")
        a_indices[step], b_indices[step], is_link[step] = (
            a,
            b,
            ~group_ended & (diagonals + step < total),
        )
        group_ended = is_group_end[step] = is_link[step] & (a_end == b_end)
        a, b = a + (a_end <= b_end), b + (a_end > b_end)

    # Group ids start at 0 in each partition. Adding the count of earlier groups merges those that span a boundary.
    counts = is_group_end.sum(axis=0, dtype=np.int32)
    groups = (
        np.cumsum(is_group_end, axis=0, dtype=np.int32)
        - is_group_end
        + (np.cumsum(counts, dtype=np.int32) - counts)
    )
    return TokenLinks(
        *(values.T[is_link.T] for values in (a_indices, b_indices, groups))
    )
