"""Deep-shallow suffix sorting (Manzini and Ferragina), limited to a fixed depth and vectorized across groups.

Multikey quicksort separates most suffixes within their first few bytes, but is slow on the long common prefixes of
repeated text. Groups still tied at the shallow depth are therefore sorted with blind tries, which inspect only the
branching bits and then compare a suffix with a single leaf.
"""

import numpy as np

from tablewright.llm.arrays import offsets_from_sizes

SHALLOW_DEPTH = 16

_KEY_BYTES = 8
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def suffix_ranks(
    text: bytes, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the inverse suffix array: how many `suffixes` sort before each one, by bucket and then `depth` bytes.

    Ties share a rank. Each suffix must be at least `depth` bytes long, and buckets are numbered from 0.
    """
    ranks = _multikey_quicksort(text, suffixes, buckets, min(depth, SHALLOW_DEPTH))
    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    if len(tied):
        ranks[tied] += _BlindTries(text, suffixes[tied], ranks[tied], depth).ranks()
    return ranks


def _multikey_quicksort(
    text: bytes, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Rank suffixes by three-way partitioning on random pivots. Only the equal partition advances to the next key."""
    starts = offsets_from_sizes(np.bincount(buckets))
    ranks = starts[buckets]
    if depth < _KEY_BYTES:
        return ranks
    keys = np.ndarray(len(text) - _KEY_BYTES + 1, ">u8", text, strides=1).astype(
        np.uint64
    )
    active = np.random.default_rng(0).permutation(len(suffixes))
    group = buckets[active]
    key_offsets = np.zeros_like(starts)
    while len(active):
        key = keys[suffixes[active] + key_offsets[group]]
        pivots = np.empty(len(starts), np.uint64)
        pivots[group] = key
        pivot = pivots[group]
        partition = 3 * group + (key >= pivot) + (key > pivot)

        sizes = np.bincount(partition, minlength=3 * len(starts))
        starts = np.repeat(starts, 3)
        key_offsets = np.repeat(key_offsets, 3)
        starts[1::3] += sizes[::3]
        starts[2::3] += sizes[::3] + sizes[1::3]
        key_offsets[1::3] += _KEY_BYTES
        ranks[active] = starts[partition]

        needs_split = (sizes > 1) & (key_offsets + _KEY_BYTES <= depth)
        active_partitions = np.flatnonzero(needs_split)
        remaining = np.flatnonzero(needs_split[partition])
        active = active[remaining]
        group = np.cumsum(needs_split)[partition[remaining]] - 1
        starts = starts[active_partitions]
        key_offsets = key_offsets[active_partitions]
    return ranks


class _BlindTries:
    """One binary blind trie per group, stored in shared arrays indexed by node.

    An internal node stores only the `bit` at which its two children, `child` and `child + 1`, differ. A leaf has the
    out-of-range sentinel `leaf_bit` as its `bit` and stores one `member`; `twin` maps duplicates to that member.
    """

    def __init__(
        self, text: bytes, suffixes: np.ndarray, groups: np.ndarray, depth: int
    ):
        self.bytes = np.frombuffer(text, np.uint8)
        self.strings = np.ndarray(len(text) - depth + 1, f"S{depth}", text, strides=1)
        self.suffixes = suffixes
        self.depth = depth
        self.leaf_bit = 8 * depth
        self.root = np.cumsum(np.bincount(groups) > 0)[groups] - 1
        self.roots = self.used = self.root.max() + 1
        self.twin = np.arange(len(suffixes))
        self.bit = np.full(2 * len(suffixes), self.leaf_bit)
        self.child, self.member = np.zeros_like(self.bit), np.zeros_like(self.bit)
        self.member[self.root] = self.twin

        pending = np.flatnonzero(self.member[self.root] != self.twin)
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return each member's rank within its trie: the number of members that sort before it."""
        leaves = np.flatnonzero(self.bit[: self.used] == self.leaf_bit)
        subtree_sizes = np.zeros(self.used, int)
        offsets = np.zeros(self.used, int)
        subtree_sizes[leaves] = np.bincount(self.twin)[self.member[leaves]]
        levels, nodes = [], np.arange(self.roots)
        while len(nodes := nodes[self.bit[nodes] < self.leaf_bit]):
            levels.append((nodes, left := self.child[nodes]))
            nodes = np.append(left, left + 1)
        for nodes, left in reversed(levels):
            subtree_sizes[nodes] = subtree_sizes[left] + subtree_sizes[left + 1]
        for nodes, left in levels:
            offsets[left], offsets[left + 1] = (
                offsets[nodes],
                offsets[nodes] + subtree_sizes[left],
            )
        ranks = np.empty_like(self.twin)
        ranks[self.member[leaves]] = offsets[leaves]
        return ranks[self.twin]

    def _insert(self, members: np.ndarray) -> np.ndarray:
        """Link duplicates to their leaf and insert at most one new member per edge. Return the members to retry."""
        leaves = self.member[
            self._descend(members, np.full(len(members), self.leaf_bit))
        ]
        member_strings = self.strings[self.suffixes[members]]
        leaf_strings = self.strings[self.suffixes[leaves]]
        is_duplicate = member_strings == leaf_strings
        self.twin[members[is_duplicate]] = leaves[is_duplicate]

        unmatched = np.random.default_rng(self.used).permutation(
            np.flatnonzero(~is_duplicate)
        )
        members = members[unmatched]
        diff = (
            member_strings[unmatched].view(np.uint8)
            ^ leaf_strings[unmatched].view(np.uint8)
        ).reshape(-1, self.depth)
        diff_byte = diff.astype(bool).argmax(axis=1)
        branch_bits = (
            8 * diff_byte + _LEADING_ZEROS[diff[np.arange(len(diff_byte)), diff_byte]]
        )
        nodes, selected = np.unique(
            self._descend(members, branch_bits), return_index=True
        )

        children = self.used + 2 * np.arange(len(nodes))
        side = self._bit_of(members[selected], branch_bits[selected])
        for array in (self.bit, self.child, self.member):
            array[children + 1 - side] = array[nodes]
        self.member[children + side] = members[selected]
        self.bit[nodes], self.child[nodes] = branch_bits[selected], children
        self.used += 2 * len(nodes)
        return np.delete(members, selected)

    def _descend(self, members: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Follow each member's bits down to the first node that branches at or after its bit limit."""
        nodes = self.root[members]
        active = np.arange(len(members))
        while len(active := active[self.bit[nodes[active]] < bit_limits[active]]):
            current = nodes[active]
            nodes[active] = self.child[current] + self._bit_of(
                members[active], self.bit[current]
            )
        return nodes

    def _bit_of(self, members: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self.bytes[self.suffixes[members] + (bits >> 3)] >> (7 - (bits & 7))
        ) & 1
