"""Task-local part of the join in `similarity`: split and compare the posting lists in one partition."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablewright.operators.python_models import Batches

# Number of entries, pairs or tokens to expand in memory at a time.
_CHUNK = 1 << 16

# Parallel arrays describing similar pairs: the row indices of both sets, and their similarity.
_Links = tuple[np.ndarray, np.ndarray, np.ndarray]


class PairingRules(NamedTuple):
    """Settings that control which pairs are returned and when a posting list is split."""

    ratio: Fraction
    spanning: bool
    pairs_per_entry: int
    most_splits: int


def pairs_in_lists(rules: PairingRules, batches: Batches) -> Batches:
    """Yield similar pairs as batches of `one`, `other` and `similarity`. Input must be sorted by `signature`."""
    for entries in _rebatch_by_list(batches):
        ids = entries["id"]
        for one, other, similarity in _PostingLists(entries, rules).links():
            if len(one):
                yield pa.record_batch(
                    {
                        "one": ids.take(one),
                        "other": ids.take(other),
                        "similarity": similarity,
                    }
                )


def _rebatch_by_list(batches: Batches) -> Batches:
    buffered = []
    for batch in filter(len, batches):
        signatures = batch["signature"].to_numpy()
        if last_list_start := int(np.searchsorted(signatures, signatures[-1])):
            yield pa.concat_batches([*buffered, batch.slice(0, last_list_start)])
            buffered = []
        buffered.append(batch.slice(last_list_start))
    if buffered:
        yield pa.concat_batches(buffered)


def _chunk_by_weight(weights: np.ndarray) -> Iterator[slice]:
    """Split items into contiguous slices with a total weight of at most `_CHUNK`, excluding each slice's first item."""
    chunk_starts = np.flatnonzero(np.diff(np.cumsum(weights) // _CHUNK, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*chunk_starts, len(weights)]))


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts + lengths - np.cumsum(lengths), lengths
    )


class _PostingLists:
    """A batch of complete posting lists.

    Each entry has a set's `row` index, the position of its last shared token, and a flag for whether it is a
    follower (already connected to a leader). See `similarity` for the host, guest and leader roles.
    """

    def __init__(self, entries: pa.RecordBatch, rules: PairingRules):
        self.entries, self.rules = entries, rules
        self.size = entries["ranks"].value_lengths().to_numpy().astype(np.int64)
        self.start = np.cumsum(self.size) - self.size
        encoded = entries["ranks"].flatten().dictionary_encode()
        self.tokens = encoded.indices.to_numpy()
        self.width = len(encoded.dictionary)
        token_bits = np.uint64(1) << np.random.default_rng(0).integers(
            64, size=(2, self.width), dtype=np.uint64
        )
        self.masks = [
            np.bitwise_xor.reduceat(bits[self.tokens], self.start)
            for bits in token_bits
        ]

        # Minimum overlap by set size (with any set, and with one at least as large) and by a pair's combined size.
        threshold = rules.ratio
        sizes = range(2 * int(self.size.max()) + 1)
        min_overlap_any, min_overlap_larger, self.needed = (
            np.array([ceil(fraction * size) for size in sizes])
            for fraction in (
                threshold,
                2 * threshold / (1 + threshold),
                threshold / (1 + threshold),
            )
        )
        self.spare = self.size - min_overlap_any[self.size]
        self.spare_as_host = np.where(
            np.asarray(entries["at_home"]),
            self.size - min_overlap_larger[self.size],
            -1,
        )
        self.most_apart = np.array(
            [min(64, size // threshold - size) for size in sizes], np.uint8
        )[self.size]

    def links(self) -> Iterator[_Links]:
        """Yield the similar pairs whose first shared token is their list's, or in spanning mode enough to connect them."""
        list_ids = (
            self.entries["signature"]
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        return self._search(
            list_ids,
            np.arange(len(list_ids)),
            self.entries["at"].to_numpy(),
            np.zeros(len(list_ids), bool),
            1,
        )

    def _search(
        self,
        list_ids: np.ndarray,
        row: np.ndarray,
        token_pos: np.ndarray,
        is_follower: np.ndarray,
        num_shared: int,
    ) -> Iterator[_Links]:
        """Find the similar pairs in each list, recursively splitting lists that have too many candidate pairs.

        Each list is sorted as hosts, follower hosts, guests and follower guests, so a host's candidates are contiguous.
        """
        sort_keys = (
            4 * list_ids
            + 2 * (token_pos + 1 - num_shared > self.spare_as_host[row])
            + is_follower
        )
        order = np.argsort(sort_keys)
        sort_keys, row, token_pos = sort_keys[order], row[order], token_pos[order]
        role = sort_keys & 3
        is_list_start = np.diff(sort_keys >> 2, prepend=-1) > 0
        list_ids, list_starts = np.cumsum(is_list_start) - 1, np.flatnonzero(
            is_list_start
        )
        role_ends = np.cumsum(
            np.bincount(4 * list_ids + role, minlength=4 * len(list_starts))
        )

        hosts = np.flatnonzero(role < 2)
        host_list_ids = list_ids[hosts]
        is_non_follower = role[hosts] == 0
        first = np.where(is_non_follower, hosts + 1, role_ends[4 * host_list_ids + 1])
        candidate_counts = role_ends[4 * host_list_ids + 2 + is_non_follower] - first
        fan_out = (
            np.minimum(self.spare[row] + num_shared, self.size[row] - 1) - token_pos
        )

        pair_counts = np.bincount(host_list_ids, candidate_counts, len(list_starts))
        should_split = pair_counts > self.rules.pairs_per_entry * np.add.reduceat(
            fan_out, list_starts
        )
        should_split &= num_shared <= self.rules.most_splits
        should_split[
            host_list_ids[self.needed[2 * self.size[row[hosts]]] <= num_shared]
        ] = False
        to_compare = ~should_split[host_list_ids] & (candidate_counts > 0)
        yield from self._compared(
            row,
            token_pos,
            num_shared,
            hosts[to_compare],
            first[to_compare],
            candidate_counts[to_compare],
        )

        lengths = np.diff(list_starts, append=len(row))[should_split]
        weights = np.add.reduceat(fan_out, list_starts)[should_split]
        list_starts = list_starts[should_split]
        for chunk in _chunk_by_weight(weights):
            split_idx = _concat_ranges(list_starts[chunk], lengths[chunk])
            is_follower = role[split_idx] % 2 == 1
            if self.rules.spanning:
                links, is_follower = self._led(
                    row[split_idx], is_follower, lengths[chunk], num_shared
                )
                yield links
            next_pos = _concat_ranges(token_pos[split_idx] + 1, fan_out[split_idx])
            parent_ids, child_rows, is_follower = (
                np.repeat(arr, fan_out[split_idx])
                for arr in (list_ids[split_idx], row[split_idx], is_follower)
            )
            child_ids = (
                parent_ids * self.width + self.tokens[self.start[child_rows] + next_pos]
            )
            yield from self._search(
                child_ids, child_rows, next_pos, is_follower, num_shared + 1
            )

    def _compared(
        self,
        row: np.ndarray,
        token_pos: np.ndarray,
        num_shared: int,
        hosts: np.ndarray,
        first: np.ndarray,
        candidate_counts: np.ndarray,
    ) -> Iterator[_Links]:
        """Compare each host with its range of candidates, which starts at `first`.

        Two sets that both skipped a common token are compared in that token's list instead.
        """
        mask = self.masks[0][row]
        max_distance = self.most_apart[row[hosts]]
        for chunk in _chunk_by_weight(candidate_counts):
            counts = candidate_counts[chunk]
            other = _concat_ranges(first[chunk], counts)
            hamming_distance = np.bitwise_count(
                np.repeat(mask[hosts[chunk]], counts) ^ mask[other]
            )
            candidate_idx = np.flatnonzero(
                hamming_distance <= np.repeat(max_distance[chunk], counts)
            )
            one = hosts[chunk][
                np.searchsorted(np.cumsum(counts), candidate_idx, "right")
            ]
            other = other[candidate_idx]
            candidate_idx = self._close(row[one], row[other])
            if len(candidate_idx):
                one = one[candidate_idx]
                other = other[candidate_idx]
                belongs_to_list = (
                    self._in_both(
                        row[one], token_pos[one] + 1, row[other], token_pos[other] + 1
                    )
                    == num_shared
                )
                yield self._similar(
                    row[one[belongs_to_list]], row[other[belongs_to_list]]
                )[0]

    def _led(
        self,
        row: np.ndarray,
        is_follower: np.ndarray,
        lengths: np.ndarray,
        num_shared: int,
    ) -> tuple[_Links, np.ndarray]:
        """Pick a leader for each list by hash. Return the new links to it and a mask of the entries now connected to it."""
        hashes = self.entries["lot"].to_numpy()[row] * 0x9E3779B1 * num_shared
        min_keys = np.minimum.reduceat(
            hashes >> 32 << 32 | np.arange(len(row)), np.cumsum(lengths) - lengths
        )
        leader = np.repeat(min_keys & 0xFFFFFFFF, lengths)
        is_follower = is_follower & is_follower[leader]
        is_follower[leader] = True
        candidate_idx = self._close(row, row[leader])
        candidate_idx = candidate_idx[~is_follower[candidate_idx]]
        links, is_follower[candidate_idx] = self._similar(
            row[candidate_idx], row[leader[candidate_idx]]
        )
        return links, is_follower

    def _close(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Return the indices of the pairs that pass the bitmap filter. A token in only one of two sets flips one bit."""
        total_size = self.size[one] + self.size[other]
        hamming_distance = np.bitwise_count(self.masks[1][one] ^ self.masks[1][other])
        return np.flatnonzero(
            hamming_distance <= total_size - 2 * self.needed[total_size]
        )

    def _similar(self, one: np.ndarray, other: np.ndarray) -> tuple[_Links, np.ndarray]:
        """Return the pairs that meet the Jaccard threshold, and a boolean mask selecting them from the input."""
        total_size = self.size[one] + self.size[other]
        overlap = self._in_both(one, self.size[one], other, self.size[other])
        is_similar = overlap >= self.needed[total_size]
        return (
            one[is_similar],
            other[is_similar],
            (overlap / (total_size - overlap))[is_similar],
        ), is_similar

    def _in_both(
        self,
        one: np.ndarray,
        one_len: np.ndarray,
        other: np.ndarray,
        other_len: np.ndarray,
    ) -> np.ndarray:
        """Count the tokens shared by each pair's prefixes, whose lengths are `one_len` and `other_len`."""
        overlap = np.zeros(len(one), np.int64)
        for chunk in _chunk_by_weight(one_len + other_len):
            rows = np.concatenate([one[chunk], other[chunk]])
            lengths = np.concatenate([one_len[chunk], other_len[chunk]])
            pair_idx = np.repeat(
                np.tile(np.arange(chunk.start, chunk.stop), 2), lengths
            )
            keys = np.sort(
                pair_idx * self.width
                + self.tokens[_concat_ranges(self.start[rows], lengths)]
            )
            np.add.at(overlap, keys[1:][keys[1:] == keys[:-1]] // self.width, 1)
        return overlap
