"""Locality-sensitive hashing for edit distance, and an exact distance function to verify its candidates.

The Chakraborty-Goldenberg-Koucky (CGK) embedding is a random walk along a sequence. Each step copies the current
symbol, then advances or stays according to a random bit that depends on the step and the symbol. Walks over sequences
a few edits apart diverge at an edit and soon resynchronize, so their outputs agree at most positions, which turns edit
distance into Hamming distance. A hash key is then built from a few sampled positions of the output.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import count, product
from typing import NamedTuple

import numpy as np

from tablewright.errors import DeclarationError
from tablewright.llm.batches import remembered

_STEPS_PER_SYMBOL = 3
_WALKS_PER_ROUND = 8
_KEYS_PER_WALK = 16
_POSITIONS_PER_KEY = 6
_TRIALS_PER_EDIT_TYPE = 200
_MAX_ROUNDS = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HashFamily(NamedTuple):
    """A set of independent CGK walks and the output positions sampled from each."""

    coins: np.ndarray
    """An odd multiplier per step and walk. The top bit of its product with a symbol decides whether to advance."""
    places: np.ndarray
    """The steps to sample, indexed by (position in key, key, walk)."""

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Embed rows of 32-bit symbols into an array indexed by (step, walk, window). Finished walks output 0."""
        symbols = np.pad(windows, ((0, 0), (0, 1))).ravel()
        positions = np.tile(
            np.arange(0, len(symbols), windows.shape[1] + 1), (self.coins.shape[1], 1)
        )
        output = np.empty((len(self.coins), *positions.shape), np.uint32)
        for multipliers, step_output in zip(
            self.coins[:, :, None], output, strict=True
        ):
            step_output[:] = symbols[positions]
            positions += (step_output * multipliers) >> 31
        return output

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the hash keys, with one column per window."""
        embedding = self.embed(windows)
        walks = np.arange(self.coins.shape[1])
        keys = np.uint64(0)
        for steps in self.places:
            keys = (
                keys + embedding[steps, walks].reshape(-1, len(windows))
            ) * _HASH_MULTIPLIER
        return keys

    def collide(self, patterns: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return whether each pattern shares a key with any of its own windows, which must have the same length."""
        combined = np.concatenate([patterns[:, None], windows], axis=1)
        keys = self.keys(combined.reshape(-1, patterns.shape[1])).reshape(
            -1, *combined.shape[:2]
        )
        return (keys[:, :, :1] == keys[:, :, 1:]).any(axis=(0, 2))


@remembered
def hash_family(size: int, round_no: int) -> HashFamily:
    """Return one round's hash family for windows of `size` symbols. It is deterministic across processes."""
    rng = np.random.default_rng([size, round_no])
    num_steps = _STEPS_PER_SYMBOL * size
    multipliers = rng.integers(0, 2**32, (num_steps, _WALKS_PER_ROUND), np.uint32) | 1
    return HashFamily(
        multipliers,
        rng.integers(
            0, num_steps, (_POSITIONS_PER_KEY, _KEYS_PER_WALK, _WALKS_PER_ROUND)
        ),
    )


@remembered
def rounds_for(size: int, edits: int, recall: float) -> int:
    """Return the number of hash rounds needed to match `size` symbols to a copy `edits` edits away at this recall.

    The theoretical bounds on the embedding are too loose to be useful, so rounds are added until the recall is met on
    simulated trials of every type: insertions, deletions and substitutions, each scattered, evenly spaced and
    contiguous. Every trial uses the full edit budget, and only the windows at the copy's start and end are hashed.
    """
    edit_types, patterns, windows = map(
        np.array, zip(*_generate_trials(size, edits), strict=True)
    )
    patterns = patterns.astype(np.uint32)
    windows = windows.astype(np.uint32)
    missed = np.arange(len(edit_types))
    for num_rounds in count():
        if (
            np.bincount(edit_types[missed]).max(initial=0)
            <= (1 - recall) * _TRIALS_PER_EDIT_TYPE
        ):
            return num_rounds
        if num_rounds == _MAX_ROUNDS:
            raise DeclarationError(
                f"a recall of {recall} is out of reach for {edits} edits in {size} words"
            )
        missed = missed[
            ~hash_family(size, num_rounds).collide(patterns[missed], windows[missed])
        ]


def _generate_trials(
    size: int, edits: int
) -> Iterator[tuple[int, list[int], list[list[int]]]]:
    """Yield the edit type, a random pattern, and the start and end windows of an edited copy in random context."""
    rng = np.random.default_rng([size, edits])
    for edit_type, (operation, layout) in enumerate(
        product(("insert", "delete", "substitute"), ("scattered", "even", "run"))
    ):
        for pattern, new_symbols, context in rng.integers(
            1, 2**32, (_TRIALS_PER_EDIT_TYPE, 3, size)
        ).tolist():
            edited = list(pattern)
            for pos in sorted(
                _sample_edit_positions(layout, size, edits, rng).tolist(), reverse=True
            ):
                edited[pos : pos + (operation != "insert")] = [new_symbols[pos]] * (
                    operation != "delete"
                )
            yield edit_type, pattern, [
                (edited + context)[:size],
                (context + edited)[-size:],
            ]


def _sample_edit_positions(
    layout: str, size: int, edits: int, rng: np.random.Generator
) -> np.ndarray:
    if layout == "scattered":
        return rng.permutation(size)[:edits]
    if layout == "even":
        return (np.arange(edits) * size + rng.integers(size)) // max(edits, 1)
    return np.arange(edits) + rng.integers(size - edits + 1)


def min_substring_edit_distance(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> int:
    """Return the exact edit distance from `pattern` to the closest substring of `text` (Myers' bit-parallel method)."""
    symbol_masks = defaultdict(int)
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << i
    mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos, vert_neg = mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        matches = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & mask
        vert_neg = horiz_pos << 1 & diag_zero & mask
    return min_distance
