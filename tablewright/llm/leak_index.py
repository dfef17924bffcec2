"""Task-local search for benchmark items in texts, using three stages that progressively narrow the candidates.

1. Seed filtering. Each item is split into short word n-grams (seeds). An edit breaks at most one seed, so a leak
   retains a known minimum number of them, close to their original offsets. Only windows near enough seeds from the
   same item are hashed. This stage has no false negatives.
2. Hashing. The item and its item-sized candidate windows are embedded and sampled by `edit_lsh` in successive rounds,
   until they share a key or the rounds required for the target recall are exhausted.
3. Verification. Each collision is checked using the exact edit distance between the full item and the matched words.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tablewright.errors import DeclarationError
from tablewright.llm.arrays import (
    concat_ranges,
    merge_spans,
    offsets_from_sizes,
    run_starts,
)
from tablewright.llm.batches import iter_block_slices
from tablewright.llm.edit_lsh import (
    hash_family,
    min_substring_edit_distance,
    rounds_for,
)
from tablewright.llm.plain_words import HashedWords, split_normalized_words

# Longer items are hashed in pieces: if an item is within its edit budget, at least one piece is within its share.
_MAX_PIECE_LENGTH = 60
_MAX_SEED_LENGTH = 3

# Strict upper bound on the length of any match for a piece.
_SEARCH_RADIUS = 2 * _MAX_PIECE_LENGTH

# Pads windows that extend past their text. Word symbols are odd, so this never matches one.
_PADDING_SYMBOL = np.uint32(0x9E3779B8)

_SLOT_BITS_PER_SEED = 4
_HITS_AT_ONCE = 1 << 20
_POSITION_BATCH_SIZE = 64


@dataclass(frozen=True)
class MatchTolerance:
    """Match thresholds: a leak is a word span within an edit budget of `max_edit_percent` of the item's length.

    The budget is rounded down, so items too short to allow one edit must match exactly. Exact matches are always found.
    `recall` is the target probability of detecting a leak that uses its full budget on the hardest edit type to detect.
    """

    max_edit_percent: int = 20
    recall: float = 0.995

    def __post_init__(self):
        if not (0 <= self.max_edit_percent < 50 and 0 < self.recall < 1):
            raise DeclarationError(
                f"{self} needs under 50% edits, and a recall between 0 and 1"
            )

    def edits[Count: (int, np.ndarray)](self, words: Count) -> Count:
        """Return the edit budget for an item with the given word count."""
        return words * self.max_edit_percent // 100

    def rounds(self) -> int:
        """Return the hash rounds needed to reach `recall` for the shortest piece allowing an edit and the longest."""
        min_size = next(
            (size for size in range(_MAX_PIECE_LENGTH) if self.edits(size)),
            _MAX_PIECE_LENGTH,
        )
        return max(
            rounds_for(size, self.edits(size), self.recall)
            for size in (min_size, _MAX_PIECE_LENGTH)
        )


class ItemPieces(NamedTuple):
    """Benchmark items split into pieces that together cover every word of every item."""

    item: np.ndarray
    start: np.ndarray
    """Index of the piece's first word in the concatenated words of all items."""
    size: np.ndarray
    edits: np.ndarray
    seed_words: np.ndarray

    @classmethod
    def of(cls, items: HashedWords, tolerance: MatchTolerance) -> Self:
        lengths = np.diff(items.bounds)
        counts = -(-lengths // _MAX_PIECE_LENGTH)
        item = np.repeat(np.arange(len(lengths)), counts)
        piece_idx = concat_ranges(counts)
        start, end = (
            lengths[item] * boundary // counts[item]
            for boundary in (piece_idx, piece_idx + 1)
        )
        size = end - start
        edits = tolerance.edits(end - start)
        return cls(
            item,
            items.bounds[item] + start,
            size,
            edits,
            np.minimum(size // (edits + 1), _MAX_SEED_LENGTH),
        )

    @property
    def seeds_kept(self) -> np.ndarray:
        """Minimum number of intact seeds in any match for each piece; always at least one."""
        return self.size // self.seed_words - self.edits

    def seeds(self, items: HashedWords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each seed's hash, piece index and offset within the piece, ordered by piece."""
        counts = self.size // self.seed_words
        piece = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        offset = concat_ranges(counts) * self.seed_words[piece]
        ngrams = np.empty(len(piece), np.uint64)
        for seed_length in np.unique(self.seed_words).tolist():
            mask = self.seed_words[piece] == seed_length
            ngrams[mask] = items.grams(seed_length)[
                self.start[piece[mask]] + offset[mask]
            ]
        return ngrams, piece, offset.astype(np.int8)


class LeakIndex:
    """Search index over benchmark items, built from Arrow arrays of ids and binary texts."""

    def __init__(
        self, ids: pa.Array, texts: pa.Array, tolerance: MatchTolerance, rounds: int
    ):
        self._ids = ids
        self._texts = texts
        self._tolerance = tolerance
        self._rounds = rounds
        items = HashedWords.of(texts)
        self._symbols = items.symbols()
        self._item_starts = items.bounds
        self._pieces = ItemPieces.of(items, tolerance)
        self._seeds_kept, self._seed_lengths = (
            self._pieces.seeds_kept,
            np.unique(self._pieces.seed_words).tolist(),
        )

        ngrams, piece, offset = self._pieces.seeds(items)
        order = ngrams.argsort()
        self._seeds = ngrams[order]
        self._seed_piece = piece[order]
        self._seed_offset = offset[order]
        bits = len(ngrams).bit_length() + _SLOT_BITS_PER_SEED
        self._has_seed = np.zeros(1 << bits, bool)
        self._slot_shift = 64 - bits
        self._has_seed[ngrams >> self._slot_shift] = True

    def search(self, texts: pa.Array) -> Iterator[list[tuple[int, int]]]:
        """Yield the id and exact edit distance of every item found in each text. Texts are matched independently."""
        for block in (texts[block_slice] for block_slice in iter_block_slices(texts)):
            words, hits = HashedWords.of(block), defaultdict(lambda: defaultdict(list))
            symbols = words.symbols()
            for candidates in self._seeded_places(words):
                for piece, text, start in self._collisions(
                    symbols, words.bounds, candidates
                ):
                    item = self._pieces.item[piece]
                    piece_offset = self._pieces.start[piece] - self._item_starts[item]
                    hits[text][item].append(start - words.bounds[text] - piece_offset)
            yield from (
                self._verified(block[i].as_py(), hits[i]) if i in hits else []
                for i in range(len(block))
            )

    def _seeded_places(self, words: HashedWords) -> Iterator[np.ndarray]:
        """Yield candidate (piece, text, approximate start) rows where enough of the piece's seeds align."""
        for position, seed in self._seed_hits(words):
            piece = self._seed_piece[seed]
            text = words.bounds.searchsorted(position, "right") - 1
            in_bounds = (
                position + self._pieces.seed_words[piece] <= words.bounds[text + 1]
            )
            piece = piece[in_bounds]
            text = text[in_bounds]
            offset = self._seed_offset[seed[in_bounds]]
            candidates = np.column_stack([piece, text, position[in_bounds] - offset])

            # Encode each candidate as a single sort key, keeping different pieces and texts far apart.
            keys = candidates @ [
                len(words.hashes) + _SEARCH_RADIUS * len(words.bounds),
                _SEARCH_RADIUS,
                1,
            ]
            order = keys.argsort()
            keys = keys[order]
            candidates = candidates[order]
            seed_bits = np.append(np.int64(1) << offset[order], 0)
            first = run_starts(keys)
            end = keys.searchsorted(
                keys[first] + self._pieces.edits[candidates[first, 0]], "right"
            )
            nearby_seeds = np.bitwise_or.reduceat(
                seed_bits, np.column_stack([first, end]).ravel()
            )[::2]
            yield candidates[
                first[
                    np.bitwise_count(nearby_seeds)
                    >= self._seeds_kept[candidates[first, 0]]
                ]
            ]

    def _seed_hits(self, words: HashedWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield positions and their matching seeds, in batches that overlap by more than the longest piece match."""
        hits = [np.empty((3, 0), np.int64)]
        for ngrams in map(words.grams, self._seed_lengths):
            indices = np.flatnonzero(self._has_seed[ngrams >> self._slot_shift])
            first, end = (
                self._seeds.searchsorted(ngrams[indices], side)
                for side in ("left", "right")
            )
            hits.append(np.stack([indices, first, end - first])[:, end > first])
        hits = np.hstack(hits)
        position, first, sizes = hits[:, hits[0].argsort()]
        for start, end in pairwise(
            [*run_starts(offsets_from_sizes(sizes) // _HITS_AT_ONCE), len(sizes)]
        ):
            batch = slice(
                start, position.searchsorted(position[end - 1] + _SEARCH_RADIUS)
            )
            yield position[batch].repeat(sizes[batch]), first[batch].repeat(
                sizes[batch]
            ) + concat_ranges(sizes[batch])

    def _collisions(
        self, symbols: np.ndarray, bounds: np.ndarray, places: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield the candidates where a window starting within the edit budget shares an LSH key with the piece."""
        sizes = self._pieces.size[places[:, 0]]
        for size in np.unique(sizes).tolist():
            edits = self._tolerance.edits(size)
            candidates = places[sizes == size]
            for pending in np.split(
                candidates,
                range(_POSITION_BATCH_SIZE, len(candidates), _POSITION_BATCH_SIZE),
            ):
                patterns = self._symbols[
                    self._pieces.start[pending[:, :1]] + np.arange(size)
                ]
                _, text, start = pending.T[:, :, None, None]
                indices = (
                    start + np.arange(-edits, edits + 1)[:, None] + np.arange(size)
                )
                in_bounds = (bounds[text] <= indices) & (indices < bounds[text + 1])
                windows = np.where(
                    in_bounds, symbols.take(indices, mode="clip"), _PADDING_SYMBOL
                )
                for round_no in range(self._rounds):
                    collided = hash_family(size, round_no).collide(patterns, windows)
                    yield from pending[collided].tolist()
                    if collided.all():
                        break
                    pending = pending[~collided]
                    patterns = patterns[~collided]
                    windows = windows[~collided]

    def _verified(
        self, text: bytes, starts_by_item: dict[int, list[int]]
    ) -> list[tuple[int, int]]:
        words, matches = split_normalized_words(text), []
        for item, starts in starts_by_item.items():
            pattern, starts = split_normalized_words(
                self._texts[item].as_py()
            ), np.array(starts)
            edits = self._tolerance.edits(len(pattern))
            spans = merge_spans(
                np.maximum(starts - edits, 0),
                np.maximum(starts + len(pattern) + edits, 0),
            )
            if (
                distance := min(
                    min_substring_edit_distance(pattern, words[start:end])
                    for start, end in spans
                )
            ) <= edits:
                matches.append((self._ids[item].as_py(), distance))
        return matches
