"""Tokenize text into normalized words (NFKC, case-folded, punctuation removed) and hash them.

In scripts that do not separate words with spaces, each character counts as a word, as does each pictograph.
"""

import unicodedata
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tablewright.llm.batches import iter_block_slices, bounds_from_sizes, remembered

# Inclusive code point ranges for Thai and Lao, Myanmar, Khmer, kana and ideographs, and compatibility ideographs.
# Code points at or above `_CHAR_TABLE_SIZE` are also treated as ideographs.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x2E80, 0x9FFF),
    (0xF900, 0xFAFF),
)
_CHAR_TABLE_SIZE = 0x20000

_BETWEEN, _JOINS, _ALONE = range(3)
_HASH_BASE = 0x9E3779B97F4A7C15


class HashedWords(NamedTuple):
    """Concatenated 64-bit word hashes for a batch of texts, with the offsets that delimit each text."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        hashes = [np.empty(0, np.uint64)]
        word_counts = [np.empty(0, np.int64)]
        for block in iter_block_slices(texts):
            normalized_texts = [
                _normalize_text(text) for text in texts[block].to_pylist()
            ]
            code_points = _to_code_points(" ".join(normalized_texts))
            starts, ends = _find_word_spans(code_points)
            hashes.append(_hash_spans(code_points, starts, ends))
            word_counts.append(
                np.diff(
                    starts.searchsorted(
                        bounds_from_sizes([len(text) + 1 for text in normalized_texts])
                    )
                )
            )
        return cls(
            np.concatenate(hashes), bounds_from_sizes(np.concatenate(word_counts))
        )

    def grams(self, n: int) -> np.ndarray:
        """Return the hash of the word n-gram starting at each position. N-grams may cross text boundaries."""
        ngram_hashes = np.zeros(max(len(self.hashes) - n + 1, 0), np.uint64)
        for offset in range(n):
            ngram_hashes = _mix_hashes(
                ngram_hashes + self.hashes[offset : offset + len(ngram_hashes)]
            )
        return ngram_hashes

    def symbols(self) -> np.ndarray:
        """Return the hashes truncated to nonzero 32-bit values."""
        return (self.hashes >> 32).astype(np.uint32) | 1


def split_normalized_words(text: bytes) -> list[str]:
    """Split a single text into the normalized words that `HashedWords` hashes."""
    normalized_text = _normalize_text(text)
    starts, ends = _find_word_spans(_to_code_points(normalized_text))
    return [
        normalized_text[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]


def _normalize_text(text: bytes) -> str:
    return unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@remembered
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table that classifies each code point as a separator, word character or single-character word."""
    categories = np.array(
        [
            unicodedata.category(chr(code_point))
            for code_point in range(_CHAR_TABLE_SIZE + 1)
        ]
    )
    char_classes = np.where(categories == "So", _ALONE, _JOINS).astype(np.uint8)
    for first, last in (*_UNSPACED_SCRIPT_RANGES, (_CHAR_TABLE_SIZE, _CHAR_TABLE_SIZE)):
        char_classes[first : last + 1] = _ALONE
    is_separator = np.isin(categories, ["Cc", "Cf", "Sc", "Sk", "Sm"]) | np.isin(
        categories.astype("U1"), ["P", "Z"]
    )
    char_classes[is_separator] = _BETWEEN
    return char_classes


def _find_word_spans(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    char_classes = np.pad(
        _build_char_class_table().take(code_points, mode="clip"),
        1,
        constant_values=_BETWEEN,
    )
    prev_class = char_classes[:-1]
    next_class = char_classes[1:]
    is_boundary = (prev_class != _JOINS) | (next_class != _JOINS)
    return np.flatnonzero(is_boundary & (next_class != _BETWEEN)), np.flatnonzero(
        is_boundary & (prev_class != _BETWEEN)
    )


def _hash_spans(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute each span's polynomial hash as a difference of prefix sums, rescaled to position 0."""
    prefix_sums = np.cumprod(
        np.broadcast_to(np.uint64(_HASH_BASE), len(code_points) + 1)
    )
    prefix_sums[1:] *= code_points
    np.cumsum(prefix_sums, out=prefix_sums)
    inverse_powers = np.cumprod(
        np.broadcast_to(np.uint64(pow(_HASH_BASE, -1, 1 << 64)), len(code_points))
    )
    return _mix_hashes(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> 29) * np.uint64(_HASH_BASE)
