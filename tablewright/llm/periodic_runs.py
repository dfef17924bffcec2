"""Detect and collapse periodic runs (repetition loops), such as those produced by broken scrapers and text generators.

A dictionary of basic factors (Karp, Miller and Rosenberg) assigns an id to every span of 1, 2, 4, ... words, so spans
can be compared by id. Within a loop of period q, take the factor length L with q between L and 2L: some factor of that
length occurs exactly once per period. Its successive occurrences form an arithmetic progression whose step gives q as a
candidate period. Each candidate is extended in both directions using the ids, and the resulting runs are deduplicated.

A factor that is unique in its text cannot be part of a longer repeated factor, so it gets no id. Ordinary prose is
therefore pruned from the dictionary after a few lengths, and the worst case is one sort per length.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewright.errors import DeclarationError
from tablewright.llm.arrays import run_starts
from tablewright.llm.batches import (
    iter_block_slices,
    bounds_from_sizes,
    to_binary_array,
    to_list_array,
    flatten_bytes,
)
from tablewright.llm.documents import utf8_bytes
from tablewright.operators.python_models import Batches, apply_arrow_model

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_dropped long, runs array<struct<start: long, length: long, period: long>>, "
    "collapsed_text binary"
)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_NO_FACTOR_ID = -1


def collapse_loops(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Collapse periodic runs, returning `doc_id`, `n_words`, `n_dropped`, `runs` and `collapsed_text` per input row.

    A run is a maximal periodic span of at least `min_words` words and `min_repeats` periods, where `period` is its
    smallest period. Runs may overlap and are sorted by `start` (a zero-based word index), then by period. A word is
    dropped, along with its preceding whitespace, if it falls after the first period of any run that contains it.

    A null or empty text has no runs and collapses to an empty string. Long texts are searched in full, using four bytes
    per word for each factor length that has repeats. Duplicate rows are preserved, an empty input returns no rows,
    and other columns are ignored. No shuffle is required.
    """
    if min_repeats < 3:
        raise DeclarationError(
            "a loop needs three periods or more to be sure of being proposed"
        )
    texts = docs.select(col("doc_id").cast("long"), utf8_bytes("text").alias("text"))
    collapsed = apply_arrow_model(
        texts, partial(_collapse_batches, min_repeats, min_words), _RESULT_SCHEMA
    )
    return collapsed.withColumn("collapsed_text", col("collapsed_text").cast("string"))


def find_runs(symbols: np.ndarray, min_repeats: int, min_words: int) -> np.ndarray:
    """Return the periodic runs of a sequence as sorted (start, period, length) rows."""
    dictionary = list(_basic_factors(symbols))
    runs = [np.empty((0, 3), np.int64)]
    for _, first, period in dictionary:
        start, end = first.copy(), first + period
        for level in reversed(range(len(dictionary))):
            factor_ids = dictionary[level][0]
            length = 1 << level
            end += length * _is_same_factor(factor_ids, end - period, end)
            start -= length * _is_same_factor(
                factor_ids, start - length, start - length + period
            )
        is_long_enough = end - start >= np.maximum(min_repeats * period, min_words)
        runs.append(np.column_stack([start, period, end - start])[is_long_enough])
    return np.unique(np.concatenate(runs), axis=0)


def _basic_factors(
    symbols: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For lengths 1, 2, 4, ..., yield each position's factor id and each arithmetic progression's start and step."""
    positions = np.arange(len(symbols))
    keys = symbols
    length = 1
    while len(positions):
        order = keys.argsort(kind="stable")
        keys, occurrences = keys[order], positions[order]
        groups = run_starts(keys)
        sizes = np.diff(groups, append=len(keys))
        factor_ids = np.full(len(symbols) + 1, _NO_FACTOR_ID, np.int32)
        factor_ids[occurrences] = np.repeat(
            np.where(sizes > 1, groups, _NO_FACTOR_ID), sizes
        )

        # Steps up to the current length were already emitted as candidates at a shorter length.
        steps = np.where(keys[1:] == keys[:-1], np.diff(occurrences), 0)
        pairs = np.flatnonzero(
            (steps > (length if length > 1 else 0)) & (steps <= 2 * length)
        )
        # A factor can keep the same step across adjacent loops, so restart the progression when preceding words differ.
        same_prefix = _is_same_factor(
            factor_ids, occurrences[pairs] - length, occurrences[pairs + 1] - length
        )
        progression_starts = pairs[
            (pairs == 0) | (steps[pairs] != steps[pairs - 1]) | ~same_prefix
        ]
        yield factor_ids, occurrences[progression_starts], steps[progression_starts]

        halves = factor_ids[positions], factor_ids[positions + length]
        repeated = (halves[0] != _NO_FACTOR_ID) & (halves[1] != _NO_FACTOR_ID)
        positions = positions[repeated]
        keys = halves[0][repeated].astype(np.int64) << 32 | halves[1][repeated]
        length *= 2


def _is_same_factor(
    factor_ids: np.ndarray, earlier: np.ndarray, later: np.ndarray
) -> np.ndarray:
    earlier_id = factor_ids.take(earlier, mode="clip")
    return (
        (earlier >= 0)
        & (earlier_id != _NO_FACTOR_ID)
        & (earlier_id == factor_ids.take(later, mode="clip"))
    )


def _collapse_batches(min_repeats: int, min_words: int, batches: Batches) -> Batches:
    """Collapse runs, searching each block as one sequence. Symbols include the text index, so runs never span texts."""
    for block in (
        batch[rows] for batch in batches for rows in iter_block_slices(batch["text"])
    ):
        data, bounds = flatten_bytes(block["text"])
        starts, ends = _word_spans(data, bounds)
        word_bounds = starts.searchsorted(bounds)
        text_idx = np.repeat(np.arange(len(block)), np.diff(word_bounds))
        words = to_binary_array(
            data, np.append(np.column_stack([starts, ends]), len(data))
        )[::2]
        symbols = text_idx << 32 | words.dictionary_encode().indices.to_numpy()

        start, period, length = find_runs(symbols, min_repeats, min_words).T
        local_start = start - word_bounds[text_idx[start]]
        runs = pa.StructArray.from_arrays(
            [local_start, length, period], ["start", "length", "period"]
        )
        dropped = np.flatnonzero(
            _coverage_mask(start + period, start + length, len(starts))
        )
        byte_shift = bounds_from_sizes(ends[dropped] - ends[dropped - 1])
        drop_bounds = dropped.searchsorted(word_bounds)
        collapsed = data[
            ~_coverage_mask(
                ends[start + period - 1], ends[start + length - 1], len(data)
            )
        ]
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": block["doc_id"],
                "n_words": np.diff(word_bounds),
                "n_dropped": np.diff(drop_bounds),
                "runs": to_list_array(runs, start.searchsorted(word_bounds)),
                "collapsed_text": to_binary_array(
                    collapsed, bounds - byte_shift[drop_bounds]
                ).cast(pa.binary()),
            }
        )


def _word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.pad(_IS_WORD_BYTE[data], 1)
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[bounds] = False
    return np.flatnonzero(in_word[1:] & ~continues_word), np.flatnonzero(
        in_word[:-1] & ~continues_word
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any of the half-open spans."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    return np.cumsum(depth[:-1], out=depth[:-1]) > 0
