"""Small numpy helpers for ranges, used inside tasks."""

import numpy as np


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Where each piece starts when pieces of these sizes are laid end to end."""
    return np.cumsum(sizes) - sizes


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """0 to size - 1 for each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(offsets_from_sizes(sizes), sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    return np.flatnonzero(opens)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """The maximal spans, in order, that the given half-open ones cover. Spans that touch become one."""
    if not len(starts):
        return []
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return list(
        zip(
            starts[np.append(0, gaps + 1)].tolist(),
            ends[np.append(gaps, -1)].tolist(),
            strict=True,
        )
    )
