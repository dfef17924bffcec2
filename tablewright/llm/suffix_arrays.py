"""Remove all but the first occurrence of long byte strings, using a sharded suffix array.

Suffixes with a common prefix are adjacent in a suffix array. The array is bucketed by anchor (see `passages`)
rather than by leading bytes, which distributes buckets evenly across tasks, keeps a document's adjacent suffixes
together, and skips buckets that have nothing to compare.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.llm.arrays import concat_ranges, merge_spans, offsets_from_sizes
from tablewright.llm.deep_shallow import suffix_ranks
from tablewright.llm.documents import rowwise_arrow_udf
from tablewright.llm.passages import (
    PASSAGES_PER_ANCHOR,
    Passage,
    WindowConfig,
    to_keyed_texts,
    find_shared_sites,
    with_repeated_spans,
)

_MAX_CACHED_PASSAGES = 100_000
_REMOVAL_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept_bytes binary"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    passages_per_anchor: int = PASSAGES_PER_ANCHOR,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs earlier, ordered by `doc_id` and then offset.

    Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` as half-open
    UTF-8 byte ranges, and `kept_bytes`, which is binary because a span may end inside a character. Matching uses
    the original input; matches may overlap but never cross documents. Null text is treated as empty. Duplicate rows
    count as one document and get the same result. Different texts with the same id are ordered deterministically,
    null ids sort last, and other columns are ignored. Long texts are not truncated, and empty input returns no
    rows.
    """
    texts = to_keyed_texts(docs)
    window_config = WindowConfig(min_bytes, "bytes", within_documents=True)
    sites = find_shared_sites(texts, window_config)
    with_spans = with_repeated_spans(
        texts,
        sites,
        window_config,
        _combine_duplicate_passages,
        partial(_find_repeated_suffixes, min_bytes),
        passages_per_anchor,
    )
    deduplicated = with_spans.select(
        "doc_id",
        rowwise_arrow_udf(_remove_byte_spans, _REMOVAL_SCHEMA)(
            "text", "starts", "ends"
        ).alias("removal"),
    )
    return deduplicated.select("doc_id", "removal.*")


def _combine_duplicate_passages(passages: Iterator[Passage]) -> Iterator[Passage]:
    """Clear the content of duplicate passages map-side, since only a task's earliest copy needs to be shuffled."""
    first_positions = {}
    for passage in passages:
        if len(first_positions) >= _MAX_CACHED_PASSAGES:
            first_positions.clear()
        position = (passage.doc, passage.variant, passage.start)
        yield (
            passage._replace(content=None)
            if first_positions.setdefault(passage.content, position) < position
            else passage
        )


def _find_repeated_suffixes(min_bytes: int, shard: pa.Table) -> np.ndarray:
    """Return a boolean mask of the suffixes that share their first `min_bytes` bytes with an earlier suffix."""
    window_counts = shard["windows"].to_numpy()
    suffix_offsets = np.repeat(
        offsets_from_sizes(window_counts + (min_bytes - 1)), window_counts
    ) + concat_ranges(window_counts)
    buckets = np.repeat(
        np.unique(shard["anchor"].to_numpy(), return_inverse=True)[1], window_counts
    )
    ranks = suffix_ranks(
        b"".join(shard["content"].to_numpy()), suffix_offsets, buckets, min_bytes
    )
    min_offset_by_rank = np.full(len(suffix_offsets), suffix_offsets[-1])
    np.minimum.at(min_offset_by_rank, ranks, suffix_offsets)
    return min_offset_by_rank[ranks] < suffix_offsets


def _remove_byte_spans(
    text: bytes, starts: list[int] | None, ends: list[int] | None
) -> tuple:
    spans = merge_spans(starts or [], ends or [])
    boundaries = [0, *(bound for span in spans for bound in span), len(text)]
    kept_bytes = b"".join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
    return len(text), len(text) - len(kept_bytes), spans, kept_bytes
