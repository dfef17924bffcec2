"""Remove long word sequences that also occur in an earlier document, using suffix automata of reference shards.

The reference is the corpus itself, which is too large to broadcast. Only the most frequently matched shards are
broadcast, up to a size limit, and documents are matched against them map-side, so boilerplate and large duplicate
groups are resolved without a shuffle. The remaining passages are shuffled by shard and matched against that shard's
automaton.
"""

import pickle
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, xxhash64

from tablewright.llm.arrays import merge_spans, offsets_from_sizes
from tablewright.llm.documents import DOC_KEY_COLUMNS, rowwise_arrow_udf
from tablewright.llm.passages import (
    PASSAGES_PER_ANCHOR,
    POSITION_COLUMNS,
    Passage,
    WindowConfig,
    to_keyed_texts,
    extract_passages,
    find_shared_sites,
    with_repeated_spans,
)
from tablewright.llm.suffix_automaton import SuffixAutomaton
from tablewright.operators.staging import get_earliest
from tablewright.session import materialize

_NUM_BROADCAST_SHARDS = 16
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_REMOVAL_SCHEMA = "n_words long, n_removed long, spans array<struct<start: long, end: long>>, kept_text binary"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    *,
    broadcast_passages: int = 4096,
    passages_per_anchor: int = PASSAGES_PER_ANCHOR,
) -> DataFrame:
    """Remove every sequence of `min_words` words that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the maximal removed `spans` as half-open
    word ranges, and `kept_text` with its original formatting. Matching uses the original input and ignores
    whitespace between words. Null text is treated as empty. Rows with the same id are not deduplicated against each
    other, null ids sort last, and other columns are ignored. Long texts are not truncated, and empty input returns
    no rows.

    The broadcast contains fewer than `2 * min_words * broadcast_passages` words, regardless of corpus size.
    Neither that limit nor `passages_per_anchor` affects the result.
    """
    texts = to_keyed_texts(docs)
    window_config = WindowConfig(min_words, "words", within_documents=False)
    sites = find_shared_sites(texts, window_config)
    prefilter = partial(
        _match_broadcast_shards,
        _build_broadcast_shards(texts, sites, window_config, broadcast_passages),
        min_words,
    )
    with_spans = with_repeated_spans(
        texts,
        sites,
        window_config,
        prefilter,
        partial(_find_repeats_in_shard, min_words),
        passages_per_anchor,
    )
    deduplicated = with_spans.select(
        "doc_id",
        rowwise_arrow_udf(_remove_word_spans, _REMOVAL_SCHEMA)(
            "text", "starts", "ends"
        ).alias("removal"),
    )
    return deduplicated.select("doc_id", "removal.*").withColumn(
        "kept_text", col("kept_text").cast("string")
    )


def _build_broadcast_shards(
    texts: DataFrame, sites: DataFrame, window_config: WindowConfig, max_anchors: int
) -> Broadcast:
    """Broadcast `(anchors, pickled automaton)` pairs covering the earliest passage of the most frequent anchors."""
    top_sites = materialize(
        get_earliest(sites, ["anchor"], POSITION_COLUMNS)
        .orderBy(desc("copies"), *POSITION_COLUMNS)
        .limit(max_anchors)
    )
    reference = extract_passages(
        texts.join(broadcast(top_sites), DOC_KEY_COLUMNS, "left_semi"),
        top_sites,
        window_config,
    )
    by_shard = reference.withColumn(
        "shard", pmod(xxhash64("doc"), lit(_NUM_BROADCAST_SHARDS))
    ).groupBy("shard")
    shards = by_shard.applyInArrow(
        _build_shard, "anchors array<long>, automaton binary"
    ).collect()
    return texts.sparkSession.sparkContext.broadcast(
        [(shard.anchors, bytes(shard.automaton)) for shard in shards]
    )


def _build_shard(passages: pa.Table) -> pa.Table:
    """Build one shard's automaton, first merging a document's overlapping passages so their words are stored once."""
    segments, current_doc_key, end = [], None, 0
    for doc, variant, start, content in sorted(
        zip(*passages.select([*POSITION_COLUMNS, "content"]).to_pydict().values())
    ):
        if (doc, variant) != current_doc_key or start > end:
            segments.append((doc, []))
            current_doc_key, end = (doc, variant), start
        new_words = content.split()[end - start :]
        segments[-1][1].extend(new_words)
        end += len(new_words)
    automaton = pickle.dumps(tuple(SuffixAutomaton.of(segments)))
    return pa.table(
        {"anchors": [passages["anchor"].to_pylist()], "automaton": [automaton]}
    )


def _match_broadcast_shards(
    shards: Broadcast, min_words: int, passages: Iterator[Passage]
) -> Iterator[Passage]:
    """Mark a passage as a duplicate by clearing its content if all of its windows match a broadcast shard."""
    automata_by_anchor = {}
    for anchors, automaton in shards.value:
        automata_by_anchor |= dict.fromkeys(
            anchors, SuffixAutomaton(*pickle.loads(automaton))
        )
    for passage in passages:
        if automaton := automata_by_anchor.get(passage.anchor):
            match_lengths = automaton.matching_statistics(
                passage.content.split(), passage.doc
            )
            if min(match_lengths[min_words - 1 :]) >= min_words:
                passage = passage._replace(content=None)
        yield passage


def _find_repeats_in_shard(min_words: int, shard: pa.Table) -> np.ndarray:
    """Return a boolean mask of the windows that also occur in an earlier document.

    An anchor's last document is not indexed, as no later one can match it. Its first document is not searched, as
    there is no earlier one to match.
    """
    passages = list(
        zip(
            *shard.select(["anchor", "doc", "content"]).to_pydict().values(),
            strict=True,
        )
    )
    last_doc = {anchor: doc for anchor, doc, _ in passages}
    first_doc = {anchor: doc for anchor, doc, _ in reversed(passages)}
    automaton = SuffixAutomaton.of(
        (doc, content.split())
        for anchor, doc, content in passages
        if doc < last_doc[anchor]
    )

    window_counts = shard["windows"].to_numpy()
    window_match_lengths = np.zeros(window_counts.sum(), np.int32)
    for (anchor, doc, content), offset in zip(
        passages, offsets_from_sizes(window_counts).tolist(), strict=True
    ):
        if doc > first_doc[anchor]:
            match_lengths = automaton.matching_statistics(content.split(), doc)[
                min_words - 1 :
            ]
            window_match_lengths[offset : offset + len(match_lengths)] = match_lengths
    return window_match_lengths >= min_words


def _remove_word_spans(
    text: bytes, starts: list[int] | None, ends: list[int] | None
) -> tuple:
    """Remove each word span from the text, along with its trailing whitespace."""
    in_word = _IS_WORD_BYTE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(in_word[1:] & ~in_word[:-1]), len(text))
    spans = merge_spans(starts or [], ends or [])
    boundaries = [
        0,
        *(word_starts[bound] for span in spans for bound in span),
        len(text),
    ]
    kept_text = b"".join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
    return (
        len(word_starts) - 1,
        sum(end - start for start, end in spans),
        spans,
        kept_text,
    )
