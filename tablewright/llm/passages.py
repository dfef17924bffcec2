"""Co-locate identical text windows, so that small per-shard indexes find duplicates across the whole corpus.

A window is a fixed number of consecutive bytes or words. Its anchor (minimizer) is the smallest hash of the shorter
n-grams it contains, so identical windows have the same anchor. Adjacent windows usually share an anchor and are
shuffled together as one passage; a site is the location of a passage. Passages with a unique anchor cannot be
duplicates and are never shuffled. The rest are sharded by anchor, and an exact index finds the duplicates in each
shard. Anchors are used only for partitioning: a hash collision adds work but does not affect the result.
"""

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright.errors import DeclarationError
from tablewright.llm.arrays import concat_ranges, run_starts
from tablewright.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    python_values,
    utf8_bytes,
)
from tablewright.operators.joins import enrich
from tablewright.operators.python_models import Batches, apply_arrow_model
from tablewright.operators.staging import get_earliest
from tablewright.session import materialize, materialized

POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "start"]

# Anchors with more passages than this are salted across several shards to limit skew.
PASSAGES_PER_ANCHOR = 512

_UNITS_PER_SHARD = {"bytes": 400_000, "words": 60_000}
_WINDOW_BATCH_SIZE = 1 << 15
_ROW_BATCH_SIZE = 2048
_POSITION_MASK = 2**31 - 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_RUN_FIELDS = [
    ("doc", pa.int64()),
    ("variant", pa.int32()),
    ("start", pa.int32()),
    ("windows", pa.int32()),
]
_SITE_SCHEMA = pa.schema([*_RUN_FIELDS, ("anchor", pa.int64())])
_PASSAGE_SCHEMA = pa.schema(
    [*_SITE_SCHEMA, ("copies", pa.int64()), ("content", pa.binary())]
)
_RESULT_SCHEMA = pa.schema([*_RUN_FIELDS, ("digest", pa.binary())])


class Passage(NamedTuple):
    """Consecutive windows sharing an anchor that occurs `copies` times. Null `content` means all are duplicates."""

    doc: int
    variant: int
    start: int
    windows: int
    anchor: int
    copies: int
    content: bytes | None


PassageFilter = Callable[[Iterator[Passage]], Iterator[Passage]]
RepeatSearch = Callable[[pa.Table], np.ndarray]


@dataclass(frozen=True)
class WindowConfig:
    """Window `length` in "bytes" or "words", and whether matches within the same document count as duplicates."""

    length: int
    unit: str
    within_documents: bool

    def __post_init__(self):
        if self.length < 1:
            raise DeclarationError(f"a window cannot be {self.length} {self.unit} long")

    def split(self, text: bytes) -> Sequence:
        """Split a text into a sequence of units."""
        return text.split() if self.unit == "words" else text

    def join(self, units: Sequence) -> bytes:
        """Serialize units to bytes that are equal if and only if the units are equal."""
        return b" ".join(units) if self.unit == "words" else units

    def anchors(self, units: Sequence) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor and the start of its n-gram. N-grams are up to a third of the window length."""
        if self.unit == "words":
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, units), np.uint64, len(units)
            )
        else:
            hashes = np.frombuffer(units, np.uint8).astype(np.uint64)
        ngram_size = 1
        while 6 * ngram_size <= self.length:
            left = hashes[:-ngram_size] * _HASH_MULTIPLIER
            hashes = (left ^ (left >> 29)) + hashes[ngram_size:]
            ngram_size = 2 * ngram_size
        hashes = (hashes * _HASH_MULTIPLIER).view(np.int64)
        rolling_min = hashes & ~_POSITION_MASK | np.arange(len(hashes))
        width = 1
        while step := min(width, self.length - ngram_size + 1 - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        positions = rolling_min & _POSITION_MASK
        return hashes[positions], positions


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, the document key columns, and `text` as bytes."""
    return docs.select("doc_id", *doc_key_columns(), utf8_bytes("text").alias("text"))


def find_shared_sites(texts: DataFrame, windowing: WindowConfig) -> DataFrame:
    """Materialize and return the sites whose anchor also occurs at another location that could be a duplicate."""
    all_sites = apply_arrow_model(
        texts.select(*DOC_KEY_COLUMNS, "text"),
        partial(_find_sites, windowing),
        from_arrow_schema(_SITE_SCHEMA),
    )
    is_shared = (
        count("*") > 1 if windowing.within_documents else F.min("doc") < F.max("doc")
    )
    with materialized(all_sites) as sites:
        anchors = sites.groupBy("anchor").agg(
            count("*").alias("copies"), is_shared.alias("shared")
        )
        return materialize(
            enrich(
                sites, anchors.filter("shared").drop("shared"), "anchor", how="inner"
            )
        )


def extract_passages(
    texts: DataFrame,
    sites: DataFrame,
    windowing: WindowConfig,
    prefilter: PassageFilter = iter,
) -> DataFrame:
    """Extract the `Passage` at each site, applying `prefilter` in the task that holds its document."""
    sites_by_doc = sites.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_set(struct(*Passage._fields[2:-1])).alias("sites")
    )
    docs_with_sites = get_earliest(
        texts.select(*DOC_KEY_COLUMNS, "text"), DOC_KEY_COLUMNS, DOC_KEY_COLUMNS
    ).join(sites_by_doc, DOC_KEY_COLUMNS)

    def extract_batches(batches: Batches) -> Batches:
        for rows in batched(
            prefilter(_iter_passages(windowing, batches)), _ROW_BATCH_SIZE
        ):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=_PASSAGE_SCHEMA)

    return apply_arrow_model(
        docs_with_sites, extract_batches, from_arrow_schema(_PASSAGE_SCHEMA)
    )


def with_repeated_spans(
    texts: DataFrame,
    sites: DataFrame,
    windowing: WindowConfig,
    prefilter: PassageFilter,
    search: RepeatSearch,
    passages_per_anchor: int = PASSAGES_PER_ANCHOR,
) -> DataFrame:
    """Add `starts` and `ends`, the bounds of the spans covered by duplicate windows, or null if there are none.

    Before the shuffle, `prefilter` may drop the content of passages that it knows to be entirely duplicated.
    `search` receives a shard's remaining passages in corpus order and returns, for each window, whether it
    duplicates an earlier one. Frequent anchors are salted so that every shard fits in a task; the first
    occurrences of windows in each salt bucket are then compared across buckets by digest.
    """
    n_units = sites.agg(F.sum(col("windows") + (windowing.length - 1))).first()[0] or 1
    n_shards = math.ceil(n_units / _UNITS_PER_SHARD[windowing.unit])
    salt = pmod(xxhash64(*POSITION_COLUMNS), ceil(col("copies") / passages_per_anchor))
    passages = extract_passages(texts, sites, windowing, prefilter)
    by_shard = passages.withColumn(
        "shard", pmod(xxhash64("anchor", salt), lit(n_shards))
    ).groupBy("shard")

    def search_shard(shard: pa.Table) -> pa.Table:
        return _verdicts(shard, windowing, search, passages_per_anchor)

    results = materialize(
        by_shard.applyInArrow(search_shard, from_arrow_schema(_RESULT_SCHEMA))
    )
    position = struct(*POSITION_COLUMNS) if windowing.within_documents else col("doc")
    candidates = results.dropna(subset="digest")
    earliest = candidates.groupBy("digest").agg(F.min(position).alias("first"))
    duplicates = (
        enrich(candidates, earliest, "digest", how="inner")
        .filter(position > col("first"))
        .drop("first")
    )
    runs = (
        results.filter(isnull("digest"))
        .unionByName(duplicates)
        .groupBy(*DOC_KEY_COLUMNS)
    )
    ends = col("start") + col("windows") + (windowing.length - 1)
    spans = runs.agg(
        collect_list("start").alias("starts"), collect_list(ends).alias("ends")
    )
    return texts.join(materialize(spans), DOC_KEY_COLUMNS, "left")


def _find_sites(windowing: WindowConfig, batches: Batches) -> Batches:
    for batch in batches:
        chunks = (
            (doc, variant, *sites)
            for doc, variant, text in zip(
                *map(python_values, batch.columns), strict=True
            )
            for sites in _iter_text_sites(windowing.split(text), windowing)
        )
        for chunk_batch in batched(chunks, _ROW_BATCH_SIZE):
            docs, variants, *columns = zip(*chunk_batch, strict=True)
            sizes = [len(starts) for starts in columns[0]]
            arrays = [
                np.repeat(docs, sizes),
                np.repeat(variants, sizes),
                *map(np.concatenate, columns),
            ]
            yield pa.record_batch(arrays, schema=_SITE_SCHEMA)


def _iter_text_sites(
    units: Sequence, windowing: WindowConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the starts, window counts and anchors of a text's passages, one chunk at a time.

    If the anchor's n-gram recurs within a run of windows, the text may repeat itself. Such a run is split into
    two or more passages, so that its anchor counts as shared and every passage is under twice the window length.
    """
    length = windowing.length
    for offset in range(0, len(units) - length + 1, _WINDOW_BATCH_SIZE):
        anchors, positions = windowing.anchors(
            units[offset : offset + _WINDOW_BATCH_SIZE + length - 1]
        )
        starts = run_starts(anchors)
        ends = np.append(starts[1:], len(anchors))
        if (anchor_recurs := positions[starts] != positions[ends - 1]).any():
            n_passages = np.maximum(1 + anchor_recurs, -((starts - ends) // length))
            run_idx = np.repeat(np.arange(len(starts)), n_passages)
            starts = (
                starts[run_idx]
                + concat_ranges(n_passages)
                * (ends - starts)[run_idx]
                // n_passages[run_idx]
            )
            ends = np.append(starts[1:], len(anchors))
        yield starts + offset, ends - starts, anchors[starts]


def _iter_passages(windowing: WindowConfig, batches: Batches) -> Iterator[Passage]:
    for batch in batches:
        for doc, variant, text, sites in zip(
            *map(python_values, batch.columns[:3]), batch["sites"], strict=True
        ):
            units = windowing.split(text)
            fields = (field.to_numpy().tolist() for field in sites.values.flatten())
            for start, windows, anchor, copies in sorted(zip(*fields, strict=True)):
                content = windowing.join(
                    units[start : start + windows + windowing.length - 1]
                )
                yield Passage(doc, variant, start, windows, anchor, copies, content)


def _verdicts(
    shard: pa.Table,
    windowing: WindowConfig,
    search: RepeatSearch,
    passages_per_anchor: int,
) -> pa.Table:
    """Return runs of duplicate windows (null digest) and the unresolved windows of salted anchors (with a digest)."""
    known_duplicates = shard.filter(shard["content"].is_null())
    results = [
        _build_result_table(
            known_duplicates, known_duplicates["start"], known_duplicates["windows"]
        )
    ]
    passages = shard.filter(shard["content"].is_valid()).sort_by(
        [(name, "ascending") for name in POSITION_COLUMNS]
    )
    if passages.num_rows:
        is_duplicate = search(passages)
        sizes = passages["windows"].to_numpy()
        row_idx = np.repeat(np.arange(len(sizes)), sizes)
        offset = concat_ranges(sizes)
        doc_keys = passages.select(DOC_KEY_COLUMNS)
        starts = passages["start"].to_numpy()[row_idx] + offset

        runs = run_starts(2 * row_idx + is_duplicate)
        lengths = np.diff(runs, append=len(row_idx))[is_duplicate[runs]]
        duplicate_runs = runs[is_duplicate[runs]]
        results.append(
            _build_result_table(
                doc_keys.take(row_idx[duplicate_runs]), starts[duplicate_runs], lengths
            )
        )

        pending = np.flatnonzero(
            ~is_duplicate
            & (passages["copies"].to_numpy() > passages_per_anchor)[row_idx]
        )
        units = {
            i: windowing.split(passages["content"][i].as_py())
            for i in np.unique(row_idx[pending]).tolist()
        }
        digests = [
            hashlib.blake2b(
                windowing.join(units[i][start : start + windowing.length]),
                digest_size=16,
            ).digest()
            for i, start in zip(
                row_idx[pending].tolist(), offset[pending].tolist(), strict=True
            )
        ]
        results.append(
            _build_result_table(
                doc_keys.take(row_idx[pending]),
                starts[pending],
                np.ones_like(pending),
                digests,
            )
        )
    return pa.concat_tables(results).combine_chunks()


def _build_result_table(
    doc_keys: pa.Table, starts: Sequence, windows: Sequence, digests: Sequence = ()
) -> pa.Table:
    digests = digests or pa.nulls(doc_keys.num_rows, pa.binary())
    return pa.table(
        [doc_keys["doc"], doc_keys["variant"], starts, windows, digests],
        schema=_RESULT_SCHEMA,
    )
