"""Align the tokens of two tokenizers over the same texts, for distillation or vocabulary transfer.

Two tokens are linked if their byte ranges overlap, and token boundaries shared by both tokenizers split a text into
groups. `merge_path` computes both locally for each document. Counting the linked id pairs across the corpus then gives
a mapping from one vocabulary to the other, whose size is bounded by the vocabulary sizes.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    monotonically_increasing_id,
    posexplode,
)

from tablewright.errors import DeclarationError
from tablewright.llm.arrays import run_starts
from tablewright.llm.batches import (
    iter_block_slices,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    cache_per_worker,
)
from tablewright.llm.documents import utf8_bytes
from tablewright.llm.merge_path import find_token_overlaps
from tablewright.llm.tokens import (
    ENCODE_BATCH_BYTES,
    CachingEncoder,
    TokenizerFile,
    add_prefix_space,
)
from tablewright.operators.joins import enrich
from tablewright.operators.python_models import Batches, apply_arrow_model
from tablewright.session import materialize

COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")

# The optional outputs and the columns that each adds.
OUTPUT_SCHEMAS = {
    "ids": "a_ids array<int>, b_ids array<int>",
    "links": "link_a array<int>, link_b array<int>, link_group array<int>",
    "groups": "groups string",
    "id_pairs": "id_pairs array<long>, pair_links array<int>",
}

MAX_BROADCAST_PAIRS = 2_000_000


def align_tokens(
    docs: DataFrame,
    a: TokenizerFile,
    b: TokenizerFile,
    outputs: Sequence[str] = tuple(OUTPUT_SCHEMAS),
) -> DataFrame:
    """Align each text, with a prefix space added, and return `doc_id`, `COUNT_COLUMNS` and the requested `outputs`.

    - `ids`: the token ids from each tokenizer.
    - `links`: for each link in order, the zero-based indices of its two tokens and of its group.
    - `groups`: the ids formatted as `a1,a2|b1;a3|b2,b3`.
    - `id_pairs`: each distinct linked pair, packed as A's id times 2^32 plus B's id, along with its link count.

    A text has no tokens if it is null or empty, or if either tokenizer does not round-trip it byte for byte. Very long
    texts are aligned without splitting, using about 100 bytes of memory per token. Each input row yields one output
    row, including duplicates, so an empty input gives an empty result. Other columns are ignored. No shuffle is needed.
    """
    if unknown := set(outputs) - OUTPUT_SCHEMAS.keys():
        raise DeclarationError(
            f"unknown outputs {sorted(unknown)}; choose from {list(OUTPUT_SCHEMAS)}"
        )
    get_aligner = cache_per_worker(docs.sparkSession, partial(_Aligner, a, b))
    schema = ", ".join(
        [
            *(f"{name} long" for name in ("doc_id", *COUNT_COLUMNS)),
            *(OUTPUT_SCHEMAS[name] for name in outputs),
        ]
    )
    texts = docs.select(col("doc_id").cast("long"), utf8_bytes("text").alias("text"))
    return apply_arrow_model(
        texts, lambda batches: get_aligner().align(batches, outputs), schema
    )


def count_token_pairs(aligned_df: DataFrame) -> DataFrame:
    """Count the `documents` that link each `id_pair`, which is also unpacked into `a_id` and `b_id`.

    `is_best` marks the pairs with the highest count for their A id. Counts are partially aggregated before the shuffle.
    """
    counts = (
        aligned_df.select(explode("id_pairs").alias("id_pair"))
        .groupBy("id_pair")
        .count()
    )
    counts = counts.selectExpr(
        "id_pair",
        "int(id_pair >> 32) AS a_id",
        f"int(id_pair % {2**32}) AS b_id",
        "count",
    )
    is_best = col("count") == F.max("count").over(Window.partitionBy("a_id"))
    return counts.withColumn("is_best", is_best).withColumnRenamed("count", "documents")


def with_pair_support(
    aligned_df: DataFrame, broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace each row's `id_pairs` with corpus-wide support metrics that distinguish reliable alignments from noise.

    `n_best` counts the row's links whose pair `is_best`, and `count_sum` sums `documents` over all of its links.
    `aligned_df` is materialized, so drop or hash wide columns first. Pair counts are broadcast if they have at most
    `broadcast_pairs` rows. Otherwise a shuffle join is used, which splits skewed pairs.
    """
    materialized_df = materialize(
        aligned_df.withColumn("_row", monotonically_increasing_id())
    )
    pair_counts = materialize(
        count_token_pairs(materialized_df).select("id_pair", "documents", "is_best")
    )
    if pair_counts.count() <= broadcast_pairs:
        pair_counts = broadcast(pair_counts)
    pairs = materialized_df.select(
        "_row", "pair_links", posexplode("id_pairs").alias("at", "id_pair")
    )
    pairs = enrich(
        pairs.selectExpr("_row", "id_pair", "pair_links[at] AS links"),
        pair_counts,
        "id_pair",
    )
    support = pairs.groupBy("_row").agg(
        expr("sum(IF(is_best, links, 0)) AS n_best"),
        expr("sum(links * documents) AS count_sum"),
    )
    joined_df = materialized_df.drop("id_pairs", "pair_links").join(
        support, "_row", "left"
    )
    return joined_df.drop("_row").fillna(0, ["n_best", "count_sum"])


class _TokenizerTables:
    """An encoder with per-id lookup tables: the token's bytes, and the decimal id followed by "," or `terminator`."""

    def __init__(self, file: TokenizerFile, terminator: str):
        self.encoder = CachingEncoder(file)
        self.bytes = self.encoder.token_bytes()
        self.written = [
            f"{token_id}{delimiter}"
            for token_id in range(len(self.bytes))
            for delimiter in (",", terminator)
        ]

    def spelled(self, ids: pa.ListArray) -> pa.Array:
        data, offsets = flatten_bytes(self.bytes.take(ids.flatten()))
        return to_binary_array(data, offsets[_bounds(ids)])


class _Aligner:
    def __init__(self, a: TokenizerFile, b: TokenizerFile):
        self._sides = _TokenizerTables(a, "|"), _TokenizerTables(b, ";")
        self._sizes = [pc.binary_length(side.bytes).to_numpy() for side in self._sides]
        self._written = pa.array(
            [text for side in self._sides for text in side.written], pa.large_binary()
        )

    def align(self, batches: Batches, outputs: Sequence[str]) -> Batches:
        for chunk in (
            batch[block]
            for batch in batches
            for block in iter_block_slices(batch["text"], ENCODE_BATCH_BYTES)
        ):
            encoded = [
                side.encoder.encode(chunk["text"], after_space=True)
                for side in self._sides
            ]
            for block in iter_block_slices(chunk["text"]):
                columns = self._aligned(
                    self._faithful(
                        chunk["text"][block], [ids[block] for ids in encoded]
                    ),
                    outputs,
                )
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": chunk["doc_id"][block], **columns}
                )

    def _faithful(
        self, texts: pa.Array, encoded: list[pa.ListArray]
    ) -> list[pa.ListArray]:
        """Return both tokenizers' ids, with empty lists for texts that either one fails to round-trip."""
        texts, empty_ids = add_prefix_space(texts), pa.scalar([], encoded[0].type)
        round_trips = [
            pc.equal(side.spelled(ids), texts)
            for side, ids in zip(self._sides, encoded, strict=True)
        ]
        return [pc.if_else(pc.and_(*round_trips), ids, empty_ids) for ids in encoded]

    def _aligned(
        self, encoded: list[pa.ListArray], outputs: Sequence[str]
    ) -> dict[str, pa.Array]:
        """Align the texts as one concatenated sequence. Each ends on a shared token boundary, so no link spans two."""
        ids = [side.flatten().to_numpy() for side in encoded]
        token_offsets = [_bounds(side) for side in encoded]
        links = find_token_overlaps(
            *(
                np.cumsum(sizes[side_ids])
                for sizes, side_ids in zip(self._sizes, ids, strict=True)
            )
        )
        link_offsets = links.a.searchsorted(token_offsets[0])
        group_ends = np.flatnonzero(np.diff(links.group, append=-1))
        all_offsets = [
            *token_offsets,
            group_ends.searchsorted(link_offsets),
            link_offsets,
        ]
        text_indices = np.repeat(np.arange(len(encoded[0])), np.diff(link_offsets))

        def build_link_columns() -> list[pa.Array]:
            local_indices = (
                indices - offsets[text_indices]
                for indices, offsets in zip(links, all_offsets, strict=False)
            )
            return [
                to_list_array(indices.astype(np.int32), link_offsets)
                for indices in local_indices
            ]

        builders: dict[str, Callable[[], list[pa.Array]]] = {
            "ids": lambda: encoded,
            "links": build_link_columns,
            "groups": lambda: [
                self._groups(
                    ids, links.a[group_ends], links.b[group_ends], sum(token_offsets)
                )
            ],
            "id_pairs": lambda: self._id_pairs(
                text_indices, ids[0][links.a], ids[1][links.b], len(encoded[0])
            ),
        }
        columns = dict(zip(COUNT_COLUMNS, map(np.diff, all_offsets), strict=True))
        for name in outputs:
            columns |= zip(
                [column.split()[0] for column in OUTPUT_SCHEMAS[name].split(",")],
                builders[name](),
                strict=True,
            )
        return columns

    def _groups(
        self,
        ids: list[np.ndarray],
        last_a: np.ndarray,
        last_b: np.ndarray,
        bounds: np.ndarray,
    ) -> pa.Array:
        """Format `groups` from each group's last token on both sides and the text bounds in the combined tokens."""
        lookup_indices = [2 * ids[0], 2 * ids[1] + len(self._sides[0].written)]
        lookup_indices[0][last_a] += 1
        lookup_indices[1][last_b] += 1
        sizes = np.diff(np.column_stack([last_a, last_b]), axis=0, prepend=-1).ravel()
        is_a = np.repeat(np.tile([True, False], len(last_a)), sizes)
        interleaved = np.empty(bounds[-1], np.int32)
        interleaved[is_a], interleaved[~is_a] = lookup_indices
        data, offsets = flatten_bytes(self._written.take(interleaved))
        return pc.binary_slice(to_binary_array(data, offsets[bounds]), 0, -1).cast(
            pa.string()
        )

    def _id_pairs(
        self,
        text_indices: np.ndarray,
        a_ids: np.ndarray,
        b_ids: np.ndarray,
        num_texts: int,
    ) -> list[pa.Array]:
        a_bits, b_bits = (len(sizes).bit_length() for sizes in self._sizes)
        keys = np.sort((text_indices << a_bits | a_ids) << b_bits | b_ids)
        distinct_keys = keys[starts := run_starts(keys)]
        pairs = (
            distinct_keys >> b_bits & 2**a_bits - 1
        ) << 32 | distinct_keys & 2**b_bits - 1
        bounds = distinct_keys.searchsorted(np.arange(num_texts + 1) << a_bits + b_bits)
        return [
            to_list_array(pairs, bounds),
            to_list_array(np.diff(starts, append=len(keys)).astype(np.int32), bounds),
        ]


def _bounds(lists: pa.ListArray) -> np.ndarray:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]
