"""Detect near-duplicate documents with SimHash and a self-join over binary tries.

Fingerprints are deduplicated first, so exact copies add no join cost. The distinct values are partitioned into many
small tries. By the pigeonhole principle, two fingerprints within Hamming distance k agree on at least one of any
k + 1 disjoint bit masks, so one trie per mask and masked value is sufficient. Oversized tries are split recursively
on their remaining bits. No matching pair is missed, however densely the fingerprints are clustered.
"""

import math
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)

from tablewright.errors import DeclarationError
from tablewright.frames import create_local_df, union_all
from tablewright.llm.arrays import run_starts
from tablewright.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    rowwise_arrow_udf,
    row_hash,
    utf8_bytes,
    row_struct,
)
from tablewright.operators.components import find_connected_components
from tablewright.operators.joins import enrich
from tablewright.operators.staging import get_earliest
from tablewright.session import materialize

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42

_LEAVES_PER_TRIE = 256
_LEAVES_PER_FOREST = 8192


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the SimHash of the full text as a signed long, by per-bit strict majority of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle is counted. A text shorter than
    `shingle_words` is treated as a single shingle. Null texts and texts with no words have fingerprint 0.
    """
    return rowwise_arrow_udf(
        partial(_compute_fingerprint, shingle_words=shingle_words), "long"
    )(utf8_bytes(text))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each input row's `doc_id`, `fingerprint` and `component_id`, the minimum ID in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Texts with no words are grouped
    like any others. Duplicate rows share a group, and `component_id` is null only if every ID in the group is null.
    Long texts are hashed in full. Empty input returns no rows. Other columns are ignored.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unmodified row, the one with the minimum ID, per group (see `find_near_duplicate_groups`)."""
    retained_keys_df = get_earliest(
        _assign_components(docs, shingle_words, max_distance), ["root"], DOC_KEY_COLUMNS
    ).select(*DOC_KEY_COLUMNS)
    deduped_df = get_earliest(
        docs.select(row_struct(), *doc_key_columns(), row_hash(docs).alias("tie")),
        DOC_KEY_COLUMNS,
        ["tie"],
    )
    return deduped_df.join(
        materialize(retained_keys_df), DOC_KEY_COLUMNS, "left_semi"
    ).select("row.*")


def find_hamming_pairs(
    fingerprints_df: DataFrame,
    max_distance: int,
    leaves_per_trie: int = _LEAVES_PER_TRIE,
) -> DataFrame:
    """Return the pairs (`one`, `other`) within Hamming distance `max_distance` in a distinct `fingerprint` column.

    A pair is emitted once per trie that contains both values. `leaves_per_trie` bounds the work per task and does
    not affect which pairs are found.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise DeclarationError(
            f"fingerprints cannot be linked at a distance of {max_distance}"
        )
    leaves_df = _build_trie_leaves(
        fingerprints_df, max_distance, max(leaves_per_trie, 2**max_distance)
    )
    num_partitions = int(
        leaves_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = max(num_partitions, math.ceil(leaves_df.count() / _LEAVES_PER_FOREST))
    by_bucket = leaves_df.withColumn(
        "forest", pmod(xxhash64("fixed", "value"), lit(num_buckets))
    ).groupBy("forest")

    def self_join_bucket(bucket: pa.Table) -> pa.Table:
        masks, masked_values, fingerprints = (
            bucket[name].to_numpy() for name in ("fixed", "value", "fingerprint")
        )
        order = np.lexsort((fingerprints.view(np.uint64), masked_values, masks))
        fingerprints = fingerprints[order]
        trie_starts = np.union1d(
            run_starts(masks[order]), run_starts(masked_values[order])
        )
        left_indices, right_indices = trie_self_join(
            fingerprints, trie_starts, max_distance
        )
        return pa.table(
            {"one": fingerprints[left_indices], "other": fingerprints[right_indices]}
        )

    return by_bucket.applyInArrow(self_join_bucket, "one long, other long")


def trie_self_join(
    leaves: np.ndarray, trie_starts: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of leaves that are in the same trie and within Hamming distance `max_distance`.

    Each trie begins at an offset in `trie_starts` and holds distinct leaves in unsigned order, so a node is an index
    range. Node pairs are traversed together, one bit per step. Taking opposite branches adds 1 to the distance, and
    a pair is pruned once its distance exceeds `max_distance` or either node is empty.
    """
    trie_ends = np.append(trie_starts[1:], len(leaves))
    pairs = np.array(
        [trie_starts, trie_ends, trie_starts, trie_ends, np.zeros_like(trie_starts)]
    )
    for bit in reversed(range(FINGERPRINT_BITS)):
        cumulative_zeros = np.append(0, np.cumsum((leaves >> bit) & 1 == 0))
        left_start, left_end, right_start, right_end, distance = pairs
        left_split = (
            left_start + cumulative_zeros[left_end] - cumulative_zeros[left_start]
        )
        right_split = (
            right_start + cumulative_zeros[right_end] - cumulative_zeros[right_start]
        )
        children = [
            [left_start, left_split, right_start, right_split, distance],
            [left_split, left_end, right_split, right_end, distance],
            [left_start, left_split, right_split, right_end, distance + 1],
            [left_split, left_end, right_start, right_split, distance + 1],
        ]
        left_start, left_end, right_start, right_end, distance = pairs = np.hstack(
            children
        )
        has_ordered_pair = left_start + 1 < right_end
        pairs = pairs[
            :,
            (distance <= max_distance)
            & (left_start < left_end)
            & (right_start < right_end)
            & has_ordered_pair,
        ]
    return pairs[0], pairs[2]


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Label each document with the `root` fingerprint and `component_id` of its connected component."""
    fingerprints_df = materialize(
        docs.select(
            "doc_id",
            *doc_key_columns(),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    roots_df = find_connected_components(
        find_hamming_pairs(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    component_ids_df = components_df.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    return enrich(
        fingerprints_df,
        enrich(components_df, component_ids_df, "root").drop("least_id"),
        "fingerprint",
    )


def _build_trie_leaves(
    fingerprints_df: DataFrame, max_distance: int, leaves_per_trie: int
) -> DataFrame:
    """Assign fingerprints to tries of 2 to `leaves_per_trie` leaves, keyed by bit mask (`fixed`) and masked `value`."""
    initial_masks = lit(_extend_mask(0, max_distance + 1)).cast("array<long>")
    masked_df = fingerprints_df.select(
        "fingerprint", explode(initial_masks).alias("fixed")
    )
    completed_dfs = []
    while True:
        leaves_df = masked_df.selectExpr(
            "fingerprint", "fixed", "fingerprint & fixed AS value"
        )
        trie_sizes_df = (
            leaves_df.groupBy("fixed", "value")
            .agg(count("*").alias("leaves"))
            .filter("leaves > 1")
        )
        leaves_df = materialize(
            enrich(leaves_df, trie_sizes_df, ["fixed", "value"], how="inner")
        )
        completed_dfs.append(leaves_df.filter(col("leaves") <= leaves_per_trie))
        oversized_df = leaves_df.filter(col("leaves") > leaves_per_trie).selectExpr(
            "fingerprint", "fixed AS parent"
        )
        if not (parent_masks := oversized_df.agg(collect_set("parent")).first()[0]):
            return union_all(completed_dfs)
        mask_splits = [
            (parent, child)
            for parent in parent_masks
            for child in _extend_mask(parent, max_distance + 1)
        ]
        mask_splits = create_local_df(
            fingerprints_df.sparkSession, mask_splits, "parent long, fixed long"
        )
        masked_df = oversized_df.join(broadcast(mask_splits), "parent")


def _extend_mask(mask: int, num_splits: int) -> list[int]:
    """Return `num_splits` masks as signed longs, each extending `mask` with a disjoint subset of its unset bits."""
    unset_bits = [
        -(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit
        for bit in range(FINGERPRINT_BITS)
        if not mask >> bit & 1
    ]
    return [mask | sum(unset_bits[offset::num_splits]) for offset in range(num_splits)]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)),
        ">u8",
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )
