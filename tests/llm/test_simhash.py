import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from tablewright.frames import create_local_df
from tablewright.llm.queries import simhash_groups
from tablewright.llm.simhash import drop_near_duplicates, find_hamming_pairs, simhash
from tablewright.operators.components import find_connected_components
from tests.llm.corpus import (
    documents,
    edge_case_records,
    random_text,
    sample_texts,
    split_words,
)
from tests.support import bag, rows


def reference_fingerprint(text):
    words = [word.lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def test_edge_case_fingerprints_match_reference(spark):
    records = [
        *edge_case_records(),
        (20, "One"),
        (21, "one TWO"),
        (22, "a b c d"),
        (23, "É é"),
    ]
    fingerprints = documents(spark, records).select("text", simhash("text")).collect()
    assert all(
        signed_hash % 2**64 == reference_fingerprint(text)
        for text, signed_hash in fingerprints
    )


@pytest.mark.parametrize(("distance", "leaves_per_trie"), [(2, 60), (3, 1000)])
def test_trie_join_finds_exact_hamming_pairs_in_dense_cluster(
    spark, distance, leaves_per_trie
):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(400)
    }
    fingerprints |= {rng.getrandbits(64) for _ in range(200)} | {0, 2**63, 2**64 - 1}
    signed_df = create_local_df(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint long",
    )
    actual_pairs = find_hamming_pairs(signed_df, distance, leaves_per_trie).collect()
    expected_pairs = {
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    }
    assert {
        (left % 2**64, right % 2**64) for left, right in actual_pairs
    } == expected_pairs


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(30), 30)
    edges_df = create_local_df(
        spark,
        [*pairwise(chain), *((500, node) for node in range(100, 200)), (900, 900)],
        "a long, b long",
    )
    expected = [
        *((node, 0) for node in range(1, 30)),
        *((node, 100) for node in (*range(101, 200), 500)),
    ]
    assert rows(find_connected_components(edges_df)) == bag(*expected)


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = random_text(3000, "near")
    records = [
        *edge_case_records(),
        (31, text),
        (30, text + " more"),
        (32, text.upper()),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, records))
    assert rows(deduplicated_df, "doc_id") == bag(
        *[(doc_id,) for doc_id in (1, 4, 5, 5, None, -7, 2**62, 30)]
    )


def test_sample_corpus_matches_reference(spark, sample_tables):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in sample_texts(sample_tables)
    }
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 2:
            components |= dict.fromkeys(
                merged := components[left_id] | components[right_id], merged
            )
    expected = [
        (doc_id, f"{value:016x}", min(components[doc_id]))
        for doc_id, value in fingerprints.items()
    ]
    assert rows(simhash_groups(spark, sample_tables)) == bag(*expected)
