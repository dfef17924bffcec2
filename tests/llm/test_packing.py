import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.differencing import balance, pack_bins, split_to_fit
from tablewright.llm.packing import (
    TOKEN_ID_DTYPE,
    pack_documents,
    build_training_sequences,
)
from tablewright.llm.queries import packed_pieces
from tablewright.llm.tokens import TokenizerFile
from tests.llm.corpus import documents, edge_case_records, random_text, sample_texts
from tests.llm.test_tokens import WORDS, plain_tokenizer
from tests.support import rows


def reference_loads(sizes, num_bins):
    """Compute bin loads by multiway Karmarkar-Karp differencing, storing each partition as a dense list."""
    partitions = [(i, [0] * (num_bins - 1) + [size]) for i, size in enumerate(sizes)]
    while len(partitions) > 1:
        (partition_id, first), (_, second), *partitions = sorted(
            partitions, key=lambda item: (item[1][0] - item[1][-1], item[0])
        )
        partitions.append(
            (partition_id, sorted(map(sum, zip(first, reversed(second)))))
        )
    return [load for load in partitions[0][1] if load]


def encode_text(text):
    return [*plain_tokenizer(WORDS, False)(text or ""), 1]


def run_packing(docs, capacity, **options):
    return pack_documents(
        docs, TokenizerFile.read(WORDS), capacity=capacity, end_id=1, **options
    )


def validated_padding_ratio(pieces, capacity):
    """Assert that the sequences have no gaps and fit the capacity, then return the fraction that is padding."""
    loads = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == loads[piece.sequence_id] and piece.length > 0
        loads[piece.sequence_id] += piece.length
    assert sorted(loads) == list(range(len(loads))) and max(loads.values()) <= capacity
    return 1 - loads.total() / (len(loads) * capacity)


def assert_every_token_once(pieces, records):
    """Assert that each (doc ID, doc length, position, token) occurs as often in the pieces as in the records."""
    encoded = [(doc_id, encode_text(text)) for doc_id, text, *_ in records]
    expected = Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    actual = Counter()
    for piece in pieces:
        ids = np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist()
        assert (len(ids), zlib.crc32(piece.ids)) == (piece.length, piece.ids_crc32)
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, start=piece.start)
        )
    assert actual == expected


@given(st.lists(st.integers(1, 50), min_size=1, max_size=30), st.integers(1, 9))
def test_bin_loads_match_reference(sizes, num_bins):
    assert sorted(np.bincount(balance(sizes, num_bins), sizes)) == reference_loads(
        sizes, num_bins
    )


def test_bin_count_increases_only_when_capacity_is_exceeded():
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(pack_bins(sizes, 16), sizes)) == [14, 16]
    assert len(set(pack_bins(sizes, 15))) == 3


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 20), min_size=1, max_size=60).map(np.array),
    st.integers(0, 3),
)
def test_split_to_fit_preserves_all_units_and_meets_any_feasible_bin_count(
    sizes, extra_bins
):
    bins = pack_bins(sizes, 20)
    num_bins = -(-sizes.sum() // 20) + extra_bins
    assert 0 < np.bincount(bins, sizes).min() and np.bincount(bins, sizes).max() <= 20
    item_indices, offsets, lengths, piece_bins = split_to_fit(sizes, bins, num_bins, 20)
    units = sorted(
        (i, offset + unit)
        for i, offset, size in zip(item_indices, offsets, lengths)
        for unit in range(size)
    )
    assert units == [(i, unit) for i, size in enumerate(sizes) for unit in range(size)]
    loads = np.bincount(piece_bins, lengths)
    assert (
        len(loads) == min(num_bins, bins.max() + 1)
        and 0 < loads.min()
        and loads.max() <= 20
    )


def test_sample_corpus_has_low_padding_and_splits_only_oversized_documents(
    spark, sample_tables
):
    pieces = packed_pieces(spark, sample_tables).collect()
    by_document = defaultdict(list)
    assert validated_padding_ratio(pieces, 2048) < 0.02
    for piece in sorted(pieces):
        by_document[piece.doc_id].append(piece[1:5])
    for doc_id, text in sample_texts(sample_tables):
        ids = np.array(encode_text(text), "<u4")
        chunks = [
            (start, ids[start : start + 2048]) for start in range(0, len(ids), 2048)
        ]
        assert by_document.pop(doc_id) == [
            (start, len(chunk), zlib.crc32(chunk), len(ids)) for start, chunk in chunks
        ]
    assert not by_document


def test_packing_edge_cases_and_duplicates_across_pools_is_independent_of_partitioning(
    spark,
):
    records = [
        *edge_case_records(),
        *[(8, random_text(9, "copy"))] * 300,
        *((i, random_text(i % 40, i)) for i in range(100, 400)),
    ]
    docs = documents(spark, records)
    pieces = run_packing(docs, 128, pool_size=200).collect()
    assert_every_token_once(pieces, records)
    assert validated_padding_ratio(pieces, 128) <= 0.02
    repartitioned_df = run_packing(docs.repartition(5), 128, pool_size=200).drop("ids")
    assert rows(repartitioned_df) == Counter(piece[:-1] for piece in pieces)


@pytest.mark.parametrize(("max_padding", "most_pieces"), [(0.02, 300), (0.6, 200)])
def test_documents_just_over_half_capacity_are_split_only_if_padding_is_limited(
    spark, max_padding, most_pieces
):
    records = [(i, "word " * 32) for i in range(200)]
    pieces = run_packing(
        documents(spark, records), 64, max_padding=max_padding
    ).collect()
    assert_every_token_once(pieces, records)
    assert (
        validated_padding_ratio(pieces, 64) <= max_padding
        and len(pieces) <= most_pieces
    )


@pytest.mark.parametrize(
    ("texts", "padded"), [(["hello", None], 16), (["hello", "world"], 4)]
)
def test_sequence_is_padded_unless_length_is_power_of_two(spark, texts, padded):
    pieces = run_packing(documents(spark, enumerate(texts)), 16)
    (sequence,) = build_training_sequences(pieces, 16, pad_id=49407).collect()
    offsets, doc_ids = zip(*sorted(rows(pieces, "offset", "doc_id")))
    ids = [token for doc_id in doc_ids for token in encode_text(texts[doc_id])]
    assert np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist() == ids + [49407] * (
        padded - len(ids)
    )
    assert (sequence.n_tokens, sequence.piece_offsets) == (len(ids), list(offsets))
