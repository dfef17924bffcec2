import hashlib
import json
from collections import Counter
from functools import cache
from itertools import count, groupby

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.alignment import align_tokens, count_token_pairs, with_pair_support
from tablewright.llm.merge_path import find_diagonal_crossings, find_token_overlaps
from tablewright.llm.queries import tokenizer_alignment
from tablewright.llm.tokens import TokenizerFile
from tests.llm.corpus import documents, edge_case_records, sample_texts
from tests.llm.test_tokens import EDGE_CASE_FRAGMENTS, BYTES, PIECES, plain_tokenizer
from tests.support import bag, physical_plan, rows

TOKEN_END_OFFSETS = st.sets(st.integers(1, 59)).map(
    lambda offsets: sorted({*offsets, 60})
)


@cache
def vocabularies():
    """Return a lookup from token ID to bytes for each of the two tokenizers."""
    extra_code_points = count(256)
    char_to_byte = {
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(extra_code_points)
        ): byte
        for byte in range(256)
    }
    vocab = json.loads(TokenizerFile.read(BYTES).content)["model"]["vocab"]
    model = sentencepiece.SentencePieceProcessor(
        model_proto=TokenizerFile.read(PIECES).content
    )
    byte_fallback = {f"<0x{byte:02X}>": bytes([byte]) for byte in range(256)}
    pieces = map(model.id_to_piece, range(len(model)))
    pieces = [
        byte_fallback.get(piece, piece.replace("▁", " ").encode()) for piece in pieces
    ]
    return {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in vocab.items()
    }, pieces


def reference_links(a_sizes, b_sizes):
    """Compute alignment links and their groups from the pair of tokens covering each byte."""
    token_by_byte = (
        [token for token, size in enumerate(sizes) for _ in range(size)]
        for sizes in (a_sizes, b_sizes)
    )
    links, group, previous = [], -1, (-1, -1)
    for a, b in sorted(set(zip(*token_by_byte, strict=True))):
        group = group + (a != previous[0] and b != previous[1])
        previous = (a, b)
        links.append((a, b, group))
    return links


def reference_alignment(text):
    ids = plain_tokenizer(BYTES)(f" {text}"), plain_tokenizer(PIECES)(text or "")
    token_bytes = [
        [vocabulary[token] for token in side]
        for vocabulary, side in zip(vocabularies(), ids, strict=True)
    ]
    if not text or any(b"".join(side) != f" {text}".encode() for side in token_bytes):
        return [], [], []
    return *ids, reference_links(
        *([len(token) for token in side] for side in token_bytes)
    )


def reference_report(records):
    alignments = [reference_alignment(text) for _, text, *_ in records]
    pairs_by_doc = [
        [(a_ids[a], b_ids[b]) for a, b, _ in links]
        for a_ids, b_ids, links in alignments
    ]
    counts = Counter(pair for doc_pairs in pairs_by_doc for pair in set(doc_pairs))
    max_counts = {
        a_id: doc_count for (a_id, _), doc_count in reversed(counts.most_common())
    }
    for (doc_id, *_), (*ids, links), doc_pairs in zip(
        records, alignments, pairs_by_doc, strict=True
    ):
        groups = [
            list(zip(*group)) for _, group in groupby(links, key=lambda link: link[2])
        ]
        serialized = ";".join(
            "|".join(
                ",".join(str(side[i]) for i in sorted(set(tokens)))
                for side, tokens in zip(ids, group)
            )
            for group in groups
        )
        support = sum(counts[pair] == max_counts[pair[0]] for pair in doc_pairs), sum(
            map(counts.get, doc_pairs)
        )
        digest = hashlib.sha256(serialized.encode()).hexdigest() if links else ""
        yield doc_id, *map(len, ids), len(groups), len(links), *support, digest


def align(docs, *outputs):
    return align_tokens(
        docs, TokenizerFile.read(BYTES), TokenizerFile.read(PIECES), *outputs
    )


@given(TOKEN_END_OFFSETS, TOKEN_END_OFFSETS)
def test_diagonal_crossings_match_sequential_merge(a_ends, b_ends):
    merged = sorted([(end, "a") for end in a_ends] + [(end, "b") for end in b_ends])
    expected = [
        sum(side == "a" for _, side in merged[:steps])
        for steps in range(len(merged) + 1)
    ]
    assert (
        find_diagonal_crossings(
            np.array(a_ends), np.array(b_ends), np.arange(len(merged) + 1)
        ).tolist()
        == expected
    )


@settings(max_examples=300)
@given(TOKEN_END_OFFSETS, TOKEN_END_OFFSETS, st.sampled_from([1, 2, 3, 7, 64, 200]))
def test_links_and_groups_are_independent_of_chunk_size(a_ends, b_ends, chunk_size):
    actual = find_token_overlaps(np.array(a_ends), np.array(b_ends), chunk_size)
    assert list(zip(*actual)) == reference_links(
        np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
    )


def test_query_matches_reference_on_sample_and_edge_case_rows(
    spark, sample_tables, tmp_path
):
    fragment_records = [
        *enumerate(EDGE_CASE_FRAGMENTS),
        *enumerate(f"one{text} two {text}" for text in EDGE_CASE_FRAGMENTS),
    ]
    records = [*sample_texts(sample_tables), *edge_case_records(), *fragment_records]
    documents(spark, records).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(tokenizer_alignment(spark, str(tmp_path))) == bag(
        *reference_report(records)
    )


def test_documents_in_same_partition_are_aligned_independently(spark):
    texts = ["Unbelievable 2024 😀", None, "not▁spelled", "tokenization\n\nworks"]
    aligned_df = align(documents(spark, enumerate(texts)).coalesce(1))
    assert "Exchange" not in physical_plan(aligned_df)
    for row, text in zip(sorted(aligned_df.collect()), texts, strict=True):
        assert (
            row.a_ids,
            row.b_ids,
            list(zip(row.link_a, row.link_b, row.link_group)),
        ) == reference_alignment(text)
    assert rows(
        align(documents(spark, [(1, None), (2, "")])), "n_links", "groups"
    ) == bag((0, ""), (0, ""))


def test_pairs_count_once_per_document_and_large_lookup_is_not_broadcast(
    spark, large_cluster
):
    records = [(1, "the the the"), (1, "the the the"), (2, "the"), (3, None)]
    aligned_df, (a_id,), (b_id,) = (
        align(documents(spark, records), ["id_pairs"]),
        *reference_alignment("the")[:2],
    )
    assert rows(
        count_token_pairs(aligned_df), "a_id", "b_id", "documents", "is_best"
    ) == bag((a_id, b_id, 3, True))
    support_df = with_pair_support(aligned_df, broadcast_pairs=0)
    assert "Broadcast" not in physical_plan(support_df)
    assert rows(support_df) == bag(*[row[:-1] for row in reference_report(records)])
