import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.deep_shallow import suffix_ranks
from tablewright.llm.queries import suffix_array_dedup
from tablewright.llm.suffix_arrays import remove_repeated_bytes
from tests.llm.corpus import documents, edge_case_records, random_text, sample_texts
from tests.support import bag, rows


def brute_force(records, min_length):
    """Return a multiset with the expected `(doc_id, n_bytes, n_removed, n_spans, kept_sha256)` for each record."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {record[:2] for record in records},
        key=lambda record: (record[0] is None, record[0]),
    ):
        text_bytes = (text or "").encode()
        removed_mask = np.zeros(len(text_bytes), bool)
        for start in range(len(text_bytes) - min_length + 1):
            if text_bytes[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = True
            seen.add(text_bytes[start : start + min_length])
        digest = hashlib.sha256(
            np.frombuffer(text_bytes, np.uint8)[~removed_mask]
        ).hexdigest()
        results[doc_id, text] = (
            doc_id,
            len(text_bytes),
            int(removed_mask.sum()),
            sum(is_removed for is_removed, _ in groupby(removed_mask.tolist())),
            digest,
        )
    return bag(*(results[record[:2]] for record in records))


def collect_results(df):
    return rows(
        df.selectExpr(
            "doc_id", "n_bytes", "n_removed", "size(spans)", "sha2(kept_bytes, 256)"
        )
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"a", b"ab" * 9, b"\0" * 17]), min_size=45
    ),
    st.integers(1, 45),
)
def test_suffix_ranks_match_naive_sort(fragments, depth):
    text = b"".join(fragments)
    suffixes = np.arange(len(text) - depth + 1)
    keys = [(start % 2, text[start : start + depth]) for start in suffixes.tolist()]
    sorted_keys = sorted(keys)
    assert suffix_ranks(text, suffixes, suffixes % 2, depth).tolist() == [
        sorted_keys.index(key) for key in keys
    ]


def test_deduplicates_within_and_across_documents_without_crossing_boundaries(spark):
    line = random_text(40, "line")
    records = [
        *edge_case_records(),
        (10, line[:60]),
        (11, line[60:120]),
        (12, line[:120]),
        (13, f"#{line[:99]}#"),
        (14, f"é{line[:100]}è{line[:100]}"),
        (15, "a" * 101),
        (16, "ñ" * 40_000),
    ]
    deduplicated_df = remove_repeated_bytes(documents(spark, records))
    assert collect_results(deduplicated_df) == brute_force(records, 100)
    spans = dict(deduplicated_df.select("doc_id", "spans").collect())
    assert (spans[12], spans[13], spans[15]) == ([], [], [(1, 101)])


@pytest.mark.parametrize(("length", "passages_per_anchor"), [(1, 512), (20, 4)])
def test_anchor_splitting_misses_no_duplicates(spark, length, passages_per_anchor):
    rng = random.Random(5)
    records = [
        (doc_id, "".join(rng.choices(["ab", "ba", "aaaa"], k=rng.randint(0, 60))))
        for doc_id in range(120)
    ]
    records += [
        (
            300 - i,
            f"{random_text(i % 9, i)} {random_text(30, 'common')} {random_text(i % 7, i % 5)}",
        )
        for i in range(60)
    ]
    deduplicated_df = remove_repeated_bytes(
        documents(spark, records), length, passages_per_anchor=passages_per_anchor
    )
    assert collect_results(deduplicated_df) == brute_force(records, length)


def test_sample_corpus_matches_reference(spark, sample_tables):
    assert rows(suffix_array_dedup(spark, sample_tables)) == brute_force(
        sample_texts(sample_tables), 100
    )
