import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm.substrings import remove_repeated_passages
from tablewright.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import documents, edge_case_records, random_text, split_words


def brute_force(records, min_length):
    """Return a multiset with the expected `(doc_id, n_words, n_removed, kept words)` for each record."""
    ranked = [
        (float("inf") if doc_id is None else doc_id, doc_id, split_words(text))
        for doc_id, text, *_ in records
    ]
    first_seen_rank, results = {}, Counter()
    for rank, doc_id, words in sorted(ranked, key=lambda record: record[0]):
        starts = range(len(words) - min_length + 1)
        duplicate_starts = [
            i
            for i in starts
            if first_seen_rank.setdefault(tuple(words[i : i + min_length]), rank) < rank
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(min_length)
        }
        results[
            doc_id,
            len(words),
            len(removed),
            tuple(word for i, word in enumerate(words) if i not in removed),
        ] += 1
    return results


def collect_results(df):
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.kept_text)))
        for row in df.collect()
    )


@given(
    st.lists(st.text("abc", max_size=12), max_size=5),
    st.text("abc", max_size=12),
    st.integers(0, 5),
)
def test_matching_statistics_return_longest_matches_in_earlier_texts(
    texts, query, cutoff
):
    def longest_match_length(end):
        return max(
            [
                0,
                *(
                    end - start
                    for start in range(end)
                    if any(query[start:end] in t for t in texts[:cutoff])
                ),
            ]
        )

    statistics = SuffixAutomaton.of(enumerate(texts)).matching_statistics(query, cutoff)
    assert statistics == [longest_match_length(end + 1) for end in range(len(query))]


def test_removes_only_passages_meeting_min_length_and_preserves_whitespace(spark):
    passage = random_text(50, "passage")
    short_passage = random_text(49, "short")
    records = [
        *edge_case_records(),
        (10, f"{passage} x {short_passage} y {passage}"),
        (11, "before\n" + passage.replace(" ", "\t ") + " after\n\nend"),
        (12, f"p {short_passage} q"),
    ]
    deduplicated_df = remove_repeated_passages(documents(spark, records))
    assert collect_results(deduplicated_df) == brute_force(records, 50)
    assert deduplicated_df.filter("doc_id = 11").select(
        "spans", "kept_text"
    ).first() == ([(1, 51)], "before\nafter\n\nend")


@pytest.mark.parametrize(
    ("broadcast_passages", "passages_per_anchor"), [(0, 10_000), (20, 4)]
)
def test_result_is_independent_of_broadcast_and_anchor_splitting(
    spark, broadcast_passages, passages_per_anchor
):
    rng = random.Random(3)
    records = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 70))))
        for doc_id in rng.sample(range(150), 150)
    ]
    records += [
        (
            200 + i,
            f"{random_text(i % 9, i)} {random_text(30, 'common')} {random_text(i % 7, i % 5)}",
        )
        for i in range(60)
    ]
    records += [(300, "z " * 12), (301, "z " * 900)]
    limits = {
        "broadcast_passages": broadcast_passages,
        "passages_per_anchor": passages_per_anchor,
    }
    assert collect_results(
        remove_repeated_passages(documents(spark, records), 12, **limits)
    ) == brute_force(records, 12)
