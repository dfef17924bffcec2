import hashlib
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.errors import DeclarationError
from tablewright.llm.periodic_runs import collapse_loops, find_runs
from tablewright.llm.queries import build_repetition_report
from tests.llm.corpus import (
    cpu_seconds,
    documents,
    edge_case_records,
    random_text,
    sample_texts,
    split_words,
)
from tests.support import bag, physical_plan, rows


def brute_force_runs(words, min_repeats=4, min_words=6):
    """Return each run's start, period and length by trying every period and keeping the smallest for each span."""
    word_ids = {word: i for i, word in enumerate(words)}
    runs = {}
    symbols = np.array([word_ids[word] for word in words])
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        for i in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            runs.setdefault((int(starts[i]), int(lengths[i])), period)
    return sorted([start, period, length] for (start, length), period in runs.items())


def reference_report(words):
    runs = brute_force_runs(words)
    dropped_indices = {
        i
        for start, period, length in runs
        for i in range(start + period, start + length)
    }
    longest_run = [None] * 4
    if runs:
        start, period, length = max(runs, key=lambda run: run[2])
        longest_run = start, length, period, 1000 * length // period
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, period, length in runs
    ).encode()
    collapsed_text = b" ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    return (
        len(runs),
        *longest_run,
        hashlib.sha256(serialized_runs).hexdigest(),
        hashlib.sha256(collapsed_text).hexdigest(),
    )


def fibonacci_word(length):
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def repeated(units):
    return st.lists(st.builds(list.__mul__, units, st.integers(1, 5)), max_size=3).map(
        lambda parts: sum(parts, [])
    )


@settings(deadline=None, max_examples=500)
@given(
    repeated(repeated(st.lists(st.integers(0, 2), max_size=5))),
    st.integers(3, 5),
    st.integers(1, 9),
)
def test_nested_runs_match_brute_force(symbols, min_repeats, min_words):
    actual = find_runs(np.array(symbols, np.int64), min_repeats, min_words)
    assert actual.tolist() == brute_force_runs(symbols, min_repeats, min_words)


def test_finds_adjacent_runs_with_same_period_and_similar_words():
    assert find_runs(np.array([1, 2, 0, 2] * 2 + [1, 2, 2, 2] * 4), 4, 6).tolist() == [
        [7, 4, 17]
    ]
    for period in range(1, 6):
        for previous_unit, unit in product(product((0, 1), repeat=period), repeat=2):
            symbols = previous_unit * 4 + unit * 4
            assert find_runs(np.array(symbols), 4, 6).tolist() == brute_force_runs(
                symbols
            )


def test_finds_all_short_binary_periods_at_exactly_min_repeats():
    for unit in (
        unit for period in range(1, 10) for unit in product((0, 1), repeat=period)
    ):
        assert find_runs(np.array(unit * 3), 3, 1).tolist() == brute_force_runs(
            unit * 3, 3, 1
        )


def test_finds_all_runs_in_fibonacci_word_and_scales_to_long_repetitive_texts():
    assert find_runs(np.array(fibonacci_word(3000)), 3, 1).tolist() == brute_force_runs(
        fibonacci_word(3000), 3, 1
    )
    for symbols in (
        np.zeros(500_000, np.int64),
        np.array(fibonacci_word(500_000)),
        np.arange(500_000) % 100_003,
    ):
        assert cpu_seconds(lambda symbols=symbols: find_runs(symbols, 4, 6)) < 20


def test_collapse_keeps_first_period_and_surrounding_whitespace(spark):
    records = [
        (1, "Title\n\ngo on  go on\ngo on go on go\tend\n"),
        (2, "no no no"),
        (3, "no no no"),
        (4, None),
    ]
    collapsed_df = collapse_loops(documents(spark, records).coalesce(1))
    assert "Exchange" not in physical_plan(collapsed_df)
    assert sorted(collapsed_df.collect()) == [
        (1, 11, 7, [(1, 9, 2)], "Title\n\ngo on\tend\n"),
        (2, 3, 0, [], "no no no"),
        (3, 3, 0, [], "no no no"),
        (4, 0, 0, [], ""),
    ]


def test_report_matches_reference_on_sample_edge_case_and_long_texts(
    spark, sample_tables
):
    repetitive_texts = [
        "a a a a a a b b b b b b",
        "x y " * 4 + "x " * 6 + "é\N{NO-BREAK SPACE}é z " * 5,
        f"{random_text(9, 'lead')} {(random_text(7000, 'unit') + ' ') * 4}",
        ("ha " * 7 + "stop\n") * 9000,
    ]
    records = [
        *edge_case_records(),
        *sample_texts(sample_tables),
        *enumerate(repetitive_texts),
    ]
    expected = [
        (doc_id, *reference_report(split_words(text))) for doc_id, text, *_ in records
    ]
    assert rows(build_repetition_report(documents(spark, records))) == bag(*expected)
    assert build_repetition_report(documents(spark, [])).collect() == []
    with pytest.raises(DeclarationError):
        collapse_loops(documents(spark, []), min_repeats=2)
