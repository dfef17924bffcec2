"""All names, addresses and numbers in this module are synthetic or are published examples."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.personal_data import (
    BASE_KINDS,
    build_anchor_automaton,
    find_personal_data,
    scan_personal_data,
)
from tablewright.llm.queries import personal_data_findings
from tests.llm.corpus import (
    assert_scales_linearly,
    documents,
    edge_case_records,
    sample_texts,
)
from tests.support import bag, rows

AUTOMATON = build_anchor_automaton()
TEXT_FRAGMENTS = [
    "@",
    ".",
    "+",
    "-",
    " ",
    "(",
    "a",
    "é",
    "٣",
    "😀",
    "0",
    "1",
    "255",
    "256",
    "1.2.",
    "0000000",
    "x.y",
    "\0",
]


def reference_regex_spans(text):
    """Return the expected spans for `BASE_KINDS` by running regular expressions over the full text."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(extract_digits(value)))
            )
            % 10
            == 0
        )

    validators = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": bool,
        r"[0-9]+(\.[0-9]+){3}": lambda value: max(map(int, value.split("."))) <= 255,
        r"[0-9]([ -]?[0-9])+": lambda value: 14 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(value),
        r"\+[0-9][ ().0-9-]+[0-9]": lambda value: 10
        <= len(extract_digits(value))
        <= 15,
    }
    matches = [
        (kind, match, validators[pattern])
        for kind, pattern in enumerate(validators)
        for match in re.finditer(pattern, text)
    ]
    spans = sorted(
        (match.start(), kind, match.end())
        for kind, match, is_valid in matches
        if is_valid(match[0])
    )
    return [(BASE_KINDS[kind], start, end) for start, kind, end in spans]


def found(text):
    return [
        (kind, text[start:end])
        for kind, start, end in find_personal_data(AUTOMATON, text.encode())
    ]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_anchor_expansion_matches_regex_reference(text):
    assert [
        span
        for span in find_personal_data(AUTOMATON, text.encode())
        if span[0] in BASE_KINDS
    ] == reference_regex_spans(text)


EXAMPLES = [
    ("<mailto:{}>.", "email", "a.b+c@mail.example.org"),
    ("from {}.", "ip", "192.0.2.1"),
    ("paid by {}", "card", "4111 1111 1111 1111"),
    ("call {}.", "phone", "+1 (202) 555-0100"),
    ("write to {} today", "spelled_email", "ada [at] example [dot] org"),
    ("follow {}.", "handle", "@made_up"),
    ("ftp://{}@localhost/file", "login", "ada:n0t!"),
    ("host {} is up", "ipv6", "2001:db8::8a2e:370:7334"),
    ("to {} EUR", "iban", "GB82 WEST 1234 5698 7654 32"),
    ("at {}, Springfield", "street", "742 Evergreen Avenue"),
    ("Phone: {}", "local_phone", "(202) 555-0100"),
    ("SSN is {}.", "ssn", "078-05-1120"),
    ("Account no. {}", "account", "12345678"),
    ("passport number: {}", "passport", "X1234567"),
]


@pytest.mark.parametrize(("template", "kind", "value"), EXAMPLES)
def test_detects_each_kind_with_exact_boundaries(template, kind, value):
    assert found(template.format(value)) == [(kind, value)]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(EXAMPLES), max_size=8),
    st.sampled_from(["\n\n", " and then ", " é 😀 "]),
)
def test_detects_any_combination_of_kinds_exactly(examples, separator):
    text = separator.join(template.format(value) for template, _, value in examples)
    assert found(text) == [(kind, value) for _, kind, value in examples]


@pytest.mark.parametrize(
    "text",
    [
        "version 1.2.3, at 12:30:45, a[1::2] and std::deque",
        "4111 1111 1111 1112, GB83 WEST 1234 5698 7654 32, 192.0.2.256",
        "  @property\nthe hotel 5550100 took into account 12 cases on 3 Main streets",
        "https://example.org/@page, SSN 000-12-3456",
    ],
)
def test_no_false_positives_on_near_matches(text):
    assert found(text) == []


@pytest.mark.parametrize(
    "piece",
    ["@", "a", "1", "1.", "+1", "a@a", "::", "://", " @", "tel ", " Road", "[at]"],
)
def test_adversarial_input_takes_linear_time_and_memory(piece):
    assert_scales_linearly(found, lambda repeats: piece * repeats)
    assert all(kind == "ip" for kind, _ in found(piece * 50_000))


def test_scans_and_redacts_edge_case_rows(spark):
    scanned_df = scan_personal_data(
        documents(spark, [*edge_case_records(), (9, "😀 a@192.0.2.1 é")])
    )
    expected = [record[:2] for record in edge_case_records()] + [(9, "😀 [EMAIL] é")]
    assert rows(scanned_df, "doc_id", "redacted_text") == bag(*expected)


def test_sample_corpus_matches_reference(spark, sample_tables):
    def build_expected_row(doc_id, text):
        spans = reference_regex_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    expected = [build_expected_row(*record) for record in sample_texts(sample_tables)]
    assert rows(
        personal_data_findings(spark, sample_tables).drop("spans", "n_spans")
    ) == bag(*expected)
