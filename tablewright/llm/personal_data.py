"""Detect personally identifiable information (PII) with anchor-based parsing.

A single Aho-Corasick pass finds the anchors, substrings that an identifier must contain or follow: at-signs, digits,
URL schemes and keywords. At each anchor a small deterministic parser expands to the identifier's boundaries and
validates it. Text between anchors is never parsed.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column, DataFrame

from tablewright.llm.documents import rowwise_arrow_udf, utf8_bytes
from tablewright.llm.findings import SPAN_FIELDS, sort_spans, redact_spans

BASE_KINDS = ("email", "ip", "card", "phone")

# IBAN length by country code.
_IBAN_LENGTHS = {
    **{
        "AT": 20,
        "BE": 16,
        "CH": 21,
        "CZ": 24,
        "DE": 22,
        "DK": 18,
        "ES": 24,
        "FI": 18,
        "FR": 27,
        "GB": 22,
    },
    **{
        "GR": 27,
        "HU": 28,
        "IE": 22,
        "IT": 27,
        "LU": 20,
        "NL": 18,
        "NO": 15,
        "PL": 28,
        "PT": 25,
        "SE": 24,
    },
}
_STREET_SUFFIXES = (
    "street",
    "avenue",
    "road",
    "boulevard",
    "lane",
    "drive",
    "court",
    "st.",
    "ave",
    "rd.",
    "blvd",
)

_DIGITS = frozenset(string.digits)
_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN_PATTERN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN_PATTERN = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++", re.IGNORECASE
)
_HANDLE_PATTERN = re.compile(
    r"(?<![^\s(])@[A-Za-z_]\w{2,29}+(?![\w(@/-]|\.\w)", re.ASCII
)
_IPV4_PATTERN = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_HEX_GROUPS_PATTERN = re.compile(r"[0-9A-Fa-f:]++")
_DIGIT_GROUPS_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN_PATTERN = re.compile(r"[^\s/@]++(?=@[\w\[])")
_ADDRESS_PREFIX_PATTERN = re.compile(
    r"(?<![\w.-])[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w.]{0,19}|[0-9]{1,3}[a-z]{2})){1,3}\Z"
)
_MAX_ADDRESS_PREFIX_LENGTH = 70
_KEYWORD_SUFFIX_PATTERN = (
    r"(?i: (?:number|no\b\.?|nr\b\.?|id\b))?(?i: is)?[ :#=\"'.]{0,4}"
)


class Candidate(NamedTuple):
    """A span matched by a parser. It is consumed even if invalid, so no candidate of the same kind starts inside it."""

    start: int
    end: int
    valid: bool = True


# Arguments: the text, the anchor's start and end offsets, and the minimum start offset for a candidate (`floor`).
Parser = Callable[[str, int, int, int], Candidate | None]


def find_pii_spans(text: Column | str) -> Column:
    """Return the PII spans (see `findings`) in the full text. Matches are leftmost and non-overlapping within a kind.

    The base kinds are `email`, `ip` (IPv4), `card` (14 to 19 digits that pass the Luhn check) and `phone`
    (a plus sign and 10 to 15 digits). Also detects `spelled_email`, `handle`, `login` (in a URL), `ipv6`,
    `iban` and `street`, plus `local_phone`, `ssn`, `account` and `passport` when preceded by a keyword.
    """
    return rowwise_arrow_udf(
        partial(find_personal_data, build_anchor_automaton()),
        f"array<struct<{SPAN_FIELDS}>>",
    )(utf8_bytes(text))


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `spans` (see `find_pii_spans`) and `redacted_text` for each input row, including duplicates.

    Null or empty texts have no spans. Long texts are scanned in full, in linear time and memory. Empty input returns
    no rows. Spans with the same start offset follow `_PARSERS` order. Other columns are ignored. No shuffle is needed.
    """
    spans_df = docs.select("doc_id", "text", find_pii_spans("text").alias("spans"))
    return spans_df.select(
        "doc_id", "spans", redact_spans("text", "spans").alias("redacted_text")
    )


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that maps each lowercase anchor to its length and possible PII kinds."""
    kinds_by_anchor = defaultdict(list)
    automaton = ahocorasick.Automaton()
    for kind, (anchors, _) in _PARSERS.items():
        for anchor in anchors:
            kinds_by_anchor[anchor].append(kind)
    for anchor, kinds in kinds_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), kinds))
    automaton.make_automaton()
    return automaton


def find_personal_data(
    automaton: ahocorasick.Automaton, raw: bytes
) -> list[tuple[str, int, int]]:
    """Return the PII spans in a single text. The search lowercases only ASCII letters, to preserve offsets."""
    text = raw.decode(errors="replace")
    spans = []
    floor_by_kind = dict.fromkeys(_PARSERS, 0)
    for last_index, (length, kinds) in automaton.iter(
        raw.lower().decode(errors="replace")
    ):
        start = last_index + 1 - length
        for kind in kinds:
            if start >= floor_by_kind[kind] and (
                candidate := _PARSERS[kind][1](
                    text, start, last_index + 1, floor_by_kind[kind]
                )
            ):
                floor_by_kind[kind] = candidate.end
                if candidate.valid:
                    spans.append((kind, candidate.start, candidate.end))
    return sort_spans(spans, list(_PARSERS))


def _scan_left(
    text: str, pos: int, floor: int, allowed_chars: frozenset[str] | str
) -> int:
    while pos > floor and text[pos - 1] in allowed_chars:
        pos -= 1
    return pos


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return not (
        text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum()
    )


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in _DIGITS]


def _parse_email(
    text: str, start: int, end: int, floor: int, domain: re.Pattern = _DOMAIN_PATTERN
) -> Candidate | None:
    local_start = _scan_left(text, start, floor, _LOCAL_PART_CHARS)
    domain_match = domain.match(text, end)
    return (
        Candidate(local_start, domain_match.end())
        if domain_match and local_start < start
        else None
    )


def _parse_obfuscated_email(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    return _parse_email(
        text,
        _scan_left(text, start, floor, " "),
        end,
        floor,
        _OBFUSCATED_DOMAIN_PATTERN,
    )


def _parse_handle(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse an @handle, unless it starts a line, where it is more likely a decorator or a tag in code."""
    whitespace_start = _scan_left(text, start, 0, " \t")
    match = (
        whitespace_start
        and text[whitespace_start - 1] != "\n"
        and _HANDLE_PATTERN.match(text, start)
    )
    return Candidate(*match.span()) if match else None


def _parse_login(text: str, start: int, end: int, floor: int) -> Candidate | None:
    return (match := _LOGIN_PATTERN.match(text, end)) and Candidate(*match.span())


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> Candidate | None:
    if not (
        match := _IPV4_PATTERN.match(text, _scan_left(text, start, floor, _DIGITS))
    ):
        return None
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    return Candidate(
        *match.span(), all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse an IPv6 address. Require at least three groups to avoid matching scope operators and slices in code."""
    match = _HEX_GROUPS_PATTERN.match(
        text, _scan_left(text, start, floor, string.hexdigits)
    )
    valid = sum(map(bool, match[0].split(":"))) >= 3 and _has_word_boundaries(
        text, *match.span()
    )
    try:
        return Candidate(*match.span(), valid and bool(ipaddress.IPv6Address(match[0])))
    except ipaddress.AddressValueError:
        return Candidate(*match.span(), valid=False)


def _parse_card_number(text: str, start: int, end: int, floor: int) -> Candidate | None:
    if not (match := _DIGIT_GROUPS_PATTERN.match(text, start)):
        return None
    digits = _extract_digits(match[0])
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return Candidate(*match.span(), 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)


def _parse_phone_number(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    return (match := _INTERNATIONAL_PHONE_PATTERN.match(text, start)) and Candidate(
        *match.span(), 10 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_iban(text: str, start: int, end: int, floor: int) -> Candidate | None:
    length = _IBAN_LENGTHS.get(text[start : start + 2])
    match = length and re.compile(f"..[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}").match(
        text, start
    )
    if not match or not _has_word_boundaries(text, *match.span()):
        return None
    iban = match[0].replace(" ", "")
    return Candidate(
        *match.span(),
        int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1,
    )


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    """Parse a house number and a capitalized street name followed by a capitalized street suffix."""
    if not text[start + 1 : end].istitle() or text[end : end + 1].isalnum():
        return None
    match = _ADDRESS_PREFIX_PATTERN.search(
        text, max(floor, start - _MAX_ADDRESS_PREFIX_LENGTH), start
    )
    return match and Candidate(match.start(), end)


def _make_keyword_parser(value_pattern: str, digit_counts: Iterable[int]) -> Parser:
    """Build a parser for a value that follows a keyword, matches `value_pattern` and has an allowed number of digits."""
    pattern, digit_counts = re.compile(
        rf"{_KEYWORD_SUFFIX_PATTERN}({value_pattern})(?![\w-])"
    ), frozenset(digit_counts)

    def parse(text: str, start: int, end: int, floor: int) -> Candidate | None:
        match = _has_word_boundaries(text, start, end) and pattern.match(text, end)
        return (
            Candidate(*match.span(1), len(_extract_digits(match[1])) in digit_counts)
            if match
            else None
        )

    return parse


# Anchors and parser for each PII kind. Spans with the same start offset are sorted in this order.
_PARSERS: dict[str, tuple[Iterable[str], Parser]] = {
    "email": (["@"], _parse_email),
    "ip": ([f"{digit}." for digit in string.digits], _parse_ipv4),
    "card": (string.digits, _parse_card_number),
    "phone": (["+"], _parse_phone_number),
    "spelled_email": (["[at]", "(at)"], _parse_obfuscated_email),
    "handle": (["@"], _parse_handle),
    "login": (["://"], _parse_login),
    "ipv6": ([f":{digit}" for digit in "0123456789abcdef:"], _parse_ipv6),
    "iban": (
        [
            f"{country.lower()}{digit}"
            for country in _IBAN_LENGTHS
            for digit in string.digits
        ],
        _parse_iban,
    ),
    "street": ([f" {suffix}" for suffix in _STREET_SUFFIXES], _parse_street_address),
    "local_phone": (
        ["tel", "telephone", "phone", "mobile", "fax", "sms"],
        _make_keyword_parser(r"\(?[0-9][ ().0-9-]{5,22}[0-9]", range(7, 16)),
    ),
    "ssn": (
        ["ssn", "social security"],
        _make_keyword_parser(
            "(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?[0-9]{4}", [9]
        ),
    ),
    "account": (
        ["account", "acct", "a/c", "routing"],
        _make_keyword_parser("[0-9](?:[ -]?[0-9])++", range(6, 21)),
    ),
    "passport": (["passport"], _make_keyword_parser("[A-Z0-9]{6,9}", range(3, 10))),
}
