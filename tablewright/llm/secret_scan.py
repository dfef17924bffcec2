"""Detect credentials in text by pattern matching and by the names they are assigned to in code or configuration."""

import re
from bisect import bisect_left
from functools import cache, partial

from pyspark.sql import Column, DataFrame

from tablewright.llm.assignments import Constant, LiteralForm, parse_assignments
from tablewright.llm.documents import rowwise_arrow_udf, utf8_bytes
from tablewright.llm.findings import SPAN_FIELDS, sort_spans, redact_spans

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 8
_SECRET_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{12,}"),
    "hex": re.compile("[0-9a-f]{32,}"),
}

# Confidence that a name holds a secret, keyed by a word in the name or by two adjacent words concatenated.
_SENSITIVITY_WEIGHTS = {
    **dict.fromkeys(
        [
            "password",
            "passwd",
            "passphrase",
            "secret",
            "apikey",
            "accesskey",
            "privatekey",
        ],
        1.0,
    ),
    **dict.fromkeys(
        [
            "signingkey",
            "encryptionkey",
            "masterkey",
            "accountkey",
            "licensekey",
            "sessionkey",
        ],
        1.0,
    ),
    **dict.fromkeys(
        ["token", "pwd", "credential", "credentials", "authorization", "bearer"], 0.9
    ),
    **dict.fromkeys(["pass", "auth", "salt", "cookie"], 0.7),
}
# Name suffixes that indicate metadata about a secret rather than the secret itself, as in `password_file`.
_METADATA_WORDS = frozenset(
    "count dir endpoint env expiry field file format header hint id label length name path pattern policy prompt "
    "regex size ttl type uri url".split()
)
_NAME_WORD_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER_PATTERN = re.compile(
    r"(?=(change.?me|example|placeholder|redacted|dummy|xxxx|\*\*\*\*))", re.IGNORECASE
)
_PLACEHOLDER_PREFIX_PATTERN = re.compile(r"your.|<|\{\{", re.IGNORECASE)
# Words that indicate a phrase is a message about a secret rather than a passphrase.
_MESSAGE_WORDS = frozenset(
    "cannot enter error expired failed incorrect invalid missing must please required".split()
)
_MIN_PHRASE_WORDS = 3
_MIN_CONCATENATED_LENGTH = 16
# Score multipliers for literals that are possible and probable false positives, respectively.
_DOUBTFUL, _UNLIKELY = 0.8, 0.4
_MIN_SECRET_LENGTH = 6


def find_secret_spans(text: Column | str, min_score: float = 0.5) -> Column:
    """Return the secret spans (see `findings`) in the full text, with the `target` name and `score` of each literal.

    The base kinds are regex matches, leftmost and non-overlapping within a kind: `assign` is a keyword with a value
    of 8 or more characters, `access` is an access key, and `hex` is 32 or more hexadecimal digits. A `literal` is
    part of a constant that is assigned to a sensitive name, directly or through other names, and scores at least
    `min_score`. The score is the name's sensitivity times the character diversity of the full value. Literals that
    resemble a placeholder, a message or a variable name are penalized; lower `min_score` to include them.
    """
    return_type = f"array<struct<{SPAN_FIELDS}, target: string, score: double>>"
    return rowwise_arrow_udf(partial(find_secrets, min_score=min_score), return_type)(
        utf8_bytes(text)
    )


def scan_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return `doc_id`, `spans` (see `find_secret_spans`) and `redacted_text` for each input row, including duplicates.

    Null or empty texts have no spans. Long texts are scanned in full, in linear time and memory. Empty input returns
    no rows. Spans with the same start offset follow `KINDS` order. Other columns are ignored. No shuffle is needed.
    """
    spans_df = docs.select(
        "doc_id", "text", find_secret_spans("text", min_score).alias("spans")
    )
    return spans_df.select(
        "doc_id", "spans", redact_spans("text", "spans").alias("redacted_text")
    )


def find_secrets(raw: bytes, min_score: float = 0.5) -> list[tuple]:
    """Return the secret spans in a single text."""
    text = raw.decode(errors="replace")
    matches = [
        ("assign", match)
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH
    ]
    matches += [
        (kind, match)
        for kind, pattern in _SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
    ]
    get_placeholder_spans = cache(
        lambda: [match.span(1) for match in _PLACEHOLDER_PATTERN.finditer(text)]
    )
    literal_spans, scores = {}, {}
    for name, constant in parse_assignments(text):
        if (sensitivity := _score_sensitivity(name)) and (
            score := sensitivity * _score_char_diversity(constant)
        ) >= min_score:
            for literal in constant.literals(score, scores):
                if (
                    literal_score := score
                    * _score_plausibility(text, literal, get_placeholder_spans())
                ) >= min_score:
                    literal_spans[literal.span] = (
                        "literal",
                        *literal.span,
                        name,
                        literal_score,
                    )
    pattern_spans = [(kind, *match.span(), None, None) for kind, match in matches]
    return sort_spans([*pattern_spans, *literal_spans.values()], KINDS)


def _score_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    if not words or words[-1] in _METADATA_WORDS:
        return 0.0
    return max(
        _SENSITIVITY_WEIGHTS.get(word, 0.0)
        for word in [*words, *map(str.__add__, words, words[1:])]
    )


def _score_char_diversity(constant: Constant) -> float:
    """Score a value from 0 to 1 by its distinct characters and character classes. A plain word scores below 0.5."""
    if constant.length < _MIN_SECRET_LENGTH:
        return 0.0
    return min(1.0, constant.kinds / 4 + constant.characters.bit_count() / 44)


def _score_plausibility(
    text: str, literal: Constant, placeholder_spans: list[tuple[int, int]]
) -> float:
    """Return a score multiplier of at most 1 that reflects how likely the literal is to be a real secret."""
    start, end = literal.span
    next_index = bisect_left(placeholder_spans, (start, 0))
    contains_placeholder = (
        next_index < len(placeholder_spans) and placeholder_spans[next_index][1] <= end
    )
    if contains_placeholder or _PLACEHOLDER_PREFIX_PATTERN.match(text, start, end):
        return _UNLIKELY
    if literal.form is LiteralForm.WORD:
        word = text[start:end]
        is_identifier = (
            len(word) < _MIN_CONCATENATED_LENGTH
            or "." in word
            or _score_sensitivity(word)
        )
        return _UNLIKELY if is_identifier else _DOUBTFUL
    if (
        literal.form is LiteralForm.QUOTED
        and len((phrase := text[start:end]).split()) >= _MIN_PHRASE_WORDS
    ):
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(phrase)}
        return (
            _DOUBTFUL
            if words.isdisjoint(_MESSAGE_WORDS | _SENSITIVITY_WEIGHTS.keys())
            else _UNLIKELY
        )
    return 1.0
