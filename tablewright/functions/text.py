"""String cleaning, matching, strict parsing and display formatting."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_number,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tablewright.errors import DeclarationError
from tablewright.functions.expressions import Expression, as_column

DISPLAY_HINTS = ("currency", "percent")

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"


def clean_text(text: Expression) -> Column:
    """Trim leading and trailing spaces, collapse repeated spaces, and convert empty strings to null."""
    return nullif(regexp_replace(trim(as_column(text)), " {2,}", " "), lit(""))


def ascii_lower(text: Expression) -> Column:
    """Lowercase only ASCII letters, so the result is locale-independent."""
    return translate(as_column(text), string.ascii_uppercase, string.ascii_lowercase)


def normalize_for_matching(text: Expression) -> Column:
    """Normalize text for comparison by lowercasing ASCII letters and removing non-alphanumeric ASCII characters."""
    return regexp_replace(ascii_lower(text), r"[\x00-\x7F&&[^a-z0-9]]", "")


def character_ngrams(text: Expression, length: int) -> Column:
    """Return all n-grams of `length` code points in order, or an empty array if the text is too short."""
    return regexp_extract_all(as_column(text), lit(f"(?s)(?=(.{{{length}}}))."), 1)


def is_full_match(text: Expression, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `^...$`, this does not ignore a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def strict_cast(
    text: Expression, dtype: DataType, pattern: str | None = None
) -> Column:
    """Cast a string to `dtype` if it matches `pattern` (by default, the type's standard format), else return null.

    Spark's built-in cast would trim whitespace, round extra decimal places and accept partial dates.
    """
    pattern = pattern or _standard_pattern(dtype)
    value = as_column(text).try_cast(dtype)
    return value if pattern is None else when(is_full_match(text, pattern), value)


def _standard_pattern(dtype: DataType) -> str | None:
    match dtype:
        case IntegralType() | DecimalType(scale=0):
            return r"[+-]?[0-9]+"
        case DecimalType(scale=scale):
            return rf"[+-]?[0-9]+(?:\.[0-9]{{1,{scale}}}0*)?"
        case BooleanType():
            return r"(?i:true|false)"
        case DateType():
            return _DATE_PATTERN
        case TimestampNTZType():
            return rf"{_DATE_PATTERN}[ T]{_TIME_PATTERN}"
        case TimestampType():
            return (
                rf"{_DATE_PATTERN}[ T]{_TIME_PATTERN}(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})?"
            )
    return None


def format_for_display(value: Expression, hint: str) -> Column:
    """Format a number as `currency` (`-$1,234.50`) or a fraction as `percent` (`12.50%`), regardless of locale."""
    if hint not in DISPLAY_HINTS:
        raise DeclarationError(
            f"unknown display hint {hint!r}; choose from {DISPLAY_HINTS}"
        )
    prefix, factor, suffix = ("$", 1, "") if hint == "currency" else ("", 100, "%")
    rounded = F.round(as_column(value) * factor, 2)
    sign = when(rounded < 0, "-").otherwise("")
    return concat(sign, lit(prefix), format_number(F.abs(rounded), 2), lit(suffix))
