"""Build single-column surrogate keys from composite keys."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lpad,
    octet_length,
    sha2,
    unhex,
    when,
)

from tablewright.functions.expressions import Expression, as_column, classify


def hashed_key(*parts: Expression) -> Column:
    """Return the hex SHA-256 hash of the key parts. It is never null and depends only on their values.

    Each part is length-prefixed and nulls are encoded with a sentinel, so neither nulls nor
    ambiguous boundaries between adjacent parts can cause collisions.
    """
    string_parts = [as_column(part).cast("string") for part in parts]
    encoded_parts = [
        coalesce(concat(F.length(text).cast("string"), lit(":"), text), lit("-"))
        for text in string_parts
    ]
    return sha2(concat(*encoded_parts), 256)


def compact_bytes(value: Column) -> Column:
    """Return a comparison key for a string or binary value: its raw bytes if under 32 bytes, else its SHA-256."""
    return when(octet_length(value) < 32, value.cast("binary")).otherwise(
        unhex(sha2(value, 256))
    )


def padded_key(widths: Mapping[str, int]) -> Column:
    """Left-pad each column with zeros to its width and concatenate the results in order.

    If `padded_key_error` reports an error, the key is null. Values are never truncated.
    """
    padded_parts = [
        lpad(col(name).cast("string"), width, "0") for name, width in widths.items()
    ]
    return when(padded_key_error(widths).isNull(), concat(*padded_parts))


def padded_key_error(widths: Mapping[str, int]) -> Column:
    """Why a padded key cannot be built, such as `site is too long`; null if it can."""
    error_rules = []
    for name, width in widths.items():
        length = F.length(col(name).cast("string"))
        error_rules += [
            (f"{name} is null", length.isNull()),
            (f"{name} is empty", length == 0),
            (f"{name} is too long", length > width),
        ]
    return classify(error_rules)
