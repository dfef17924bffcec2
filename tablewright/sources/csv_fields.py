"""Split, cast and validate the fields of a CSV record in strict accordance with RFC 4180."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    nullif,
    raise_error,
    regexp_extract_all,
    replace,
    substring,
    when,
)
from pyspark.sql.types import StringType, StructField

from tablewright.errors import InvalidInputError
from tablewright.functions.expressions import Expression, as_column
from tablewright.functions.text import is_full_match, strict_cast

# A field is either fully quoted with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear and avoid a JVM stack overflow on long records.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

MALFORMED_RECORD_MESSAGE = "a malformed record"
_TYPE_MISMATCH_MESSAGE = "breaks the type of"

# Error message fragments from Spark and this library that indicate bad input rather than a cluster failure.
_FILE_ERROR_MARKERS = (
    MALFORMED_RECORD_MESSAGE,
    _TYPE_MISMATCH_MESSAGE,
    "CSV header does not conform",
    "Number of column in CSV header",
    "MALFORMED_RECORD_IN_PARSING",
    "Unescaped quote character",
)


def split_fields(record: Expression, num_fields: int) -> Column:
    """Split a record into fields, keeping quotes. Return null unless it has exactly `num_fields` well-formed fields."""
    well_formed = is_full_match(
        record, ",".join([f"(?:{_FIELD_PATTERN})"] * num_fields)
    )
    return when(
        well_formed,
        regexp_extract_all(
            concat(as_column(record), lit(",")), lit(f"({_FIELD_PATTERN}),")
        ),
    )


def unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Return null if the result is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def cast_field(text: Column, field: StructField, *location: Column) -> Column:
    """Cast `text` to the field's type. Invalid values raise on evaluation, with any `location` in the message."""
    if not isinstance(field.dataType, StringType):
        message = concat(
            lit("'"),
            text,
            lit(f"' {_TYPE_MISMATCH_MESSAGE} {field.simpleString()}"),
            *location,
        )
        text = when(
            text.isNotNull(),
            coalesce(strict_cast(text, field.dataType), raise_error(message)),
        )
    return text.alias(field.name, metadata=field.metadata)


@contextmanager
def refusing_faults(path: str, name: str) -> Iterator[None]:
    """Raise `InvalidInputError` if a Spark job inside the block fails because of invalid file contents."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        for line in str(error).splitlines():
            if any(marker in line for marker in _FILE_ERROR_MARKERS):
                raise InvalidInputError(
                    f"{path} cannot be loaded as {name}: {line.strip()}"
                ) from error
        raise
