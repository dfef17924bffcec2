"""Deterministic decimal ratios and mergeable distinct-count sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    hll_sketch_agg,
    lit,
    try_divide,
    when,
    xxhash64,
)

from tablewright.errors import DeclarationError
from tablewright.functions.expressions import Expression, as_column

# 2**14 registers give a standard error of 0.8% and use at most 16 KiB per sketch.
SKETCH_BITS = 14

_WIDE_DECIMAL_TYPE = "decimal(38,6)"
_QUOTIENT_SCALE = 6


def exact_ratio(
    numerator: Expression, denominator: Expression, scale: int = 4
) -> Column:
    """Divide values with up to six decimal places, rounding half away from zero. Division by zero returns null.

    Spark rounds the quotient of two wide decimals to six places, so rounding again can introduce a
    double-rounding error. Shifting the decimal point makes Spark round once, at the requested scale.
    """
    if not 0 <= scale <= _QUOTIENT_SCALE:
        raise DeclarationError(
            f"an exact ratio has from 0 to {_QUOTIENT_SCALE} decimal places"
        )
    shift = 10 ** (_QUOTIENT_SCALE - scale)
    quotient = try_divide(
        as_column(numerator).cast(_WIDE_DECIMAL_TYPE),
        as_column(denominator).cast(_WIDE_DECIMAL_TYPE) * shift,
    )
    return (quotient * shift).cast(f"decimal(28,{scale})")


def safe_divide(df: DataFrame, numerator: Column, denominator: Column) -> Column:
    """Divide as doubles if either operand has a floating-point type in `df`; otherwise use `exact_ratio`."""
    has_float_operand = any(
        dtype in ("float", "double")
        for _, dtype in df.select(numerator, denominator).dtypes
    )
    return (
        share(numerator, denominator)
        if has_float_operand
        else exact_ratio(numerator, denominator)
    )


def share(numerator: Expression, denominator: Expression) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def total(value: Expression) -> Column:
    """Sum the values, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(as_column(value)), lit(0))


def distinct_sketch(value: Expression) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch that can be stored and merged.

    Values are hashed first because Spark's sketch supports only a few types and ignores empty strings.
    """
    value = as_column(value)
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)
