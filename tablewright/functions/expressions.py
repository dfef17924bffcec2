"""Helpers for building and combining column expressions."""

import json
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, from_json, inline, lit, struct

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Return a `Column`, parsing SQL strings. Strings allow rules to be declared before a SparkSession exists."""
    return expr(expression) if isinstance(expression, str) else expression


def is_true(condition: Expression) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(as_column(condition), lit(False))


def all_of(conditions: Iterable[Expression]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return _reduce_balanced(
        [as_column(condition) for condition in conditions] or [lit(True)], operator.and_
    )


def any_of(conditions: Iterable[Expression]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return _reduce_balanced(
        [as_column(condition) for condition in conditions] or [lit(False)], operator.or_
    )


def _reduce_balanced(
    columns: Sequence[Column], combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce columns as a balanced tree, since chaining hundreds of terms overflows the analyzer's stack."""
    if len(columns) == 1:
        return columns[0]
    middle = len(columns) // 2
    return combine(
        _reduce_balanced(columns[:middle], combine),
        _reduce_balanced(columns[middle:], combine),
    )


def classify(
    rules: Iterable[tuple[object, Expression]], default: object = None
) -> Column:
    """Return the label of the first matching `(label, condition)` rule, or `default` if none match."""
    result = None
    for label, condition in rules:
        result = (F if result is None else result).when(as_column(condition), label)
    return lit(default) if result is None else result.otherwise(default)


def array_literal(values: Sequence, dtype: str) -> Column:
    """Build an array from a single JSON literal, which keeps the query plan small for long lists."""
    return from_json(lit(json.dumps(values)), dtype)


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into one output row per record."""
    return inline(array(*[struct(*named(record)) for record in records]))


def named(columns: Mapping[str, Expression]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [as_column(column).alias(name) for name, column in columns.items()]
