"""Semantic model definitions: the dimensions, measures, segments and joins of a table."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    hll_sketch_estimate,
    lit,
    when,
)
from pyspark.sql.types import TimestampNTZType, TimestampType

from tablewright.errors import DeclarationError
from tablewright.functions.expressions import Expression, as_column
from tablewright.functions.numbers import distinct_sketch, safe_divide
from tablewright.functions.text import DISPLAY_HINTS
from tablewright.functions.time import nests_in, period_start, require_granularity
from tablewright.operators.joins import JoinKeys, normalize_join_keys

# Row types aggregate a row-level value; formula types supply their own aggregate expression.
ROW_TYPES = ("count", "count_distinct", "sum", "avg", "min", "max")
FORMULA_TYPES = ("number", "string", "time", "boolean")

DIMENSION_ROLES = ("identifier", "categorical")
CARDINALITIES = ("one_to_one", "many_to_one", "one_to_many", "many_to_many")

_AGGREGATES = {
    "count": F.count,
    "count_distinct": count_distinct,
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
}


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise DeclarationError(message)


@dataclass(frozen=True)
class Dimension:
    """A column or `expression` to group and filter by.

    If `format` is set, results also include a `<name>_label` column. A truncated time dimension declares
    its `grain`, so that queries at an incompatible granularity are rejected.
    """

    name: str
    expression: Expression | None = None
    role: str = "categorical"
    format: str | None = None
    grain: str | None = None

    def __post_init__(self):
        _require(
            self.role in DIMENSION_ROLES,
            f"dimension {self.name}: the role is one of {DIMENSION_ROLES}",
        )
        _require(
            self.format in (None, *DISPLAY_HINTS),
            f"dimension {self.name}: the format is one of {DISPLAY_HINTS}",
        )

    @property
    def column(self) -> Column:
        return col(self.name) if self.expression is None else as_column(self.expression)


@dataclass(frozen=True)
class Simple:
    """A measure that needs no special time handling."""


@dataclass(frozen=True)
class Flow:
    """An event measure that is additive across all rows in a period."""


@dataclass(frozen=True)
class Stock:
    """A semi-additive measure, such as a balance, that must not be summed across time.

    Rows are snapshots taken every `period_grain`. Each reporting period uses only its `last` or `first`
    snapshot. The snapshot is selected from the whole table before grouping or filtering, so that groups
    sum to the total and entities absent from that snapshot are not carried forward.
    """

    time_dimension: str | None = None
    period_treatment: str | None = None
    period_grain: str | None = None

    def __post_init__(self):
        missing_fields = [name for name, value in vars(self).items() if not value]
        _require(not missing_fields, f"a stock measure needs {missing_fields}")
        _require(
            self.period_treatment in ("first", "last"),
            "a stock's period treatment is first or last",
        )
        require_granularity(self.period_grain)


@dataclass(frozen=True)
class Ratio:
    """The ratio of two measures to four decimal places. Each is aggregated at the requested grain first."""

    numerator: str
    denominator: str


@dataclass(frozen=True)
class On:
    """A semi-join filter for a measure: a row passes if any joined row in `model` satisfies `condition`."""

    model: str
    condition: Expression


@dataclass(frozen=True)
class Measure:
    """A named aggregate.

    For `ROW_TYPES`, `expression` is the row-level value to aggregate and is optional for `count`. For
    `FORMULA_TYPES`, it is either an aggregate expression or a formula over the measures listed in `inputs`.
    `filters` are combined with AND and apply only to this measure. `default` replaces a null result.
    An `approximate` distinct count is accurate to about 1% and can be stored in a `Rollup`; an exact one
    requires a `DistinctRollup`.
    """

    name: str
    type: str
    expression: Expression | None = None
    filters: Sequence[Expression | On] = ()
    behavior: Simple | Flow | Stock | Ratio = Simple()
    inputs: Sequence[str] = ()
    default: object = None
    approximate: bool = False

    def __post_init__(self):
        prefix = f"measure {self.name}:"
        _require(
            self.type in ROW_TYPES + FORMULA_TYPES,
            f"{prefix} the type is one of {ROW_TYPES + FORMULA_TYPES}",
        )
        _require(
            not self.approximate or self.type == "count_distinct",
            f"{prefix} only distinct counts are estimated",
        )
        if isinstance(self.behavior, Ratio):
            _require(
                self.type == "number" and self.expression is None,
                f"{prefix} a ratio is a bare number",
            )
        else:
            _require(
                self.type == "count" or self.expression is not None,
                f"{prefix} an expression is required",
            )
        if self.operands:
            is_valid = (
                self.type in FORMULA_TYPES
                and not self.filters
                and not isinstance(self.behavior, Stock)
            )
            _require(
                is_valid,
                f"{prefix} a formula over measures leaves filters and time to those measures",
            )

    @property
    def operands(self) -> tuple[str, ...]:
        """The names of the measures this one is derived from after aggregation."""
        if isinstance(self.behavior, Ratio):
            return self.behavior.numerator, self.behavior.denominator
        return tuple(self.inputs)

    @property
    def when_null(self) -> object:
        """The fallback for a null result: 0 for counts, otherwise `default`."""
        return 0 if self.type in ("count", "count_distinct") else self.default

    @property
    def is_self_contained(self) -> bool:
        """Whether each row's inclusion can be determined without consulting other models or snapshots."""
        return isinstance(self.behavior, Simple | Flow) and not any(
            isinstance(item, On) for item in self.filters
        )

    def aggregate(self, rows: DataFrame, condition: Column | None = None) -> Column:
        """Build the aggregate expression over the `rows` matching `condition`. Formula types ignore `condition`."""
        value = lit(1) if self.expression is None else as_column(self.expression)
        if self.type in FORMULA_TYPES:
            return value
        if condition is not None:
            value = when(condition, value)
        if self.approximate:
            return hll_sketch_estimate(distinct_sketch(value))
        if self.type == "avg":
            return safe_divide(rows, F.sum(value), F.count(value))
        return _AGGREGATES[self.type](value)

    def result(self, aggregated_df: DataFrame) -> Column:
        """Return the final value, computed from this measure's aggregated column or from its operands' columns."""
        if isinstance(self.behavior, Ratio):
            value = safe_divide(
                aggregated_df,
                *[col(operand.split(".")[-1]) for operand in self.operands],
            )
        else:
            value = as_column(self.expression) if self.inputs else col(self.name)
        return value if self.when_null is None else coalesce(value, lit(self.when_null))


@dataclass(frozen=True)
class Segment:
    """A named row filter on a model that any query can reuse."""

    name: str
    condition: Expression


@dataclass(frozen=True)
class Join:
    """A join from this model to the model `to`. Joins are traversed only in the declared direction."""

    to: str
    on: JoinKeys
    cardinality: str = "many_to_one"

    def __post_init__(self):
        _require(
            self.cardinality in CARDINALITIES,
            f"join to {self.to}: the cardinality is one of {CARDINALITIES}",
        )

    @property
    def keys(self) -> dict[str, str]:
        return normalize_join_keys(self.on)

    @property
    def keys_repeat(self) -> bool:
        return self.cardinality.startswith("many_to")

    @property
    def fans_out(self) -> bool:
        return self.cardinality.endswith("to_many")


class SemanticModel:
    """A table with its dimensions, measures, segments and joins. Dimensions may be given as column names."""

    def __init__(
        self,
        name: str,
        rows: DataFrame,
        dimensions: Sequence[Dimension | str],
        measures: Sequence[Measure] = (),
        segments: Sequence[Segment] = (),
        joins: Sequence[Join] = (),
    ):
        dimensions = [
            Dimension(item) if isinstance(item, str) else item for item in dimensions
        ]
        self.name = name
        self.rows = rows
        self.joins = tuple(joins)
        self.dimensions = {dimension.name: dimension for dimension in dimensions}
        self.measures = {measure.name: measure for measure in measures}
        self.segments = {segment.name: segment for segment in segments}

        _require(
            0 < len(self.dimensions) == len(dimensions),
            f"model {name} needs uniquely named dimensions",
        )
        name_counts = Counter(item.name.lower() for item in (*measures, *segments))
        reserved_names = {
            "count",
            *(column.lower() for column in (*rows.columns, *self.dimensions)),
        }
        conflicts = sorted(
            key
            for key, count in name_counts.items()
            if count > 1 or key in reserved_names
        )
        _require(
            not conflicts,
            f"model {name}: {conflicts} must be unique, and be neither 'count' nor a column",
        )
        for stock in {
            measure.behavior
            for measure in measures
            if isinstance(measure.behavior, Stock)
        }:
            self.period(stock.time_dimension, stock.period_grain)

    def with_measures(self, measures: Sequence[Measure]) -> "SemanticModel":
        """Return a copy of this model with its measures replaced."""
        dimensions = list(self.dimensions.values())
        segments = list(self.segments.values())
        return SemanticModel(
            self.name, self.rows, dimensions, measures, segments, self.joins
        )

    def period(self, dimension_name: str, granularity: str) -> Column:
        """Truncate a time dimension to the start of its period. The dimension must be a timestamp."""
        require_granularity(granularity)
        _require(
            dimension_name in self.dimensions,
            f"model {self.name} has no dimension {dimension_name}",
        )
        dimension = self.dimensions[dimension_name]
        dtype = self.rows.select(dimension.column).schema[0].dataType
        is_timestamp = isinstance(dtype, TimestampNTZType | TimestampType)
        _require(
            is_timestamp,
            f"time dimension {dimension_name} is a {dtype.simpleString()}; cast it to a timestamp",
        )
        is_compatible = dimension.grain is None or nests_in(
            dimension.grain, granularity
        )
        _require(
            is_compatible,
            f"{dimension_name} is kept by {dimension.grain} and cannot be split by {granularity}",
        )
        return period_start(dimension.column, granularity)
