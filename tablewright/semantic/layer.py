"""Compile queries for measures and dimensions into standard DataFrame aggregations."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, lit, struct, when

from tablewright.errors import DeclarationError
from tablewright.functions.expressions import all_of, as_column, named
from tablewright.functions.text import format_for_display
from tablewright.functions.time import truncate_datetime, timestamp_literal
from tablewright.semantic.aggregation import (
    PERIOD_COLUMN,
    Breakdown,
    aggregate,
    merge_aggregates,
)
from tablewright.semantic.joins import RequiredColumn, ColumnUsage
from tablewright.semantic.model import Dimension, Measure, Segment, SemanticModel

Conditions = Mapping[str, Callable[[Column], Column]]
"""Maps each dimension name to a filter predicate on its column."""


@dataclass(frozen=True)
class Periods:
    """Group a query by calendar periods of a time dimension, from `start` (inclusive) to `end` (exclusive).

    Adds a `period_start` column to the result, plus `granularity` if a list of granularities is given. Rows
    with a null time are excluded.
    """

    dimension: str
    granularity: str | Sequence[str]
    start: datetime | None = None
    end: datetime | None = None


@dataclass(frozen=True)
class Metric:
    """A measure tracked over a time dimension at one granularity, optionally grouped by dimensions."""

    name: str
    measure: str
    time: str
    granularity: str
    dimensions: Sequence[str] = ()


class SemanticLayer:
    """A set of related semantic models. Reference members as `model.member`, or just `member` if unambiguous."""

    def __init__(self, *models: SemanticModel):
        self.models = {model.name: model for model in models}
        if len(self.models) < len(models):
            raise DeclarationError("model names must be unique")

    def metric(
        self, metric: Metric, beside: Sequence[str] = (), **filters
    ) -> DataFrame:
        """Return a metric's time series, with any additional measures listed in `beside`. See `query` for `filters`."""
        periods = Periods(metric.time, metric.granularity)
        return self.query(
            [metric.measure, *beside], metric.dimensions, periods=periods, **filters
        )

    def query(
        self,
        measures: Sequence[str],
        dimensions: Sequence[str] = (),
        *,
        periods: Periods | None = None,
        segments: Sequence[str] = (),
        per_segment: Sequence[str] = (),
        where: Conditions | None = None,
    ) -> DataFrame:
        """Return one row per combination of dimension values present in any of the measures' models.

        `segments` and `where` are filters combined with AND; a row with no matching row in a related model
        fails every filter on that model. `per_segment` instead reports each listed segment separately,
        identified by a `segment` column.

        Each model's measures are aggregated from that model's own rows before the results are merged, so
        a measure's value does not depend on the other measures in the query.
        """
        breakdown = Breakdown()
        self._keep_only(breakdown, segments, where or {})
        if per_segment:
            self._split_by_segment(breakdown, per_segment)
        if periods:
            self._split_by_period(breakdown, periods)
        selected_dims = [
            self._split_by_dimension(breakdown, name) for name in dimensions
        ]

        resolved_measures = self._with_operands(measures)
        columns = [*breakdown.keys, *(measure.name for _, measure in resolved_measures)]
        if not resolved_measures or len(set(columns)) < len(columns):
            raise DeclarationError(
                f"a request needs a measure, and no two columns of one name: {columns}"
            )

        aggregates = []
        for model in self.models.values():
            if base_measures := [
                measure
                for owner, measure in resolved_measures
                if owner is model and not measure.operands
            ]:
                aggregates += aggregate(self.models, model, base_measures, breakdown)
        result = merge_aggregates(aggregates, list(breakdown.keys))
        for _, measure in resolved_measures:
            result = result.withColumn(measure.name, measure.result(result))
        labels = {
            f"{dim.name}_label": format_for_display(col(dim.name), dim.format)
            for dim in selected_dims
            if dim.format
        }
        return result.select(
            *breakdown.keys,
            *named(labels),
            *[name.rpartition(".")[2] for name in measures],
        )

    def _find(
        self, kind: str, name: str
    ) -> tuple[SemanticModel, Dimension | Measure | Segment]:
        """Look up a name in the models' `dimensions`, `measures` or `segments` and return its model and member."""
        model_name, _, member_name = name.rpartition(".")
        matches = [
            (model, getattr(model, kind)[member_name])
            for model in self.models.values()
            if model_name in ("", model.name) and member_name in getattr(model, kind)
        ]
        if len(matches) != 1:
            raise DeclarationError(
                f"{name} is {'ambiguous' if matches else 'not found'} among the {kind}"
            )
        return matches[0]

    def _with_operands(
        self, names: Sequence[str], ancestors: Sequence[str] = ()
    ) -> list[tuple[SemanticModel, Measure]]:
        """Return the measures and their transitive operands, deduplicated and in topological order (operands first)."""
        ordered = {}
        for name in names:
            model, measure = self._find("measures", name)
            qualified_name = f"{model.name}.{measure.name}"
            if qualified_name in ancestors:
                raise DeclarationError(
                    f"measure {qualified_name} is computed from itself"
                )
            operands = [
                f"{model.name}.{operand}" if operand in model.measures else operand
                for operand in measure.operands
            ]
            for owner, member in [
                *self._with_operands(operands, [*ancestors, qualified_name]),
                (model, measure),
            ]:
                ordered[owner.name, member.name] = (owner, member)
        return list(ordered.values())

    def _keep_only(
        self, breakdown: Breakdown, segments: Sequence[str], where: Conditions
    ) -> None:
        for name in segments:
            model, segment = self._find("segments", name)
            breakdown.needs.append(
                RequiredColumn(
                    model.name, ColumnUsage.REQUIRE, as_column(segment.condition)
                )
            )
        for name, condition in where.items():
            model, dimension = self._find("dimensions", name)
            breakdown.needs.append(
                RequiredColumn(
                    model.name,
                    ColumnUsage.REQUIRE,
                    condition(dimension.column),
                    dimension=dimension.name,
                )
            )

    def _split_by_dimension(self, breakdown: Breakdown, name: str) -> Dimension:
        model, dimension = self._find("dimensions", name)
        required_col = RequiredColumn(
            model.name, ColumnUsage.GROUP, dimension.column, f"_by_{dimension.name}"
        )
        breakdown.needs.append(required_col)
        breakdown.dimensions.add((model.name, dimension.name))
        breakdown.split_by(dimension.name, col(required_col.alias))
        return dimension

    def _split_by_period(self, breakdown: Breakdown, periods: Periods) -> None:
        model, time_dim = self._find("dimensions", periods.dimension)
        if time_dim.grain and any(
            bound != truncate_datetime(bound, time_dim.grain)
            for bound in (periods.start, periods.end)
            if bound
        ):
            raise DeclarationError(
                f"{time_dim.name} is kept by {time_dim.grain}, so a range must not cut through one"
            )
        range_filters = [time_dim.column.isNotNull()]
        range_filters += (
            [time_dim.column >= timestamp_literal(periods.start)]
            if periods.start
            else []
        )
        range_filters += (
            [time_dim.column < timestamp_literal(periods.end)] if periods.end else []
        )
        breakdown.needs.append(
            RequiredColumn(
                model.name, ColumnUsage.REQUIRE, all_of(range_filters), PERIOD_COLUMN
            )
        )
        if isinstance(periods.granularity, str):
            breakdown.needs.append(
                RequiredColumn(
                    model.name,
                    ColumnUsage.GROUP,
                    model.period(time_dim.name, periods.granularity),
                    PERIOD_COLUMN,
                )
            )
            breakdown.split_by("period_start", col(PERIOD_COLUMN))
            return
        period_structs = [
            struct(
                lit(granularity).alias("granularity"),
                model.period(time_dim.name, granularity).alias("start"),
            )
            for granularity in periods.granularity
        ]
        breakdown.needs.append(
            RequiredColumn(
                model.name,
                ColumnUsage.GROUP,
                explode(array(*period_structs)),
                PERIOD_COLUMN,
            )
        )
        breakdown.split_by("granularity", col(PERIOD_COLUMN)["granularity"])
        breakdown.split_by("period_start", col(PERIOD_COLUMN)["start"])

    def _split_by_segment(self, breakdown: Breakdown, names: Sequence[str]) -> None:
        """Group by segment. Segments can overlap, so each row is exploded into one row per matching segment."""
        labels = []
        for i, name in enumerate(names):
            model, segment = self._find("segments", name)
            breakdown.needs.append(
                RequiredColumn(
                    model.name,
                    ColumnUsage.FLAG,
                    as_column(segment.condition),
                    f"_segment{i}",
                )
            )
            labels.append(when(col(f"_segment{i}"), segment.name))
        breakdown.split_by("segment", explode(array_compact(array(*labels))))
