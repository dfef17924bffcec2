"""Serve coarser-grained queries from a pre-aggregated table instead of the source rows."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tablewright.errors import DeclarationError
from tablewright.functions.time import nests_in
from tablewright.semantic.layer import Periods, SemanticLayer
from tablewright.semantic.model import Dimension, Measure, SemanticModel, Stock
from tablewright.semantic.parts import merge_partial_measures, get_partial_measures


class Rollup:
    """A pre-aggregation of one model's measures, grouped by time period and a subset of its own dimensions.

    Stores mergeable partial aggregates, so averages, ratios and formulas stay exact. Rows with a null
    time are excluded. `related` lists the other models referenced by the measures' filters.
    """

    def __init__(
        self,
        model: SemanticModel,
        measures: Sequence[str],
        dimensions: Sequence[str],
        time: str,
        granularity: str,
        related: Sequence[SemanticModel] = (),
    ):
        self.source = model
        self.dimensions = dimensions
        self.time = time
        self.granularity = granularity
        self._related = related
        self._measures: dict[str, Measure] = {}
        for name in measures:
            self._add(name)

    def build(self) -> DataFrame:
        """Build the pre-aggregated DataFrame for the caller to store."""
        partials = [
            partial
            for measure in self._measures.values()
            for partial in get_partial_measures(measure)
        ]
        aggregated_df = SemanticLayer(
            self.source.with_measures(partials), *self._related
        ).query(
            [f"{self.source.name}.{partial.name}" for partial in partials],
            [f"{self.source.name}.{name}" for name in self.dimensions],
            periods=Periods(f"{self.source.name}.{self.time}", self.granularity),
        )
        return aggregated_df.withColumnRenamed("period_start", self.time)

    def model(self, df: DataFrame) -> SemanticModel:
        """Return a replacement for the source model that reads only from the stored rollup `df`."""
        dimensions = [
            replace(self.source.dimensions[name], expression=None)
            for name in self.dimensions
        ]
        dimensions.append(Dimension(self.time, grain=self.granularity))
        measures = [
            item if item.operands else merge_partial_measures(item, df)
            for item in self._measures.values()
        ]
        joins = [
            join for join in self.source.joins if set(join.keys) <= set(self.dimensions)
        ]
        return SemanticModel(self.source.name, df, dimensions, measures, joins=joins)

    def _add(self, name: str) -> None:
        """Register a measure and its operands recursively, raising if any of them cannot be rolled up."""
        if name in self._measures:
            return
        if name not in self.source.measures:
            raise DeclarationError(f"model {self.source.name} has no measure {name}")
        measure = self._measures[name] = self.source.measures[name]
        if not measure.operands and not get_partial_measures(measure):
            raise DeclarationError(
                f"measure {name} of type {measure.type} cannot be rolled up from totals"
            )
        if isinstance(stock := measure.behavior, Stock):
            if stock.time_dimension != self.time or not nests_in(
                self.granularity, stock.period_grain
            ):
                raise DeclarationError(
                    f"stock {name} must be stored by {stock.period_grain} or finer"
                )
        for operand in measure.operands:
            self._add(operand)
