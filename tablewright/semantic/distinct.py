"""Exact distinct counts computed from a stored bitmap rollup instead of the source rows.

Distinct counts are not additive, but sets of ids can be merged. Each set is stored as a bitmap with one row per
non-empty `word` of 64 consecutive ids, where `bits` marks the ids present. Dense ids take one bit each, and sparse ids
at most one row each. Words are independent, so no task has to hold an entire set. Merging is a bitwise OR, which is
idempotent, so duplicate or replayed rows do not affect the result.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    expr,
    get,
    lag,
    lit,
    shiftleft,
    shiftright,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from tablewright.errors import DeclarationError
from tablewright.functions.expressions import as_column, explode_records
from tablewright.functions.time import (
    nests_in,
    period_interval,
    period_start,
    require_granularity,
)
from tablewright.semantic.layer import Periods, SemanticLayer
from tablewright.semantic.model import Dimension, Measure, SemanticModel, Stock

_WORD_BITS = 6


class DistinctRollup:
    """A bitmap rollup of the integer ids in an exact `count_distinct` measure, grouped by period and dimensions.

    Rows with a null time or id are excluded. `related` lists the other models referenced by the measure's filters.
    """

    def __init__(
        self,
        model: SemanticModel,
        measure: str,
        dimensions: Sequence[str],
        time: str,
        granularity: str,
        related: Sequence[SemanticModel] = (),
    ):
        self.source = model
        self.dimensions = list(dimensions)
        self.time = time
        self.granularity = granularity
        self._measure = model.measures.get(measure)
        self._related = related
        if (
            not self._measure
            or self._measure.type != "count_distinct"
            or isinstance(self._measure.behavior, Stock)
        ):
            raise DeclarationError(
                f"model {model.name} has no distinct count {measure} that is taken over all of time"
            )
        if not isinstance(
            model.rows.select(as_column(self._measure.expression)).schema[0].dataType,
            IntegralType,
        ):
            raise DeclarationError(
                f"measure {measure} must count whole numbers to be kept as bitmaps"
            )

    def build(self) -> DataFrame:
        """Build the bitmaps to store. Bitmaps for new rows can be appended; to delete a row, rebuild its period."""
        source = self.source
        id_col = as_column(self._measure.expression).cast("long")
        bit_mask = call_function(
            "shiftleft",
            lit(1).cast("long"),
            id_col.bitwiseAND(2**_WORD_BITS - 1).cast("int"),
        )
        dimensions = [
            *source.dimensions.values(),
            Dimension("_word", expression=shiftright(id_col, _WORD_BITS)),
        ]
        bits_measure = Measure(
            "_bits", "number", bit_or(bit_mask), self._measure.filters
        )
        bitmap_model = SemanticModel(
            source.name, source.rows, dimensions, [bits_measure], joins=source.joins
        )
        bitmaps = SemanticLayer(bitmap_model, *self._related).query(
            ["_bits"],
            [f"{source.name}.{name}" for name in (*self.dimensions, "_word")],
            periods=Periods(f"{source.name}.{self.time}", self.granularity),
        )
        return bitmaps.toDF(self.time, *self.dimensions, "word", "bits").dropna(
            subset="bits"
        )

    def counts(
        self,
        bitmaps: DataFrame,
        granularities: Sequence[str],
        groupings: Sequence[Sequence[str]],
    ) -> DataFrame:
        """Return exact distinct counts per `granularity`, `period_start` and group, for each grouping set in `groupings`.

        `grouped_by` lists the row's grouping set; all other dimensions are null. Of a period's `distinct_ids`,
        `retained_ids` were also in the group in the previous period, and `new_ids` were not in it in any earlier one.
        """
        for granularity in granularities:
            require_granularity(granularity)
            if not nests_in(self.granularity, granularity):
                raise DeclarationError(
                    f"bitmaps kept by {self.granularity} cannot be counted by {granularity}"
                )
        if unknown_dimensions := set().union(*groupings) - set(self.dimensions):
            raise DeclarationError(
                f"the bitmaps are not kept by {sorted(unknown_dimensions)}"
            )

        period_records = [
            {"granularity": lit(name), "period_start": period_start(self.time, name)}
            for name in granularities
        ]
        grouping_records = [
            {
                "_grouping": lit(i),
                **{
                    name: when(lit(name in grouping), col(name))
                    for name in self.dimensions
                },
            }
            for i, grouping in enumerate(groupings)
        ]
        words = bitmaps.select(
            *self.dimensions, "word", "bits", explode_records(period_records)
        )
        words = words.select(
            "granularity",
            "period_start",
            "word",
            "bits",
            explode_records(grouping_records),
        )
        series_keys = ["granularity", "_grouping", *self.dimensions]
        words = words.groupBy(*series_keys, "word", "period_start").agg(
            bit_or("bits").alias("bits")
        )

        # Each window partition (one word of one series) has at most one row per period.
        window = Window.partitionBy(*series_keys, "word").orderBy(
            start := col("period_start")
        )
        period_ends = [
            when(col("granularity") == name, start + period_interval(name))
            for name in granularities
        ]
        is_consecutive = lag(coalesce(*period_ends)).over(window) == start
        previous_bits = when(is_consecutive, lag("bits").over(window)).otherwise(0)
        seen_bits = zeroifnull(
            bit_or("bits").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )
        counts = words.withColumns(
            {"_just_before": previous_bits, "_ever_before": seen_bits}
        )
        counts = counts.groupBy(*series_keys, "period_start").agg(
            expr("sum(bit_count(bits)) AS distinct_ids"),
            expr("sum(bit_count(bits & _just_before)) AS retained_ids"),
            expr("sum(bit_count(bits & ~_ever_before)) AS new_ids"),
        )
        grouping_sets = array(
            *[lit(list(grouping)).cast("array<string>") for grouping in groupings]
        )
        return counts.withColumn(
            "_grouping", get(grouping_sets, "_grouping")
        ).withColumnRenamed("_grouping", "grouped_by")

    def model(self, bitmaps: DataFrame) -> SemanticModel:
        """Decode the stored bitmaps into a model that replaces the source model for other queries of the measure.

        If the measure counts a plain column, joins on that column are preserved, so ids can be sliced by the
        dimensions of the entities they reference.
        """
        id_expr = self._measure.expression
        id_col_name = (
            id_expr
            if isinstance(id_expr, str) and id_expr in self.source.rows.columns
            else "member"
        )
        bit_positions = bitmaps.selectExpr(
            "*", f"explode(sequence(0, {2**_WORD_BITS - 1})) AS place"
        )
        ids_df = bit_positions.filter("bit_get(bits, place) = 1")
        ids_df = ids_df.withColumn(
            id_col_name, shiftleft("word", _WORD_BITS) + col("place")
        )
        dimensions = [
            replace(self.source.dimensions[name], expression=None)
            for name in self.dimensions
        ]
        return SemanticModel(
            self.source.name,
            ids_df.drop("word", "bits", "place"),
            [*dimensions, Dimension(self.time, grain=self.granularity)],
            [replace(self._measure, expression=id_col_name, filters=())],
            joins=[
                join
                for join in self.source.joins
                if set(join.keys) <= {*self.dimensions, id_col_name}
            ],
        )
