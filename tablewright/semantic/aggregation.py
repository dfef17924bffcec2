"""Aggregate each model's measures at the query grain and merge the results across models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, count, struct, when

from tablewright.errors import DeclarationError
from tablewright.frames import union_all
from tablewright.functions.expressions import all_of, as_column, named
from tablewright.operators.joins import enrich
from tablewright.semantic.joins import (
    RequiredColumn,
    ColumnUsage,
    join_required_columns,
    find_single_join,
)
from tablewright.semantic.model import FORMULA_TYPES, Measure, On, SemanticModel, Stock
from tablewright.semantic.parts import merge_partial_measures, get_partial_measures

PERIOD_COLUMN = "_period"


@dataclass
class Breakdown:
    """The filters and grouping keys of a query, shared by the measures of every model."""

    needs: list[RequiredColumn] = field(default_factory=list)
    """The filter conditions and columns required from the models."""
    keys: dict[str, Column] = field(default_factory=dict)
    """The grouping columns of the result, derived from the required columns."""
    dimensions: set[tuple[str, str]] = field(default_factory=set)
    """The (model name, dimension name) of each dimension in the grouping keys."""

    def split_by(self, name: str, column: Column) -> None:
        """Add a grouping column."""
        if name in self.keys:
            raise DeclarationError(f"a request cannot have two columns named {name}")
        self.keys[name] = column


def aggregate(
    models: Mapping[str, SemanticModel],
    model: SemanticModel,
    measures: Sequence[Measure],
    breakdown: Breakdown,
) -> list[DataFrame]:
    """Compute a model's measures in one shared aggregation, plus a separate one for each filtered formula measure."""
    model, measures, required_cols = _preaggregate_by_foreign_key(
        models, model, measures, breakdown.needs
    )
    filter_flags = {
        measure.name: _build_filter_flags(model, measure) for measure in measures
    }
    required_cols = [
        *required_cols,
        *(flag for flags in filter_flags.values() for flag in flags),
    ]
    df = join_required_columns({**models, model.name: model}, model.name, required_cols)
    conditions = {
        name: [F.col(flag.alias) for flag in flags]
        for name, flags in filter_flags.items()
    }

    stocks = {
        measure.name: stock
        for measure in measures
        if isinstance(stock := measure.behavior, Stock)
        and (model.name, stock.time_dimension) not in breakdown.dimensions
    }
    if stocks:
        df = _with_selected_snapshots(df, model, stocks, breakdown)
        for name, stock in stocks.items():
            conditions[name].append(
                _get_snapshot_period(model, stock) == F.col("_chosen")[name]
            )

    df = df.withColumns(
        {f"_key_{name}": column for name, column in breakdown.keys.items()}
    )
    grain = [F.col(f"_key_{name}").alias(name) for name in breakdown.keys]
    agg_exprs = [count("*").alias("_rows")]
    formula_dfs = []
    for measure in measures:
        predicate = all_of(conditions[measure.name])
        if measure.type in FORMULA_TYPES and conditions[measure.name]:
            formula_dfs.append(
                df.filter(predicate)
                .groupBy(*grain)
                .agg(measure.aggregate(df).alias(measure.name))
            )
        else:
            agg_exprs.append(measure.aggregate(df, predicate).alias(measure.name))
    return [df.groupBy(*grain).agg(*agg_exprs).drop("_rows"), *formula_dfs]


def merge_aggregates(aggregates: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge aggregates of the same grain. Uses union and group-by because, unlike a join, it matches null keys."""
    if len(aggregates) == 1:
        return aggregates[0]
    unioned_df = union_all(aggregates, fill_missing=True)
    agg_exprs = [
        any_value(name, ignoreNulls=True).alias(name)
        for name in unioned_df.columns
        if name not in keys
    ]
    return unioned_df.groupBy(*keys).agg(*agg_exprs)


def _preaggregate_by_foreign_key(
    models: Mapping[str, SemanticModel],
    model: SemanticModel,
    measures: Sequence[Measure],
    required_cols: Sequence[RequiredColumn],
) -> tuple[SemanticModel, Sequence[Measure], Sequence[RequiredColumn]]:
    """Rewrite the query to use per-key subtotals if it distinguishes the model's rows only by one foreign key.

    This reduces a skewed key to a single row before the join, and lets the join reuse the aggregation's shuffle.
    """
    local_filters = [
        col
        for col in required_cols
        if col.model == model.name and col.use is ColumnUsage.REQUIRE
    ]
    remaining_cols = [
        col
        for col in required_cols
        if col.model != model.name or col.use is not ColumnUsage.REQUIRE
    ]
    join = find_single_join(models, model.name, remaining_cols)
    if not (
        join
        and join.keys_repeat
        and all(
            measure.is_self_contained and get_partial_measures(measure)
            for measure in measures
        )
    ):
        return model, measures, required_cols
    partials = [
        partial for measure in measures for partial in get_partial_measures(measure)
    ]
    partials = {
        partial.name: partial.aggregate(model.rows, all_of(partial.filters))
        for partial in partials
    }
    subtotals_df = (
        model.rows.filter(all_of(col.column for col in local_filters))
        .groupBy(*join.keys)
        .agg(*named(partials))
    )
    unique_key_join = replace(
        join, cardinality="one_to_many" if join.fans_out else "one_to_one"
    )
    subtotals_model = SemanticModel(
        model.name, subtotals_df, list(join.keys), joins=[unique_key_join]
    )
    return (
        subtotals_model,
        [merge_partial_measures(measure, subtotals_df) for measure in measures],
        remaining_cols,
    )


def _build_filter_flags(model: SemanticModel, measure: Measure) -> list[RequiredColumn]:
    filters = [
        condition if isinstance(condition, On) else On(model.name, condition)
        for condition in measure.filters
    ]
    return [
        RequiredColumn(
            model_filter.model,
            ColumnUsage.FLAG,
            as_column(model_filter.condition),
            f"_filter{i}_{measure.name}",
        )
        for i, model_filter in enumerate(filters)
    ]


def _get_snapshot_period(model: SemanticModel, stock: Stock) -> Column:
    return model.period(stock.time_dimension, stock.period_grain)


def _with_selected_snapshots(
    df: DataFrame,
    model: SemanticModel,
    stocks: Mapping[str, Stock],
    breakdown: Breakdown,
) -> DataFrame:
    """Add a `_chosen` struct with the snapshot that represents the row's period for each stock (semi-additive) measure.

    Only filters on the stock's own time dimension affect the selection, so that slices add up to the total.
    """

    def select_snapshot(stock: Stock) -> Column:
        time_dimension = (model.name, stock.time_dimension)
        conditions = [
            col.column
            for col in breakdown.needs
            if (col.model, col.dimension) == time_dimension
        ]
        eligible_period = when(all_of(conditions), _get_snapshot_period(model, stock))
        return (
            F.min(eligible_period)
            if stock.period_treatment == "first"
            else F.max(eligible_period)
        )

    snapshots = struct(
        *named({name: select_snapshot(stock) for name, stock in stocks.items()})
    ).alias("_chosen")
    period_cols = {
        col.use: col for col in breakdown.needs if col.alias == PERIOD_COLUMN
    }
    if not period_cols:
        return df.withColumn("_chosen", model.rows.agg(snapshots).scalar())
    if period_cols[ColumnUsage.GROUP].model != model.name:
        raise DeclarationError(
            f"the stocks {sorted(stocks)} can only be tracked over a time of {model.name}"
        )
    in_range_df = model.rows.filter(period_cols[ColumnUsage.REQUIRE].column).withColumn(
        PERIOD_COLUMN, period_cols[ColumnUsage.GROUP].column
    )
    return enrich(
        df,
        in_range_df.groupBy(PERIOD_COLUMN).agg(snapshots),
        PERIOD_COLUMN,
        how="inner",
    )
