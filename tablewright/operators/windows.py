"""Exact, skew-resistant window functions that avoid sorting an entire hot key in one task.

A standard window sends all rows of a key to one task, or the whole dataset if there is no partition key.
Here, skewed keys are split into ordered slices and each function is evaluated in three steps: compute
a local result within each slice, compute a carry-over from one-row slice summaries, then combine the two.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    get,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    reverse,
    size,
    struct,
    when,
    zeroifnull,
)

from tablewright.errors import DeclarationError
from tablewright.frames import quoted
from tablewright.functions.expressions import (
    Expression,
    as_column,
    explode_records,
    named,
)
from tablewright.functions.numbers import exact_ratio
from tablewright.operators.joins import enrich
from tablewright.operators.ranks import get_rows_at_ranks
from tablewright.operators.slices import SLICE_COLUMN, SkewSlices
from tablewright.session import materialize

_OPENS_SLICE = "_opens_slice"
_CLOSES_SLICE = "_closes_slice"
_UNIT = "_unit"


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into steps that can be evaluated per slice."""

    local: Callable[[WindowSpec], Column]
    """Computes the value within a single slice. For an unsplit key, this is the result."""
    summary: Callable[[Column, Column], Column]
    """Aggregates a slice from each row's local value and sort position."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry-over value from the ordered slice summaries."""
    finish: Callable[[Column, Column], Column] = lambda local, carried: carried
    """Combines the local and carry-over values into the result for a split key."""
    present: Callable[[Column], Column] = lambda result: result
    """Converts an intermediate result into the output value, for both split and unsplit keys."""
    per: Column | None = None
    """Optional unit, such as the day, to use instead of the slice for summaries and carry-over."""


def over_ordered(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    functions: Mapping[str, WindowFunction],
    *,
    like: DataFrame | None = None,
    store_input: bool = False,
) -> DataFrame:
    """Add one column per window function, partitioned by `keys` and sorted by `order_by` ascending.

    `order_by` should be unique within a key. `like` is a cheaper proxy for `df`; see `SkewSlices`. If any key
    is split, `df` is scanned several times; set `store_input` to materialize an expensive input in that case.
    """
    slices = SkewSlices(df if like is None else like, keys, order_by)
    return apply_window_over_slices(
        materialize(df) if store_input and slices.any_cut else df, slices, functions
    )


def apply_window_over_slices(
    df: DataFrame, slices: SkewSlices, functions: Mapping[str, WindowFunction]
) -> DataFrame:
    """Apply window functions as in `over_ordered`, using precomputed slice boundaries."""
    slice_window = Window.partitionBy(*slices.grain).orderBy(*slices.order_by)
    local_cols = {
        name: function.local(slice_window) for name, function in functions.items()
    }
    if not slices.any_cut:
        output_cols = {
            name: function.present(col(name)) for name, function in functions.items()
        }
        return (
            slices.number(df)
            .withColumns(local_cols)
            .select(*df.columns, *named(output_cols))
        )

    boundary_flags = {
        _OPENS_SLICE: F.row_number().over(slice_window) == 1,
        _CLOSES_SLICE: lead(lit(1)).over(slice_window).isNull(),
    }
    windowed_df = slices.number(df).withColumns(local_cols | boundary_flags)
    skewed_df = slices.cut_rows(df).withColumns(local_cols)

    if slice_functions := {
        name: function for name, function in functions.items() if function.per is None
    }:
        windowed_df = slices.attach(
            windowed_df,
            _compute_carry_over(skewed_df, slices, SLICE_COLUMN, slice_functions),
        )
    for name, function in functions.items():
        if function.per is not None:
            carry_df = _compute_carry_over(
                skewed_df.withColumn(_UNIT, function.per),
                slices,
                _UNIT,
                {name: function},
            )
            windowed_df = _join_to_sliced_rows(
                windowed_df.withColumn(_UNIT, function.per), carry_df, slices
            )

    result_cols = {}
    for name, function in functions.items():
        combined = function.finish(col(name), col(f"_carried_{name}"))
        result_cols[name] = function.present(
            when(isnull(SLICE_COLUMN), col(name)).otherwise(combined)
        )
    return windowed_df.select(*df.columns, *named(result_cols))


def _compute_carry_over(
    skewed_df: DataFrame,
    slices: SkewSlices,
    unit: str,
    functions: Mapping[str, WindowFunction],
) -> DataFrame:
    """Return one row per split key and unit, with a `_carried_<name>` column for each function."""
    key_window = Window.partitionBy(*slices.keys).orderBy(unit)
    summary_cols = {}
    carry_cols = {}
    for name, function in functions.items():
        summary_cols[f"_carried_{name}"] = function.summary(
            col(name), struct(*slices.order_by)
        )
        carry_cols[f"_carried_{name}"] = function.carry(
            col(f"_carried_{name}"), key_window
        )
    return (
        skewed_df.groupBy(*slices.keys, unit)
        .agg(*named(summary_cols))
        .withColumns(carry_cols)
    )


def _join_to_sliced_rows(
    df: DataFrame, carry_df: DataFrame, slices: SkewSlices
) -> DataFrame:
    """Join per-unit carry-over values to split keys only. Unlike slices, units are unbounded and unsafe to broadcast."""
    join_key = {"_key_and_unit": struct(*slices.keys, _UNIT)}
    lookup_df = carry_df.withColumns(join_key).drop(*slices.keys, _UNIT)
    joined_df = enrich(
        df.filter(slices.is_cut).withColumns(join_key), lookup_df, list(join_key)
    )
    return df.filter(~slices.is_cut).unionByName(joined_df, allowMissingColumns=True)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def row_number() -> WindowFunction:
    """Compute the 1-based row number as a 64-bit integer."""
    return running_sum(lit(1))


def row_count() -> WindowFunction:
    """Count all rows in the window partition."""
    return partition_sum(lit(1))


def partition_sum(value: Expression) -> WindowFunction:
    """Sum `value` over the entire window partition."""
    value = as_column(value)
    return WindowFunction(
        local=lambda window: F.sum(value).over(_whole(window)),
        summary=lambda local, position: F.sum(value),
        carry=lambda sums, window: F.sum(sums).over(_whole(window)),
    )


def running_sum(value: Expression) -> WindowFunction:
    """Compute the cumulative sum through the current row. The result is null until the first non-null value."""
    value = as_column(value)
    return WindowFunction(
        local=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda local, position: F.sum(value),
        carry=lambda sums, window: F.sum(sums).over(_preceding_frame(window)),
        finish=lambda local, carried: coalesce(local + carried, local, carried),
    )


def floored_running_sum(value: Expression) -> WindowFunction:
    """Compute a running sum floored at zero by subtracting the most negative prefix sum so far. Nulls count as 0."""
    value = zeroifnull(as_column(value))

    def build_state(prefix_sum: Column, min_prefix_sum: Column) -> Column:
        return struct(
            zeroifnull(prefix_sum).alias("net"),
            least(min_prefix_sum, lit(0)).alias("dip"),
        )

    def compute_local(window: WindowSpec) -> Column:
        prefix_sum = F.sum(value).over(_cumulative_frame(window))
        return build_state(
            prefix_sum, F.min(prefix_sum).over(_cumulative_frame(window))
        )

    def compute_carry(states: Column, window: WindowSpec) -> Column:
        preceding_sum = zeroifnull(F.sum(states.net).over(_preceding_frame(window)))
        return build_state(
            preceding_sum,
            F.min(preceding_sum + states.dip).over(_preceding_frame(window)),
        )

    return WindowFunction(
        local=compute_local,
        summary=max_by,
        carry=compute_carry,
        finish=lambda local, carried: build_state(
            carried.net + local.net, least(carried.dip, carried.net + local.dip)
        ),
        present=lambda result: result.net - result.dip,
    )


def trailing_total(
    value: Expression, unit: Expression, num_units: int
) -> WindowFunction:
    """Sum `value` over the current integer `unit`, such as a day number, and the preceding `num_units - 1` units.

    The result is the difference of two running totals, so use it on integers and decimals. Nulls count as 0.
    """
    value, unit = zeroifnull(as_column(value)), as_column(unit)

    def sum_trailing_range(amounts: Column, window: WindowSpec) -> Column:
        current_total, prior_total = (
            F.sum(amounts).over(window.rangeBetween(Window.unboundedPreceding, end))
            for end in (0, -num_units)
        )
        return current_total - zeroifnull(prior_total)

    return WindowFunction(
        local=lambda window: sum_trailing_range(value, window.orderBy(unit)),
        summary=lambda local, position: F.sum(value),
        carry=sum_trailing_range,
        per=unit,
    )


def lag_value(value: Expression) -> WindowFunction:
    """Get the value from the previous row, even if it is null."""
    value = as_column(value)
    return WindowFunction(
        local=lambda window: lag(value).over(window),
        summary=lambda local, position: max_by(value, position),
        carry=lambda last_values, window: lag(last_values).over(window),
        finish=lambda local, carried: when(col(_OPENS_SLICE), carried).otherwise(local),
    )


def lead_value(value: Expression) -> WindowFunction:
    """Get the value from the next row, even if it is null."""
    value = as_column(value)
    return WindowFunction(
        local=lambda window: lead(value).over(window),
        summary=lambda local, position: min_by(value, position),
        carry=lambda first_values, window: lead(first_values).over(window),
        finish=lambda local, carried: when(col(_CLOSES_SLICE), carried).otherwise(
            local
        ),
    )


def first(value: Expression) -> WindowFunction:
    """Get the value from the first row of the window partition, even if it is null."""
    value = as_column(value)
    return WindowFunction(
        local=lambda window: F.first(value).over(_whole(window)),
        summary=lambda local, position: min_by(value, position),
        carry=lambda first_values, window: F.first(first_values).over(_whole(window)),
    )


def last(value: Expression) -> WindowFunction:
    """Get the value from the last row of the window partition, even if it is null."""
    value = as_column(value)
    return WindowFunction(
        local=lambda window: F.last(value).over(_whole(window)),
        summary=lambda local, position: max_by(value, position),
        carry=lambda last_values, window: F.last(last_values).over(_whole(window)),
    )


def moving_mean(value: Expression, window_size: int) -> WindowFunction:
    """Average the non-null values in the current and up to `window_size - 1` preceding rows, exact to four decimals."""
    value = as_column(value)

    def collect_newest_first(window: WindowSpec) -> Column:
        recent_values = array(
            value,
            *[lag(value, offset).over(window) for offset in range(1, window_size)],
        )
        return F.slice(
            recent_values, 1, least(F.row_number().over(window), lit(window_size))
        )

    def compute_mean(values: Column) -> Column:
        recent_values = [get(values, offset) for offset in range(window_size)]
        return exact_ratio(
            sum(map(zeroifnull, recent_values)),
            sum(item.isNotNull().cast("int") for item in recent_values),
        )

    return WindowFunction(
        local=collect_newest_first,
        summary=max_by,
        carry=lambda tails, window: flatten(
            reverse(collect_list(tails).over(window.rowsBetween(-window_size, -1)))
        ),
        finish=concat,
        present=compute_mean,
    )


def with_ntiles(
    df: DataFrame,
    row_id: str,
    scores: Mapping[str, str],
    tiles: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add an exact SQL `NTILE` for each `{score: column}`, ordered by the column and then `row_id`, both ascending.

    Buckets are numbered consecutively from 1 and differ in size by at most one, with larger buckets first. `row_id`
    must be unique and non-null. Rows are compared with the bucket boundaries instead of being ranked, so without
    `keys` the table is never shuffled. `df` is scanned several times.
    """
    if tiles < 1:
        raise DeclarationError("percentile buckets need at least one bucket")
    sort_keys = {
        column: f"_by{i}" for i, column in enumerate(dict.fromkeys(scores.values()))
    }
    stacked_df = df.selectExpr(
        "*", f"explode(sequence(0, {len(sort_keys) - 1})) AS _of"
    ).selectExpr(
        *map(quoted, [*keys, row_id, "_of"]),
        *[
            f"IF(_of = {i}, {quoted(column)}, NULL) AS {key}"
            for i, (column, key) in enumerate(sort_keys.items())
        ],
    )

    def build_position_sql(column: str) -> str:
        return f"named_struct('value', {quoted(column)}, 'id', {quoted(row_id)})"

    boundary_exprs = [
        f"sort_array(collect_list(IF(_of = {i}, {build_position_sql(key)}, NULL))) AS {key}"
        for i, key in enumerate(sort_keys.values())
    ]
    boundaries_agg = expr(f"struct({', '.join(boundary_exprs)}) AS _openers")
    if keys:
        slices, key = SkewSlices(
            stacked_df, [*keys, "_of"], [*sort_keys.values(), row_id]
        ), struct(*keys).alias("_key")
        boundaries_df = _find_bucket_start_rows(
            slices.number(stacked_df), slices, tiles
        )
        result_df = enrich(
            df.select("*", key), boundaries_df.groupBy(key).agg(boundaries_agg), "_key"
        )
    else:
        boundaries_df = get_rows_at_ranks(
            stacked_df,
            ["_of", *sort_keys.values(), row_id],
            partial(_compute_bucket_start_ranks, len(sort_keys), tiles),
        )
        result_df = df.withColumn(
            "_openers", boundaries_df.agg(boundaries_agg).scalar()
        )

    # Count the boundaries at or before each row by binary search. One projection per step keeps it within codegen.
    bucket_exprs = dict.fromkeys(sort_keys, "1")
    for stride in (2**bit for bit in reversed(range((tiles - 1).bit_length()))):
        step_exprs = []
        for column, key in sort_keys.items():
            is_boundary_reached = f"get(_openers.{key}, {bucket_exprs[column]} + {stride - 1}) <= {build_position_sql(column)}"
            step_exprs.append(
                f"{bucket_exprs[column]} + IF({is_boundary_reached}, {stride}, 0) AS {key}_opened{stride}"
            )
            bucket_exprs[column] = f"{key}_opened{stride}"
        result_df = result_df.selectExpr("*", *step_exprs)
    score_exprs = [
        f"{bucket_exprs[column]} AS {quoted(score)}" for score, column in scores.items()
    ]
    return result_df.selectExpr(*map(quoted, df.columns), *score_exprs)


def _compute_bucket_start_ranks(
    orders: int, tiles: int, stacked_rows: int
) -> list[int]:
    """Return the starting rank of each bucket when the same rows are stacked `orders` times, once per sort order."""
    num_rows = stacked_rows // orders
    start_ranks = [
        1 + tile * (num_rows // tiles) + min(tile, num_rows % tiles)
        for tile in range(min(tiles, num_rows))
    ]
    return [order * num_rows + rank for order in range(orders) for rank in start_ranks]


def _find_bucket_start_rows(df: DataFrame, slices: SkewSlices, tiles: int) -> DataFrame:
    """Return the first row of each bucket per key, using slice row counts to sort only the slices that contain one."""
    key_window = Window.partitionBy(*slices.keys).orderBy(SLICE_COLUMN)
    slice_key = struct(*slices.grain).alias("_grain")
    slice_sizes_df = df.groupBy(*slices.grain).agg(count("*").alias("_size"))
    slice_sizes_df = slice_sizes_df.withColumns(
        {
            "_rows": F.sum("_size").over(_whole(key_window)),
            "_passed": zeroifnull(F.sum("_size").over(_preceding_frame(key_window))),
        }
    )
    start_rank_sql = (
        f"1 + tile * (_rows DIV {tiles}) + least(tile, _rows % {tiles}) - _passed"
    )
    start_ranks = expr(
        f"filter(transform(sequence(0, {tiles - 1}), tile -> {start_rank_sql}), at -> at BETWEEN 1 AND _size)"
    )
    boundary_slices_df = slice_sizes_df.select(
        slice_key, start_ranks.alias("_places")
    ).filter(size("_places") > 0)
    candidates_df = df.select("*", slice_key).join(boundary_slices_df, "_grain")
    rank_in_slice = F.row_number().over(
        Window.partitionBy("_grain").orderBy(*slices.order_by)
    )
    return candidates_df.withColumn("_place", rank_in_slice.cast("long")).filter(
        "array_contains(_places, _place)"
    )


def compute_medians(df: DataFrame, keys: Sequence[str], value: Expression) -> DataFrame:
    """Return the exact `median` (the mean of the middle one or two values) for each key with a non-null value.

    Counts the occurrences of each value, then locates the middle from the cumulative counts.
    """
    value_counts_df = df.groupBy(*keys, as_column(value).alias("_value")).agg(
        count("*").alias("_copies")
    )
    count_functions = {
        "_through": running_sum("_copies"),
        "_all": partition_sum("_copies"),
    }
    cumulative_df = over_ordered(
        materialize(value_counts_df.dropna(subset="_value")),
        keys,
        ["_value"],
        count_functions,
    )
    middle_df = cumulative_df.filter(
        "2 * _through >= _all AND 2 * (_through - _copies) <= _all"
    )
    return middle_df.groupBy(*keys).agg(avg("_value").alias("median"))
