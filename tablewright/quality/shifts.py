"""Detect level shifts in a daily time series, separating them from weekly seasonality and single-day spikes.

The method uses medians and absolute deviations, which are robust to outliers. Each day is deseasonalized by
subtracting its weekday median, then penalized change point detection finds the exact optimal segmentation.

Rows are aggregated per day first, so series length is bounded by the date range regardless of the input row count.
All medians are lower medians, which keeps results exact in the data type of the totals.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    lit,
    nullifzero,
    row_number,
    sequence,
    sort_array,
    struct,
    weekday,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType, IntegralType

from tablewright.errors import DeclarationError
from tablewright.functions.expressions import Expression
from tablewright.functions.numbers import total
from tablewright.functions.time import period_start_date
from tablewright.operators.python_models import make_arrow_udf
from tablewright.session import materialize

# Leaves enough headroom to sum differences of decimals without losing scale.
_DECIMAL_PRECISION = 30


def decompose(
    df: DataFrame,
    time: str,
    value: Expression,
    by: Sequence[str] = (),
    *,
    min_days: int = 7,
    penalty: int = 5,
) -> DataFrame:
    """Decompose the `total` of `value` for each series and `day` into `seasonal` + `level` + `remainder`.

    Each series runs from its own first day to the last day of any series. Null values and missing days count as 0,
    and rows with a null time are dropped. `seasonal` is the weekday median. `level` is the median deseasonalized
    value of the segment beginning at `segment_start`. `noise` is the series' median non-zero absolute day-over-day
    change in the deseasonalized value.

    Segments span at least `min_days`, unless the series is shorter. They minimise the sum of absolute remainders
    plus `penalty` times the noise per segment. Ties are broken by fewer segments, then earlier starts.
    """
    if min_days < 1 or penalty < 0:
        raise DeclarationError(
            "segments need a day or more, and a penalty of 0 or more"
        )
    daily_df = _with_median(
        _compute_daily_totals(df, time, value, by),
        [*by, "_weekday"],
        "total",
        "seasonal",
    )
    daily_df = daily_df.withColumn("_rest", expr("total - seasonal"))
    change = F.abs(
        col("_rest") - lag("_rest").over(Window.partitionBy(*by).orderBy("day"))
    )
    daily_df = _with_median(
        daily_df.withColumn("_change", nullifzero(change)), by, "_change", "noise"
    )

    series = daily_df.groupBy(*by).agg(
        sort_array(collect_list(struct("day", "total", "seasonal", "_rest"))).alias(
            "_days"
        ),
        zeroifnull(F.max("noise")).alias("noise"),
    )
    scale_factor = 10 ** daily_df.schema["total"].dataType.scale

    def find_segment_bounds(series_batch: pa.Array, noise_batch: pa.Array) -> pa.Array:
        bounds = []
        for deseasonalized, noise in zip(
            series_batch, noise_batch.to_pylist(), strict=True
        ):
            int_values = [
                int(Fraction(amount) * scale_factor)
                for amount in deseasonalized.as_py()
            ]
            starts = find_change_points(
                int_values, min_days, penalty * int(Fraction(noise) * scale_factor)
            )
            bounds.append(list(pairwise([*starts, len(int_values)])))
        return pa.array(
            bounds, pa.list_(pa.struct([("_first", pa.int32()), ("_end", pa.int32())]))
        )

    bounds_col = make_arrow_udf(
        find_segment_bounds, "array<struct<_first: int, _end: int>>"
    )("_days._rest", "noise")
    segments = series.select("*", bounds_col.alias("_bounds")).selectExpr(
        *by,
        "noise",
        "explode(transform(_bounds, at -> slice(_days, at._first + 1, at._end - at._first))) AS _days",
    )
    daily_df = segments.selectExpr(
        *by, "noise", "_days[0].day AS segment_start", "inline(_days)"
    )
    daily_df = _with_median(daily_df, [*by, "segment_start"], "_rest", "level")
    components = ["total", "seasonal", "level", "_rest - level AS remainder"]
    return daily_df.selectExpr(*by, "day", "segment_start", *components, "noise")


def find_level_shifts(decomposed_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `day_count`, `level` and `shift` for each segment in the output of `decompose`.

    `shift` is the change from the previous segment's level, and is null for the first segment.
    """
    segments = decomposed_df.groupBy(*by, "segment_start", "level").agg(
        count("*").alias("day_count")
    )
    previous_level = lag("level").over(Window.partitionBy(*by).orderBy("segment_start"))
    return segments.select(
        *by,
        "segment_start",
        "day_count",
        "level",
        (col("level") - previous_level).alias("shift"),
    )


def find_spikes(decomposed_df: DataFrame, noise_multiplier: int = 5) -> DataFrame:
    """Return the days from `decompose` whose absolute remainder exceeds `noise_multiplier` times the noise."""
    return decomposed_df.filter(F.abs("remainder") > noise_multiplier * col("noise"))


def find_change_points(
    values: Sequence[int], min_length: int, penalty: int
) -> list[int]:
    """Return the segment start indices that minimise absolute deviation from the medians plus `penalty` per segment.

    Uses dynamic programming. A lower median is always one of the input values, so a single backward pass tracks the
    best suffix score for each distinct value as the level of the open segment. This takes O(length * distinct values)
    time and never computes a median. Each score packs the cost, segment count and next start index into one integer,
    so taking the minimum also breaks ties.
    """
    length, radix = len(values), len(values) + 1
    if length < 2 * min_length:
        return [0]
    max_score = (2 * max(map(abs, values)) * length + penalty + 1) * 2 * radix**2
    scaled_values = (
        np.array(values, np.int64 if max_score < 2**63 else object) * radix**2
    )
    levels = np.unique(scaled_values)
    segment_penalty = (penalty * radix + 1) * radix

    best_scores = {length: 0}
    level_scores = None
    min_segment_costs = np.zeros_like(levels)
    for start in reversed(range(length)):
        deviations = abs(levels - scaled_values[start])
        end = start + min_length
        min_segment_costs += deviations - (
            abs(levels - scaled_values[end]) if end < length else 0
        )
        candidates = [] if level_scores is None else [level_scores + deviations]
        if end in best_scores:
            candidates.append(
                min_segment_costs + (best_scores[end] - best_scores[end] % radix + end)
            )
        if candidates:
            level_scores = np.minimum.reduce(candidates)
            best_scores[start] = int(level_scores.min()) + segment_penalty

    starts = [0]
    while (next_start := best_scores[starts[-1]] % radix) < length:
        starts.append(next_start)
    return starts


def _compute_daily_totals(
    df: DataFrame, time: str, value: Expression, by: Sequence[str]
) -> DataFrame:
    """Return zero-filled daily totals, partitioned by series so that downstream steps need no further shuffle."""
    totals = (
        df.dropna(subset=time)
        .groupBy(*by, period_start_date(time).alias("day"))
        .agg(total(value).alias("total"))
    )
    if not isinstance(
        dtype := totals.schema["total"].dataType, DecimalType | IntegralType
    ):
        raise DeclarationError(
            "shifts are sought in whole numbers or decimals; cast the value to a decimal"
        )
    totals = materialize(totals)
    date_spine = explode(sequence("day", totals.agg(F.max("day")).scalar())).alias(
        "day"
    )
    zero_totals = (
        totals.groupBy(*by)
        .agg(F.min("day").alias("day"))
        .select(*by, date_spine, lit(0).alias("total"))
    )
    grouped_by_day = (
        totals.unionByName(zero_totals).repartition(*(by or [1])).groupBy(*by, "day")
    )
    decimal_total = F.sum("total").cast(
        DecimalType(_DECIMAL_PRECISION, getattr(dtype, "scale", 0))
    )
    return grouped_by_day.agg(decimal_total.alias("total")).withColumn(
        "_weekday", weekday("day")
    )


def _with_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the lower median of the non-null `value_col` values for each key."""
    ordered_window = Window.partitionBy(*keys).orderBy(asc_nulls_last(value_col))
    key_window = Window.partitionBy(*keys)
    is_median = row_number().over(ordered_window) == ceil(
        count(value_col).over(key_window) / 2
    )
    return df.withColumn(output_col, when(is_median, col(value_col))).withColumn(
        output_col, F.max(output_col).over(key_window)
    )
