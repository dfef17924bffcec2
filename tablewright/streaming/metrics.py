"""Windowed metrics over an event stream. Each window is written once, after it closes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    make_dt_interval,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from tablewright.errors import DeclarationError
from tablewright.functions.expressions import all_of
from tablewright.semantic.model import ROW_TYPES, Measure

# Window duration and offset by granularity. The epoch was a Thursday, so a four-day offset starts weeks on Monday.
_WINDOWS = {
    "hour": ("1 hour", "0 days"),
    "day": ("1 day", "0 days"),
    "week": ("7 days", "4 days"),
}

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Spark's watermark starts in 1970 and would drop earlier events, so event times are shifted 2,000 years
# forward. This preserves dates and weekdays, but progress reports show the year 2024 as 4024.
_SHIFT_SECONDS = 730_485 * 86_400


def closed_periods(
    events_df: DataFrame,
    measures: Sequence[Measure],
    time_col: str,
    granularity: str,
    dimensions: Sequence[str] = (),
    *,
    lateness: timedelta,
    distinct: bool = False,
) -> DataFrame:
    """Aggregate events by `period_start` and dimensions, emitting each window once, when it is final.

    A window closes once an event at least `lateness` past its end has been seen. Its state is then evicted,
    and late events for it are dropped. With `distinct`, rows are deduplicated on all columns, so include
    the event ID among them. `time_col` must be a `timestamp_ntz` column.
    """
    if granularity not in _WINDOWS:
        raise DeclarationError(f"a stream is aggregated by one of {sorted(_WINDOWS)}")
    for measure in measures:
        _require_streamable(measure)

    events_df = events_df.withColumn("_event_time", _to_event_time(col(time_col)))
    events_df = events_df.withWatermark(
        "_event_time", f"{int(lateness.total_seconds())} seconds"
    )
    duration, offset = _WINDOWS[granularity]
    events_df = events_df.withColumn(
        "_period", window("_event_time", duration, startTime=offset)
    ).drop("_event_time")
    if distinct:
        # Unlike `dropDuplicates`, this deduplicates before the shuffle and accepts any event in an open window.
        events_df = events_df.groupBy(*events_df.columns).agg(
            count("*").alias("_copies")
        )

    grouped = events_df.groupBy("_period", *dimensions)
    agg_df = grouped.agg(
        *[
            measure.aggregate(events_df, all_of(measure.filters)).alias(measure.name)
            for measure in measures
        ]
    )
    period_start = _to_timestamp_ntz(col("_period.start")).alias("period_start")
    return agg_df.select(
        period_start,
        *dimensions,
        *[measure.result(agg_df).alias(measure.name) for measure in measures],
    )


def _to_event_time(timestamp_ntz: Column) -> Column:
    """Convert to the zoned timestamp that watermarks need. Using the epoch offset avoids the session time zone."""
    return timestamp_seconds(
        (timestamp_ntz - expr(_EPOCH_NTZ)).cast("decimal(18,6)") + _SHIFT_SECONDS
    )


def _to_timestamp_ntz(event_time: Column) -> Column:
    return expr(_EPOCH_NTZ) + make_dt_interval(
        secs=unix_seconds(event_time) - _SHIFT_SECONDS
    )


def _require_streamable(measure: Measure) -> None:
    is_exact_distinct = measure.type == "count_distinct" and not measure.approximate
    if (
        measure.type not in ROW_TYPES
        or is_exact_distinct
        or not measure.is_self_contained
    ):
        raise DeclarationError(
            f"measure {measure.name} is not a mergeable simple or flow measure of its own rows"
        )


def append_to_folder(df: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append finalised rows to a Parquet directory. The file sink's metadata log guarantees exactly-once output."""
    return (
        df.writeStream.format("parquet")
        .outputMode("append")
        .options(path=path, checkpointLocation=checkpoint)
    )
