"""Calendar periods: build date spines, find and fill gaps, and check which periods are ready to process."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, make_dt_interval, sequence, when

from tablewright.functions.expressions import Expression, as_column, is_true
from tablewright.functions.time import (
    timestamp_literal,
    period_start_date,
    period_interval,
    period_start,
)
from tablewright.session import materialize


def explode_periods(
    df: DataFrame, first: Expression, last: Expression, granularity: str
) -> DataFrame:
    """Explode each row into one per `period_start`, from the period containing `first` to the one containing `last`."""
    if granularity == "hour":
        days = explode_periods(df, first, last, "day").withColumn(
            "_hour", explode(sequence(lit(0), lit(23)))
        )
        hours = days.withColumn(
            "period_start", col("period_start") + make_dt_interval(hours="_hour")
        )
        in_range = col("period_start").between(
            period_start(first, "hour"), period_start(last, "hour")
        )
        return hours.filter(in_range).drop("_hour")
    first = period_start_date(first, granularity)
    last = period_start_date(last, granularity)
    dates = when(first <= last, sequence(first, last, period_interval(granularity)))
    return df.withColumn("period_start", explode(dates.cast("array<timestamp_ntz>")))


def fill_gaps(
    series: DataFrame, granularity: str, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fill the missing periods between each series' first and last period with a `value` of 0."""
    bounds = series.groupBy(*by).agg(
        F.min("period_start").alias("_first"), F.max("period_start").alias("_last")
    )
    zeros = explode_periods(bounds, "_first", "_last", granularity).select(
        *by, "period_start", lit(0).alias(value)
    )
    grouped = (
        series.select(*by, "period_start", value)
        .unionByName(zeros)
        .groupBy(*by, "period_start")
    )
    return grouped.agg(F.sum(value).cast(series.schema[value].dataType).alias(value))


def _explode_elapsed_periods(
    groups: DataFrame, granularity: str, start: datetime, as_of: datetime
) -> DataFrame:
    periods = explode_periods(
        groups, timestamp_literal(start), timestamp_literal(as_of), granularity
    )
    return periods.filter(
        col("period_start") + period_interval(granularity) <= timestamp_literal(as_of)
    )


def build_date_spine(
    spark: SparkSession, granularity: str, start: datetime, as_of: datetime
) -> DataFrame:
    """Return the `period_start` of every period since `start` that has ended by `as_of`."""
    return _explode_elapsed_periods(
        spark.range(1, numPartitions=1).select(), granularity, start, as_of
    )


def find_missing_periods(
    df: DataFrame,
    time: str,
    granularity: str,
    start: datetime,
    as_of: datetime,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return, per group, the `period_start` of each period since `start` that has ended by `as_of` and has no rows."""
    existing_periods = df.select(
        *by, period_start(time, granularity).alias("period_start")
    ).distinct()
    if not by:
        return build_date_spine(df.sparkSession, granularity, start, as_of).subtract(
            existing_periods
        )
    existing_periods = materialize(existing_periods)
    return _explode_elapsed_periods(
        existing_periods.select(*by).distinct(), granularity, start, as_of
    ).subtract(existing_periods)


def check_period_readiness(
    df: DataFrame,
    time: str,
    granularity: str,
    ready_condition: Expression,
    start: datetime,
    as_of: datetime,
) -> DataFrame:
    """Return the `period_start` and a `ready` flag for each period since `start` that has ended by `as_of`.

    `ready_condition` is a boolean aggregate expression over the period's rows. A period with no rows is not ready.
    """
    readiness_df = df.groupBy(
        period_start(time, granularity).alias("period_start")
    ).agg(as_column(ready_condition).alias("ready"))
    date_spine = build_date_spine(df.sparkSession, granularity, start, as_of)
    return date_spine.join(readiness_df, "period_start", "left").withColumn(
        "ready", is_true("ready")
    )
