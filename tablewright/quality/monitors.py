"""Data quality checks that compare metrics across time periods.

Rows are aggregated per period first, so window functions see one row per calendar period and series.
Aggregates reused by several steps are materialized so that the source rows are scanned only once.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    stddev_samp,
    struct,
    when,
)

from tablewright.frames import union_all
from tablewright.functions.expressions import (
    Expression,
    as_column,
    explode_records,
    named,
)
from tablewright.functions.numbers import share, total
from tablewright.functions.time import (
    truncate_datetime,
    timestamp_literal,
    period_interval,
    period_start,
)
from tablewright.operators.joins import enrich
from tablewright.operators.periods import fill_gaps, explode_periods
from tablewright.quality.checks import Threshold, above, rate
from tablewright.session import materialize


def _with_period_start(df: DataFrame, time: str, granularity: str) -> DataFrame:
    return df.filter(col(time).isNotNull()).withColumn(
        "period_start", period_start(time, granularity)
    )


def check_volume_change(
    df: DataFrame, time: str, granularity: str, max_drop: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return `row_count`, `previous_count` and `change_share` for each period, including empty periods.

    A period fails if its row count dropped by a fraction of `max_drop` or more.
    """
    counts = (
        _with_period_start(df, time, granularity)
        .groupBy(*by, "period_start")
        .agg(count("*").alias("row_count"))
    )
    period = col("period_start")
    row_count = col("row_count")
    null_col = lit(None)
    current_and_next = [
        {"period_start": period, "row_count": row_count, "previous_count": null_col},
        {
            "period_start": period + period_interval(granularity),
            "row_count": null_col,
            "previous_count": row_count,
        },
    ]
    return (
        fill_gaps(counts, granularity, "row_count", by)
        .select(*by, explode_records(current_and_next))
        .groupBy(*by, "period_start")
        .agg(
            F.max("row_count").alias("row_count"),
            F.max("previous_count").alias("previous_count"),
        )
        .filter("row_count IS NOT NULL")
        .withColumn(
            "change_share", share("row_count - previous_count", "previous_count")
        )
        .withColumn(
            "check_status",
            rate("change_share", fail=lambda change: change <= -max_drop),
        )
    )


def check_trend(
    df: DataFrame,
    time: str,
    granularity: str,
    value: str,
    *,
    by: Sequence[str],
    lookback: int,
    min_history: int,
    warn_z: float = 2,
    fail_z: float = 3,
) -> DataFrame:
    """Check each period's `total` of `value` using its `z_score` against up to `lookback` preceding periods.

    Empty periods have a total of 0. `baseline_mean` and `baseline_stddev` require `min_history` preceding periods.
    """
    totals = (
        _with_period_start(df, time, granularity)
        .groupBy(*by, "period_start")
        .agg(total(value).alias("total"))
    )
    lookback_window = (
        Window.partitionBy(*by).orderBy("period_start").rowsBetween(-lookback, -1)
    )
    period_count = count("*").over(lookback_window)
    baseline_stats = {
        "baseline_mean": share(F.sum("total").over(lookback_window), period_count),
        "baseline_stddev": stddev_samp("total").over(lookback_window),
    }
    return (
        fill_gaps(materialize(totals), granularity, "total", by)
        .withColumns(
            {
                name: when(period_count >= min_history, stat)
                for name, stat in baseline_stats.items()
            }
        )
        .withColumn("z_score", share("total - baseline_mean", "baseline_stddev"))
        .withColumn(
            "check_status",
            rate(F.abs("z_score"), warn=above(warn_z), fail=above(fail_z)),
        )
    )


def distribution_drift(
    df: DataFrame,
    time: str,
    granularity: str,
    bins: Mapping[str, Expression],
    *,
    baseline_at: datetime | None = None,
    warn: Threshold | None = None,
    fail: Threshold | None = None,
) -> DataFrame:
    """Compute the total variation `distance` between a baseline period and each later period, per `column_name`.

    The baseline is the period containing `baseline_at`, or the first period by default. `bins` maps each column
    to its binning expression; null is its own bin. The distance equals one minus the overlap of the two
    distributions, so only bins present in both need to be joined. It is exact except for the final division.
    """
    bin_records = [
        {
            "column_name": lit(name),
            "bin": struct(as_column(label).cast("string").alias("label")),
        }
        for name, label in bins.items()
    ]
    group_keys = ["period_start", "column_name"]
    binned = _with_period_start(df, time, granularity).select(
        "period_start", explode_records(bin_records)
    )
    counts = materialize(
        binned.groupBy(*group_keys, "bin").agg(count("*").alias("in_bin"))
    )
    histograms = enrich(
        counts,
        counts.groupBy(*group_keys).agg(F.sum("in_bin").alias("row_count")),
        group_keys,
    )

    first_period = counts.agg(F.min("period_start")).scalar()
    baseline_period = (
        timestamp_literal(truncate_datetime(baseline_at, granularity))
        if baseline_at
        else first_period
    )
    baseline = histograms.filter(col("period_start") == baseline_period).selectExpr(
        "column_name",
        "bin",
        "in_bin AS base_in_bin",
        "CAST(row_count AS decimal(19,0)) AS base_rows",
    )
    # Compare a bin's current and baseline proportions over a common denominator.
    overlap = expr(
        "least(in_bin * base_rows, CAST(base_in_bin AS decimal(19,0)) * row_count)"
    )
    denominator = expr("max(row_count * base_rows)")
    return (
        enrich(
            histograms.filter(col("period_start") > baseline_period),
            baseline,
            ["column_name", "bin"],
        )
        .groupBy(*group_keys, "row_count")
        .agg(
            coalesce(share(denominator - F.sum(overlap), denominator), lit(1.0)).alias(
                "distance"
            )
        )
        .withColumn("check_status", rate("distance", warn=warn, fail=fail))
    )


def check_coverage_by_period(
    members: DataFrame,
    events: DataFrame,
    key: str,
    *,
    joined: str,
    time: str,
    granularity: str,
    by: Sequence[str] = (),
    warn: Threshold | None = None,
    fail: Threshold | None = None,
) -> DataFrame:
    """Compute `share` as `covered_keys` / `expected_keys` for each period from the first event to the last.

    `members` has one row per `key`. A member is expected starting in the period after its `joined` time, and is
    covered in any period where it has an event. Members are aggregated into cohorts before being exploded
    over the calendar, so the cost scales with the number of members rather than members times periods.
    """
    expected_members = members.filter(col(joined).isNotNull()).select(
        key,
        *by,
        (period_start(joined, granularity) + period_interval(granularity)).alias(
            "_due"
        ),
    )
    active_keys = materialize(
        _with_period_start(events, time, granularity)
        .select(key, "period_start")
        .distinct()
    )
    period_range = active_keys.agg(
        struct(
            F.min("period_start").alias("first"), F.max("period_start").alias("last")
        )
    ).scalar()

    cohorts = (
        expected_members.groupBy(*by, "_due")
        .agg(count("*").alias("expected_keys"))
        .withColumn("_span", period_range)
    )
    expected = explode_periods(
        cohorts, "greatest(_due, _span.first)", "_span.last", granularity
    )
    covered = (
        active_keys.join(expected_members, key)
        .filter("period_start >= _due")
        .withColumn("covered_keys", lit(1))
    )
    count_dfs = [
        expected.select("period_start", *by, "expected_keys"),
        covered.select("period_start", *by, "covered_keys"),
    ]
    return (
        union_all(count_dfs, fill_missing=True)
        .groupBy("period_start", *by)
        .agg(
            total("expected_keys").alias("expected_keys"),
            total("covered_keys").alias("covered_keys"),
        )
        .withColumn("share", share("covered_keys", "expected_keys"))
        .withColumn("check_status", rate("share", warn=warn, fail=fail))
    )


def attainment(results: DataFrame, by: Sequence[str], target: float) -> DataFrame:
    """Compute SLO `attainment` as `met` / `judged` checks, and set `breached` if it is below `target`.

    `results` has one `check_status` per period. Warnings count as met; `no_data` results are excluded.
    """
    counts = {
        "judged": "count_if(check_status != 'no_data')",
        "met": "count_if(check_status IN ('pass', 'warn'))",
    }
    return (
        results.groupBy(*by)
        .agg(*named(counts))
        .withColumn("attainment", share("met", "judged"))
        .withColumn("breached", col("attainment") < target)
    )
