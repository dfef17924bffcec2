"""Exact distances between numeric distributions, without binning, sampling or sketches.

The gap at a value is the absolute difference between the two empirical CDFs. The Kolmogorov-Smirnov (KS)
distance is the maximum gap, which detects any change in shape. The Wasserstein distance is the area between the CDFs:
the average shift of the values, in their original unit.

Values are pre-aggregated into counts, so a frequent value takes one row. Gaps are a running sum over those rows, which
`over_ordered` distributes across tasks. They are scaled to integers, so identical distributions give exactly 0.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnan,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
)

from tablewright.functions.expressions import explode_records
from tablewright.functions.numbers import share
from tablewright.functions.time import period_start
from tablewright.operators.joins import enrich
from tablewright.operators.windows import lead_value, over_ordered, running_sum
from tablewright.session import materialize


def detect_numeric_drift(
    df: DataFrame,
    time: str,
    granularity: str,
    columns: Sequence[str],
    *,
    max_ks: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare each `period_start` with the previous non-empty period (`baseline_start`), as in `compare_distributions`.

    Rows with a null time are excluded, and a column's first period produces no output row.
    """
    series_keys = [*by, "column_name"]
    dated_df = df.dropna(subset=time).select(
        *by, period_start(time, granularity).alias("period_start"), *columns
    )
    counts_df = materialize(_count_values(dated_df, [*by, "period_start"], columns))

    # Each period is used twice: as the current side of its own comparison and as the next period's baseline.
    period_window = Window.partitionBy(*series_keys).orderBy("period_start")
    periods_df = counts_df.groupBy(*series_keys, "period_start").agg(
        F.sum("copies").alias("value_count")
    )
    baseline_columns = {
        "baseline_start": lag("period_start"),
        "baseline_count": lag("value_count"),
    }
    periods_df = periods_df.withColumns(
        {name: column.over(period_window) for name, column in baseline_columns.items()}
    )
    comparison = struct(
        "period_start", "baseline_start", "value_count", "baseline_count"
    )
    join_key = struct(*series_keys, "period_start").alias("_period")
    comparisons_df = periods_df.select(
        join_key,
        comparison.alias("_own"),
        lead(comparison).over(period_window).alias("_next"),
    )

    sides = [
        {"_in": col("_own"), "is_baseline": lit(False)},
        {"_in": col("_next"), "is_baseline": lit(True)},
    ]
    labeled_df = enrich(
        counts_df.select("*", join_key), comparisons_df, "_period"
    ).select(*series_keys, "value", "copies", explode_records(sides))
    labeled_df = labeled_df.select("*", "_in.*").dropna(subset="baseline_start")
    return _compute_distances(
        labeled_df,
        [*series_keys, "period_start"],
        max_ks,
        counts_df,
        beside=["baseline_start"],
    )


def compare_distributions(
    df: DataFrame,
    baseline_df: DataFrame,
    columns: Sequence[str],
    *,
    max_ks: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and `column_name` with values in both inputs, including `value_count` and `baseline_count`.

    `ks_distance` is the maximum CDF gap, `ks_at` the smallest value where it occurs, and `wasserstein_distance` the
    area between the CDFs. `check_status` is `warn` if the exact gap exceeds `max_ks`. Nulls and NaNs are ignored.
    """
    keys = [*by, "column_name"]
    dfs_by_flag = {False: df, True: baseline_df}
    labeled_current_df, labeled_baseline_df = (
        input_df.select(*by, lit(flag).alias("is_baseline"), *columns)
        for flag, input_df in dfs_by_flag.items()
    )
    counts_df = materialize(
        _count_values(
            labeled_current_df.unionByName(labeled_baseline_df),
            [*by, "is_baseline"],
            columns,
        )
    )
    join_key = struct(*keys).alias("_comparison")
    sample_sizes_df = counts_df.groupBy(join_key).agg(
        expr("sum(copies) FILTER (WHERE NOT is_baseline) AS value_count"),
        expr("sum(copies) FILTER (WHERE is_baseline) AS baseline_count"),
    )
    return _compute_distances(
        enrich(
            counts_df.select("*", join_key),
            sample_sizes_df.dropna(),
            "_comparison",
            how="inner",
        ),
        keys,
        max_ks,
        counts_df,
    )


def _count_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count occurrences (`copies`) of each `value` per key and `column_name`, in the columns' narrowest common type."""
    unpivoted_df = df.select(
        *keys,
        explode_records(
            {"column_name": lit(name), "value": col(name)} for name in columns
        ),
    )
    valid_df = unpivoted_df.filter(isnotnull("value") & ~isnan("value"))
    return valid_df.groupBy(*keys, "column_name", "value").agg(
        count("*").alias("copies")
    )


def _compute_distances(
    labeled_df: DataFrame,
    keys: Sequence[str],
    max_ks: float,
    like: DataFrame,
    beside: Sequence[str] = (),
) -> DataFrame:
    """Compute distances per key from both sides' value counts. Gaps are in units of 1 / (value_count * baseline_count)."""
    group_columns = [*keys, *beside, "value_count", "baseline_count"]
    weight_sql = (
        "CAST(copies AS decimal(18,0)) * IF(is_baseline, -value_count, baseline_count)"
    )
    steps_df = labeled_df.groupBy(*group_columns, "value").agg(
        F.sum(expr(weight_sql)).alias("_step")
    )
    window_exprs = {"_gap": running_sum("_step"), "_until": lead_value("value")}
    gaps_df = over_ordered(
        steps_df, keys, ["value"], window_exprs, like=like, store_input=True
    ).withColumn("_gap", F.abs("_gap"))

    width_sql = "coalesce(double(try_subtract(_until, value)), double(_until) - value)"
    totals_df = gaps_df.groupBy(*group_columns).agg(
        F.max("_gap").alias("_widest"),
        expr("min_by(value, struct(-_gap, value)) AS ks_at"),
        expr(f"sum(IF(_gap > 0, double(_gap) * {width_sql}, 0)) AS _area"),
    )
    scale_sql = "CAST(value_count AS decimal(18,0)) * baseline_count"
    ks_numerator, ks_denominator = Fraction(str(max_ks)).as_integer_ratio()
    return totals_df.select(
        *group_columns,
        share("_widest", scale_sql).alias("ks_distance"),
        "ks_at",
        share("_area", scale_sql).alias("wasserstein_distance"),
        expr(
            f"IF(_widest * {ks_denominator} > {scale_sql} * {ks_numerator}, 'warn', 'pass') AS check_status"
        ),
    )
