"""Non-blocking checks: rules that compare a metric with thresholds. Bad data never raises an error."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType

from tablewright.errors import DeclarationError
from tablewright.functions.expressions import (
    Expression,
    as_column,
    explode_records,
    classify,
    is_true,
)
from tablewright.functions.numbers import share, total
from tablewright.functions.text import is_full_match, strict_cast
from tablewright.functions.time import timestamp_literal, seconds_between
from tablewright.operators.joins import JoinKeys, enrich, with_match_flag
from tablewright.operators.windows import compute_medians
from tablewright.sources.store import Store

# The data quality dimensions used to categorize rules.
QUALITY_DIMENSIONS = (
    "completeness",
    "validity",
    "accuracy",
    "consistency",
    "uniqueness",
    "timeliness",
    "conformity",
    "coverage",
)

Threshold = Callable[[Column], Column]


def below(limit: float) -> Threshold:
    """Return a threshold breached by values less than `limit`."""
    return lambda observed: observed < limit


def above(limit: float) -> Threshold:
    """Return a threshold breached by values greater than `limit`."""
    return lambda observed: observed > limit


def outside(low: float, high: float) -> Threshold:
    """Return a threshold breached by values less than `low` or greater than `high`."""
    return lambda observed: ~observed.between(low, high)


def rate(
    observed: Expression,
    *,
    warn: Threshold | None = None,
    fail: Threshold | None = None,
) -> Column:
    """Return the check status: `no_data` if null, `fail` or `warn` if that threshold is breached, otherwise `pass`."""
    observed = as_column(observed)
    breach_conditions = [
        (status, threshold(observed))
        for status, threshold in (("fail", fail), ("warn", warn))
        if threshold
    ]
    return classify(
        [("no_data", observed.isNull()), *breach_conditions], default="pass"
    )


@dataclass(frozen=True)
class Metric:
    """The measurement that a rule evaluates.

    `read` takes the rule's row filter and returns named aggregates, which must include `observed`.
    `prepare` adds any columns those aggregates need and must not drop or duplicate rows. The same
    applies to `prepare_groups`, which also receives the grouping columns and the row filter.
    """

    read: Callable[[Column], Mapping[str, Column]]
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df
    prepare_groups: Callable[[DataFrame, Sequence[str], Column], DataFrame] = (
        lambda df, by, in_scope: df
    )


@dataclass(frozen=True)
class QualityRule:
    """A metric (`gauge`) computed over the rows matching `filter`, with thresholds and a quality dimension."""

    name: str
    dimension: str
    gauge: Metric
    filter: Expression = "true"
    warn: Threshold | None = None
    fail: Threshold | None = None
    severity: str = "low"
    description: str = ""

    def __post_init__(self):
        if self.dimension not in QUALITY_DIMENSIONS:
            raise DeclarationError(
                f"rule {self.name!r}: the dimension must be one of {QUALITY_DIMENSIONS}"
            )


def _build_pass_rate_aggregates(
    passed_count: Column, checked_count: Column
) -> dict[str, Column]:
    return {
        "checked": checked_count,
        "passed": passed_count,
        "observed": share(passed_count, checked_count),
    }


def _make_temp_column_name() -> str:
    return f"_gauge_{uuid.uuid4().hex}"


def condition_rate(condition: Expression) -> Metric:
    """Measure the fraction of rows where the condition is true. A null result counts as false."""
    return Metric(
        lambda in_scope: _build_pass_rate_aggregates(
            count_if(in_scope & as_column(condition)), count_if(in_scope)
        )
    )


def filled(column: str) -> Metric:
    """Measure the fraction of rows where the column is not null."""
    return condition_rate(col(column).isNotNull())


def regex_match_rate(column: str, pattern: str) -> Metric:
    """Measure the fraction of rows where the column fully matches a regular expression."""
    return condition_rate(is_full_match(column, pattern))


def valid_type_rate(column: str, dtype: str) -> Metric:
    """Measure the fraction of rows where the string is a valid `dtype` value in its standard format."""
    return condition_rate(strict_cast(column, DataType.fromDDL(dtype)).isNotNull())


def distinct_keys(*columns: str) -> Metric:
    """Measure the exact distinct key count as a fraction of the row count."""
    return Metric(
        lambda in_scope: _build_pass_rate_aggregates(
            count_distinct(when(in_scope, struct(*columns))), count_if(in_scope)
        )
    )


def key_match_rate(reference_df: DataFrame, on: JoinKeys) -> Metric:
    """Measure the fraction of rows whose join key exists in `reference_df`, for referential integrity or coverage."""
    flag_column = _make_temp_column_name()
    return Metric(
        condition_rate(flag_column).read,
        lambda df: with_match_flag(df, reference_df, on, flag_column),
    )


def agreement_rate(
    reference_df: DataFrame, keys: Sequence[str], column: str, tolerance: object = 0
) -> Metric:
    """Measure the fraction of rows matched in `reference_df` whose `column` is within `tolerance` of the reference.

    Both sides must have one row per key. A null on either side is a mismatch. `total_gap` sums the absolute differences.
    """
    reference_column = _make_temp_column_name()
    abs_diff = F.abs(col(column) - col(reference_column)[column])

    def build_aggregates(in_scope: Column) -> dict[str, Column]:
        is_compared = in_scope & col(reference_column).isNotNull()
        passed_count = count_if(is_compared & (abs_diff <= lit(tolerance)))
        return {
            **_build_pass_rate_aggregates(passed_count, count_if(is_compared)),
            "total_gap": total(when(is_compared, abs_diff)),
        }

    return Metric(
        build_aggregates,
        lambda df: df.join(
            reference_df.select(*keys, struct(column).alias(reference_column)),
            list(keys),
            "left",
        ),
    )


def freshness(
    column: str, as_of: datetime, details: Mapping[str, Expression] | None = None
) -> Metric:
    """Measure the age in seconds of the latest timestamp (`newest`) up to `as_of`, plus any `details` aggregates."""

    def build_aggregates(in_scope: Column) -> dict[str, Column]:
        latest_time = F.max(
            when(in_scope & (col(column) <= timestamp_literal(as_of)), col(column))
        )
        extra_aggregates = {
            name: as_column(aggregate) for name, aggregate in (details or {}).items()
        }
        return {
            "newest": latest_time,
            "observed": seconds_between(latest_time, timestamp_literal(as_of)),
            **extra_aggregates,
        }

    return Metric(build_aggregates)


def aggregate_metric(
    aggregate: Callable[[Column], Column], value: Expression
) -> Metric:
    """Measure any aggregate, such as `aggregate_metric(F.avg, "amount")` or `aggregate_metric(F.count, "1")`."""
    return Metric(
        lambda in_scope: {"observed": aggregate(when(in_scope, as_column(value)))}
    )


def mean(value: Expression) -> Metric:
    """Measure the mean of the non-null values, computed from their exact sum."""
    return aggregate_metric(lambda values: share(F.sum(values), count(values)), value)


def median(value: Expression) -> Metric:
    """Measure the exact median of non-null values. Unlike Spark's built-in, it never buffers a group in one task."""
    group_column = _make_temp_column_name()
    median_column = _make_temp_column_name()

    def join_medians(df: DataFrame, by: Sequence[str], in_scope: Column) -> DataFrame:
        df = df.withColumn(group_column, struct(lit(0), *by))
        return enrich(
            df,
            compute_medians(
                df.filter(in_scope), [group_column], value
            ).withColumnRenamed("median", median_column),
            group_column,
        )

    return Metric(
        lambda in_scope: {"observed": F.max(median_column)}, prepare_groups=join_medians
    )


def run_checks(
    df: DataFrame, rules: Sequence[QualityRule], by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate all rules in a single aggregation and return one row per group and rule.

    The columns are `by`, `rule_name`, `dimension`, `severity`, `check_status`, `observed` as a double,
    and any other aggregates the metrics produce, such as the `checked` and `passed` counts of a pass rate.
    """
    if len({rule.name for rule in rules}) < len(rules):
        raise DeclarationError("rule names must be unique")
    rule_aggregates = []
    for rule in rules:
        df = rule.gauge.prepare_groups(rule.gauge.prepare(df), by, is_true(rule.filter))
        rule_aggregates.append(rule.gauge.read(is_true(rule.filter)))
    aggregate_names = dict.fromkeys(
        name for aggregates in rule_aggregates for name in aggregates
    )
    records = [
        {
            "rule_name": lit(rule.name),
            "dimension": lit(rule.dimension),
            "severity": lit(rule.severity),
            "check_status": rate(
                aggregates["observed"], warn=rule.warn, fail=rule.fail
            ),
            **{name: aggregates.get(name, lit(None)) for name in aggregate_names},
            "observed": aggregates["observed"].cast("double"),
        }
        for rule, aggregates in zip(rules, rule_aggregates, strict=True)
    ]
    return df.groupBy(*by).agg(explode_records(records))


def record_results(
    store: Store, history_table: str, results_df: DataFrame, run_at: datetime
) -> DataFrame:
    """Append a run's results to the history table, unless already recorded, and read them back."""
    recorded_runs = store.notes(history_table).get("runs", [])
    if run_at.isoformat() not in recorded_runs:
        build = store.write(
            history_table, results_df.withColumn("run_at", timestamp_literal(run_at))
        )
        store.append(
            {history_table: build.noting(runs=[*recorded_runs, run_at.isoformat()])}
        )
    return store.read(history_table).filter(col("run_at") == timestamp_literal(run_at))
