"""Blocking audits. Each audit returns the rows that violate it and passes if there are none.

Audits evaluate a whole table or, when `by` is given, each group separately, such as each
delivery in a batch.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from tablewright.errors import DeclarationError
from tablewright.frames import quoted, union_all
from tablewright.functions.expressions import (
    Expression,
    all_of,
    any_of,
    as_column,
    classify,
    named,
)
from tablewright.functions.numbers import total
from tablewright.operators.joins import JoinKeys, normalize_join_keys, find_orphan_keys
from tablewright.operators.staging import run_sql_model


@dataclass(frozen=True)
class Audit:
    """A named query that finds violations.

    `tally` is an optional aggregate that counts the violations, which lets multiple audits share one scan.
    """

    name: str
    find: Callable[[DataFrame, Sequence[str]], DataFrame]
    tally: Column | None = None

    def __post_init__(self):
        if not (self.name or "").strip():
            raise DeclarationError("an audit needs a name")

    def violations(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the violating rows, or the violating keys for audits that aggregate across rows."""
        return self.find(df, by)


def _make_row_audit(name: str, is_violation: Column, details: Column) -> Audit:
    return Audit(
        name,
        lambda df, by: df.filter(is_violation).select("*", details),
        count_if(is_violation),
    )


def not_null(*columns: str, name: str = "not_null") -> Audit:
    """Flag rows with a null in any of the columns, listing those columns in `null_columns`."""
    null_conditions = {column: col(column).isNull() for column in columns}
    null_columns = concat_ws(
        ",", *[when(is_null, column) for column, is_null in null_conditions.items()]
    )
    return _make_row_audit(
        name, any_of(null_conditions.values()), null_columns.alias("null_columns")
    )


def accepted_range(
    ranges: Mapping[str, tuple[object, object]], *, name: str = "accepted_range"
) -> Audit:
    """Flag values outside their column's inclusive `(low, high)` range, where `None` is unbounded. Nulls pass.

    A row is reported once per out-of-range column, with `column_name`, `bad_value` as a string, and `side`.
    """
    side_by_column = {
        column: classify(
            [("below", col(column) < lit(low)), ("above", col(column) > lit(high))]
        )
        for column, (low, high) in ranges.items()
    }
    violation_structs = []
    for column, side in side_by_column.items():
        fields = {
            "column_name": lit(column),
            "bad_value": col(column).cast("string"),
            "side": side,
        }
        violation_structs.append(when(side.isNotNull(), struct(*named(fields))))
    is_violation = any_of(side.isNotNull() for side in side_by_column.values())
    return _make_row_audit(
        name, is_violation, inline(array_compact(array(*violation_structs)))
    )


def forall(criteria: Mapping[str, Expression], *, name: str = "forall") -> Audit:
    """Flag rows once for each `criterion` that is false. As in a SQL CHECK constraint, a null result passes."""
    failure_conditions = {
        criterion: ~as_column(condition) for criterion, condition in criteria.items()
    }
    labels = array(
        *[
            when(is_failed, criterion)
            for criterion, is_failed in failure_conditions.items()
        ]
    )
    return _make_row_audit(
        name,
        any_of(failure_conditions.values()),
        explode(array_compact(labels)).alias("criterion"),
    )


def unique_combination(
    *columns: str,
    details: Mapping[str, Expression] | None = None,
    name: str = "unique_combination",
) -> Audit:
    """Flag duplicate combinations of the columns, with `row_count` and any `details`. Nulls compare as equal."""

    def find_violations(df: DataFrame, by: Sequence[str]) -> DataFrame:
        grouped = df.groupBy(*dict.fromkeys([*by, *columns]))
        return grouped.agg(count("*").alias("row_count"), *named(details or {})).filter(
            "row_count > 1"
        )

    return Audit(name, find_violations)


def unique_values(
    column: str,
    *,
    details: Mapping[str, Expression] | None = None,
    name: str = "unique_values",
) -> Audit:
    """Flag duplicate non-null values, with `row_count` and any `details`."""
    uniqueness_audit = unique_combination(column, details=details)
    return Audit(
        name,
        lambda df, by: uniqueness_audit.violations(
            df.filter(col(column).isNotNull()), by
        ),
    )


def grain(*columns: str) -> list[Audit]:
    """Return the not-null and uniqueness audits that enforce a table's grain."""
    return [
        not_null(*columns, name="grain_not_null"),
        unique_combination(*columns, name="grain_unique"),
    ]


def number_of_rows(min_rows: int, *, name: str = "number_of_rows") -> Audit:
    """Report one violation, with the `row_count`, if there are fewer than `min_rows` rows."""

    def find_violations(df: DataFrame, by: Sequence[str]) -> DataFrame:
        return (
            df.groupBy(*by)
            .agg(count("*").alias("row_count"))
            .filter(col("row_count") < min_rows)
        )

    return Audit(name, find_violations, (count("*") < min_rows).cast("bigint"))


def has_parent(parent_df: DataFrame, on: JoinKeys, *, name: str | None = None) -> Audit:
    """Flag non-null foreign keys that are missing from `parent_df`, with their `child_rows` count."""
    name = name or f"{'_'.join(normalize_join_keys(on))}_has_parent"
    return Audit(name, lambda df, by: find_orphan_keys(df, parent_df, on, by))


def custom_audit(
    name: str,
    sql: str,
    parameters: Mapping[str, object] | None = None,
    **inputs: DataFrame,
) -> Audit:
    """The rows that a SELECT returns. It reads the audited rows as `{this_model}`; see `sql_model`."""
    if "{this_model}" not in sql:
        raise DeclarationError(f"audit {name!r} never reads {{this_model}}")
    return Audit(
        name,
        lambda df, by: run_sql_model(
            df.sparkSession, sql, parameters, this_model=df, **inputs
        ),
    )


def matches_source(
    source_df: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, tuple[Expression, Expression]],
    *,
    tolerance: object = 0,
    name: str = "matches_source",
) -> Audit:
    """Reconcile the model with its source, flagging keys whose totals differ by more than `tolerance`.

    `totals` maps a name to the `(model expression, source expression)` to sum, reported as `model_<name>`
    and `source_<name>`. A key missing from one side has a total of 0 on that side.
    """
    model_measures = {f"model_{label}": value for label, (value, _) in totals.items()}
    source_measures = {f"source_{label}": value for label, (_, value) in totals.items()}
    is_mismatch = any_of(
        F.abs(col(f"model_{label}") - col(f"source_{label}")) > tolerance
        for label in totals
    )

    def find_violations(df: DataFrame, by: Sequence[str]) -> DataFrame:
        group_keys = list(dict.fromkeys([*by, *keys]))
        measure_dfs = [
            df.select(*group_keys, *named(model_measures)),
            source_df.select(*group_keys, *named(source_measures)),
        ]
        sums = [
            total(column).alias(column)
            for column in (*model_measures, *source_measures)
        ]
        return (
            union_all(measure_dfs, fill_missing=True)
            .groupBy(*group_keys)
            .agg(*sums)
            .filter(is_mismatch)
        )

    return Audit(name, find_violations)


def count_violations(
    df: DataFrame, audits: Sequence[Audit], by: Sequence[str] = ()
) -> DataFrame:
    """Run all audits and return one row per group with `row_count`, a violation count per audit, and `passed`."""
    audit_names = [audit.name for audit in audits]
    if len({*audit_names, *by, "row_count", "passed"}) < len(audit_names) + len(by) + 2:
        raise DeclarationError(
            f"audit names must differ from each other and from the report's columns: {audit_names}"
        )
    count_exprs = {
        audit.name: audit.tally for audit in audits if audit.tally is not None
    }
    counts_df = df.groupBy(*by).agg(count("*").alias("row_count"), *named(count_exprs))
    query_count_dfs = [
        audit.violations(df, by).groupBy(*by).agg(count("*").alias(audit.name))
        for audit in audits
        if audit.tally is None
    ]
    if query_count_dfs:
        sums = [total(quoted(name)).alias(name) for name in ("row_count", *audit_names)]
        counts_df = (
            union_all([counts_df, *query_count_dfs], fill_missing=True)
            .groupBy(*by)
            .agg(*sums)
        )
    return counts_df.withColumn(
        "passed", all_of(f"{quoted(name)} = 0" for name in audit_names)
    )


def list_violations(
    df: DataFrame, audits: Sequence[Audit], by: Sequence[str] = ()
) -> DataFrame:
    """Return the violations of all audits in a common schema: `audit` and the `violation` as JSON."""
    violation_json = to_json(struct("*"), {"ignoreNullFields": "false"}).alias(
        "violation"
    )
    return union_all(
        audit.violations(df, by).select(lit(audit.name).alias("audit"), violation_json)
        for audit in audits
    )
