"""Compare two tables, either as multisets of rows or by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, struct

from tablewright.frames import require_schema
from tablewright.functions.expressions import explode_records, classify, named
from tablewright.functions.numbers import total


def compare_rows(
    actual: DataFrame, expected: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows whose counts differ between the two DataFrames. The result is empty if they match.

    The comparison is null-safe and ignores row order. If `columns` is given, only those are compared; otherwise
    the schemas must match. Adds `actual_count`, `expected_count` and `verdict` (`missing` or `unexpected`).
    """
    verdict = classify(
        [("missing", "expected_count > actual_count")], default="unexpected"
    )
    return (
        _count_rows_by_side(actual, expected, columns)
        .filter("actual_count != expected_count")
        .withColumn("verdict", verdict)
    )


def summarize_comparison(
    actual: DataFrame, expected: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Summarize `compare_rows` in one row: actual, expected, missing and unexpected row counts, and a `passed` flag."""
    metrics = {
        "actual_rows": total("actual_count"),
        "expected_rows": total("expected_count"),
        "missing_rows": total("greatest(expected_count - actual_count, 0)"),
        "unexpected_rows": total("greatest(actual_count - expected_count, 0)"),
        "passed": "count_if(actual_count != expected_count) = 0",
    }
    return _count_rows_by_side(actual, expected, columns).agg(*named(metrics))


def _count_rows_by_side(
    actual: DataFrame, expected: DataFrame, columns: Sequence[str] | None
) -> DataFrame:
    if columns is None:
        require_schema(actual.schema, expected.schema, "the expected rows")
        columns = expected.columns
    combined_df = actual.select(*columns, lit(True).alias("_actual")).unionByName(
        expected.select(*columns, lit(False).alias("_actual"))
    )
    return combined_df.groupBy(*columns).agg(
        *named(
            {
                "actual_count": "count_if(_actual)",
                "expected_count": "count_if(NOT _actual)",
            }
        )
    )


def _align_by_key(
    old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Full outer join on null-safe keys, returning each side's values as a struct, or null if it lacks the key."""
    join_key = struct(*keys).alias("_key")
    old_df = old.select(join_key, struct(*columns).alias("old"))
    new_df = new.select(join_key, struct(*columns).alias("new"))
    return old_df.join(new_df, "_key", "full").select("_key.*", "old", "new")


def diff_rows(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the keys that differ between two builds, with `change_type` and the `old` and `new` structs.

    `change_type` is `added`, `removed` or `changed`. Each build must have one row per key. By default, all
    non-key columns present in both builds are compared.
    """
    columns = columns or [
        name for name in new.columns if name in old.columns and name not in keys
    ]
    change_type = classify(
        [("added", "old IS NULL"), ("removed", "new IS NULL")], default="changed"
    )
    return (
        _align_by_key(old, new, keys, columns)
        .filter("NOT old <=> new")
        .withColumn("change_type", change_type)
    )


def summarize_diff(
    old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `changed_rows`, `became_null` and `became_filled` per `column_name`, counted over keys in both builds.

    Every row also includes the table-level counts `added_keys`, `removed_keys` and `common_keys`.
    """
    is_common_key = col("old").isNotNull() & col("new").isNotNull()
    column_metrics = []
    for name in columns:
        old_value = col("old")[name]
        new_value = col("new")[name]
        column_metrics.append(
            {
                "column_name": lit(name),
                "changed_rows": count_if(
                    is_common_key & ~old_value.eqNullSafe(new_value)
                ),
                "became_null": count_if(
                    is_common_key & old_value.isNotNull() & new_value.isNull()
                ),
                "became_filled": count_if(
                    is_common_key & old_value.isNull() & new_value.isNotNull()
                ),
                "added_keys": expr("count_if(old IS NULL)"),
                "removed_keys": expr("count_if(new IS NULL)"),
                "common_keys": count_if(is_common_key),
            }
        )
    return _align_by_key(old, new, keys, columns).select(
        explode_records(column_metrics)
    )
