"""Profile tables to understand their data before designing a model.

Every profile pre-aggregates within its input tasks, so a frequent value is shuffled only once per task.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    nullifzero,
    percentile_approx,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tablewright.errors import DeclarationError
from tablewright.frames import quoted, create_local_df, union_all
from tablewright.functions.expressions import (
    all_of,
    any_of,
    explode_records,
    classify,
    named,
)
from tablewright.functions.numbers import distinct_sketch, share, total
from tablewright.operators.joins import JoinKeys, normalize_join_keys
from tablewright.session import materialize

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)
_NUMERIC_TYPE = "decimal(28,4)"
_SKETCH_MERGE_PARTITIONS = 1024


def profile_columns(df: DataFrame, *, exact: bool = True) -> DataFrame:
    """Return one row per `column_name` with the counts and ratios of null and distinct values.

    `latest_at` is the maximum of a date or timestamp column. Each column is read once. If `exact` is false,
    distinct counts are estimated to within about 1% and only HLL sketches are shuffled.
    """
    column_names_df = create_local_df(
        df.sparkSession, [[name] for name in df.columns], "column_name string"
    )
    counts = union_all(
        [
            column_names_df,
            *(_compute_exact_counts(df) if exact else [_compute_approx_counts(df)]),
        ],
        fill_missing=True,
    )
    profile = counts.groupBy("column_name").agg(
        *[
            total(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ],
        F.max("latest_at").alias("latest_at"),
    )
    ratios = {
        "null_share": share("null_count", "row_count"),
        "distinct_share": share("distinct_count", "row_count"),
    }
    return profile.withColumns(ratios)


def _compute_exact_counts(df: DataFrame) -> Iterator[DataFrame]:
    """Count unpivoted `(column, value)` pairs. Multiple distinct aggregates would each shuffle a full-width row."""
    columns_by_type = defaultdict(list)
    for field in df.schema:
        columns_by_type[field.dataType].append(quoted(field.name))
    for dtype, columns in columns_by_type.items():
        value_counts = (
            df.unpivot([], columns, "column_name", "value")
            .groupBy("column_name", "value")
            .count()
        )
        metrics = {
            "row_count": "count",
            "null_count": "IF(value IS NULL, count, 0)",
            "distinct_count": "IF(value IS NULL, 0, 1)",
            "latest_at": _to_timestamp_or_null(col("value"), dtype),
        }
        yield value_counts.select("column_name", *named(metrics))


def _compute_approx_counts(df: DataFrame) -> DataFrame:
    """Estimate counts by merging per-task sketches in two stages, since a large table has too many for one task."""
    records = []
    for field in df.schema:
        value = col(quoted(field.name))
        records.append(
            {
                "column_name": lit(field.name),
                "rows": count("*"),
                "filled": count(value),
                "sketch": distinct_sketch(value),
                "latest": F.max(_to_timestamp_or_null(value, field.dataType)),
            }
        )
    metrics = {
        "row_count": "sum(rows)",
        "null_count": "sum(rows - filled)",
        "distinct_count": "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(filled))",
        "latest_at": "max(latest)",
    }
    partial_aggs = df.groupBy(spark_partition_id() % _SKETCH_MERGE_PARTITIONS).agg(
        explode_records(records)
    )
    return partial_aggs.groupBy("column_name").agg(*named(metrics))


def _to_timestamp_or_null(value: Column, dtype: DataType) -> Column:
    return (value if isinstance(dtype, _TIME_TYPES) else lit(None)).cast(
        "timestamp_ntz"
    )


def get_top_values(df: DataFrame, columns: Sequence[str], top_n: int) -> DataFrame:
    """Return each column's `top_n` most frequent non-null values, breaking ties by ascending string value.

    The output has `column_name`, `value_rank`, `value_text`, the exact `row_count` and its `share` of all rows.
    Each task emits only its local top values, so a high-cardinality column never ends up in a single task.
    """
    records = [
        {"column_name": lit(name), "value_text": col(name).cast("string")}
        for name in columns
    ]
    values = df.select(explode_records(records)).dropna()
    counts = values.groupBy("column_name", "value_text").agg(
        count("*").alias("row_count")
    )
    frequency_window = Window.partitionBy("column_name").orderBy(
        desc("row_count"), "value_text"
    )
    ranked = counts.withColumn(
        "value_rank", row_number().over(frequency_window)
    ).filter(col("value_rank") <= top_n)
    return ranked.withColumn("share", share("row_count", df.agg(count("*")).scalar()))


def compute_histogram(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Compute an equal-width histogram from a column's minimum to its maximum, including empty bins.

    The output has `bin_no`, `lower_edge`, `upper_edge` and `row_count`. Values are binned with exact arithmetic
    at four decimal places, and the maximum falls in the last bin. A constant column has one bin, and an empty
    or all-null column has none.
    """
    values = df.select(col(column).alias("value")).dropna()
    low, high = values.agg(
        F.min("value").cast(_NUMERIC_TYPE), F.max("value").cast(_NUMERIC_TYPE)
    ).first()
    num_bins = 0 if low is None else 1 if low == high else num_bins
    low = lit(low).cast(_NUMERIC_TYPE)
    span = lit(high).cast(_NUMERIC_TYPE) - low

    scaled_offset = (col("value").cast(_NUMERIC_TYPE) - low) * num_bins
    bin_no = least(
        call_function("div", scaled_offset, nullifzero(span)) + 1, lit(num_bins)
    )
    binned = values.select(bin_no.alias("bin_no"), lit(1).alias("row_count"))
    empty_bins = df.sparkSession.range(1, num_bins + 1, numPartitions=1).selectExpr(
        "id AS bin_no", "0 AS row_count"
    )
    counts = (
        binned.unionByName(empty_bins)
        .groupBy(col("bin_no").cast("int"))
        .agg(F.sum("row_count").alias("row_count"))
    )
    edges = {"lower_edge": col("bin_no") - 1, "upper_edge": col("bin_no")}
    return counts.withColumns(
        {
            name: (low + span * idx / max(num_bins, 1)).cast(_NUMERIC_TYPE)
            for name, idx in edges.items()
        }
    )


def profile_candidate_keys(
    df: DataFrame, candidates: Sequence[Sequence[str]]
) -> DataFrame:
    """Check which candidate keys uniquely identify a row, in a single scan.

    The output has `candidate`, `row_count`, `distinct_keys` (null counts as a value), `null_key_rows`,
    `max_rows_per_key` and `is_grain`, which is true if the keys are unique and never null.
    """
    columns = list(
        dict.fromkeys(name for candidate in candidates for name in candidate)
    )
    grouping_sets = list(
        {frozenset(candidate): list(candidate) for candidate in candidates}.values()
    )
    key_counts = df.groupingSets(grouping_sets, *columns).agg(
        count("*").alias("_rows"), F.grouping_id().alias("_set")
    )

    records = []
    for candidate in candidates:
        grouping_id = int(
            "".join("0" if name in candidate else "1" for name in columns), 2
        )
        rows_per_key = when(col("_set") == grouping_id, col("_rows"))
        records.append(
            {
                "candidate": lit(",".join(candidate)),
                "row_count": total(rows_per_key),
                "distinct_keys": count(rows_per_key),
                "null_key_rows": total(
                    when(any_of(col(name).isNull() for name in candidate), rows_per_key)
                ),
                "max_rows_per_key": coalesce(F.max(rows_per_key), lit(0)),
            }
        )
    is_grain = expr("distinct_keys = row_count AND null_key_rows = 0")
    return key_counts.select(explode_records(records)).withColumn("is_grain", is_grain)


def profile_join(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Profile a join from the per-key row counts on each side, without executing it.

    Returns one row with `left_rows`, `matched_left_rows`, `match_rate`, `unmatched_right_rows`,
    `joined_rows` (the size of the inner join), `max_fan_out` (the most matches for any left row) and the
    `cardinality` of the matched keys, such as `many_to_one`.
    """
    join_keys = normalize_join_keys(on)
    key_counts = _count_rows_per_key(
        [left.select(*join_keys), right.select(*join_keys.values()).toDF(*join_keys)]
    )
    return key_counts.agg(*named(_build_join_metrics(list(join_keys), 0, 1)))


def discover_joins(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every candidate join: same-named columns in two tables that are both integers or both strings.

    The output has `key_column`, `left_table`, `right_table` and the metrics of `profile_join`. Each column is
    counted in one shuffle, however many tables share it, and each table is evaluated once.
    """
    tables_by_column = defaultdict(list)
    for table, df in tables.items():
        for field in df.schema:
            if isinstance(field.dataType, IntegralType | StringType):
                tables_by_column[
                    field.name, isinstance(field.dataType, StringType)
                ].append(table)

    keys_by_table = defaultdict(list)
    for (column, _), table_names in tables_by_column.items():
        for name in table_names if len(table_names) > 1 else ():
            keys_by_table[name].append(column)
    materialized = {
        name: materialize(tables[name].select(*columns))
        for name, columns in keys_by_table.items()
        if len(columns) > 1
    }
    tables, profiles = {**tables, **materialized}, []
    for (column, _), table_names in tables_by_column.items():
        records = [
            {
                "left_table": lit(table_names[left_idx]),
                "right_table": lit(table_names[right_idx]),
            }
            | _build_join_metrics([column], left_idx, right_idx)
            for left_idx, right_idx in combinations(range(len(table_names)), 2)
        ]
        if records:
            key_counts = _count_rows_per_key(
                [tables[name].select(column) for name in table_names]
            )
            profiles.append(
                key_counts.select(
                    lit(column).alias("key_column"), explode_records(records)
                )
            )
    if not profiles:
        raise DeclarationError(
            f"no two of the tables {sorted(tables)} share a column that could join them"
        )
    return union_all(profiles)


def _count_rows_per_key(key_dfs: Sequence[DataFrame]) -> DataFrame:
    """Return one row per key, with its row count in input n as `_rows<n>`. Inputs must have only the key columns."""
    unioned = union_all(
        df.withColumn("_side", lit(idx)) for idx, df in enumerate(key_dfs)
    )
    counts = {f"_rows{idx}": f"count_if(_side = {idx})" for idx in range(len(key_dfs))}
    return unioned.groupBy(*key_dfs[0].columns).agg(*named(counts))


def _build_join_metrics(
    keys: Sequence[str], left_idx: int, right_idx: int
) -> dict[str, Column]:
    left_count = col(f"_rows{left_idx}")
    right_count = col(f"_rows{right_idx}")
    is_matched = all_of([left_count > 0, right_count > 0, *map(isnotnull, keys)])
    max_left = F.max(when(is_matched, left_count))
    max_right = F.max(when(is_matched, right_count))
    cardinalities = [
        classify([("many", max_count > 1), ("one", max_count == 1)])
        for max_count in (max_left, max_right)
    ]
    return {
        "left_rows": total(left_count),
        "matched_left_rows": total(when(is_matched, left_count)),
        "match_rate": share(total(when(is_matched, left_count)), total(left_count)),
        "unmatched_right_rows": total(when(~is_matched, right_count)),
        "joined_rows": total(
            when(is_matched, left_count.cast("decimal(19,0)") * right_count)
        ),
        "max_fan_out": zeroifnull(max_right),
        "cardinality": concat(cardinalities[0], lit("_to_"), cardinalities[1]),
    }


def suggest_bounds(
    df: DataFrame, column: str, quantiles: Mapping[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Return one row with `value_count` and each named quantile, with a relative rank error within `1 / accuracy`."""
    value = col(column)
    summary = df.agg(
        count(value).alias("value_count"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        percentile_approx(
            value.cast("double"), list(quantiles.values()), accuracy
        ).alias("found"),
    )
    bounds = {
        name: least(greatest(get("found", idx).cast(_NUMERIC_TYPE), "low"), "high")
        for idx, name in enumerate(quantiles)
    }
    return summary.select("value_count", *named(bounds))
