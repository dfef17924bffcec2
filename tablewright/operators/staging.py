"""Common staging operations: change feed deduplication, SQL models and previews."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablewright.functions.expressions import Expression, as_column


def latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Expression]
) -> DataFrame:
    """Return the latest row per key according to `order_by`. Tied rows should be exact duplicates.

    Spark keeps only the top row per key in each input task before shuffling, so a hot key with many
    versions or duplicates sends one row per task and cannot overload the receiving task.
    """
    return _first(
        df, keys, [as_column(column).desc_nulls_last() for column in order_by]
    )


def get_latest_where(
    df: DataFrame, keys: Sequence[str], version_column: str, condition: Expression
) -> DataFrame:
    """Return the latest row per key by `version_column`, if it meets `condition`. Versions must not be null.

    Rows older than the oldest matching version can neither be returned nor supersede a row that would be.
    They are pruned in the scan, so querying recent rows does not read the full history.
    """
    min_version = df.filter(condition).agg(F.min(version_column)).scalar()
    return latest(
        df.filter(col(version_column) >= min_version), keys, [version_column]
    ).filter(condition)


def get_earliest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Expression]
) -> DataFrame:
    """Return the earliest row per key according to `order_by`. Handles skew in the same way as `latest`."""
    return _first(df, keys, [as_column(column).asc_nulls_last() for column in order_by])


def _first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def run_sql_model(
    spark: SparkSession,
    text: str,
    parameters: Mapping[str, object] | None = None,
    **inputs: DataFrame
) -> DataFrame:
    """Evaluate a model written as a SELECT, with inputs as `{name}` and parameters as `:name`.

    Inputs are inlined into the plan and leave nothing in the catalog. Escape a literal brace by doubling it.
    """
    return spark.sql(text, args=dict(parameters or {}), **inputs)


def preview(
    df: DataFrame, num_rows: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first `num_rows` rows of a model's full output, numbered in `row_no`.

    Each task keeps only its local top rows, which avoids a global sort.
    """
    top_df = df.orderBy(*order_by).limit(num_rows)
    return top_df.withColumn("row_no", F.row_number().over(Window.orderBy(*order_by)))
