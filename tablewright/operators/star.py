"""Dimension tables for a star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tablewright.functions.keys import hashed_key
from tablewright.session import materialize


def build_dimension(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Return the distinct attribute combinations, including nulls, with a hashed surrogate `key`."""
    return (
        df.select(*attributes)
        .distinct()
        .select(hashed_key(*attributes).alias(key), *attributes)
    )


def with_dimension_key(
    facts: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Replace the attributes with the surrogate key that `build_dimension` assigns to them.

    The key depends only on the attribute values, so it needs no dimension join and is stable across reruns.
    """
    return facts.withColumn(key, hashed_key(*attributes)).drop(*attributes)


def count_foreign_keys(facts: DataFrame, keys: Sequence[str]) -> dict[str, DataFrame]:
    """Count the `child_rows` for each non-null value of each foreign key in a single pass."""
    counts = materialize(
        facts.groupingSets([[key] for key in keys], *keys).agg(
            count("*").alias("child_rows")
        )
    )
    return {key: counts.select(key, "child_rows").dropna() for key in keys}
