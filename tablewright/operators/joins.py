"""Skew-tolerant equi-joins between facts and lookup tables that preserve every fact row by default."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    monotonically_increasing_id,
    when,
)

from tablewright.operators.slices import SkewSlices

JoinKeys = str | Sequence[str] | Mapping[str, str]


def normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    """Return join keys as `{left column: right column}`. A string or list uses the same names on both sides."""
    if isinstance(on, str):
        return {on: on}
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def enrich(
    facts: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    *,
    how: str = "left",
    found: str | None = None,
) -> DataFrame:
    """Join the lookup's non-key columns onto each fact. If given, `found` names an added match flag column.

    Spark broadcasts the lookup only if it is small enough. Otherwise adaptive query execution (AQE) splits a
    skewed partition across tasks, but not if the step before or after the join shares its partitioning, as a
    lookup that was just deduplicated on the join key would. Joining on copies of the keys forces a separate
    shuffle, which AQE can always split. If the facts have one row per key there is no skew, and a plain join
    is cheaper.
    """
    join_keys = normalize_join_keys(on)
    fact_keys = {
        f"_fact_key{i}": _copy_column(name) for i, name in enumerate(join_keys)
    }
    lookup_keys = {
        f"_lookup_key{i}": _copy_column(name)
        for i, name in enumerate(join_keys.values())
    }
    conditions = [
        col(left) == col(right)
        for left, right in zip(fact_keys, lookup_keys, strict=True)
    ]
    joined_df = facts.withColumns(fact_keys).join(
        lookup.withColumns(lookup_keys).drop(*join_keys.values()), conditions, how
    )
    if found:
        joined_df = joined_df.withColumn(found, col("_lookup_key0").isNotNull())
    return joined_df.drop(*fact_keys, *lookup_keys)


def enrich_distinct(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Deduplicate and `enrich` the facts, shuffling them only once.

    `key` must have the same type on both sides and is the first output column.

    Duplicate facts share a join key, so deduplication can reuse the join's shuffle. AQE cannot split that join, so
    skewed keys are detected by scanning only the key column, then deduplicated and joined in two separate steps.
    """

    def deduplicate_and_join(df: DataFrame) -> DataFrame:
        return df.repartition(key).distinct().join(lookup, key, "left")

    skew_slices = SkewSlices(
        facts.select(key, monotonically_increasing_id().alias("_row")), [key], ["_row"]
    )
    if not skew_slices.any_cut:
        return deduplicate_and_join(facts)
    skewed_df = enrich(
        facts.filter(skew_slices.is_cut).distinct(),
        lookup.filter(skew_slices.is_cut),
        key,
    )
    return deduplicate_and_join(facts.filter(~skew_slices.is_cut)).unionByName(
        skewed_df
    )


def _copy_column(name: str) -> Column:
    """Wrap a column in an equivalent expression that the planner does not recognize as the original column."""
    return when(isnotnull(name), col(name))


def filter_by_existence(
    df: DataFrame, other: DataFrame, on: JoinKeys, *, exists: bool = True
) -> DataFrame:
    """Keep rows that have a match in `other` (semi join), or with `exists=False` those that do not (anti join)."""
    return enrich(
        df,
        _select_distinct_keys(other, on),
        on,
        how="left_semi" if exists else "left_anti",
    )


def with_match_flag(
    df: DataFrame, other: DataFrame, on: JoinKeys, flag: str
) -> DataFrame:
    """Add a flag for whether each row has a match in `other`, without duplicating rows. Null keys never match."""
    return enrich(df, _select_distinct_keys(other, on), on, found=flag)


def find_orphan_keys(
    children: DataFrame, parents: DataFrame, on: JoinKeys, by: Sequence[str] = ()
) -> DataFrame:
    """Return each non-null foreign key that has no parent, with its row count as `child_rows`.

    Children are aggregated by key before the join, so a frequent key cannot skew it.
    """
    keys = list(normalize_join_keys(on))
    counts = (
        children.dropna(subset=keys)
        .groupBy(*by, *keys)
        .agg(count("*").alias("child_rows"))
    )
    return counts.join(
        _select_distinct_keys(parents, on).toDF(*keys), keys, "left_anti"
    )


def _select_distinct_keys(df: DataFrame, on: JoinKeys) -> DataFrame:
    return df.select(*normalize_join_keys(on).values()).distinct()
