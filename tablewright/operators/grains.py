"""Discover a table's grain: every minimal set of columns that uniquely identifies a row.

The search traverses the lattice of column sets bottom-up, starting from single columns. A non-unique set yields
witnesses: pairs of rows that are equal on that set. A pair usually agrees on further columns, and every subset of this
agree set can be pruned at once. The next candidates are the smallest sets not yet pruned, so most of the lattice is
never tested. The search ends when all candidates have been verified on all rows; they are then exactly the minimal keys.

Few candidates need a full shuffle. Each is first probed on a bounded sample, which rejects most candidates but cannot
prove uniqueness. For the rest, the full table is scanned for rows that are duplicated on the candidate, or on a nearly
unique subset shared by several candidates. Only those rows can be duplicates on a superset of that subset, so they are
enough to validate all such candidates.

Rows stay in Spark. Only column sets are collected to the driver.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from itertools import combinations, count
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tablewright.errors import DeclarationError
from tablewright.frames import quoted, union_all
from tablewright.functions.expressions import any_of, array_literal
from tablewright.functions.keys import compact_bytes
from tablewright.operators.joins import enrich
from tablewright.session import materialize, materialized
from tablewright.sources.formats import MICROSECOND_TIMESTAMP_OPTIONS

ColumnSet = frozenset[int]

_WITNESSES_PER_SET = 256
_PROBE_ROWS = 8192
# Up to this row count, testing all rows at once is cheaper than the extra passes that sampling needs.
_FEW_ROWS = 250_000
# Minimum ratio of distinct values to rows for a column set to count as nearly unique.
_NEARLY_UNIQUE = 0.97
_MOST_BROADCAST_KEYS = 1_000_000
_CHOSEN_SCHEMA = "chosen: array<boolean>"


class _RowPool(NamedTuple):
    """Rows that include all duplicates on some column set. A test samples one in every `stride` rows."""

    rows: DataFrame
    stride: int


def minimal_grains(df: DataFrame, sets_per_pass: int = 64) -> DataFrame:
    """Return one row per minimal `grain` of the deduplicated table, as a sorted array of column names.

    `row_count` is the number of distinct rows, and `null_key_rows` counts those with a null in the grain. Comparisons
    are null-safe, and strings are compared byte for byte. A table with fewer than two distinct rows has no grain.

    Each pass shuffles at most one hash per row and column set, so `sets_per_pass` bounds its disk usage. It does not
    affect the result.
    """
    if not df.columns or sets_per_pass < 1:
        raise DeclarationError(
            "a search for grains needs a column, and room for one set in a pass"
        )
    values = [f"value{i}" for i in range(len(df.columns))]
    distinct_df = df.select(*map(_to_comparable, df.schema)).toDF(*values).distinct()
    with materialized(
        distinct_df.withColumn("row", monotonically_increasing_id())
    ) as rows:
        grains = [
            {
                "grain": sorted(df.columns[i] for i in grain),
                "chosen": _to_column_mask(grain, values),
            }
            for grain in _search(rows, values, sets_per_pass)
        ]
        null_patterns = rows.groupBy(
            *[isnull(value).alias(value) for value in values]
        ).count()
        per_grain = null_patterns.select(
            "*",
            inline(
                array_literal(
                    grains, f"array<struct<grain: array<string>, {_CHOSEN_SCHEMA}>>"
                )
            ),
        )
        has_null = any_of(
            col("chosen")[i] & col(value) for i, value in enumerate(values)
        )
        totals = per_grain.groupBy("grain").agg(
            F.sum("count").alias("row_count"),
            F.sum(when(has_null, col("count")).otherwise(0)).alias("null_key_rows"),
        )
        return materialize(totals.filter("row_count > 1"))


def refine_candidate_keys(
    candidates: set[ColumnSet], agree_set: ColumnSet, num_columns: int
) -> set[ColumnSet]:
    """Return the minimal candidate keys that remain possible once two rows are found to be equal on `agree_set`."""
    retained = {columns for columns in candidates if not columns <= agree_set}
    new_candidates = set()
    for added_column in (
        set(range(num_columns)) - agree_set if len(retained) < len(candidates) else ()
    ):
        existing_keys = [columns for columns in retained if added_column in columns]
        extended = (columns | {added_column} for columns in candidates - retained)
        new_candidates |= {
            columns
            for columns in extended
            if not any(key <= columns for key in existing_keys)
        }
    return retained | new_candidates


def _to_comparable(field: StructField) -> Column:
    """Convert a column to a compact representation that preserves equality and inequality."""
    value = col(quoted(field.name))
    if isinstance(field.dataType, ArrayType | MapType | StructType | VariantType):
        return compact_bytes(to_json(value, MICROSECOND_TIMESTAMP_OPTIONS))
    return (
        compact_bytes(value)
        if isinstance(field.dataType, StringType | BinaryType)
        else value
    )


def _search(
    rows: DataFrame, values: Sequence[str], sets_per_pass: int
) -> set[ColumnSet]:
    candidates, probed, verified = (
        {frozenset([i]) for i in range(len(values))},
        set(),
        set(),
    )
    full_pool = _build_pool(rows, rows.count())
    pools = {frozenset(): full_pool}

    def select_pool(columns: ColumnSet) -> _RowPool:
        return min(
            (pool for subset, pool in reversed(pools.items()) if subset <= columns),
            key=lambda pool: pool.stride,
        )

    with ExitStack() as stack:
        for pass_no in count():
            unprobed = candidates - probed
            batch = _sort_by_size(unprobed or candidates - verified)[:sets_per_pass]
            if not batch:
                return verified
            full_scan_sets = (
                []
                if unprobed
                else [columns for columns in batch if select_pool(columns) is full_pool]
            )
            if full_scan_sets:
                for subsets in _find_covering_subsets(
                    full_pool, values, full_scan_sets, sets_per_pass
                ):
                    pools |= dict.fromkeys(
                        subsets,
                        stack.enter_context(
                            _find_duplicate_pools(full_pool, values, subsets)
                        ),
                    )
                    probed -= {
                        columns
                        for columns in candidates - verified
                        if any(subset <= columns for subset in subsets)
                    }
                continue
            batch_pools = {
                columns: (
                    select_pool(columns)
                    if unprobed
                    else _RowPool(select_pool(columns).rows, 1)
                )
                for columns in batch
            }
            agree_sets = _witnessed(rows, values, batch_pools, seed=pass_no)
            collision_free = {
                columns
                for set_no, columns in enumerate(batch_pools)
                if set_no not in agree_sets
            }
            probed |= collision_free
            verified |= {
                columns
                for columns in collision_free
                if batch_pools[columns].stride == 1
            }
            for agree_set in sorted(
                set().union(*agree_sets.values()), key=len, reverse=True
            ):
                candidates = refine_candidate_keys(candidates, agree_set, len(values))


def _sort_by_size(sets: Iterable[ColumnSet]) -> list[ColumnSet]:
    return sorted(sets, key=lambda columns: (len(columns), sorted(columns)))


def _build_pool(rows: DataFrame, size: int) -> _RowPool:
    """Build a pool with the sampling stride for a probe. `size` is an upper bound on the row count."""
    return _RowPool(rows, ceil(size / _PROBE_ROWS) if size > _FEW_ROWS else 1)


def _find_covering_subsets(
    whole: _RowPool, values: Sequence[str], sets: list[ColumnSet], most: int
) -> Iterator[list[ColumnSet]]:
    """Yield each nearly unique subset shared by several sets as its own batch, then the uncovered sets as one batch."""

    def count_supersets(subset: ColumnSet) -> int:
        return sum(subset <= columns for columns in sets)

    shared_subsets = {
        left & right for left, right in combinations(sets, 2) if left & right
    }
    shared_subsets |= {frozenset([i]) for subset in shared_subsets for i in subset}
    for subset in _find_nearly_unique_subsets(
        whole,
        values,
        sorted(_sort_by_size(shared_subsets), key=count_supersets, reverse=True)[:most],
    ):
        if count_supersets(subset) > 1:
            yield [subset]
            sets = [columns for columns in sets if not subset <= columns]
    if sets:
        yield sets


def _find_nearly_unique_subsets(
    whole: _RowPool, values: Sequence[str], parts: Sequence[ColumnSet]
) -> list[ColumnSet]:
    """Return the subsets with few duplicates, estimated from a sample of values. A bad estimate only costs time."""
    if not parts:
        return []
    stride = ceil(whole.stride / 4)
    sample_df = _hash_column_sets(values, dict.fromkeys(parts, whole), seed=-1).filter(
        f"half1 % {stride} = 0"
    )
    distinct_counts = sample_df.groupBy("set_no").agg(
        count_distinct("half1").alias("drawn")
    )
    nearly_unique = distinct_counts.filter(
        col("drawn") * stride >= _NEARLY_UNIQUE * whole.rows.count()
    )
    return [parts[set_no] for set_no, _ in sorted(nearly_unique.collect())]


@contextmanager
def _find_duplicate_pools(
    whole: _RowPool, values: Sequence[str], parts: Sequence[ColumnSet]
) -> Iterator[_RowPool]:
    """Yield a pool of the rows that are duplicated on any of the subsets. Hash collisions only add extra rows."""
    hashed_df = _hash_column_sets(values, dict.fromkeys(parts, whole), seed=-1)
    with materialized(
        hashed_df.groupBy("half1").count().filter("count > 1")
    ) as duplicate_hashes:
        duplicate_count = duplicate_hashes.agg(F.sum("count")).first()[0] or 0

        def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
            return enrich(
                df,
                broadcast(keys) if duplicate_count <= _MOST_BROADCAST_KEYS else keys,
                keys.columns,
                how="semi",
            )

        if not duplicate_count:
            yield _build_pool(whole.rows.limit(0), duplicate_count)
            return
        with materialized(
            semi_join(
                whole.rows,
                semi_join(hashed_df, duplicate_hashes.select("half1")).select("row"),
            )
        ) as duplicate_rows:
            yield _build_pool(duplicate_rows, duplicate_count)


def _hash_column_sets(
    values: Sequence[str], sets: Mapping[ColumnSet, _RowPool], seed: int
) -> DataFrame:
    """Hash each column set over its pool, returning `row`, `set_no`, `stride` and the two 64-bit halves of the hash.

    Each value is hashed once, salted with its column index. A set's hash is the XOR of its columns' hashes.
    """
    hash_exprs = [
        f"xxhash64({seed}, {half}, {i}, {name}) AS h{half}_{i}"
        for half in (0, 1)
        for i, name in enumerate(values)
    ]

    def hash_pool(pool: _RowPool) -> DataFrame:
        pool_sets = {
            set_no: sorted(columns)
            for set_no, columns in enumerate(sets)
            if sets[columns] == pool
        }
        half0_sql, half1_sql = (
            ", ".join(
                " ^ ".join(f"h{half}_{i}" for i in columns)
                for columns in pool_sets.values()
            )
            for half in (0, 1)
        )
        per_set = pool.rows.selectExpr("row", *hash_exprs).selectExpr(
            "*", f"posexplode(array({half1_sql})) AS (place, half1)"
        )
        set_no_sql = f"array({', '.join(map(str, pool_sets))})[place] AS set_no"
        return per_set.selectExpr(
            "row",
            set_no_sql,
            f"{pool.stride}L AS stride",
            f"array({half0_sql})[place] AS half0",
            "half1",
        )

    return union_all(map(hash_pool, dict.fromkeys(sets.values())))


def _witnessed(
    rows: DataFrame,
    values: Sequence[str],
    sets: Mapping[ColumnSet, _RowPool],
    seed: int,
) -> dict[int, set[ColumnSet]]:
    """Map the index of each column set with duplicate hashes to the agree sets of a sample of those row pairs.

    Equal values have equal hashes, so a set missing from the result at a stride of 1 is a unique key. Witness rows are
    compared by value, so a hash collision never prunes a valid key; the set is retested with another seed.
    """
    # Sampling by value keeps both rows of a duplicate pair; sampling by row catches the few very frequent values.
    sample_df = _hash_column_sets(values, sets, seed).filter(
        f"xxhash64({seed}, row) % stride = 0 OR half1 % stride = 0"
    )
    hash_groups = sample_df.groupBy("set_no", "half0", "half1").agg(
        F.min("row").alias("one"), F.max("row").alias("other")
    )

    buckets = hash_groups.filter("one < other").groupBy(
        "set_no", pmod("half0", lit(_WITNESSES_PER_SET)).alias("lot")
    )
    pairs = buckets.agg(
        F.min("one").alias("one"), min_by("other", "one").alias("other")
    )
    witness_rows = rows.join(
        broadcast(
            pairs.selectExpr("set_no", "lot", "explode(array(one, other)) AS row")
        ),
        "row",
    )
    equality_exprs = [
        f"count({name}) != 1 AND min({name}) <=> max({name})" for name in values
    ]
    comparisons = witness_rows.groupBy("set_no", "lot").agg(
        expr(f"array({', '.join(equality_exprs)}) AS equal")
    )

    agree_sets = {}
    for set_no, equality_mask in (
        comparisons.select("set_no", "equal").distinct().collect()
    ):
        agree_sets.setdefault(set_no, set()).add(
            frozenset(i for i, is_equal in enumerate(equality_mask) if is_equal)
        )
    return agree_sets


def _to_column_mask(columns: ColumnSet, values: Sequence[str]) -> list[bool]:
    return [i in columns for i in range(len(values))]
