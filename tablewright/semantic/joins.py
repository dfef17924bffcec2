"""Join columns from related models onto a root model without double counting from join fan-out."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or

from tablewright.errors import DeclarationError
from tablewright.operators.joins import enrich
from tablewright.semantic.model import Join, SemanticModel


class ColumnUsage(Enum):
    """How a query uses a column, which determines how the column is handled across a to-many join."""

    GROUP = auto()
    """A row is counted once for each distinct value among its related rows."""
    FLAG = auto()
    """True for a row if it is true for any related row."""
    REQUIRE = auto()
    """A row is kept only if a related row meets the condition."""


@dataclass(frozen=True)
class RequiredColumn:
    """A column that a query requires from a model, with its alias and source dimension, if any."""

    model: str
    use: ColumnUsage
    column: Column
    alias: str = ""
    dimension: str | None = None


def join_required_columns(
    models: Mapping[str, SemanticModel],
    root: str,
    required_cols: Sequence[RequiredColumn],
) -> DataFrame:
    """Join the required columns onto `root`, returning each row once per combination of grouping values."""
    return _join_routed_columns(
        models,
        root,
        [
            (_find_unique_join_path(models, root, col.model), col)
            for col in required_cols
        ],
    )


def find_single_join(
    models: Mapping[str, SemanticModel],
    root: str,
    required_cols: Sequence[RequiredColumn],
) -> Join | None:
    """Return the join of `root` that provides all required columns, or None if there is none or any column is local."""
    first_joins = [
        _find_unique_join_path(models, root, col.model)[:1] for col in required_cols
    ]
    return next(
        (
            join
            for join in models[root].joins
            if required_cols and first_joins == [(join,)] * len(required_cols)
        ),
        None,
    )


def _join_routed_columns(
    models: Mapping[str, SemanticModel],
    model_name: str,
    routed_cols: Sequence[tuple[tuple[Join, ...], RequiredColumn]],
) -> DataFrame:
    df = models[model_name].rows
    local_cols = [col for path, col in routed_cols if not path]
    for col in local_cols:
        if col.use is ColumnUsage.REQUIRE:
            df = df.filter(col.column)
    df = df.withColumns(
        {
            col.alias: col.column
            for col in local_cols
            if col.use is not ColumnUsage.REQUIRE
        }
    )

    for join in models[model_name].joins:
        related_cols = [
            (path[1:], col) for path, col in routed_cols if path and path[0] is join
        ]
        if not related_cols:
            continue
        group_cols, flag_cols = (
            [col.alias for _, col in related_cols if col.use is usage]
            for usage in (ColumnUsage.GROUP, ColumnUsage.FLAG)
        )
        grain = [*join.keys.values(), *group_cols]
        related_df = _join_routed_columns(models, join.to, related_cols).select(
            *grain, *flag_cols
        )
        if join.fans_out:
            flag_aggs = [bool_or(flag).alias(flag) for flag in flag_cols]
            related_df = (
                related_df.groupBy(*grain).agg(*flag_aggs)
                if flag_cols
                else related_df.distinct()
            )
        how = (
            "inner"
            if any(col.use is ColumnUsage.REQUIRE for _, col in related_cols)
            else "left"
        )
        if join.keys_repeat:
            df = enrich(df, related_df, join.on, how=how)
        else:
            df = df.join(
                related_df.toDF(*join.keys, *group_cols, *flag_cols),
                list(join.keys),
                how,
            )
    return df


def _find_unique_join_path(
    models: Mapping[str, SemanticModel], source: str, target: str
) -> tuple[Join, ...]:
    paths = list(_find_join_paths(models, source, target, frozenset()))
    if len(paths) != 1:
        raise DeclarationError(
            f"{'more than one' if paths else 'no'} join path leads from {source} to {target}"
        )
    return paths[0]


def _find_join_paths(
    models: Mapping[str, SemanticModel],
    source: str,
    target: str,
    visited: frozenset[str],
) -> Iterator[tuple[Join, ...]]:
    if source == target:
        yield ()
    elif source in models and source not in visited:
        for join in models[source].joins:
            yield from (
                (join, *subpath)
                for subpath in _find_join_paths(
                    models, join.to, target, visited | {source}
                )
            )
