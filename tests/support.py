"""Shared test helpers for sample data, row comparison, query plan inspection and crash simulation."""

import itertools
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tablewright.sources.store import Store


def sample_dir(scale: str) -> str:
    """Return the directory of sample tables for a scale factor, such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def day(number: int, hour: int = 0) -> datetime:
    """Return a timestamp on the given day of January 2024. January 1 is a Monday."""
    return datetime(2024, 1, number, hour)


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples, optionally selecting only `columns`."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def bag(*records: tuple) -> Counter:
    """Build a multiset of expected rows to compare with the result of `rows`."""
    return Counter(records)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. Before execution, this is Spark's initial plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def executed_plan(df: DataFrame) -> str:
    """Evaluate the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return physical_plan(df)


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows produced by the largest task in the final stage, without column pruning."""
    rows_per_task = Counter(
        df.withColumn("_task", spark_partition_id()).toArrow()["_task"].to_pylist()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


@contextmanager
def rows_grouped(like: DataFrame) -> Iterator[list[int]]:
    """Record the input row count of each `groupBy` call in the block, as a proxy for shuffle size."""
    row_counts = []
    original_group_by = type(like).groupBy

    def counting_group_by(df: DataFrame, *keys):
        row_counts.append(df.count())
        return original_group_by(df, *keys)

    with mock.patch.object(type(like), "groupBy", counting_group_by):
        yield row_counts


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crash_at_commit(number: int = 1) -> Iterator[None]:
    """Assert that the block reaches its `number`th commit and crash it there, with files written but uncommitted."""
    original_commit = Store.commit
    attempts = itertools.count(1)

    def crashing_commit(store: Store, tables: dict) -> None:
        if next(attempts) >= number:
            raise SimulatedCrash("crashed before the commit")
        original_commit(store, tables)

    with mock.patch.object(Store, "commit", crashing_commit), pytest.raises(
        Exception, match="crashed before the commit"
    ):
        yield
