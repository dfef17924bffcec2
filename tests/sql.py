"""Compare a job's output with the result of running its reference SQL in DuckDB."""

import inspect
import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tablewright.jobs.raw import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def sql_file(job: Callable) -> Path:
    """Return the path of the job's reference SQL file, which may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual_df`` matches the result of running ``sql`` on the raw tables in ``data_dir``."""
    assert_same_result(actual_df, connect_duckdb(data_dir).sql(sql))


def assert_same_result(actual_df: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that column names, column order, types and rows match, comparing doubles with a tolerance."""
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    arrow_table = actual_df.toArrow()
    actual_rows = _sort_records(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )
    expected_rows = _sort_records(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def _sort_records(records: Iterable[tuple]) -> list[tuple]:
    return sorted(
        records,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def _close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs
