"""Compare the output of every job that has reference SQL with DuckDB's result for that SQL."""

import re
from pathlib import Path

import pytest
from tablewright.jobs.registry import discover_jobs
from tests.sql import assert_matches_sql, sql_file
from tests.support import physical_plan

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if sql_file(job).exists()
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_without_cross_joins_or_row_wise_udfs(
    spark, data_dir, name
):
    result_df = JOBS_WITH_SQL[name](spark, data_dir)
    assert_matches_sql(result_df, sql_file(JOBS_WITH_SQL[name]).read_text(), data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result_df)
    )
