import pytest

from tablewright.errors import AuditFailedError
from tablewright.jobs.shared import get_or_create_temp_database
from tablewright.plans.publish import full_refresh
from tablewright.plans.serving import refresh_served_table, create_serving_view
from tablewright.quality import audits
from tests.support import bag, physical_plan, rows


def test_other_session_reads_latest_passing_build_by_view_name(spark, store):
    view_name = f"{get_or_create_temp_database(spark)}.numbers"
    other_session = spark.newSession()
    id_audits = [audits.unique_values("id")]
    refresh_served_table(store, "numbers", spark.range(2), id_audits, view_name)
    assert rows(other_session.table(view_name)) == bag((0,), (1,))
    with pytest.raises(AuditFailedError):
        refresh_served_table(
            store, "numbers", spark.range(5).union(spark.range(5)), id_audits, view_name
        )
    assert rows(other_session.table(view_name)) == bag((0,), (1,))
    refresh_served_table(store, "numbers", spark.range(7, 8), id_audits, view_name)
    assert rows(other_session.table(view_name)) == bag((7,))


@pytest.mark.parametrize("size", [0, 6])
def test_serving_view_includes_partition_column(spark, store, size):
    view_name = f"{get_or_create_temp_database(spark)}.parts"
    df = spark.range(size).selectExpr("nullif(id % 3, 0) AS part", "id")
    full_refresh(store, "parts", df, partition_by="part")
    create_serving_view(store, "parts", view_name)
    assert spark.table(view_name).dtypes == df.dtypes
    assert rows(spark.table(view_name)) == rows(df)


def test_view_over_multiple_appends_uses_single_scan_with_partition_pruning(
    spark, store
):
    for start in (0, 3, 6):
        df = spark.range(start, start + 3).selectExpr("id % 3 AS part", "id")
        store.append({"parts": store.write("parts", df, partition_by="part")})
    store.commit({"parts": store["parts"].without([2])})
    create_serving_view(
        store, "parts", view_name := f"{get_or_create_temp_database(spark)}.appended"
    )
    assert physical_plan(spark.table(view_name)).count("FileScan") == 1
    assert rows(spark.table(view_name), "id") == bag((0,), (1,), (3,), (4,), (6,), (7,))

    partition_df = spark.table(view_name).filter("part = 1")
    assert rows(partition_df) == bag((1, 1), (1, 4), (1, 7))
    scan = partition_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 3
