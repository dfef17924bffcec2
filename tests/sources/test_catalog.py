import uuid
from dataclasses import replace

import pytest

from tablewright.errors import DeclarationError, SchemaMismatchError
from tablewright.sources import catalog
from tablewright.sources.catalog import (
    TableDocumentation,
    read_documentation,
    refresh_managed_table,
)
from tests.support import bag, rows

DOCUMENTATION = TableDocumentation(
    "The team's \\ numbers.", "analytics", ("id",), ("a", "b"), {"id": "It's unique."}
)


@pytest.fixture
def table(spark, tmp_path):
    database = f"test_{uuid.uuid4().hex}"
    catalog.create_database(spark, database, str(tmp_path))
    refresh_managed_table(f"{database}.numbers", spark.range(3), DOCUMENTATION)
    return f"{database}.numbers"


def test_refresh_overwrites_rows_and_preserves_documentation(spark, table):
    assert rows(refresh_managed_table(table, spark.range(7, 8), DOCUMENTATION)) == bag(
        (7,)
    )
    assert spark.catalog.getTable(table).tableType == "MANAGED"
    assert read_documentation(spark, table) == DOCUMENTATION


def test_refresh_rejects_schema_mismatch_and_invalid_documentation(spark, table):
    with pytest.raises(SchemaMismatchError):
        refresh_managed_table(
            table, spark.range(1).selectExpr("string(id) AS id"), DOCUMENTATION
        )
    with pytest.raises(DeclarationError):
        refresh_managed_table(
            table, spark.range(1), replace(DOCUMENTATION, grain=("other",))
        )
    assert spark.table(table).count() == 3


def test_failed_refresh_preserves_existing_rows(spark, table):
    with pytest.raises(Exception, match="the model broke"):
        refresh_managed_table(
            table,
            spark.range(2).filter("isnull(assert_true(id = 0, 'the model broke'))"),
            DOCUMENTATION,
        )
    assert catalog.read_view(spark, table).count() == 3


def test_catalog_view_reflects_table_refresh_in_other_sessions(spark, table):
    catalog.create_view(
        spark,
        f"{table}_odd",
        f"SELECT * FROM {table} WHERE id % 2 = 1",
        "The odd numbers.",
    )
    refresh_managed_table(table, spark.range(7, 9), DOCUMENTATION)
    assert rows(spark.newSession().table(f"{table}_odd")) == bag((7,))


def test_read_view_includes_rows_appended_after_registration(spark, tmp_path):
    path = str(tmp_path / "numbers")
    spark.range(2).write.parquet(path)
    catalog.register_view("odd_numbers", spark.read.parquet(path).filter("id % 2 = 1"))
    spark.range(2, 4).write.mode("append").parquet(path)
    assert rows(catalog.read_view(spark, "odd_numbers")) == bag((1,), (3,))
