import pytest
from pyspark.errors import AnalysisException

from tablewright.errors import DeclarationError, SchemaMismatchError
from tablewright.frames import create_local_df
from tablewright.plans.schema_versions import VersionedTable
from tests.support import bag, rows

FIRST = "id int, cents int"
SECOND = "id int, euros int, region string"
CONVERSIONS = {
    "upgrade": {"euros": "cents DIV 100"},
    "downgrade": {"cents": "euros * 100"},
}


@pytest.fixture
def table(spark, store):
    table = VersionedTable(store, "prices")
    table.declare(1, FIRST)
    table.load(create_local_df(spark, [(1, 300)], FIRST), "january")
    return table


def test_new_schema_is_rejected_until_declared_then_both_versions_return_all_rows(
    spark, table
):
    batch_df = create_local_df(spark, [(2, 5, "north")], SECOND)
    with pytest.raises(SchemaMismatchError):
        table.load(batch_df, "february")
    assert rows(table.read(1)) == bag((1, 300, 1))

    for _ in range(2):
        table.declare(2, SECOND, **CONVERSIONS)
        table.load(batch_df, "february")
    VersionedTable(table.store.reopened(), "prices").register_views()
    assert rows(spark.table("prices_v1")) == bag((1, 300, 1), (2, 500, 2))
    assert rows(spark.table("prices_v2")) == bag((1, 3, None, 1), (2, 5, "north", 2))


def test_rejects_invalid_schema_declarations(table):
    for version in (1, 3):
        with pytest.raises(DeclarationError):
            table.declare(version, SECOND)
    with pytest.raises(DeclarationError):
        table.declare(2, SECOND, upgrade={"dollars": "cents"})
    with pytest.raises(AnalysisException):
        table.declare(2, SECOND, upgrade={"euros": "pennies"})
    assert list(table.versions()) == [1]
