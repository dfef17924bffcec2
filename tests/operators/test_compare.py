import pytest

from tablewright.errors import SchemaMismatchError
from tablewright.frames import create_local_df
from tablewright.operators.compare import compare_rows, diff_rows, summarize_diff
from tests.support import bag, rows

SCHEMA = "id int, tier string"


@pytest.fixture
def old(spark):
    return create_local_df(
        spark, [(1, "a"), (2, "b"), (3, None), (4, None), (5, "e"), (None, "x")], SCHEMA
    )


@pytest.fixture
def new(spark):
    return create_local_df(
        spark,
        [(1, "a"), (2, None), (3, "c"), (4, None), (6, None), (None, "y")],
        SCHEMA,
    )


def test_rows_are_compared_as_multisets(spark):
    actual_df = create_local_df(spark, [(1, None), (1, None), (2, "b")], SCHEMA)
    expected_df = create_local_df(spark, [(2, "b"), (1, None), (3, "c")], SCHEMA)
    assert rows(compare_rows(actual_df, expected_df)) == bag(
        (1, None, 2, 1, "unexpected"), (3, "c", 0, 1, "missing")
    )
    assert compare_rows(actual_df, actual_df.select("tier", "id")).isEmpty()


def test_schema_mismatch_raises_unless_columns_are_specified(old):
    assert compare_rows(old, old.select("id"), ["id"]).isEmpty()
    with pytest.raises(SchemaMismatchError):
        compare_rows(old, old.select("id"))


def test_diff_rows_classifies_changes_by_key(old, new):
    assert rows(diff_rows(old, new, ["id"]), "id", "change_type") == bag(
        (2, "changed"), (3, "changed"), (None, "changed"), (5, "removed"), (6, "added")
    )


def test_summarize_diff_counts_changes_by_column(old, new):
    assert rows(summarize_diff(old, new, ["id"], ["tier"])) == bag(
        ("tier", 3, 1, 1, 1, 1, 5)
    )
