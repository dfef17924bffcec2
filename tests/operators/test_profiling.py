from datetime import date
from decimal import Decimal

import pytest

from tablewright.errors import DeclarationError
from tablewright.frames import create_local_df
from tablewright.operators import profiling
from tests.support import bag, day, executed_plan, rows


@pytest.fixture
def table(spark):
    records = [
        (1, "", date(2024, 1, 2)),
        (2, "", None),
        (3, "b", None),
        (4, None, date(2024, 1, 1)),
    ]
    return create_local_df(spark, records, "id int, name string, born date")


@pytest.mark.parametrize("exact", [True, False])
def test_empty_string_is_not_counted_as_null(table, exact):
    profile_df = profiling.profile_columns(table, exact=exact)
    assert rows(
        profile_df,
        "column_name",
        "null_count",
        "distinct_count",
        "null_share",
        "latest_at",
    ) == bag(
        ("id", 0, 4, 0.0, None), ("name", 1, 2, 0.25, None), ("born", 2, 2, 0.5, day(2))
    )


def test_top_values_applies_partial_limit_before_shuffle(table):
    top_values_df = profiling.get_top_values(table, ["id", "name"], 1)
    assert rows(
        top_values_df, "column_name", "value_text", "row_count", "share"
    ) == bag(("id", "1", 1, 0.25), ("name", "", 2, 0.5))
    assert "1, Partial" in executed_plan(top_values_df)


def test_histogram_keeps_empty_bins_and_puts_maximum_in_last_bin(spark):
    def collect_histogram(*values):
        df = create_local_df(spark, [[value] for value in values], "value int")
        return rows(
            profiling.compute_histogram(df, "value", 4),
            "bin_no",
            "lower_edge",
            "row_count",
        )

    assert collect_histogram(0, 5, 10, None) == bag(
        (1, 0, 1), (2, Decimal("2.5"), 0), (3, 5, 1), (4, Decimal("7.5"), 1)
    )
    assert collect_histogram(3, 3) == bag((1, 3, 2))
    assert collect_histogram(None) == bag()


def test_candidate_key_must_be_unique_and_non_null(table):
    assert rows(
        profiling.profile_candidate_keys(table, [["id"], ["name"], ["name", "born"]])
    ) == bag(
        ("id", 4, 4, 0, 1, True),
        ("name", 4, 3, 1, 2, False),
        ("name,born", 4, 4, 3, 1, False),
    )


def test_profiles_join_too_large_to_execute(spark):
    df = spark.range(200_000).selectExpr("IF(id = 0, NULL, 1) AS key")
    profile = profiling.profile_join(df, df.toDF("other"), {"key": "other"}).first()
    assert (profile.joined_rows, profile.unmatched_right_rows, profile.cardinality) == (
        199_999**2,
        1,
        "many_to_many",
    )


def test_discover_joins_matches_columns_by_name_and_type_family(spark, table):
    visits_df = create_local_df(spark, [(1, 7), (1, 8), (9, 9)], "id bigint, name int")
    joins_df = profiling.discover_joins({"visits": visits_df, "people": table})
    assert rows(
        joins_df, "key_column", "left_table", "matched_left_rows", "cardinality"
    ) == bag(("id", "visits", 2, "many_to_one"))
    with pytest.raises(DeclarationError):
        profiling.discover_joins({"visits": visits_df.drop("id"), "people": table})
