from datetime import datetime

from tablewright.frames import create_local_df
from tablewright.operators.periods import (
    build_date_spine,
    fill_gaps,
    find_missing_periods,
    check_period_readiness,
)
from tests.support import bag, day, rows


def test_date_spine_contains_only_completed_periods(spark):
    assert rows(build_date_spine(spark, "day", day(1), day(3, 6))) == bag(
        (day(1),), (day(2),)
    )
    assert rows(
        build_date_spine(spark, "quarter", day(1), datetime(2024, 7, 1))
    ) == bag((day(1),), (datetime(2024, 4, 1),))
    assert build_date_spine(spark, "week", day(9), day(1)).isEmpty()


def test_date_spine_has_24_hours_per_day_regardless_of_session_timezone(spark):
    assert (
        build_date_spine(spark, "hour", datetime(2024, 3, 10), datetime(2024, 3, 11))
        .distinct()
        .count()
        == 24
    )


def test_gaps_are_filled_within_each_series_only(spark):
    schema = "site string, period_start timestamp_ntz, orders int"
    series_df = create_local_df(
        spark, [("a", day(1), 5), ("a", day(3), 7), (None, day(2), 1)], schema
    )
    assert rows(fill_gaps(series_df, "day", "orders", ["site"])) == rows(
        series_df
    ) + bag(("a", day(2), 0))


def test_missing_periods_include_range_boundaries_and_groups_with_only_null_timestamps(
    spark,
):
    readings_df = create_local_df(
        spark,
        [("a", day(2, 23)), ("a", day(9)), ("b", None)],
        "site string, at timestamp_ntz",
    )
    assert rows(
        find_missing_periods(readings_df, "at", "day", day(1), day(4, 6))
    ) == bag((day(1),), (day(3),))
    assert rows(
        find_missing_periods(readings_df, "at", "day", day(1), day(4, 6), ["site"])
    ) == bag(("a", day(1)), ("a", day(3)), ("b", day(1)), ("b", day(2)), ("b", day(3)))


def test_empty_period_is_not_ready(spark):
    events_df = create_local_df(
        spark, [[day(1)], [day(1, 5)], [day(3)], [day(4)], [day(4)]], "at timestamp_ntz"
    )
    readiness_df = check_period_readiness(
        events_df, "at", "day", "count(*) >= 2", day(1), day(4, 6)
    )
    assert rows(readiness_df) == bag((day(1), True), (day(2), False), (day(3), False))
