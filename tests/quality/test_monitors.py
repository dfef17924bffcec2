import pytest

from tablewright.frames import create_local_df
from tablewright.quality import monitors
from tablewright.quality.checks import above
from tests.support import bag, day, rows


@pytest.fixture
def events(spark):
    """Return a factory that builds an events DataFrame from a mapping of January days to values."""

    def make_events_df(values_by_day):
        records = [
            ("a", day(day_of_month), value)
            for day_of_month, values in values_by_day.items()
            for value in values
        ]
        return create_local_df(
            spark,
            [*records, ("a", None, 1)],
            "site string, at timestamp_ntz, value int",
        )

    return make_events_df


def test_volume_change_fails_at_exact_threshold_and_includes_empty_days(events):
    result_df = monitors.check_volume_change(
        events({1: [0] * 100, 2: [0] * 60, 4: [0] * 50, 5: [0] * 31}), "at", "day", 0.4
    )
    assert rows(result_df, "period_start", "change_share", "check_status") == bag(
        (day(1), None, "no_data"),
        (day(2), -0.4, "fail"),
        (day(3), -1.0, "fail"),
        (day(4), None, "no_data"),
        (day(5), -0.38, "pass"),
    )


def test_trend_requires_min_history_with_nonzero_variance(events):
    events_df = events({1: [7], 2: [7], 3: [7], 4: [8], 5: [9], 6: [11], 8: [None]})
    result_df = monitors.check_trend(
        events_df, "at", "day", "value", by=["site"], lookback=3, min_history=3
    ).orderBy("period_start")
    assert [row.check_status for row in result_df.collect()] == ["no_data"] * 4 + [
        "warn",
        "warn",
        "fail",
        "pass",
    ]
    assert result_df.collect()[5].z_score == pytest.approx(3)


def test_drift_ranges_from_zero_for_identical_to_one_for_disjoint_distributions(events):
    events_df = events({1: [1, None], 2: [1, 1, None, None], 3: [1, 1, 1, 2], 4: [5]})
    drift_df = monitors.distribution_drift(
        events_df, "at", "day", {"value": "value"}, warn=above(0.5)
    )
    assert rows(drift_df, "period_start", "distance", "check_status") == bag(
        (day(2), 0.0, "pass"), (day(3), 0.5, "pass"), (day(4), 1.0, "warn")
    )
    baseline_drift_df = monitors.distribution_drift(
        events_df, "at", "day", {"even": "value % 2 = 0"}, baseline_at=day(3, 9)
    )
    assert rows(baseline_drift_df, "period_start", "distance") == bag((day(4), 0.25))


def test_coverage_counts_only_expected_keys(spark, events):
    members_df = create_local_df(
        spark, [(1, day(1)), (2, day(3)), (3, None)], "value int, joined timestamp_ntz"
    )
    activity_df = events({2: [1, 1, 2, 3, 9], 4: [2]})
    coverage_df = monitors.check_coverage_by_period(
        members_df, activity_df, "value", joined="joined", time="at", granularity="day"
    )
    assert rows(coverage_df, "period_start", "expected_keys", "covered_keys") == bag(
        (day(2), 1, 1), (day(3), 1, 0), (day(4), 2, 1)
    )


def test_attainment_excludes_periods_without_data(spark):
    results_df = create_local_df(
        spark,
        [["pass"], ["warn"], ["fail"], ["fail"], ["no_data"]],
        "check_status string",
    )
    assert rows(monitors.attainment(results_df, [], target=0.5)) == bag(
        (4, 2, 0.5, False)
    )
