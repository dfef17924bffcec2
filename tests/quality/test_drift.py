import math
import random
from fractions import Fraction
from itertools import pairwise

import pytest

from tablewright.frames import create_local_df
from tablewright.quality import drift
from tablewright.quality.drift import compare_distributions, detect_numeric_drift
from tests.support import bag, day, largest_task_share, rows

METRIC_COLUMNS = (
    "value_count",
    "baseline_count",
    "ks_distance",
    "ks_at",
    "wasserstein_distance",
)


def brute_force_drift_metrics(current, baseline):
    def ecdf(point, values):
        return Fraction(sum(value <= point for value in values), len(values))

    cdf_diffs = {
        point: abs(ecdf(point, current) - ecdf(point, baseline))
        for point in sorted({*current, *baseline})
    }
    wasserstein = sum(
        cdf_diffs[point] * (next_point - point)
        for point, next_point in pairwise(cdf_diffs)
    )
    return (
        len(current),
        len(baseline),
        float(max(cdf_diffs.values())),
        max(cdf_diffs, key=cdf_diffs.get),
        float(wasserstein),
    )


def run_comparison(spark, current, baseline, dtype="long", max_ks=0.1):
    dfs = [
        create_local_df(spark, zip(values), f"x {dtype}")
        for values in (current, baseline)
    ]
    return compare_distributions(*dfs, ["x"], max_ks=max_ks).first()


def test_drift_from_previous_non_empty_period_matches_brute_force(spark, large_cluster):
    rng = random.Random(2)
    records = [
        (
            site,
            day(date),
            rng.choice([None, 0, 0, 1, date]),
            None if date == 2 else rng.randint(-99, 9 * date),
        )
        for site in ("a", None)
        for date in (1, 2, 5, 9)
        for _ in range(rng.randint(40, 90))
    ]
    df = create_local_df(
        spark,
        [*records, ("a", None, 7, 7)],
        "site string, at timestamp_ntz, n int, m long",
    )
    expected = {}
    for site in ("a", None):
        for index, column in ((2, "n"), (3, "m")):
            values = {}
            for record in (
                record
                for record in records
                if record[0] == site and record[index] is not None
            ):
                values.setdefault(record[1], []).append(record[index])
            for previous, period in pairwise(values):
                expected[site, column, period, previous] = pytest.approx(
                    brute_force_drift_metrics(values[period], values[previous])
                )
    drift_df = detect_numeric_drift(
        df, "at", "day", ["n", "m"], max_ks=0.1, by=["site"]
    )
    assert {
        row[:4]: tuple(row[column] for column in METRIC_COLUMNS)
        for row in drift_df.collect()
    } == expected


def test_identical_distributions_with_different_sample_sizes_have_exactly_zero_distance(
    spark,
):
    result = run_comparison(
        spark, [0.1, 0.7, 0.7] * 7, [0.7, 0.1, 0.7, None, math.nan] * 3, "double"
    )
    assert (result.ks_distance, result.wasserstein_distance, result.baseline_count) == (
        0,
        0,
        9,
    )


def test_ks_distance_equal_to_threshold_passes(spark):
    assert (
        run_comparison(spark, [0] * 8 + [1] * 2, [0] * 7 + [1] * 3).check_status
        == "pass"
    )
    assert (
        run_comparison(spark, [0] * 81 + [1] * 19, [0] * 7 + [1] * 3).check_status
        == "warn"
    )


def test_extreme_values_do_not_overflow_and_all_null_baseline_returns_no_row(spark):
    assert (
        run_comparison(spark, [-(2**63)], [2**63 - 1]).wasserstein_distance == 2.0**64
    )
    assert run_comparison(spark, [1], [None]) is None


def test_wasserstein_distance_equals_shift_and_window_is_split_across_tasks(
    spark, large_cluster, monkeypatch
):
    window_dfs, over_ordered = [], drift.over_ordered

    def over_ordered_spy(*args, **kwargs):
        window_dfs.append(over_ordered(*args, **kwargs))
        return window_dfs[-1]

    monkeypatch.setattr(drift, "over_ordered", over_ordered_spy)
    drift_df = compare_distributions(
        spark.range(500, 20_500), spark.range(20_000), ["id"], max_ks=0.1
    )
    assert rows(drift_df, *METRIC_COLUMNS) == bag((20_000, 20_000, 0.025, 499, 500))
    assert largest_task_share(window_dfs[0]) < 0.15
