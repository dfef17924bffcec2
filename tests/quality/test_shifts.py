import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from itertools import pairwise
from statistics import median_low

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.errors import DeclarationError
from tablewright.frames import create_local_df
from tablewright.jobs.quality.monitors import check_level_shifts
from tablewright.jobs.raw import RawTables
from tablewright.quality.shifts import (
    find_change_points,
    decompose,
    find_level_shifts,
    find_spikes,
)
from tests.support import bag, rows

START = datetime(2024, 1, 1, 12)


def enumerate_splits(start, length, min_segment_length):
    yield (start,)
    for next_start in range(
        start + min_segment_length, length - min_segment_length + 1
    ):
        yield from (
            (start, *rest)
            for rest in enumerate_splits(next_start, length, min_segment_length)
        )


def total_absolute_deviation(values):
    level = median_low(values)
    return sum(abs(value - level) for value in values)


def reference_segments(daily_totals, last_date):
    """Yield the expected segments of one daily series, using dynamic programming over its suffixes."""
    days = [
        min(daily_totals) + timedelta(offset)
        for offset in range((last_date - min(daily_totals)).days + 1)
    ]
    series = [daily_totals.get(day, 0) for day in days]
    deseasonalized = [
        value - median_low(series[i % 7 :: 7]) for i, value in enumerate(series)
    ]
    penalty = 5 * median_low(
        [abs(prev - curr) for prev, curr in pairwise(deseasonalized) if prev != curr]
        or [0]
    )

    @cache
    def find_optimal_split(start):
        candidates = [
            (total_absolute_deviation(deseasonalized[start:]) + penalty, 1, (start,))
        ]
        for end in range(start + 7, len(deseasonalized) - 6):
            cost, count, starts = find_optimal_split(end)
            candidates.append(
                (
                    cost
                    + total_absolute_deviation(deseasonalized[start:end])
                    + penalty,
                    count + 1,
                    (start, *starts),
                )
            )
        return min(candidates)

    previous_level = None
    for start, end in pairwise([*find_optimal_split(0)[2], len(deseasonalized)]):
        level = median_low(deseasonalized[start:end])
        yield days[start], end - start, level, (
            None if previous_level is None else level - previous_level
        )
        previous_level = level


def make_series_df(spark, **amounts_by_site):
    records = [
        (site, START + timedelta(i), value)
        for site, amounts in amounts_by_site.items()
        for i, value in enumerate(amounts)
    ]
    return create_local_df(spark, records, "site string, at timestamp_ntz, amount long")


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.integers(-3, 3), min_size=1, max_size=12),
    st.integers(1, 4),
    st.integers(0, 5),
    st.sampled_from([1, 10**15, 10**25]),
)
def test_change_points_match_brute_force_including_tie_breaks(
    values, min_segment_length, penalty, scale
):
    values, penalty = [value * scale for value in values], penalty * scale

    def sort_key(starts):
        cost = sum(
            total_absolute_deviation(values[start:end]) + penalty
            for start, end in pairwise([*starts, len(values)])
        )
        return cost, len(starts), starts

    assert tuple(find_change_points(values, min_segment_length, penalty)) == min(
        enumerate_splits(0, len(values), min_segment_length), key=sort_key
    )


def test_detects_injected_level_shift_and_ignores_spikes_and_seasonality(spark):
    rng = random.Random(4)
    baseline = [1000 - 700 * (i % 7 >= 5) + rng.randint(-20, 20) for i in range(140)]
    shifted = [amount + 150 * (i >= 101) for i, amount in enumerate(baseline)]
    spiked = [amount + 50_000 * (i == 60) for i, amount in enumerate(baseline)]
    decomposed_df = decompose(
        make_series_df(spark, shifted=shifted, spiked=spiked), "at", "amount", ["site"]
    )

    (segment,) = (
        find_level_shifts(decomposed_df, ["site"]).dropna(subset="shift").collect()
    )
    assert (segment.site, segment.segment_start, segment.day_count) == (
        "shifted",
        (START + timedelta(101)).date(),
        39,
    )
    assert 130 < segment.shift < 170
    assert rows(find_spikes(decomposed_df), "site", "day") == bag(
        ("spiked", (START + timedelta(60)).date())
    )
    assert decomposed_df.filter("total != seasonal + level + remainder").isEmpty()


def test_inactive_site_shifts_down_and_short_series_has_one_segment(spark):
    sales_df = make_series_df(
        spark,
        silent=[100, 101, 103] * 14,
        open=[5] * 56,
        new=[None] * 50 + [1, 90, 1, 90, 1, 1],
    ).dropna()
    segments_df = find_level_shifts(
        decompose(sales_df, "at", "amount", ["site"]), ["site"]
    )
    expected = [
        ("silent", 42, None),
        ("silent", 14, -101),
        ("open", 56, None),
        ("new", 6, None),
    ]
    assert rows(segments_df, "site", "day_count", "shift") == bag(*expected)


def test_grouping_key_is_optional_and_floating_point_values_are_rejected(spark):
    sales_df = make_series_df(spark, only=[1, 2] * 15 + [50, 51] * 5)
    assert rows(
        find_level_shifts(decompose(sales_df, "at", "amount")), "day_count"
    ) == bag((30,), (10,))
    with pytest.raises(DeclarationError):
        decompose(sales_df, "at", "double(amount)")


def test_site_level_shifts_match_reference_implementation(spark, data_dir):
    totals_by_site = defaultdict(lambda: defaultdict(Decimal))
    for order in (
        RawTables(spark, data_dir)
        .orders()
        .dropna(subset=["site", "order_date"])
        .toArrow()
        .to_pylist()
    ):
        totals_by_site[order["site"]][order["order_date"].date()] += (
            order["amount"] or 0
        )
    last_date = max(map(max, totals_by_site.values()), default=None)
    expected = [
        (site, *segment)
        for site, daily_totals in totals_by_site.items()
        for segment in reference_segments(daily_totals, last_date)
    ]
    assert rows(check_level_shifts(spark, data_dir)) == bag(*expected)
