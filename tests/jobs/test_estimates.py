"""Check that approximate results are within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right

import pytest

from tablewright.jobs.metrics.requests import active_devices_rollup_approx
from tablewright.jobs.profiles.sources import (
    source_profile_approx,
    suggest_check_thresholds,
)
from tablewright.jobs.quality.checks import check_calibrated_range
from tests.sql import connect_duckdb

CURRENT_ORDERS = "(FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)"


def approx_estimate(expected):
    return pytest.approx(expected, rel=0.05, abs=2)


def sorted_values(data_dir, column, source):
    records = connect_duckdb(data_dir).sql(f"SELECT {column} FROM {source}").fetchall()
    return sorted(value for (value,) in records if value is not None)


def assert_is_quantile(estimate, quantile, values):
    assert values[0] <= estimate <= values[-1]
    assert bisect_left(values, estimate) <= (quantile + 0.001) * len(values) + 1
    assert bisect_right(values, estimate) >= (quantile - 0.001) * len(values) - 1


def test_active_devices_are_estimated_from_stored_sketches_only(spark, data_dir):
    result_df = active_devices_rollup_approx(spark, data_dir)
    exact = {}
    for granularity in ("week", "month", "quarter"):
        counts = connect_duckdb(data_dir).sql(
            f"SELECT date_trunc('{granularity}', install_date)::TIMESTAMP, region, count(DISTINCT device_id) "
            "FROM raw_installs WHERE device_id IS NOT NULL AND install_date IS NOT NULL GROUP BY ALL"
        )
        exact |= {
            (granularity, start, region): devices
            for start, region, devices in counts.fetchall()
        }
    assert {
        row[:3]: row.active_devices for row in result_df.collect()
    } == approx_estimate(exact)
    assert not any("raw_installs" in path for path in result_df.inputFiles())


def test_approx_profile_is_within_tolerance_of_exact_counts(spark, data_dir):
    profile = source_profile_approx(spark, data_dir).collect()
    connection = connect_duckdb(data_dir)
    assert len({row[:2] for row in profile}) == len(profile) == 22
    for table, column, row_count, null_count, estimate in profile:
        exact = connection.sql(
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        ).fetchall()
        assert exact == [(row_count, row_count - null_count, approx_estimate(estimate))]
        assert 0 <= estimate <= row_count - null_count


def test_suggested_thresholds_are_quantiles(spark, data_dir):
    sources = {
        "amount": CURRENT_ORDERS,
        "unit_price": "(SELECT DISTINCT * FROM raw_order_lines)",
        "duration_ms": "(SELECT DISTINCT * FROM raw_installs)",
    }
    suggestions = suggest_check_thresholds(spark, data_dir).collect()
    assert sorted(row.column_name for row in suggestions) == sorted(sources)
    for column, value_count, *bounds in suggestions:
        values = sorted_values(data_dir, column, sources[column])
        assert value_count == len(values)
        for estimate, quantile in zip(bounds, (0.01, 0.5, 0.99), strict=True):
            if values:
                assert_is_quantile(estimate, quantile, values)
            else:
                assert estimate is None


def test_range_is_calibrated_on_earlier_orders_and_applied_to_later_orders(
    spark, data_dir
):
    baseline_amounts = sorted_values(
        data_dir, "amount", f"{CURRENT_ORDERS} WHERE order_date < '2024-04-01'"
    )
    later_orders = connect_duckdb(data_dir).sql(
        f"SELECT date_trunc('week', order_date)::DATE, list(amount) FROM {CURRENT_ORDERS} "
        "WHERE order_date >= '2024-04-01' AND amount IS NOT NULL GROUP BY 1"
    )
    amounts_by_week = dict(later_orders.fetchall())
    weeks = check_calibrated_range(spark, data_dir).collect()
    assert sorted(week.order_week for week in weeks) == sorted(amounts_by_week)
    for week in weeks:
        assert_is_quantile(week.lower_bound, 0.01, baseline_amounts)
        assert_is_quantile(week.upper_bound, 0.99, baseline_amounts)
        in_range = [
            week.lower_bound <= amount <= week.upper_bound
            for amount in amounts_by_week[week.order_week]
        ]
        assert (week.checked_rows, week.share) == (
            len(in_range),
            sum(in_range) / len(in_range),
        )
