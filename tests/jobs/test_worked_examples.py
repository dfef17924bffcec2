"""Test jobs on small inputs, with expected results calculated by hand from each job's requirements."""

from datetime import date, datetime
from decimal import Decimal

from tablewright.jobs.loads.revenue import daily_revenue_late_data
from tablewright.jobs.metrics.series import segment_definition_impact
from tablewright.jobs.models.subscriptions import (
    mrr_movements,
    revenue_by_plan_at_order_time,
)
from tablewright.jobs.profiles.sources import discovered_join_keys
from tablewright.jobs.quality.audits import audit_number_of_rows
from tablewright.jobs.quality.checks import (
    check_calibrated_range,
    check_key_types,
    check_statistic_rules,
)
from tests.awkward import write_tables
from tests.support import bag, day, rows


def make_order(order_id, amount, placed_at=day(1), **overrides):
    """Build an order record whose update and load timestamps default to the order date."""
    timestamps = dict.fromkeys(["updated_at", "loaded_at"], placed_at or day(1))
    return {
        "order_id": order_id,
        "amount": amount and Decimal(amount),
        "order_date": placed_at,
        **timestamps,
        **overrides,
    }


def customer(customer_id, **overrides):
    return {
        "customer_id": customer_id,
        "updated_at": day(1),
        "loaded_at": day(1),
        **overrides,
    }


def account(account_id, mrr_by_day, **overrides):
    """Build an account's snapshot rows for the given days of January."""
    return [
        {
            "account_id": account_id,
            "snapshot_date": date(2024, 1, day_of_month),
            "mrr": mrr and Decimal(mrr),
            **overrides,
        }
        for day_of_month, mrr in mrr_by_day.items()
    ]


def test_revenue_by_plan_uses_all_accounts_and_keeps_all_dated_orders(spark, tmp_path):
    accounts = [
        *account(1, {2: 50, 3: 50}, customer_id=7, plan_type="pro"),
        *account(2, {3: 10, 4: 10}, customer_id=7, plan_type="lite"),
        *account(3, {5: 99}, plan_type="enterprise"),
    ]
    orders = [
        make_order(i, 10 ** (i - 1), day(i, 12), customer_id=7) for i in range(1, 6)
    ]
    orders += [
        make_order(6, 2, day(3), customer_id=8),
        make_order(7, 4, day(5)),
        make_order(8, 999, None, customer_id=7),
    ]
    result = revenue_by_plan_at_order_time(
        spark, write_tables(tmp_path, raw_orders=orders, raw_subscriptions=accounts)
    )
    expected = bag(
        (True, "pro", 2, 110), (True, "lite", 1, 1000), (False, None, 4, 10_007)
    )
    assert rows(result.drop("order_month")) == expected


def test_opening_balance_and_null_mrr_are_not_counted_as_growth_or_churn(
    spark, tmp_path
):
    accounts = [
        *account(1, {1: 100, 2: None, 3: 100, 4: 130}),
        *account(2, {1: 40, 3: 50, 4: 45}),
        *account(3, {4: 7}),
    ]
    result = mrr_movements(spark, write_tables(tmp_path, raw_subscriptions=accounts))
    assert dict(result.select("movement", "mrr_change").collect()) == {
        "opening": 140,
        "new": 7,
        "left": -40,
        "returned": 50,
        "became_unknown": -100,
        "became_known": 100,
        "expansion": 30,
        "contraction": -5,
    }


def test_discovers_join_keys_for_order_lines_and_subscriptions(spark, tmp_path):
    tables = {
        "raw_orders": [make_order(1, 5)],
        "raw_order_lines": [
            {"order_id": order_id, "line_no": i, "product_id": 3}
            for i, order_id in enumerate([1, 1, 1, 2])
        ],
        "raw_products": [{"product_id": 3, "product_name": "saw"}],
        "raw_subscriptions": account(1, {1: 5, 2: 5}, customer_id=7),
        "raw_customers": [customer(7)],
    }
    assert rows(
        discovered_join_keys(spark, write_tables(tmp_path, **tables)).filter(
            "match_rate > 0"
        )
    ) == bag(
        ("order_id", "lines", "orders", 0.75, 1, "many_to_one"),
        ("product_id", "lines", "products", 1.0, 1, "many_to_one"),
        ("customer_id", "subscriptions", "customers", 1.0, 1, "many_to_one"),
    )


def test_statistic_rules_ignore_nulls_and_allow_values_equal_to_threshold(
    spark, tmp_path
):
    orders = [
        make_order(i, amount, customer_id=i % 2)
        for i, amount in enumerate([100, 100, 140, 140, *[None] * 6])
    ]
    result = check_statistic_rules(spark, write_tables(tmp_path, raw_orders=orders))
    assert rows(
        result.selectExpr("rule_name", "round(observed, 2)", "check_status")
    ) == bag(
        ("row_count", 10, "warn"),
        ("buyer_count", 2, "warn"),
        ("mean_amount", None, "no_data"),
        ("median_amount", 120, "pass"),
        ("amount_stddev", 23.09, "pass"),
    )


def test_late_correction_restates_old_and_new_order_dates(spark, tmp_path):
    may, june, july = (datetime(2024, month, 1, 6) for month in (5, 6, 7))
    orders = [
        make_order(1, 10, day(1)),
        make_order(2, 20, day(2)),
        make_order(3, 30, day(2)),
    ]
    orders.append(make_order(3, 35, day(3), updated_at=june, loaded_at=june))
    result = daily_revenue_late_data(spark, write_tables(tmp_path, raw_orders=orders))
    expected = bag((day(1), 10, may), (day(2), 20, july), (day(3), 35, july))
    assert rows(result, "order_day", "total_revenue", "run_at") == expected


def test_lenient_segment_includes_revenue_from_unnormalized_statuses(spark, tmp_path):
    customers = [
        customer(i, status=status)
        for i, status in enumerate(["Active", " ACTIVE", "Closed"])
    ]
    orders = [
        make_order(i, amount, customer_id=i) for i, amount in enumerate([200, 50, 999])
    ]
    result = segment_definition_impact(
        spark, write_tables(tmp_path, raw_orders=orders, raw_customers=customers)
    )
    assert rows(result) == bag((day(1), None, 200, 250, 50, Decimal("0.25")))


def test_row_count_audit_flags_files_under_twenty_lines(spark, tmp_path):
    lines = [
        {"file_name": f"{size}.csv", "line_no": i + 1}
        for size in (19, 20)
        for i in range(size)
    ]
    assert rows(
        audit_number_of_rows(spark, write_tables(tmp_path, landing_lines=lines))
    ) == bag(("19.csv", 19))


def test_keys_count_as_numeric_only_if_they_fit_their_type(spark, tmp_path):
    customers = [
        customer(i, site=site, customer_no="7")
        for i, site in enumerate(["0012", "99999", "1a", None])
    ]
    result = check_key_types(spark, write_tables(tmp_path, raw_customers=customers))
    assert rows(result.drop("month_start")) == bag(
        ("site", 3, 1, "warn"), ("customer_no", 4, 4, "pass")
    )


def test_later_weeks_are_checked_against_range_calibrated_on_earlier_amounts(
    spark, tmp_path
):
    orders = [make_order(i, 10 + i % 2 * 10) for i in range(50)]
    orders += [
        make_order(50 + i, amount, datetime(2024, 4, 2))
        for i, amount in enumerate([10, 15, 20, 21])
    ]
    result = check_calibrated_range(spark, write_tables(tmp_path, raw_orders=orders))
    assert rows(result) == bag((date(2024, 4, 1), 10, 20, 4, 0.75, "fail"))
