"""Reconciliation tests for jobs that compute the same metric in different ways."""

from tablewright.jobs.metrics.requests import aggregate_rollup
from tablewright.jobs.metrics.series import revenue_by_segment
from tablewright.jobs.models.sales import revenue_by_tier_at_order_time
from tablewright.jobs.models.subscriptions import mrr_movements
from tablewright.jobs.products.accounts import subscription_revenue_product


def test_cumulative_mrr_movements_equal_closing_mrr(spark, awkward_tables):
    movements = mrr_movements(spark, awkward_tables).collect()
    monthly_mrr = (
        subscription_revenue_product(spark, awkward_tables)
        .groupBy("month_start")
        .sum("total_mrr")
        .collect()
    )
    assert monthly_mrr
    for month, closing_mrr in monthly_mrr:
        assert closing_mrr == sum(
            movement.mrr_change
            for movement in movements
            if movement.period_start <= month
        )


def test_dated_revenue_matches_across_join_rollup_and_history(spark, awkward_tables):
    jobs = (revenue_by_segment, aggregate_rollup, revenue_by_tier_at_order_time)
    totals = {
        job(spark, awkward_tables).selectExpr("sum(total_revenue)").first()[0]
        for job in jobs
    }
    assert len(totals) == 1 and None not in totals
