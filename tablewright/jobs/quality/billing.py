"""The weekly billing model and its tests against finance invoices."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions.time import (
    truncate_datetime,
    timestamp_literal,
    period_start,
)
from tablewright.jobs.raw import RawTables
from tablewright.jobs.registry import job
from tablewright.jobs.shared import invoiced_amounts, order_totals
from tablewright.quality.model_tests import (
    ExpectedRows,
    ModelTest,
    SteppedModel,
    run_model_tests,
)
from tablewright.session import materialize

TEST_RUN_TIMES = (datetime(2024, 3, 13), datetime(2024, 5, 6), datetime(2025, 1, 1))


def _aggregate_by_day_and_site(orders: DataFrame) -> DataFrame:
    totals = order_totals(
        orders, period_start("order_date", "day").alias("order_day"), "site"
    )
    return totals.select(
        "order_day", "site", "order_count", col("total_revenue").cast("decimal(38,2)")
    )


def _billing_steps(
    orders: DataFrame, in_interval: Callable[[str], Column]
) -> dict[str, DataFrame]:
    billable_orders = orders.filter(in_interval("order_date")).filter(
        "status IN ('shipped', 'completed', 'returned')"
    )
    return {
        "billable": billable_orders,
        "output": _aggregate_by_day_and_site(billable_orders),
    }


WEEKLY_BILLING = SteppedModel("weekly_billing", _billing_steps, granularity="week")


@job
def incremental_model_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the weekly billing model's intermediate step and output against invoices at three execution times."""
    raw = RawTables(spark, data_dir)
    invoices = invoiced_amounts(raw.table("ledger_entries")).withColumnRenamed(
        "amount", "invoiced"
    )
    orders = raw.orders().select("order_id", "site", "order_date", "status", "amount")
    orders = materialize(orders.join(invoices, "order_id", "left"))

    def build_test_case(run_at: datetime) -> ModelTest:
        week_start = truncate_datetime(run_at, "week")
        order_date = col("order_date")
        week_orders = orders.filter(
            (order_date >= timestamp_literal(week_start))
            & (order_date < timestamp_literal(week_start + timedelta(weeks=1)))
        )
        invoiced_orders = week_orders.dropna(subset="invoiced").withColumn(
            "amount", col("invoiced")
        )
        expected = {
            "billable": ExpectedRows(
                invoiced_orders, "billable", ["order_id", "amount"]
            ),
            "output": ExpectedRows(_aggregate_by_day_and_site(invoiced_orders)),
            "output_partial": ExpectedRows(
                _aggregate_by_day_and_site(invoiced_orders),
                columns=["order_day", "site"],
            ),
        }
        mock_inputs = {"orders": orders.drop("invoiced")}
        return ModelTest(
            f"week of {week_start.date()}",
            WEEKLY_BILLING,
            mock_inputs,
            expected,
            run_at,
        )

    return run_model_tests([build_test_case(run_at) for run_at in TEST_RUN_TIMES]).drop(
        "test_name"
    )
