"""Daily revenue, loaded incrementally by time range: scheduled runs, restatements and signal-gated runs.

Each run reads only the raw orders that can affect the days it loads; see `RawTables.orders`.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tablewright.frames import conform_to_schema
from tablewright.functions.expressions import classify
from tablewright.functions.numbers import total
from tablewright.functions.time import timestamp_literal, period_start
from tablewright.jobs.raw import BUSINESS_START, REPORTING_TIME, RawTables
from tablewright.jobs.registry import job
from tablewright.jobs.shared import invoiced_amounts, order_totals, create_temp_store
from tablewright.operators.periods import build_date_spine
from tablewright.plans.time_range import TimeRange, TimeRangeTable, in_time_ranges
from tablewright.session import materialize
from tablewright.sources.store import Store

# A day's revenue is ready to report once at least 75% of its orders are invoiced.
INVOICE_COVERAGE_CONDITION = "sum(invoiced_orders) >= 0.75 * sum(order_count)"


def daily_revenue_table(store: Store, name: str = "daily_revenue") -> TimeRangeTable:
    """Return the daily revenue table, partitioned by month because daily aggregates are small."""
    return TimeRangeTable(store, name, "order_day", partition="month")


def daily_site_revenue(
    raw: RawTables, run_at: datetime, days: Sequence[TimeRange] | None = None
) -> DataFrame:
    """Aggregate order count and revenue by site and day, limited to `days` if given."""
    orders = (
        raw.orders().dropna(subset="order_date")
        if days is None
        else raw.orders(in_time_ranges("order_date", days))
    )
    totals = order_totals(
        orders, period_start("order_date", "day").alias("order_day"), "site"
    )
    return totals.drop("last_order_at").withColumn("run_at", timestamp_literal(run_at))


@job
def run_daily_revenue(store: Store, data_dir: str, run_at: datetime) -> None:
    """Incrementally load the complete days that no earlier run has processed."""
    raw = RawTables(store.spark, data_dir, before=run_at)
    daily_revenue_table(store).fill(
        partial(daily_site_revenue, raw, run_at), BUSINESS_START, run_at
    )


@job
def backfill_daily_revenue(store: Store, data_dir: str, run_at: datetime) -> None:
    """Backfill the table's full history from the orders that arrived before `run_at`."""
    raw = RawTables(store.spark, data_dir, before=run_at)
    daily_revenue_table(store).backfill(daily_site_revenue(raw, run_at), run_at)


@job
def restate_daily_revenue(
    store: Store, data_dir: str, first_day: date, last_day: date, run_at: datetime
) -> None:
    """Recompute the days from `first_day` to `last_day`, inclusive, from all rows currently in the source."""
    days = [
        (
            datetime.combine(first_day, time()),
            datetime.combine(last_day + timedelta(days=1), time()),
        )
    ]
    daily_revenue_table(store).replace(
        daily_site_revenue(RawTables(store.spark, data_dir), run_at, days), days
    )


@job
def restate_stale_days(
    store: Store, data_dir: str, since: datetime, run_at: datetime
) -> None:
    """Recompute only the processed days that may be affected by rows arriving between `since` and `run_at`.

    A correction can change an order's date, so the days of all its versions are restated, not only the latest.
    """
    raw = RawTables(store.spark, data_dir, before=run_at)
    table = daily_revenue_table(store)
    # Materialize the IDs so that Spark has size statistics and can broadcast them if they are small enough.
    changed_ids = materialize(
        replace(raw, since=since).table("raw_orders").select("order_id").distinct()
    )
    order_days = (
        raw.table("raw_orders")
        .select("order_id", period_start("order_date", "day").alias("order_day"))
        .distinct()
    )
    stale_days = table.processed_at(
        order_days.join(changed_ids, "order_id", "left_semi"), "order_day"
    )
    table.replace(daily_site_revenue(raw, run_at, stale_days), stale_days)


@job
def run_settled_revenue(store: Store, data_dir: str, run_at: datetime) -> None:
    """Load the unprocessed days that meet the invoice coverage threshold, leaving the rest for a later run."""
    raw = RawTables(store.spark, data_dir, before=run_at)
    table = daily_revenue_table(store, "settled_revenue")
    invoiced = invoiced_amounts(raw.table("ledger_entries")).select(
        "order_id", lit(True).alias("invoiced")
    )
    daily_totals = materialize(
        raw.orders(in_time_ranges("order_date", table.pending(BUSINESS_START, run_at)))
        .join(invoiced, "order_id", "left")
        .groupBy(period_start("order_date", "day").alias("order_day"))
        .agg(
            count("*").alias("order_count"),
            total("amount").alias("total_revenue"),
            count("invoiced").alias("invoiced_orders"),
        )
    )
    ready_ranges = table.ready(
        daily_totals, INVOICE_COVERAGE_CONDITION, BUSINESS_START, run_at
    )
    table.replace(
        daily_totals.withColumn("run_at", timestamp_literal(run_at)), ready_ranges
    )


@job
def daily_revenue_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue after scheduled runs in March, May and July, each resuming from the stored table."""
    store = create_temp_store(spark, "daily-revenue")
    for month in (3, 5, 7):
        store = store.reopened()
        run_daily_revenue(store, data_dir, datetime(2024, month, 1, 6))
    return daily_revenue_table(store).read()


@job
def daily_revenue_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily revenue as of April 1, then restate five weeks to pick up late corrections."""
    store = create_temp_store(spark, "daily-revenue")
    first_day = date(2024, 3, 10)
    last_day = date(2024, 4, 14)
    backfill_daily_revenue(store, data_dir, datetime(2024, 4, 1))
    restate_daily_revenue(store, data_dir, first_day, last_day, REPORTING_TIME)
    is_restated = col("run_at") == timestamp_literal(REPORTING_TIME)
    return (
        daily_revenue_table(store)
        .read()
        .withColumn("restated", is_restated)
        .drop("run_at")
    )


@job
def daily_revenue_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily revenue as of May 1, then restate the days affected by late-arriving rows in a July run."""
    store = create_temp_store(spark, "daily-revenue")
    first_run_at = datetime(2024, 5, 1, 6)
    run_daily_revenue(store, data_dir, first_run_at)
    restate_stale_days(store, data_dir, first_run_at, REPORTING_TIME)
    return daily_revenue_table(store).read()


@job
def signal_gated_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day of the half year after runs in April and July, as `processed` with its totals or `waiting`."""
    store = create_temp_store(spark, "settled-revenue")
    for run_at in (datetime(2024, 4, 1, 6), REPORTING_TIME):
        run_settled_revenue(store, data_dir, run_at)
    days = build_date_spine(
        spark, "day", BUSINESS_START, REPORTING_TIME
    ).withColumnRenamed("period_start", "order_day")
    days = days.join(
        daily_revenue_table(store, "settled_revenue").read(), "order_day", "left"
    )
    return conform_to_schema(
        days.withColumn(
            "outcome", classify([("waiting", "run_at IS NULL")], default="processed")
        ),
        "order_day date, outcome string, run_at timestamp_ntz, order_count bigint, total_revenue decimal(28,2)",
    )
