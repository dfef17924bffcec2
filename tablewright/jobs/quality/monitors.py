"""Time series monitors for orders and feeds: volume, trends, drift, SLOs and missing intervals."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from tablewright.frames import conform_to_schema, union_all
from tablewright.functions.time import period_start_date, period_start
from tablewright.jobs.raw import BUSINESS_START, REPORTING_TIME, RawTables
from tablewright.jobs.registry import job
from tablewright.operators.joins import enrich_distinct
from tablewright.operators.periods import find_missing_periods
from tablewright.quality import monitors
from tablewright.quality.checks import (
    QualityRule,
    above,
    below,
    filled,
    condition_rate,
    run_checks,
)
from tablewright.quality.drift import detect_numeric_drift
from tablewright.quality.shifts import decompose, find_level_shifts, find_spikes

# One bin for negative amounts, ten of width 100, and one for 1000 and above.
AMOUNT_BIN_EXPR = (
    "CASE WHEN amount < 0 THEN -1 WHEN amount >= 1000 THEN 10 ELSE amount DIV 100 END"
)


@job
def check_volume_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's order count with the previous day's, failing on a drop of 40% or more."""
    daily_volume = monitors.check_volume_change(
        RawTables(spark, data_dir).orders(), "order_date", "day", max_drop=0.4
    )
    return conform_to_schema(
        daily_volume.withColumnRenamed("period_start", "order_day"),
        "order_day date, row_count bigint, previous_count bigint, change_share double, check_status string",
    )


@job
def check_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each site's daily revenue against its trailing four-week baseline."""
    orders = RawTables(spark, data_dir).orders().dropna(subset="site")
    daily_trend = monitors.check_trend(
        orders, "order_date", "day", "amount", by=["site"], lookback=28, min_history=7
    )
    return conform_to_schema(
        daily_trend.withColumnsRenamed(
            {"period_start": "order_day", "total": "revenue"}
        ),
        "site string, order_day date, revenue decimal(28,2), baseline_mean double, baseline_stddev double, "
        "z_score double, check_status string",
    )


@job
def check_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly distribution drift of amounts, sites and statuses against the first month."""
    bin_exprs = {"amount": AMOUNT_BIN_EXPR, "site": "site", "status": "status"}
    orders = RawTables(spark, data_dir).orders()
    monthly_drift = monitors.distribution_drift(
        orders, "order_date", "month", bin_exprs, warn=above(0.1)
    )
    return conform_to_schema(
        monthly_drift.withColumnRenamed("period_start", "month_start"),
        "month_start date, column_name string, row_count bigint, distance double, check_status string",
    )


@job
def check_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact month-over-month KS and Wasserstein distances for order amounts, quantities and unit prices."""
    raw = RawTables(spark, data_dir)
    orders = (
        raw.orders()
        .dropna(subset="order_date")
        .select("order_id", "order_date", "amount")
    )
    order_lines = raw.table("raw_order_lines").select(
        "order_id", "line_no", "quantity", "unit_price"
    )
    combined_df = union_all(
        [orders, enrich_distinct(order_lines, orders.drop("amount"), "order_id")],
        fill_missing=True,
    )
    monthly_drift = detect_numeric_drift(
        combined_df,
        "order_date",
        "month",
        ["amount", "quantity", "unit_price"],
        max_ks=0.1,
    )
    return conform_to_schema(
        monthly_drift.withColumnsRenamed(
            {"period_start": "month_start", "baseline_start": "baseline_month"}
        ),
        "column_name string, month_start date, baseline_month date, value_count bigint, baseline_count bigint, "
        "ks_distance double, wasserstein_distance double, check_status string",
    )


def _decompose_site_revenue(raw: RawTables) -> DataFrame:
    return decompose(
        raw.orders().dropna(subset="site"),
        "order_date",
        "amount",
        ["site"],
        min_days=7,
        penalty=5,
    )


@job
def check_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect level shifts lasting a week or more in each site's daily revenue, adjusted for weekly seasonality."""
    return conform_to_schema(
        find_level_shifts(
            _decompose_site_revenue(RawTables(spark, data_dir)), ["site"]
        ),
        "site string, segment_start date, day_count int, level decimal(28,2), shift decimal(28,2)",
    )


@job
def list_revenue_spikes(raw: RawTables) -> DataFrame:
    """Return days on which a site's revenue is not explained by weekly seasonality or a level shift."""
    return find_spikes(_decompose_site_revenue(raw))


@job
def slo_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days that met the freshness and completeness SLOs, per site and month.

    Freshness measures orders that arrived by 06:00 the next day; completeness measures non-null amounts.
    """
    orders = (
        RawTables(spark, data_dir)
        .table("raw_orders")
        .groupBy("order_id")
        .agg(
            max_by(struct("site", "order_date", "amount"), "updated_at").alias(
                "current"
            ),
            F.min("loaded_at").alias("arrived_at"),
        )
        .select("current.*", "arrived_at")
        .dropna(subset="order_date")
        .withColumn("order_day", period_start("order_date", "day"))
    )
    slo_rules = [
        QualityRule(
            "freshness",
            "timeliness",
            condition_rate("arrived_at <= order_day + INTERVAL 30 HOURS"),
            fail=below(0.95),
        ),
        QualityRule("completeness", "completeness", filled("amount"), fail=below(0.98)),
    ]
    daily_results = run_checks(orders, slo_rules, by=["site", "order_day"])
    daily_results = daily_results.withColumns(
        {
            "objective": col("rule_name"),
            "month_start": period_start_date("order_day", "month"),
        }
    )
    monthly_attainment = monitors.attainment(
        daily_results, by=["objective", "site", "month_start"], target=0.9
    )
    return monthly_attainment.withColumnsRenamed(
        {"judged": "days_judged", "met": "days_met"}
    )


@job
def missing_intervals(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the elapsed days or hours for which a feed has no rows and needs a backfill."""
    raw = RawTables(spark, data_dir)
    feeds = {
        "raw_orders": (
            raw.orders().dropna(subset="site"),
            "order_date",
            "day",
            ["site"],
        ),
        "weather_readings": (
            raw.table("weather_readings"),
            "observed_at",
            "hour",
            ["site"],
        ),
        "raw_subscriptions": (
            raw.table("raw_subscriptions"),
            "snapshot_date",
            "day",
            [],
        ),
    }
    gaps = [
        find_missing_periods(
            df, time_column, granularity, BUSINESS_START, as_of, group_columns
        ).withColumn("table_name", lit(name))
        for name, (df, time_column, granularity, group_columns) in feeds.items()
    ]
    return union_all(gaps, fill_missing=True).selectExpr(
        "table_name", "site", "period_start AS interval_start"
    )
