"""Time series metrics built on the semantic models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lead

from tablewright.functions.time import GRANULARITIES, date_literal, period_start_date
from tablewright.jobs.metrics import models
from tablewright.jobs.raw import RawTables
from tablewright.jobs.registry import job
from tablewright.operators.staging import get_earliest
from tablewright.semantic import Measure, On, Periods, Ratio, SemanticLayer

# Also matches status values with different casing or leading and trailing spaces.
PROPOSED_ACTIVE_FILTER = "trim(status) ILIKE 'active'"


@job
def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and order count by customer tier and region."""
    raw = RawTables(spark, data_dir)
    layer = SemanticLayer(models.orders_model(raw), models.customers_model(raw))
    series = layer.metric(models.REVENUE_BY_SEGMENT, beside=["total_orders"])
    return series.withColumnRenamed("total_orders", "order_count")


@job
def segment_definition_impact(
    spark: SparkSession, data_dir: str, proposed: str = PROPOSED_ACTIVE_FILTER
) -> DataFrame:
    """Compare the monthly revenue of `active_customers` under the current and `proposed` segment definitions.

    Redefining a segment affects every downstream consumer, so review the impact before releasing the change.
    """
    raw = RawTables(spark, data_dir)
    customers = models.customers_model(raw)
    current_filter = customers.segments["active_customers"].condition
    measures = [
        Measure(
            "current_revenue",
            "sum",
            "amount",
            filters=[On("customers", current_filter)],
            default=0,
        ),
        Measure(
            "proposed_revenue",
            "sum",
            "amount",
            filters=[On("customers", proposed)],
            default=0,
        ),
        Measure(
            "shift",
            "number",
            "proposed_revenue - current_revenue",
            inputs=["proposed_revenue", "current_revenue"],
        ),
        Measure("relative_shift", "number", behavior=Ratio("shift", "current_revenue")),
    ]
    layer = SemanticLayer(models.orders_model(raw).with_measures(measures), customers)
    return layer.query(
        [measure.name for measure in measures],
        ["region"],
        periods=Periods("order_date", "month"),
    )


@job
def revenue_at_each_granularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders, buyers and revenue by hour, day, week, month, quarter and year in a single pass."""
    layer = SemanticLayer(models.orders_model(RawTables(spark, data_dir)))
    return layer.query(
        ["total_orders", "buyer_count", "total_revenue"],
        periods=Periods("order_date", GRANULARITIES),
    )


@job
def installation_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly failure rate of finished installs by release and device type."""
    layer = SemanticLayer(models.installs_model(RawTables(spark, data_dir)))
    counts = ["failed_installs", "finished_installs"]
    series = layer.metric(models.INSTALLATION_FAILURE_RATE, beside=counts)
    return series.select(
        "period_start", "release_version", "device_type", *counts, "failure_rate"
    )


@job
def signups_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly signups by the channel on each customer's earliest record."""
    first_versions = get_earliest(
        RawTables(spark, data_dir).table("raw_customers"),
        ["customer_id"],
        ["updated_at"],
    )
    return SemanticLayer(models.signups_model(first_versions)).metric(
        models.SIGNUPS_BY_CHANNEL
    )


@job
def stock_flow_ratio_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute additive (flow), semi-additive (stock) and ratio subscription measures by week and plan."""
    snapshots = RawTables(spark, data_dir).once("raw_subscriptions", "plan_type", "mrr")
    return SemanticLayer(models.subscriptions_model(snapshots)).query(
        [
            "account_days",
            "opening_mrr",
            "closing_mrr",
            "paying_accounts",
            "mrr_per_account",
        ],
        ["plan_type"],
        periods=Periods("snapshot_at", "week"),
    )


def monthly_renewals(snapshots: DataFrame) -> DataFrame:
    """Return the accounts in each month's last snapshot, flagged as `churned` if missing from the next month's.

    The last snapshot date of each calendar month is collected first so that the scan can prune all other
    snapshots. The window then processes only one row per account and month.
    """
    month = period_start_date("snapshot_date", "month")
    month_ends = [
        day for _, day in snapshots.groupBy(month).agg(F.max("snapshot_date")).collect()
    ]
    accounts = (
        snapshots.drop("seats")
        .filter(col("snapshot_date").isin(list(map(date_literal, month_ends))))
        .distinct()
    )

    next_month = add_months(month, 1)
    next_active_month = lead(month).over(
        Window.partitionBy("account_id").orderBy("snapshot_date")
    )
    renewals = accounts.withColumns(
        {
            "churned": ~next_active_month.eqNullSafe(next_month),
            "renewal_month": next_month.cast("timestamp_ntz"),
        }
    )
    return renewals.filter(
        next_month.isin([date_literal(day.replace(day=1)) for day in month_ends])
    )


@job
def churn_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly subscription churn rate and churned MRR by plan and customer tier."""
    raw = RawTables(spark, data_dir)
    renewals = models.renewals_model(monthly_renewals(raw.table("raw_subscriptions")))
    counts = ["opening_accounts", "churned_accounts"]
    series = SemanticLayer(renewals, models.customers_model(raw)).metric(
        models.CHURN_RATE, [*counts, "churned_mrr"]
    )
    return series.select(
        "period_start",
        "plan_type",
        "customer_tier",
        *counts,
        "churn_rate",
        "churned_mrr"
    )
