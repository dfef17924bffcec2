"""Account data products: recurring revenue and a per-customer activity overview."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tablewright.frames import conform_to_schema
from tablewright.functions.numbers import total
from tablewright.jobs.metrics.models import subscriptions_model
from tablewright.jobs.raw import RawTables
from tablewright.jobs.registry import job
from tablewright.jobs.shared import order_totals, create_temp_store
from tablewright.plans.publish import full_refresh
from tablewright.plans.resumable import BuildStep, build_missing_tables
from tablewright.quality import audits
from tablewright.semantic import Periods, SemanticLayer
from tablewright.sources.store import Store


@job
def publish_subscription_days(raw: RawTables, store: Store) -> DataFrame:
    """Publish `subscription_days`: one row per account and day, with `snapshot_date` cast to a timestamp."""
    snapshots = raw.once("raw_subscriptions").withColumn(
        "snapshot_date", col("snapshot_date").cast("timestamp_ntz")
    )
    return full_refresh(
        store,
        "subscription_days",
        snapshots,
        audits.grain("account_id", "snapshot_date"),
    )


@job
def subscription_revenue_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MRR and ARR by plan as of each month's last snapshot."""
    snapshots = publish_subscription_days(
        RawTables(spark, data_dir), create_temp_store(spark, "subscription-revenue")
    )
    closing_metrics = SemanticLayer(subscriptions_model(snapshots)).query(
        ["active_accounts", "closing_mrr", "closing_arr", "last_snapshot_at"],
        ["plan_type"],
        periods=Periods("snapshot_at", "month"),
    )
    closing_date = F.max("last_snapshot_at").over(Window.partitionBy("period_start"))
    column_renames = {
        "period_start": "month_start",
        "closing_mrr": "total_mrr",
        "closing_arr": "total_arr",
    }
    return conform_to_schema(
        closing_metrics.withColumn("closing_date", closing_date).withColumnsRenamed(
            column_renames
        ),
        "month_start timestamp_ntz, plan_type string, closing_date date, active_accounts bigint, "
        "total_mrr decimal(28,2), total_arr decimal(28,2)",
    )


def account_overview_steps(raw: RawTables, store: Store) -> list[BuildStep]:
    """Return the build steps for three standalone per-customer aggregates and the overview that joins them.

    Aggregating before joining prevents join fan-out from inflating the totals.
    """

    def aggregate_orders() -> DataFrame:
        return order_totals(raw.orders().dropna(subset="customer_id"), "customer_id")

    def aggregate_subscriptions() -> DataFrame:
        latest_date = (
            raw.table("raw_subscriptions").agg(F.max("snapshot_date")).scalar()
        )
        latest_snapshot = raw.once("raw_subscriptions", "customer_id", "mrr").filter(
            col("snapshot_date") == latest_date
        )
        return (
            latest_snapshot.dropna(subset="customer_id")
            .groupBy("customer_id")
            .agg(total("mrr").alias("current_mrr"))
        )

    def aggregate_quotes() -> DataFrame:
        by_customer = (
            raw.table("price_quotes")
            .dropna(subset="customer_id")
            .groupBy("customer_id")
        )
        return by_customer.agg(
            count("*").alias("quote_count"),
            count_if("accepted").alias("accepted_quotes"),
        )

    aggregate_steps = [
        BuildStep("customer_orders", aggregate_orders),
        BuildStep("customer_subscriptions", aggregate_subscriptions),
        BuildStep("customer_quotes", aggregate_quotes),
    ]

    def build_overview() -> DataFrame:
        customers = raw.customers().select("customer_id", "customer_tier", "region")
        for step in aggregate_steps:
            customers = customers.join(store.read(step.name), "customer_id", "left")
        return customers.fillna(
            0,
            [
                "order_count",
                "total_revenue",
                "current_mrr",
                "quote_count",
                "accepted_quotes",
            ],
        )

    return [
        *aggregate_steps,
        BuildStep("account_overview", build_overview, audits.grain("customer_id")),
    ]


@job
def build_account_overview(raw: RawTables, store: Store, run_id: str) -> DataFrame:
    """Publish `account_overview` and its aggregates. Rerunning with the same `run_id` builds only missing tables."""
    build_missing_tables(store, account_overview_steps(raw, store), run_id)
    return store.read("account_overview")


@job
def account_overview_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's orders, subscriptions and quotes, stopping the run after one table and resuming it."""
    raw = RawTables(spark, data_dir)
    store = create_temp_store(spark, "account-overview")
    build_missing_tables(
        store, account_overview_steps(raw, store)[:1], run_id="initial"
    )
    return build_account_overview(raw, store.reopened(), run_id="initial")
