"""Real-time jobs. Each streams Parquet files from an inbox folder and returns an unstarted writer."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from tablewright.frames import conform_to_schema
from tablewright.functions.time import period_start_date, period_start
from tablewright.jobs.metrics.models import install_measures
from tablewright.jobs.raw import SCHEMAS
from tablewright.jobs.registry import job
from tablewright.plans.keyed import UpsertTable
from tablewright.quality import audits
from tablewright.quality.checks import QualityRule, below, filled
from tablewright.sources.store import Store
from tablewright.streaming.deliveries import DeliveryValidator
from tablewright.streaming.metrics import append_to_folder, closed_periods
from tablewright.streaming.streams import read_stream, with_state_partitions
from tablewright.streaming.tables import (
    KEEP_VERSIONS,
    TotalsTable,
    for_each_named_batch,
    merge_stream_into_table,
)

INSTALL_WATERMARK_DELAY = timedelta(hours=48)
HOURLY_INSTALLS_SCHEMA = "hour_start timestamp_ntz, release_version string, total_installs bigint, failed_installs bigint"

LIVE_CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_tier",
    "region",
    "status",
    "channel",
    "email",
    "updated_at",
)


@job
def stream_hourly_installs(
    spark: SparkSession,
    inbox: str,
    output: str,
    checkpoint: str,
    state_partitions: int | None = None,
) -> DataStreamWriter:
    """Write hourly install and failure counts per release once the watermark has passed the end of the hour.

    Reports with a future event time or an excessive delay are filtered out before the watermark is applied.
    Clock skew therefore cannot close a window early, and reports processed in arrival order are never late.
    `state_partitions` is fixed by the first run and defaults to the session's number of shuffle partitions.
    """
    if state_partitions is not None:
        spark = with_state_partitions(spark, state_partitions)
    delay = col("received_at") - col("install_date")
    installs = read_stream(spark, inbox, SCHEMAS["raw_installs"])
    on_time_installs = installs.filter(
        (delay >= lit(timedelta(0))) & (delay < lit(INSTALL_WATERMARK_DELAY))
    )
    hourly_counts = closed_periods(
        on_time_installs.select(
            "install_id", "install_date", "release_version", "succeeded"
        ),
        [install_measures()[name] for name in ("total_installs", "failed_installs")],
        "install_date",
        "hour",
        ["release_version"],
        lateness=INSTALL_WATERMARK_DELAY,
        distinct=True,
    )
    return append_to_folder(
        hourly_counts.withColumnRenamed("period_start", "hour_start"),
        output,
        checkpoint,
    )


def read_hourly_installs(spark: SparkSession, output: str) -> DataFrame:
    """Read the hourly windows that `stream_hourly_installs` has finalized so far."""
    return spark.read.schema(HOURLY_INSTALLS_SCHEMA).parquet(output)


def live_revenue(store: Store) -> TotalsTable:
    """Return the table of revenue per day and site, based on current orders that have a date and are not cancelled."""

    def prepare_orders(orders: DataFrame) -> DataFrame:
        valid_orders = orders.filter(
            "order_date IS NOT NULL AND NOT status <=> 'cancelled'"
        )
        return valid_orders.withColumn("order_day", period_start("order_date", "day"))

    orders = UpsertTable(store, "live_orders", ["order_id"], "updated_at")
    return TotalsTable(
        orders,
        "live_revenue",
        prepare_orders,
        by=["order_day", "site"],
        count="order_count",
        sums={"total_revenue": "amount"},
        partition=period_start_date("order_day", "month"),
    )


@job
def stream_live_revenue(
    store: Store, inbox: str, checkpoint: str, keep_versions: int = KEEP_VERSIONS
) -> DataStreamWriter:
    """Update `live_revenue` from the order stream, retracting the old amounts of corrected and cancelled orders."""
    orders = read_stream(store.spark, inbox, SCHEMAS["raw_orders"])
    changes = orders.select(
        "order_id", "site", "order_date", "status", "amount", "updated_at"
    )
    return merge_stream_into_table(
        changes, live_revenue(store), checkpoint, keep_versions
    )


def live_customers(store: Store) -> UpsertTable:
    """Return the upsert table that holds the latest record for each customer."""
    return UpsertTable(store, "live_customers", ["customer_id"], "updated_at")


@job
def stream_live_customers(
    store: Store, inbox: str, checkpoint: str, keep_versions: int = KEEP_VERSIONS
) -> DataStreamWriter:
    """Upsert customer updates into `live_customers`. Updates may be duplicated or arrive out of order."""
    updates = read_stream(store.spark, inbox, SCHEMAS["raw_customers"]).select(
        *LIVE_CUSTOMER_COLUMNS
    )
    return merge_stream_into_table(
        updates, live_customers(store), checkpoint, keep_versions
    )


def snapshot_quality_gate(store: Store) -> DeliveryValidator:
    """Return a validator that blocks snapshots with duplicate accounts or invalid MRR and reports missing plans."""
    return DeliveryValidator(
        store,
        "subscription_snapshots",
        delivery="snapshot_date",
        audits=[
            audits.unique_values("account_id", name="duplicate_accounts"),
            audits.forall(
                {"has_sound_mrr": "mrr IS NOT NULL AND mrr >= 0"}, name="bad_mrr_rows"
            ),
        ],
        rules=[
            QualityRule(
                "plan_present",
                "completeness",
                filled("plan_type"),
                warn=below(0.99),
                fail=below(0.9),
            )
        ],
    )


@job
def stream_snapshots(store: Store, inbox: str, checkpoint: str) -> DataStreamWriter:
    """Validate each incoming subscription snapshot with `snapshot_quality_gate`."""
    snapshots = read_stream(store.spark, inbox, SCHEMAS["raw_subscriptions"])
    return for_each_named_batch(
        snapshots, snapshot_quality_gate(store).admit, checkpoint
    )


def snapshot_report(store: Store) -> DataFrame:
    """Return the logged validation result of each snapshot, along with the number of rows actually published."""
    validator = snapshot_quality_gate(store)
    plan_checks = validator.checks().selectExpr(
        "snapshot_date", "batch_no", "observed AS plan_share", "check_status"
    )
    row_counts = (
        validator.published()
        .groupBy("snapshot_date")
        .agg(count("*").alias("published_rows"))
    )
    report = (
        validator.standing_verdicts()
        .join(plan_checks, ["snapshot_date", "batch_no"])
        .join(row_counts, "snapshot_date", "left")
    )
    return conform_to_schema(
        report.fillna(0, "published_rows").withColumnRenamed("passed", "published"),
        "snapshot_date date, row_count bigint, duplicate_accounts bigint, bad_mrr_rows bigint, published boolean, "
        "published_rows bigint, plan_share double, check_status string",
    )
