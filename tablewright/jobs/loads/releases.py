"""Safe release workflows: write-audit-publish, dev-to-prod promotion and schema version rollout."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablewright.errors import SchemaMismatchError
from tablewright.frames import conform_to_schema
from tablewright.functions.time import period_start_date, period_start
from tablewright.jobs.raw import RawTables, split_into_loads
from tablewright.jobs.registry import job
from tablewright.jobs.shared import order_totals, create_temp_store
from tablewright.plans.environments import Environment
from tablewright.plans.publish import publish_candidates_in_order
from tablewright.plans.schema_versions import VersionedTable
from tablewright.quality import audits

MIN_MONTHLY_SUBSCRIPTION_ROWS = 100

INSTALLS_V1_SCHEMA = "install_id bigint, release_version string, succeeded boolean"
INSTALLS_V2_SCHEMA = (
    "install_id bigint, release_version string, region string, outcome string"
)
OUTCOME_EXPR = "CASE succeeded WHEN true THEN 'success' WHEN false THEN 'failure' ELSE 'unknown' END"
SUCCEEDED_EXPR = "CASE outcome WHEN 'success' THEN true WHEN 'failure' THEN false END"


@job
def audited_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run write-audit-publish on each month of subscriptions, reporting its audit results and the live version."""
    candidates = RawTables(spark, data_dir).table("raw_subscriptions")
    publish_results = publish_candidates_in_order(
        create_temp_store(spark, "monthly-subscriptions"),
        "monthly_subscriptions",
        candidates.withColumn(
            "month_start", period_start_date("snapshot_date", "month")
        ),
        candidate="month_start",
        audits=[
            audits.not_null("mrr", name="null_rows"),
            audits.accepted_range({"mrr": (0, None)}, name="range_rows"),
            audits.unique_combination(
                "account_id", "snapshot_date", name="duplicate_keys"
            ),
            audits.number_of_rows(MIN_MONTHLY_SUBSCRIPTION_ROWS),
        ],
    )
    return conform_to_schema(
        publish_results.withColumnsRenamed(
            {"passed": "published", "live_candidate": "live_month"}
        ),
        "month_start date, row_count bigint, null_rows bigint, range_rows bigint, duplicate_keys bigint, "
        "published boolean, live_month date, live_rows bigint",
    )


def customer_months(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by month for each customer present in `customers`."""
    order_month = period_start("order_date", "month").alias("order_month")
    totals = order_totals(
        orders.dropna(subset="order_date"), "customer_id", order_month
    ).drop("last_order_at")
    return totals.join(customers, "customer_id", "left_semi")


@job
def dev_to_prod_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff a dev model that includes national accounts and excludes cancelled orders against prod, then promote it."""
    raw = RawTables(spark, data_dir)
    grain = ["customer_id", "order_month"]
    orders, customers = raw.orders(), raw.customers()
    prod = Environment(create_temp_store(spark, "customer-months"), "prod")
    dev = Environment(prod.store, "dev", base=prod)

    prod.build(
        "customer_months",
        customer_months(orders, customers.filter("NOT channel <=> 'National'")),
    )
    dev_model = customer_months(orders.filter("NOT status <=> 'cancelled'"), customers)
    dev.build("customer_months", dev_model, audits.grain(*grain))
    impact = dev.impact_on(prod, "customer_months", grain)
    dev.promote_to(prod, "customer_months")
    return impact.selectExpr(
        *grain,
        "change_type",
        "old.order_count AS old_orders",
        "old.total_revenue AS old_revenue",
        "new.order_count AS new_orders",
        "new.total_revenue AS new_revenue",
    )


@job
def schema_version_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return installs as read through the v1 and v2 views after a schema change in April.

    The second-quarter batch arrives with the v2 schema and is rejected until that version is declared.
    """
    q1_raw, q2_raw = split_into_loads(spark, data_dir, cutoffs=(datetime(2024, 4, 1),))
    table = VersionedTable(
        create_temp_store(spark, "install-outcomes"), "install_outcomes"
    )
    table.declare(1, INSTALLS_V1_SCHEMA)
    table.load(
        q1_raw.once("raw_installs", "release_version", "succeeded"),
        batch_id="first quarter",
    )

    q2_installs = q2_raw.once("raw_installs", "release_version", "region", "succeeded")
    q2_installs = q2_installs.withColumn("outcome", expr(OUTCOME_EXPR)).drop(
        "succeeded"
    )
    try:
        table.load(q2_installs, batch_id="second quarter")
    except SchemaMismatchError:
        table.declare(
            2,
            INSTALLS_V2_SCHEMA,
            upgrade={"outcome": OUTCOME_EXPR},
            downgrade={"succeeded": SUCCEEDED_EXPR},
        )
        table.load(q2_installs, batch_id="second quarter")

    table.register_views()
    v1_view = spark.table(table.version_name(1)).select("install_id", "succeeded")
    joined = spark.table(table.version_name(2)).join(v1_view, "install_id")
    return conform_to_schema(
        joined, f"{INSTALLS_V2_SCHEMA}, succeeded boolean, loaded_version int"
    )
