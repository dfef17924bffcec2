"""Models that read the stored SCD Type 2 subscription history instead of the underlying daily snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lag,
    lead,
    struct,
    when,
    zeroifnull,
)

from tablewright.frames import conform_to_schema
from tablewright.functions.expressions import explode_records, classify
from tablewright.functions.time import period_start
from tablewright.jobs.loads.feeds import load_subscription_history
from tablewright.jobs.metrics.models import movements_model
from tablewright.jobs.raw import RawTables
from tablewright.jobs.registry import job
from tablewright.jobs.shared import order_totals, create_temp_store
from tablewright.operators.staging import latest
from tablewright.plans.history import HistoryTable
from tablewright.semantic import Periods, SemanticLayer
from tablewright.session import materialize
from tablewright.sources.store import Store


def movements(history: DataFrame) -> DataFrame:
    """Return one row per account MRR movement, with its type (`movement`), timestamp and amount (`change`).

    Accounts in the first snapshot are classified as the `opening` balance, not new business. MRR that changes
    to or from null affects the known total but is neither contraction nor expansion.
    An account has at most one version per snapshot, so window partition size is bounded by the snapshot count.
    """
    account_window = Window.partitionBy("account_id").orderBy("valid_from")
    versions = history.withColumns(
        {
            "first_snapshot": history.agg(F.min("valid_from")).scalar(),
            "previous_end": lag("valid_to").over(account_window),
            "previous_mrr": lag("mrr").over(account_window),
            "next_start": lead("valid_from").over(account_window),
        }
    )
    movement_rules = [
        ("opening", "valid_from = first_snapshot"),
        ("new", "previous_end IS NULL"),
        ("returned", "previous_end < valid_from"),
        ("became_unknown", "mrr IS NULL AND previous_mrr IS NOT NULL"),
        ("became_known", "mrr IS NOT NULL AND previous_mrr IS NULL"),
        ("expansion", "mrr > previous_mrr"),
        ("contraction", "mrr < previous_mrr"),
    ]
    mrr_delta = expr(
        "zeroifnull(mrr) - IF(previous_end = valid_from, zeroifnull(previous_mrr), 0)"
    )
    churn_movement = classify([("left", "NOT next_start <=> valid_to")])
    start_event = {
        "moved_at": col("valid_from"),
        "movement": classify(movement_rules),
        "change": mrr_delta,
    }
    end_event = {
        "moved_at": col("valid_to"),
        "movement": churn_movement,
        "change": -zeroifnull("mrr"),
    }
    return versions.select(
        "account_id", explode_records([start_event, end_event])
    ).dropna(subset="movement")


@job
def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate MRR changes by month and movement type. Their running total equals each month's closing MRR."""
    history = load_subscription_history(
        RawTables(spark, data_dir), create_temp_store(spark, "subscription-history")
    )
    layer = SemanticLayer(movements_model(movements(history.read())))
    return conform_to_schema(
        layer.query(
            ["moved_accounts", "mrr_change"],
            ["movement"],
            periods=Periods("moved_at", "month"),
        ),
        "period_start timestamp_ntz, movement string, moved_accounts bigint, mrr_change decimal(28,2)",
    )


@job
def load_plan_history(load: RawTables, store: Store) -> HistoryTable:
    """Incrementally load `plan_history`, which tracks the plan of each customer's primary active account.

    The primary account has the highest MRR, with ties broken by highest id. The `owner` key wraps the customer id
    in a struct, so a snapshot containing only null customer ids still closes every other customer's current version.
    """
    snapshots = load.table("raw_subscriptions").withColumn(
        "owner", struct("customer_id")
    )
    primary_accounts = latest(
        snapshots, ["owner", "snapshot_date"], ["mrr", "account_id"]
    )
    history = HistoryTable(store, "plan_history", ["owner"])
    plans = materialize(primary_accounts.select("owner", "snapshot_date", "plan_type"))
    history.load_snapshots(plans, "snapshot_date", tracked=["plan_type"])
    return history


@job
def revenue_by_plan_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all dated orders by month and by the plan of the customer's primary account at order time.

    `subscribed` is false if the customer is unknown or had no active account at that time. See `load_plan_history`.
    """
    raw = RawTables(spark, data_dir)
    history = load_plan_history(raw, create_temp_store(spark, "plan-history"))
    owner_key = when(isnotnull("customer_id"), struct("customer_id")).alias("owner")
    orders = materialize(
        raw.orders()
        .dropna(subset="order_date")
        .select("order_id", owner_key, "order_date", "amount")
    )
    return order_totals(
        history.join_to(orders, fact_id="order_id", fact_time="order_date"),
        period_start("order_date", "month").alias("order_month"),
        isnotnull("valid_from").alias("subscribed"),
        "plan_type",
    ).drop("last_order_at")
