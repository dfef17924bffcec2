"""Load change feeds and snapshots into current-state and SCD Type 2 history tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.jobs.raw import RawTables, split_into_loads
from tablewright.jobs.registry import job
from tablewright.jobs.shared import create_temp_store
from tablewright.plans.history import HistoryTable
from tablewright.plans.keyed import UpsertTable
from tablewright.sources.store import Store

CUSTOMER_ATTRIBUTES = ("customer_tier", "region", "status", "channel")


@job
def merge_orders(load: RawTables, store: Store, batch_no: int) -> UpsertTable:
    """Upsert one batch of the order feed into `current_orders`, tagging inserted and updated rows with `batch_no`."""
    table = UpsertTable(store, "current_orders", ["order_id"], "updated_at")
    table.merge(
        load.table("raw_orders").drop("loaded_at").withColumn("batch_no", lit(batch_no))
    )
    return table


@job
def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order feed batch by batch and return the latest record for each order."""
    store = create_temp_store(spark, "current-orders")
    for batch_no, load in enumerate(split_into_loads(spark, data_dir), start=1):
        table = merge_orders(load, store, batch_no)
    return table.read()


@job
def load_customer_history(load: RawTables, store: Store) -> HistoryTable:
    """Apply one batch of the customer change feed to `customer_history`."""
    table = HistoryTable(store, "customer_history", ["customer_id"])
    changes = load.table("raw_customers").select(
        "customer_id", "updated_at", *CUSTOMER_ATTRIBUTES
    )
    table.load_changes(changes, "updated_at")
    return table


@job
def customer_history_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SCD Type 2 customer history after all loads. Versions that arrive after a newer one are ignored."""
    store = create_temp_store(spark, "customer-history")
    for load in split_into_loads(spark, data_dir):
        table = load_customer_history(load, store)
    return table.read().select(
        "customer_id", "valid_from", "valid_to", *CUSTOMER_ATTRIBUTES
    )


@job
def load_subscription_history(load: RawTables, store: Store) -> HistoryTable:
    """Apply one batch of snapshots to `subscription_history`, tracking changes to plan and MRR but not seats."""
    table = HistoryTable(store, "subscription_history", ["account_id"])
    snapshots = load.table("raw_subscriptions").drop("customer_id")
    table.load_snapshots(snapshots, "snapshot_date", tracked=["plan_type", "mrr"])
    return table


@job
def subscription_history_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SCD Type 2 subscription history after quarterly loads. Accounts missing from a snapshot are end-dated."""
    store = create_temp_store(spark, "subscription-history")
    for load in split_into_loads(spark, data_dir, cutoffs=(datetime(2024, 4, 1),)):
        table = load_subscription_history(load, store)
    return table.read().select(
        "account_id", "valid_from", "valid_to", "plan_type", "mrr", "seats"
    )
