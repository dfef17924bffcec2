"""Publish orders to consumers as partitioned and clustered tables, catalog entries and output ports."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    count,
    count_distinct,
    lit,
    nullif,
    regexp_extract,
    shiftleft,
)

from tablewright.errors import AuditFailedError
from tablewright.frames import union_all
from tablewright.functions.numbers import total
from tablewright.functions.time import period_start_date
from tablewright.jobs.raw import RawTables
from tablewright.jobs.registry import job
from tablewright.jobs.shared import get_or_create_temp_database, create_temp_store
from tablewright.operators.clustering import cluster_by_hilbert_curve
from tablewright.plans.publish import full_refresh
from tablewright.plans.serving import refresh_served_table
from tablewright.quality import audits
from tablewright.sources.catalog import TableDocumentation, refresh_managed_table
from tablewright.sources.ports import export, read_port
from tablewright.sources.store import Store

ORDER_EXPORT_FORMATS = ("parquet", "csv", "json")
ORDER_EXPORT_SCHEMA = (
    "order_id bigint, order_date timestamp_ntz, amount decimal(18,2), note string"
)

LOOKUP_KEYS = ("customer_id", "order_date")

# Data skipping is ineffective with fewer files, so small tables also target this count unless the files would be tiny.
_FEWEST_FILES, _FEWEST_ROWS_PER_FILE = 64, 64

# Example analyst query that accesses the served orders by catalog name only.
ANALYSTS_QUERY = """
SELECT CAST(trunc(CAST(order_date AS date), 'month') AS timestamp_ntz) AS order_month, site,
       count(*) AS order_count, coalesce(sum(amount), 0) AS total_revenue
FROM IDENTIFIER(:name)
GROUP BY ALL
"""

OPEN_ORDERS_DOCS = TableDocumentation(
    description="Orders that have been placed or shipped but not completed, cancelled or returned.",
    owner="order-operations",
    grain=("order_id",),
    tags=("orders", "operations"),
    columns={
        "order_id": "The order.",
        "customer_id": "The buyer, who may be unknown to the customer system.",
        "order_date": "When the order was placed, in UTC.",
        "status": "Either placed or shipped.",
        "amount": "The order's net total.",
    },
)


@job
def publish_orders_by_month(raw: RawTables, store: Store) -> DataFrame:
    """Publish current orders, partitioned by month for partition pruning and clustered by customer for data skipping."""
    orders = raw.orders().withColumn(
        "order_month", period_start_date("order_date", "month")
    )
    return full_refresh(
        store,
        "orders",
        orders,
        partition_by="order_month",
        cluster_by=["customer_id", "order_id"],
    )


@job
def partitioned_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, customer count and revenue per month and site from the partitioned table."""
    published_df = publish_orders_by_month(
        RawTables(spark, data_dir), create_temp_store(spark, "orders-by-month")
    )
    return published_df.groupBy("order_month", "site").agg(
        count("*").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        total("amount").alias("total_revenue"),
    )


@job
def publish_orders_for_lookup(
    raw: RawTables, store: Store, rows_per_file: int = 2_000_000
) -> DataFrame:
    """Publish current orders clustered by customer and order date, so lookups on either key skip most files."""
    raw_orders = raw.table("raw_orders")
    (order_count,) = raw_orders.agg(approx_count_distinct("order_id")).first()
    num_files = max(
        math.ceil(order_count / rows_per_file),
        min(_FEWEST_FILES, order_count // _FEWEST_ROWS_PER_FILE),
        1,
    )
    return full_refresh(
        store,
        "orders_for_lookup",
        cluster_by_hilbert_curve(
            raw.orders(), LOOKUP_KEYS, "order_id", num_files, like=raw_orders
        ),
    )


@job
def two_key_clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its file number in the table clustered by customer and order date."""
    published_df = publish_orders_for_lookup(
        RawTables(spark, data_dir), create_temp_store(spark, "orders-for-lookup")
    )
    # Spark file names contain the task's partition ID and a counter, since one task can write multiple files.
    partition_id, file_counter = (
        regexp_extract("_metadata.file_name", r"part-(\d+)-.*c(\d+)\.", group).cast(
            "long"
        )
        for group in (1, 2)
    )
    return published_df.select(
        "order_id",
        *LOOKUP_KEYS,
        "amount",
        (shiftleft(file_counter, 32) + partition_id).alias("file_no"),
    )


@job
def refresh_open_orders(raw: RawTables, table: str) -> DataFrame:
    """Rebuild the open orders catalog table, including its documentation."""
    open_orders = (
        raw.orders()
        .filter("status IN ('placed', 'shipped')")
        .select(*OPEN_ORDERS_DOCS.columns)
    )
    return refresh_managed_table(table, open_orders, OPEN_ORDERS_DOCS)


@job
def managed_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the open orders catalog table as of April 1, then run a full refresh and return the result."""
    database = get_or_create_temp_database(spark)
    refresh_open_orders(
        RawTables(spark, data_dir, before=datetime(2024, 4, 1)),
        f"{database}.open_orders",
    )
    return refresh_open_orders(RawTables(spark, data_dir), f"{database}.open_orders")


@job
def export_orders(raw: RawTables, store: Store) -> dict[str, str]:
    """Export current orders to every output port. Empty notes become null because CSV cannot distinguish the two."""
    orders = raw.orders().select(
        "order_id", "order_date", "amount", nullif("note", lit("")).alias("note")
    )
    return export(store, "orders", orders, ORDER_EXPORT_FORMATS)


@job
def export_output_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export orders and return the rows read back from each output port."""
    store = create_temp_store(spark, "order-ports")
    export_orders(RawTables(spark, data_dir), store)
    dfs_by_port = {
        port: read_port(store, "orders", port, ORDER_EXPORT_SCHEMA)
        for port in ORDER_EXPORT_FORMATS
    }
    return union_all(
        df.select(lit(port).alias("port"), "*") for port, df in dfs_by_port.items()
    )


def publish_orders_if_unique(
    store: Store, orders: DataFrame, catalog_name: str
) -> bool:
    """Publish `orders` under `catalog_name` if `order_id` is unique. Return whether they were published."""
    try:
        refresh_served_table(
            store,
            "served_orders",
            orders,
            [audits.unique_values("order_id")],
            catalog_name,
        )
    except AuditFailedError:
        return False
    return True


@job
def published_sql_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query one catalog name from a separate session after each of three builds: valid, invalid, then valid."""
    store = create_temp_store(spark, "served-orders")
    catalog_name = f"{get_or_create_temp_database(spark)}.current_orders"
    candidate_dfs = [
        RawTables(spark, data_dir, before=datetime(2024, 3, 1)).orders(),
        RawTables(spark, data_dir, before=datetime(2024, 5, 1)).table("raw_orders"),
        RawTables(spark, data_dir).orders(),
    ]
    analyst_session, results = spark.newSession(), []
    for attempt_no, orders in enumerate(candidate_dfs, start=1):
        published = publish_orders_if_unique(store, orders, catalog_name)
        result_df = store.read(
            store.write(
                "analysts_answer",
                analyst_session.sql(ANALYSTS_QUERY, {"name": catalog_name}),
            )
        )
        results.append(
            result_df.withColumns(
                {"offer_no": lit(attempt_no), "published": lit(published)}
            )
        )
    return union_all(results).select(
        "offer_no", "order_month", "site", "published", "order_count", "total_revenue"
    )
