"""Business logic shared by several jobs. It is inlined into their query plans and never materialized."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tablewright.functions.numbers import total
from tablewright.operators.joins import enrich
from tablewright.session import create_scratch_folder
from tablewright.sources.catalog import create_database
from tablewright.sources.store import Store

# Customers included in sales reports. National accounts are reported elsewhere.
REPORTABLE_CUSTOMER_FILTER = (
    "status = 'Active' AND order_flag = 'Y' AND channel != 'National'"
)

# Value of an order line before rounding. A null discount rate means no discount.
LINE_VALUE_EXPR = "quantity * unit_price * (1 - coalesce(discount_rate, 0))"


def create_temp_store(spark: SparkSession, purpose: str) -> Store:
    """Create an empty store that lasts for the lifetime of the Spark application."""
    return Store(spark, create_scratch_folder(spark, purpose))


def get_or_create_temp_database(spark: SparkSession) -> str:
    """Return the name of this application's catalog database, creating it on first use."""
    name = "tablewright_" + re.sub(r"\W", "_", spark.sparkContext.applicationId)
    if not spark.catalog.databaseExists(name):
        create_database(spark, name, create_scratch_folder(spark, "warehouse"))
    return name


def order_totals(orders: DataFrame, *group_by: Column | str) -> DataFrame:
    """Compute `order_count`, `total_revenue` (null amounts count as 0) and `last_order_at` per group."""
    return orders.groupBy(*group_by).agg(
        count("*").alias("order_count"),
        total("amount").alias("total_revenue"),
        F.max("order_date").alias("last_order_at"),
    )


def invoiced_amounts(ledger: DataFrame) -> DataFrame:
    """Return the total invoiced `amount` for each order that has an invoice."""
    invoices = ledger.filter("entry_type = 'invoice' AND order_id IS NOT NULL")
    return invoices.groupBy("order_id").agg(F.sum("amount").alias("amount"))


def enrich_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add customer and lead product attributes to the orders, keeping one row per order."""
    customers = customers.selectExpr(
        "customer_id",
        "customer_tier",
        "region",
        f"{REPORTABLE_CUSTOMER_FILTER} AS reported",
    )
    orders = enrich(orders, customers, "customer_id", found="customer_found")
    return enrich(
        orders,
        products.select("product_id", "product_type"),
        "product_id",
        found="product_found",
    )
