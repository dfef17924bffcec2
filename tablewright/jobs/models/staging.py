"""Staging models that clean, key and enrich raw data for downstream models."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tablewright.frames import conform_to_schema, union_all
from tablewright.functions.expressions import is_true
from tablewright.functions.keys import hashed_key
from tablewright.functions.text import ascii_lower, clean_text
from tablewright.functions.time import delay_class, period_start_date
from tablewright.jobs.raw import RawTables
from tablewright.jobs.registry import job
from tablewright.jobs.shared import LINE_VALUE_EXPR, enrich_orders
from tablewright.sources.catalog import read_view, register_view

# Per feed: (event time column, arrival time column, on-time threshold in hours, late threshold in hours).
FRESHNESS_RULES = {
    "raw_orders": ("updated_at", "loaded_at", 1, 72),
    "raw_customers": ("updated_at", "loaded_at", 26, 168),
    "raw_installs": ("install_date", "received_at", 1, 48),
}


@job
def orders_enriched_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and read the `stg_orders_enriched` view, which joins orders to their customer and product."""
    raw = RawTables(spark, data_dir)
    enriched_orders = conform_to_schema(
        enrich_orders(raw.orders(), raw.customers(), raw.table("raw_products")),
        "order_id bigint, customer_id bigint, product_id bigint, order_date timestamp_ntz, amount decimal(18,2), "
        "customer_tier string, region string, product_type string, customer_found boolean, product_found boolean",
    )
    register_view("stg_orders_enriched", enriched_orders)
    return read_view(spark, "stg_orders_enriched")


@job
def stage_clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each customer, with normalized text, a signup timestamp and a version count."""
    raw = RawTables(spark, data_dir)
    version_counts = (
        raw.once("raw_customers", "updated_at")
        .groupBy("customer_id")
        .agg(count("*").alias("version_count"))
    )
    cleaned = raw.customers().select(
        "customer_id",
        clean_text("customer_name").alias("customer_name"),
        *[
            ascii_lower(clean_text(name)).alias(name)
            for name in ("email", "customer_tier", "status")
        ],
        col("signup_date").cast("timestamp_ntz").alias("signup_at"),
    )
    return cleaned.withColumn("is_active", is_true("status = 'active'")).join(
        version_counts, "customer_id"
    )


def get_net_sales_lines(order_lines: DataFrame) -> DataFrame:
    """Return order lines with a positive quantity and non-null price, adding their `net` value rounded to cents."""
    return order_lines.filter("quantity > 0 AND unit_price IS NOT NULL").withColumn(
        "net", F.round(expr(LINE_VALUE_EXPR), 2)
    )


@job
def embedded_shared_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate net revenue by product type and by site, sharing `get_net_sales_lines` as an ephemeral model."""
    raw = RawTables(spark, data_dir)
    sales_lines = get_net_sales_lines(raw.once("raw_order_lines"))

    def aggregate_net_revenue(
        lookup: DataFrame, join_key: str, group_col: str
    ) -> DataFrame:
        totals_by_key = sales_lines.groupBy(join_key).agg(
            count("*").alias("lines"), F.sum("net").alias("net")
        )
        return (
            totals_by_key.join(lookup, join_key, "left")
            .groupBy(
                lit(f"by_{group_col}").alias("model_name"),
                col(group_col).alias("group_name"),
            )
            .agg(F.sum("lines").alias("line_count"), F.sum("net").alias("net_revenue"))
        )

    by_product_type = aggregate_net_revenue(
        raw.table("raw_products"), "product_id", "product_type"
    )
    return by_product_type.unionByName(
        aggregate_net_revenue(raw.orders(), "order_id", "site")
    )


@job
def hashed_grain_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic surrogate key and the install attempt count for each device, release and day."""
    attempts = RawTables(spark, data_dir).once(
        "raw_installs", "device_id", "release_version", "install_date"
    )
    grain = ["device_id", "release_version", "install_day"]
    counts = (
        attempts.withColumn("install_day", period_start_date("install_date"))
        .groupBy(*grain)
        .count()
    )
    return counts.select(
        *grain,
        hashed_key(*grain).alias("grain_key"),
        col("count").alias("attempt_count"),
    )


@job
def shared_rule_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by arrival delay class for three feeds, using one rule with per-feed columns and thresholds."""
    raw = RawTables(spark, data_dir)
    classified_feeds = [
        raw.once(table, event_col, arrival_col).select(
            lit(table).alias("table_name"),
            delay_class(
                event_col,
                arrival_col,
                timedelta(hours=grace_hours),
                timedelta(hours=limit_hours),
            ).alias("delay_class"),
        )
        for table, (
            event_col,
            arrival_col,
            grace_hours,
            limit_hours,
        ) in FRESHNESS_RULES.items()
    ]
    return (
        union_all(classified_feeds)
        .groupBy("table_name", "delay_class")
        .agg(count("*").alias("row_count"))
    )
