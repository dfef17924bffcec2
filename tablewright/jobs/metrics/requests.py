"""Reporting jobs that query the semantic models by measure and dimension name."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs.metrics import models
from tablewright.jobs.raw import RawTables
from tablewright.jobs.registry import job
from tablewright.jobs.shared import create_temp_store
from tablewright.plans.publish import full_refresh
from tablewright.semantic import DistinctRollup, Periods, Rollup, SemanticLayer
from tablewright.sources.store import Store


@job
def order_measures_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten order measures, covering every measure type, by customer tier."""
    raw = RawTables(spark, data_dir)
    measures = [
        "total_orders",
        "buyer_count",
        "total_revenue",
        "avg_amount",
        "min_amount",
        "max_amount",
        "avg_order_value",
        "last_order_at",
        "last_status",
        "has_negative",
    ]
    return SemanticLayer(models.orders_model(raw), models.customers_model(raw)).query(
        measures, ["customer_tier"]
    )


@job
def filtered_order_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order measures by week and site, applying each measure's own row filters."""
    raw = RawTables(spark, data_dir)
    layer = SemanticLayer(
        models.orders_model(raw), models.products_model(raw, "lead_products")
    )
    measures = [
        "total_orders",
        "cancelled_orders",
        "completed_revenue",
        "large_tool_revenue",
    ]
    weekly = layer.query(measures, ["site"], periods=Periods("order_date", "week"))
    return weekly.withColumnRenamed("period_start", "order_week")


@job
def segment_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customers, orders and revenue for the online and retail channels, by customer segment and region."""
    raw = RawTables(spark, data_dir)
    return SemanticLayer(models.customers_model(raw), models.orders_model(raw)).query(
        ["customer_count", "total_orders", "total_revenue"],
        ["region"],
        per_segment=["active_customers", "premium_customers", "active_premium"],
        where={"channel": lambda channel: channel.isin("Online", "Retail")},
    )


@job
def revenue_by_line_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order-level measures by line product type and site, counting an order once per product type."""
    raw = RawTables(spark, data_dir)
    products = models.products_model(raw, "line_products")
    layer = SemanticLayer(models.orders_model(raw), models.lines_model(raw), products)
    return layer.query(
        ["total_orders", "total_revenue", "avg_order_value"],
        ["line_products.product_type", "site"],
    )


@job
def cross_model_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one measure each from customers, orders, lines and quotes, by customer region and channel."""
    raw = RawTables(spark, data_dir)
    layer = SemanticLayer(
        models.customers_model(raw),
        models.orders_model(raw),
        models.lines_model(raw),
        models.quotes_model(raw),
    )
    return layer.query(
        ["customer_count", "total_revenue", "total_units", "total_quotes"],
        ["region", "channel"],
    )


@job
def formatted_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines by price and discount, with currency and percent labels alongside the raw values."""
    layer = SemanticLayer(models.lines_model(RawTables(spark, data_dir)))
    line_counts = layer.query(["line_count"], ["unit_price", "discount_rate"])
    return line_counts.withColumnsRenamed(
        {"unit_price_label": "price_label", "discount_rate_label": "discount_label"}
    )


@job
def aggregate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly order measures by product type from a materialized rollup by day, site and product."""
    raw = RawTables(spark, data_dir)
    measures = [
        "total_orders",
        "total_revenue",
        "min_amount",
        "max_amount",
        "avg_amount",
        "avg_order_value",
    ]
    rollup = Rollup(
        models.orders_model(raw), measures, ["site", "product_id"], "order_date", "day"
    )
    rollup_df = full_refresh(
        create_temp_store(spark, "order-rollup"), "daily_orders", rollup.build()
    )
    layer = SemanticLayer(
        rollup.model(rollup_df), models.products_model(raw, "lead_products")
    )
    quarterly = layer.query(
        measures, ["product_type"], periods=Periods("order_date", "quarter")
    )
    return quarterly.withColumnRenamed("period_start", "order_quarter").withColumn(
        "total_revenue", quarterly.total_revenue.cast("decimal(28,2)")
    )


@job
def active_devices_rollup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices per region by week, month and quarter from materialized daily sketches."""
    reports = models.device_reports_model(RawTables(spark, data_dir))
    rollup = Rollup(reports, ["active_devices"], ["region"], "install_date", "day")
    rollup_df = full_refresh(
        create_temp_store(spark, "device-rollup"), "daily_devices", rollup.build()
    )
    periods = Periods("install_date", ["week", "month", "quarter"])
    return SemanticLayer(rollup.model(rollup_df)).query(
        ["active_devices"], ["region"], periods=periods
    )


def daily_buyers(raw: RawTables) -> DistinctRollup:
    """Define the rollup of distinct buyers by site and day."""
    return DistinctRollup(
        models.orders_model(raw), "buyer_count", ["site"], "order_date", "day"
    )


@job
def publish_daily_buyers(raw: RawTables, store: Store) -> DataFrame:
    """Publish `daily_buyers`: bitmaps of buyer IDs by day and site, used for exact distinct counts."""
    return full_refresh(store, "daily_buyers", daily_buyers(raw).build())


def buyer_activity(raw: RawTables, store: Store) -> DataFrame:
    """Count buyers by week, month and quarter, per site and across all sites. Reads only `daily_buyers`."""
    counts = daily_buyers(raw).counts(
        store.read("daily_buyers"), ["week", "month", "quarter"], [["site"], []]
    )
    buyer_exprs = [
        "distinct_ids AS buyers",
        "retained_ids AS retained_buyers",
        "new_ids AS new_buyers",
    ]
    return counts.selectExpr(
        "granularity",
        "period_start",
        "size(grouped_by) = 0 AS all_sites",
        "site",
        *buyer_exprs
    )


@job
def buyers_rollup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct, retained and new buyer counts by week, month and quarter from stored daily bitmaps."""
    raw = RawTables(spark, data_dir)
    store = create_temp_store(spark, "buyer-rollup")
    publish_daily_buyers(raw, store)
    return buyer_activity(raw, store)
