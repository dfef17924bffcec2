"""Gross margin: net revenue minus cost of goods sold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from tablewright.frames import conform_to_schema
from tablewright.functions.numbers import share, total
from tablewright.functions.time import period_start
from tablewright.jobs.models.staging import get_net_sales_lines
from tablewright.jobs.raw import RawTables
from tablewright.jobs.registry import job
from tablewright.jobs.shared import create_temp_store
from tablewright.operators.joins import enrich, enrich_distinct
from tablewright.plans.publish import full_refresh
from tablewright.quality import audits
from tablewright.sources.store import Store

_IS_CANCELLED_OR_RETURNED = "lower(trim(status)) IN ('cancelled', 'returned')"


@job
def publish_gross_margin(raw: RawTables, store: Store) -> DataFrame:
    """Publish `gross_margin` by month and product type, excluding cancelled and returned orders.

    A null cost is not treated as 0: such lines count towards `net_revenue` but not `costed_revenue`, which is the
    basis for the margin and margin rate. Lines with no matching order or product are grouped under null attributes.
    """
    raw.verify("raw_order_lines", "product_costs")
    order_month = period_start("order_date", "month").alias("order_month")
    orders = raw.orders().select(
        "order_id", order_month, expr(_IS_CANCELLED_OR_RETURNED).alias("undone")
    )
    product_types = raw.table("raw_products").select("product_id", "product_type")
    eligible_lines = enrich_distinct(
        raw.table("raw_order_lines"), orders, "order_id"
    ).filter("undone IS NOT TRUE")
    sales_lines = enrich(
        get_net_sales_lines(eligible_lines),
        product_types.join(raw.table("product_costs"), "product_id", "full"),
        "product_id",
    )
    margins = (
        sales_lines.withColumn("cost", col("quantity") * col("unit_cost"))
        .groupBy("order_month", "product_type")
        .agg(
            count("*").alias("line_count"),
            count_if(col("net") < col("cost")).alias("lines_below_cost"),
            total("net").alias("net_revenue"),
            total("IF(cost IS NULL, NULL, net)").alias("costed_revenue"),
            total("cost").alias("cost_of_goods"),
        )
        .withColumn("gross_margin", col("costed_revenue") - col("cost_of_goods"))
        .withColumn("margin_rate", share("gross_margin", "costed_revenue"))
    )
    margins = conform_to_schema(
        margins,
        "order_month timestamp_ntz, product_type string, line_count bigint, lines_below_cost bigint, "
        "net_revenue decimal(38,2), costed_revenue decimal(38,2), cost_of_goods decimal(38,2), "
        "gross_margin decimal(38,2), margin_rate double",
    )
    return full_refresh(
        store, "gross_margin", margins, [audits.not_null("net_revenue", "gross_margin")]
    )


@job
def gross_margin_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the gross margin by month and product type; see `publish_gross_margin`."""
    return publish_gross_margin(
        RawTables(spark, data_dir), create_temp_store(spark, "gross-margin")
    )
