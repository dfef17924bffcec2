"""Monthly sales models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.time import period_start
from tablewright.jobs.raw import RawTables
from tablewright.jobs.registry import job
from tablewright.jobs.shared import order_totals
from tablewright.operators.asof import join_as_of
from tablewright.operators.joins import enrich
from tablewright.operators.staging import run_sql_model

# A rank depends only on how many products sold more, so the windows for each month and product type run over
# distinct unit counts. Individual products share a window partition only when they are tied.
PRODUCT_RANK_MODEL = """
WITH monthly AS (
    SELECT CAST(trunc(CAST(order_date AS date), 'month') AS timestamp_ntz) AS order_month,
           product_id,
           sum(quantity) AS units
    FROM {lines}
    WHERE quantity >= :min_quantity AND order_date IS NOT NULL
    GROUP BY ALL
),
typed AS (
    SELECT order_month, product_id, product_type, units
    FROM monthly JOIN {products} USING (product_id)
),
levels AS (
    SELECT order_month, product_type, units,
           sum(count(*)) OVER best_first - count(*) AS ahead,
           row_number() OVER best_first AS level_no,
           sum(count(*)) OVER (PARTITION BY order_month, product_type) AS products
    FROM typed
    GROUP BY order_month, product_type, units
    WINDOW best_first AS (PARTITION BY order_month, product_type ORDER BY units DESC)
)
SELECT t.order_month, t.product_id, t.product_type, t.units,
       int(ahead + row_number() OVER ties) AS row_no,
       int(ahead + 1) AS units_rank,
       level_no AS dense_units_rank,
       coalesce(try_divide(ahead, products - 1), 0) AS rank_share
FROM typed t
JOIN levels l ON t.order_month = l.order_month AND t.product_type <=> l.product_type AND t.units = l.units
WINDOW ties AS (PARTITION BY t.order_month, t.product_type, t.units ORDER BY t.product_id)
"""


@job
def product_rank_sql_model(
    spark: SparkSession, data_dir: str, min_quantity: int = 1
) -> DataFrame:
    """Rank products by units sold within each month and product type, using a SQL model."""
    raw = RawTables(spark, data_dir)
    order_lines = raw.once("raw_order_lines", "product_id", "quantity")
    return run_sql_model(
        spark,
        PRODUCT_RANK_MODEL,
        {"min_quantity": min_quantity},
        lines=enrich(
            order_lines,
            raw.orders().select("order_id", "order_date"),
            "order_id",
            how="inner",
        ),
        products=raw.table("raw_products"),
    )


@job
def revenue_by_tier_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by the customer's tier at order time and their current tier."""
    raw = RawTables(spark, data_dir)
    tier_history = raw.table("raw_customers").selectExpr(
        "customer_id", "updated_at AS since", "customer_tier AS tier_then"
    )
    orders = join_as_of(
        raw.orders().dropna(subset="order_date"),
        tier_history,
        ["customer_id"],
        fact_id="order_id",
        fact_time="order_date",
        side_time="since",
        like=raw.table("raw_orders"),
    )
    order_month = period_start("order_date", "month").alias("order_month")
    current_tiers = raw.customers().selectExpr(
        "customer_id", "customer_tier AS tier_now"
    )
    return (
        enrich(
            order_totals(orders, "customer_id", order_month, "tier_then"),
            current_tiers,
            "customer_id",
        )
        .groupBy("order_month", "tier_then", "tier_now")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("total_revenue").cast("decimal(28,2)").alias("total_revenue"),
        )
    )
