"""Models with one row per order. Each stays parallel when orders are heavily skewed toward one customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_date

from tablewright.frames import conform_to_schema
from tablewright.functions.expressions import classify
from tablewright.functions.time import period_start_date, seconds_between
from tablewright.jobs.raw import RawTables
from tablewright.jobs.registry import job
from tablewright.operators import windows
from tablewright.operators.balances import with_limited_balance
from tablewright.operators.bands import with_band
from tablewright.operators.joins import enrich

ORDER_SORT_COLUMNS = ("order_date", "order_id")


def _get_sequenceable_orders(orders: DataFrame) -> DataFrame:
    """Drop orders with a null customer ID or order date, which cannot be sequenced per customer."""
    return orders.dropna(subset=["customer_id", "order_date"])


def _apply_customer_window(
    raw: RawTables, store_input: bool, **functions: windows.WindowFunction
) -> DataFrame:
    raw_orders = _get_sequenceable_orders(raw.table("raw_orders"))
    orders = _get_sequenceable_orders(raw.orders()).select(
        "customer_id", *ORDER_SORT_COLUMNS, "amount"
    )
    return windows.over_ordered(
        orders,
        ["customer_id"],
        ORDER_SORT_COLUMNS,
        functions,
        like=raw_orders,
        store_input=store_input,
    )


@job
def order_amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order to an amount band using the thresholds in `score_bands`."""
    raw = RawTables(spark, data_dir)
    bands = raw.table("score_bands").filter("score_name = 'order_amount'")
    return with_band(
        raw.orders().select("order_id", "amount"),
        "amount",
        bands,
        label="band",
        priority="band_id",
    )


@job
def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with values from its customer's previous, next, first and last orders.

    The rows and their slice boundaries need the same columns, so they share one shuffle and nothing is materialized.
    """
    orders = _apply_customer_window(
        RawTables(spark, data_dir),
        store_input=False,
        previous_amount=windows.lag_value("amount"),
        previous_at=windows.lag_value("order_date"),
        next_order_at=windows.lead_value("order_date"),
        first_amount=windows.first("amount"),
        last_amount=windows.last("amount"),
    )
    return conform_to_schema(
        orders.withColumn(
            "seconds_since_previous", seconds_between("previous_at", "order_date")
        ),
        "order_id bigint, customer_id bigint, previous_amount decimal(18,2), seconds_since_previous bigint, "
        "next_order_at timestamp_ntz, first_amount decimal(18,2), last_amount decimal(18,2)",
    )


@job
def customer_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer's running total, trailing 30-calendar-day revenue and five-order moving average per order."""
    orders = _apply_customer_window(
        RawTables(spark, data_dir),
        store_input=True,
        running_revenue=windows.running_sum("coalesce(amount, 0)"),
        revenue_30d=windows.trailing_total(
            "amount", unix_date(period_start_date("order_date")), 30
        ),
        avg_last_5=windows.moving_mean("amount", 5),
    )
    return conform_to_schema(
        orders,
        "order_id bigint, customer_id bigint, running_revenue decimal(28,2), revenue_30d decimal(28,2), "
        "avg_last_5 decimal(28,4)",
    )


@job
def credit_hold_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve or hold each order based on its customer's remaining credit for the month.

    A held order uses no credit, so a later, smaller order may still be approved. Cancelled orders and
    orders with a null amount are skipped. A customer with no known credit limit is treated as unlimited.
    """
    raw = RawTables(spark, data_dir)
    requested_amount = expr("IF(status <=> 'cancelled', NULL, amount)").alias("claim")
    month = period_start_date("order_date", "month").alias("month")
    orders = _get_sequenceable_orders(raw.orders()).select(
        "customer_id", month, *ORDER_SORT_COLUMNS, requested_amount
    )
    balances = with_limited_balance(
        enrich(
            orders, raw.customers().select("customer_id", "credit_limit"), "customer_id"
        ),
        ["customer_id", "month"],
        ORDER_SORT_COLUMNS,
        amount="claim",
        limit="credit_limit",
    )
    decision = classify(
        [("approved", "approved"), ("held", "NOT approved")], default="skipped"
    )
    return conform_to_schema(
        balances.withColumns({"decision": decision, "credit_used": col("balance")}),
        "order_id bigint, customer_id bigint, decision string, credit_used decimal(28,2)",
    )
