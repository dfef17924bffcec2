"""Blocking audits run as standalone jobs to list their violations. An empty result means the audit passes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tablewright.frames import conform_to_schema
from tablewright.functions.numbers import total
from tablewright.functions.time import period_start_date
from tablewright.jobs.raw import RawTables
from tablewright.jobs.registry import job
from tablewright.jobs.shared import order_totals
from tablewright.operators.compare import compare_rows, summarize_diff
from tablewright.operators.joins import enrich
from tablewright.quality import audits

ORDER_CRITERIA = {
    "dated_before_update": "order_date <= updated_at",
    "amount_not_negative": "amount >= 0 OR status = 'returned'",
    "completed_has_amount": "status != 'completed' OR amount IS NOT NULL",
}

OVER_REFUNDED_QUERY = "SELECT * FROM {this_model} WHERE refunded > invoiced"


@job
def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current orders with a null customer, site, date or amount."""
    audit = audits.not_null("customer_id", "site", "order_date", "amount")
    return audit.violations(RawTables(spark, data_dir).orders()).select(
        "order_id", "null_columns"
    )


@job
def audit_unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return email addresses currently shared by more than one customer."""
    audit = audits.unique_values(
        "email", details={"first_customer_id": "min(customer_id)"}
    )
    return audit.violations(RawTables(spark, data_dir).customers()).withColumnRenamed(
        "row_count", "customer_count"
    )


@job
def audit_unique_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return combinations of device, release and day that appear in more than one install report."""
    installs = (
        RawTables(spark, data_dir)
        .table("raw_installs")
        .withColumn("install_day", period_start_date("install_date"))
    )
    return audits.unique_combination(
        "device_id", "release_version", "install_day"
    ).violations(installs)


@job
def audit_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-range discounts, quantities and prices in order lines.

    Duplicate lines produce identical violations, so the small result is deduplicated instead of the input.
    """
    audit = audits.accepted_range(
        {"discount_rate": (0, 1), "quantity": (1, None), "unit_price": (0, None)}
    )
    return conform_to_schema(
        audit.violations(RawTables(spark, data_dir).table("raw_order_lines")),
        "order_id bigint, line_no bigint, column_name string, bad_value decimal(28,4), side string",
    ).distinct()


@job
def audit_forall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order versions, including historical ones, that violate any of the `ORDER_CRITERIA`."""
    violations = audits.forall(ORDER_CRITERIA).violations(
        RawTables(spark, data_dir).table("raw_orders")
    )
    return violations.select("order_id", "updated_at", "criterion").distinct()


@job
def audit_number_of_rows(
    spark: SparkSession, data_dir: str, at_least: int = 20
) -> DataFrame:
    """Return dealer files with fewer than `at_least` lines, which suggests a truncated transfer."""
    return audits.number_of_rows(at_least).violations(
        RawTables(spark, data_dir).table("landing_lines"), ["file_name"]
    )


@job
def audit_custom_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose refunds exceed the invoiced amount, using a custom SQL audit."""
    ledger_entries = (
        RawTables(spark, data_dir).table("ledger_entries").dropna(subset="order_id")
    )
    balances = ledger_entries.groupBy("order_id").agg(
        total("IF(entry_type = 'invoice', amount, NULL)").alias("invoiced"),
        total("IF(entry_type = 'refund', -amount, NULL)").alias("refunded"),
        expr("count_if(entry_type = 'refund')").alias("refund_count"),
    )
    audit = audits.custom_audit("assert_refund_within_invoice", OVER_REFUNDED_QUERY)
    return audit.violations(balances).select(
        "order_id",
        lit(audit.name).alias("audit_name"),
        "invoiced",
        "refunded",
        "refund_count",
    )


@job
def audit_revenue_matches_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which a model that inner-joins customers fails to reconcile with source orders or revenue."""
    raw = RawTables(spark, data_dir)
    source_df = (
        raw.orders()
        .dropna(subset="order_date")
        .withColumn("order_day", period_start_date("order_date"))
    )
    matched_orders = enrich(
        source_df,
        raw.customers().select("customer_id", "customer_tier", "region"),
        "customer_id",
        how="inner",
    )
    model_df = order_totals(matched_orders, "order_day", "customer_tier", "region")
    control_totals = {
        "orders": ("order_count", "1"),
        "revenue": ("total_revenue", "amount"),
    }
    mismatched_days = audits.matches_source(
        source_df, ["order_day"], control_totals
    ).violations(model_df)
    return conform_to_schema(
        mismatched_days.withColumn(
            "difference", col("model_revenue") - col("source_revenue")
        ),
        "order_day date, model_orders bigint, source_orders bigint, model_revenue decimal(38,2), "
        "source_revenue decimal(38,2), difference decimal(38,2)",
    )


@job
def expected_rows_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fulfilled orders with their invoices on `order_id` and `amount` only."""
    raw = RawTables(spark, data_dir)
    fulfilled_orders = raw.orders().filter(
        "status IN ('shipped', 'completed', 'returned')"
    )
    invoices = raw.table("ledger_entries").filter("entry_type = 'invoice'")
    return compare_rows(fulfilled_orders, invoices, ["order_id", "amount"])


@job
def table_diff_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize changes to non-closed customers since 2024-04-01, per column."""
    old_df, new_df = (
        RawTables(spark, data_dir, before=cutoff)
        .customers()
        .filter("NOT status <=> 'Closed'")
        for cutoff in (datetime(2024, 4, 1), None)
    )
    compare_columns = [
        "email",
        "customer_tier",
        "region",
        "status",
        "channel",
        "credit_limit",
    ]
    return summarize_diff(old_df, new_df, ["customer_id"], compare_columns)
