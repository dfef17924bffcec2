"""Non-blocking checks covering the eight data quality dimensions."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    stddev_samp,
    struct,
    when,
)

from tablewright.frames import conform_to_schema, union_all
from tablewright.functions.time import (
    timestamp_literal,
    period_start_date,
    period_start,
)
from tablewright.jobs.raw import (
    ARRIVAL_COLUMNS,
    BUSINESS_START,
    REPORTING_TIME,
    ROW_KEYS,
    RawTables,
)
from tablewright.jobs.registry import job
from tablewright.jobs.shared import LINE_VALUE_EXPR, invoiced_amounts, create_temp_store
from tablewright.operators.joins import find_orphan_keys
from tablewright.operators.periods import build_date_spine
from tablewright.operators.profiling import suggest_bounds
from tablewright.quality import checks
from tablewright.quality.checks import (
    QualityRule,
    above,
    below,
    outside,
    record_results,
    run_checks,
)
from tablewright.quality.monitors import check_coverage_by_period
from tablewright.session import materialize
from tablewright.sources.store import Store

ONE_CENT = Decimal("0.01")
ORDER_STATUSES = ("placed", "shipped", "completed", "cancelled", "returned")
DEVICE_TYPES = ("phone", "tablet", "laptop", "kiosk", "scanner")

CUSTOMER_FORMATS = {
    "email": r"[A-Za-z0-9._+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "site": r"[0-9]{1,4}",
    "customer_no": r"[0-9]{1,7}",
    "order_flag": r"[YN]",
}

NUMERIC_KEYS = {"site": "smallint", "customer_no": "int"}


@job
def monitor_orders(raw: RawTables, store: Store, run_at: datetime) -> DataFrame:
    """Run one rule per quality dimension on orders and append the results to `order_check_history`."""

    def make_rule(
        name: str, dimension: str, metric: checks.Metric, **options
    ) -> QualityRule:
        return QualityRule(
            name, dimension, metric, warn=below(0.995), fail=below(0.98), **options
        )

    orders = raw.orders()
    customer_match_rate = checks.key_match_rate(
        raw.table("raw_customers"), "customer_id"
    )
    invoice_agreement_rate = checks.agreement_rate(
        invoiced_amounts(raw.table("ledger_entries")), ["order_id"], "amount", ONE_CENT
    )
    order_rules = [
        make_rule(
            "amount_as_invoiced", "accuracy", invoice_agreement_rate, severity="high"
        ),
        make_rule(
            "customer_present",
            "completeness",
            checks.filled("customer_id"),
            severity="high",
        ),
        make_rule(
            "amount_not_negative",
            "validity",
            checks.condition_rate("amount >= 0"),
            filter="amount IS NOT NULL",
        ),
        make_rule(
            "status_on_list",
            "conformity",
            checks.condition_rate(col("status").isin(*ORDER_STATUSES)),
        ),
        make_rule(
            "customer_known",
            "consistency",
            customer_match_rate,
            filter="customer_id IS NOT NULL",
        ),
        make_rule(
            "loaded_within_a_day",
            "timeliness",
            checks.condition_rate("loaded_at - updated_at <= INTERVAL 24 HOURS"),
        ),
    ]
    feed_rules = [
        make_rule(
            "delivered_once",
            "uniqueness",
            checks.distinct_keys(*ROW_KEYS["raw_orders"]),
        )
    ]
    order_days = orders.select(period_start("order_date", "day").alias("period_start"))
    date_spine_rules = [
        make_rule(
            "every_day_has_orders",
            "coverage",
            checks.key_match_rate(order_days, "period_start"),
        )
    ]

    results = [
        run_checks(orders, order_rules),
        run_checks(raw.table("raw_orders"), feed_rules),
        run_checks(
            build_date_spine(raw.spark, "day", BUSINESS_START, run_at), date_spine_rules
        ),
    ]
    return record_results(
        store, "order_check_history", union_all(results, fill_missing=True), run_at
    )


@job
def orders_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `monitor_orders` in a temporary store and return the stored result for each quality dimension."""
    results = monitor_orders(
        RawTables(spark, data_dir),
        create_temp_store(spark, "order-checks"),
        REPORTING_TIME,
    )
    return results.select("dimension", "observed", "check_status", "severity")


@job
def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the daily non-null rate of each critical order column."""
    orders = (
        RawTables(spark, data_dir)
        .orders()
        .withColumn("order_day", period_start_date("order_date"))
    )
    rules = [
        QualityRule(
            column,
            "completeness",
            checks.filled(column),
            warn=below(0.99),
            fail=below(0.9),
        )
        for column in ("customer_id", "product_id", "site", "status", "amount")
    ]
    return run_checks(orders, rules, by=["order_day"]).selectExpr(
        "order_day",
        "rule_name AS column_name",
        "checked AS row_count",
        "passed AS filled_count",
        "observed AS share",
        "check_status",
    )


@job
def check_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the share of install reports with a valid device type, install time and duration, per release."""
    columns = [
        "release_version",
        "device_type",
        "install_date",
        "received_at",
        "succeeded",
        "duration_ms",
    ]
    is_plausible_time = col("install_date").between(
        timestamp_literal(BUSINESS_START), col("received_at")
    )
    conditions = {
        "known_device_type": (
            col("device_type").isin(*DEVICE_TYPES),
            "device_type IS NOT NULL",
        ),
        "plausible_time": (is_plausible_time, "install_date IS NOT NULL"),
        "positive_duration": (
            "duration_ms > 0",
            "succeeded AND duration_ms IS NOT NULL",
        ),
    }
    rules = [
        QualityRule(
            name,
            "validity",
            checks.condition_rate(condition),
            filter=row_filter,
            warn=below(0.998),
            fail=below(0.99),
        )
        for name, (condition, row_filter) in conditions.items()
    ]
    installs = RawTables(spark, data_dir).once("raw_installs", *columns)
    return run_checks(installs, rules, by=["release_version"]).selectExpr(
        "release_version",
        "rule_name",
        "checked AS checked_rows",
        "passed AS valid_rows",
        "observed AS share",
        "check_status",
    )


@job
def check_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the share of invoiced orders whose amount is within a cent of the ledger (source of truth), per site."""
    raw = RawTables(spark, data_dir)
    metric = checks.agreement_rate(
        invoiced_amounts(raw.table("ledger_entries")), ["order_id"], "amount", ONE_CENT
    )
    rule = QualityRule(
        "amount_as_invoiced", "accuracy", metric, warn=below(0.96), fail=below(0.95)
    )
    return run_checks(raw.orders(), [rule], by=["site"]).selectExpr(
        "site",
        "checked AS compared_orders",
        "passed AS accurate_orders",
        "observed AS share",
        "total_gap",
        "check_status",
    )


@job
def check_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the weekly share of orders whose amount is within a cent of the sum of their order lines."""
    raw = RawTables(spark, data_dir)
    line_value = expr(LINE_VALUE_EXPR)
    order_lines = raw.once("raw_order_lines", "quantity", "unit_price", "discount_rate")
    line_totals = order_lines.groupBy("order_id").agg(
        when(count(line_value) == count("*"), F.sum(line_value)).alias("amount")
    )
    metric = checks.agreement_rate(line_totals, ["order_id"], "amount", ONE_CENT)
    rule = QualityRule(
        "amount_equals_lines",
        "consistency",
        metric,
        warn=below(0.965),
        fail=below(0.95),
    )
    orders = raw.orders().withColumn(
        "order_week", period_start_date("order_date", "week")
    )
    weekly_results = run_checks(orders, [rule], by=["order_week"]).filter("checked > 0")
    return weekly_results.selectExpr(
        "order_week",
        "checked AS compared_orders",
        "passed AS agreeing_orders",
        "observed AS share",
        "check_status",
    )


@job
def check_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the ratio of distinct keys to ingested rows, per feed and arrival month."""
    raw, results = RawTables(spark, data_dir), []
    for table in ("raw_orders", "raw_subscriptions", "raw_installs"):
        rule = QualityRule(
            table,
            "uniqueness",
            checks.distinct_keys(*ROW_KEYS[table]),
            warn=below(1),
            fail=below(0.98),
        )
        df = raw.table(table).withColumn(
            "month_start", period_start_date(ARRIVAL_COLUMNS[table], "month")
        )
        results.append(run_checks(df, [rule], by=["month_start"]))
    return union_all(results).selectExpr(
        "rule_name AS table_name",
        "month_start",
        "checked AS row_count",
        "passed AS distinct_keys",
        "observed AS share",
        "check_status",
    )


@job
def check_timeliness(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Check the age of each site's latest order at `as_of` to detect stale feeds."""
    metric = checks.freshness(
        "order_date", as_of, details={"last_loaded_at": "max(loaded_at)"}
    )
    rule = QualityRule(
        "site_feed_alive",
        "timeliness",
        metric,
        warn=above(86_400),
        fail=above(2 * 86_400),
    )
    return run_checks(
        RawTables(spark, data_dir, before=as_of).table("raw_orders"),
        [rule],
        by=["site"],
    ).selectExpr(
        "site",
        "newest AS newest_order_at",
        "last_loaded_at",
        "bigint(observed) AS age_seconds",
        "check_status",
    )


@job
def check_conformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the share of customer emails, sites, numbers and flags that match their required format."""
    rules = [
        QualityRule(
            column,
            "conformity",
            checks.regex_match_rate(column, pattern),
            filter=f"{column} IS NOT NULL",
            warn=below(0.995),
            fail=below(0.98),
        )
        for column, pattern in CUSTOMER_FORMATS.items()
    ]
    return run_checks(RawTables(spark, data_dir).customers(), rules).selectExpr(
        "rule_name AS column_name",
        "checked AS checked_rows",
        "passed AS conforming_rows",
        "observed AS share",
        "check_status",
    )


@job
def check_statistic_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check order and buyer counts and the mean, median and standard deviation of amounts, per month and site."""
    orders = RawTables(spark, data_dir).orders().dropna(subset="order_date")
    month_start = period_start_date("order_date", "month").alias("month_start")
    orders = materialize(
        orders.select(month_start, "site", "customer_id", "status", "amount")
    )
    rules = [
        QualityRule(
            "row_count",
            "completeness",
            checks.aggregate_metric(count, "1"),
            warn=below(100),
            fail=below(10),
        ),
        QualityRule(
            "buyer_count",
            "coverage",
            checks.aggregate_metric(count_distinct, "customer_id"),
            warn=below(20),
        ),
        QualityRule(
            "mean_amount",
            "validity",
            checks.mean("amount"),
            "status = 'completed'",
            above(200),
            above(250),
        ),
        QualityRule(
            "median_amount",
            "validity",
            checks.median("amount"),
            warn=outside(70, 120),
            fail=outside(50, 150),
        ),
        QualityRule(
            "amount_stddev",
            "validity",
            checks.aggregate_metric(stddev_samp, "amount"),
            warn=above(500),
            fail=above(1000),
        ),
    ]
    results = run_checks(orders, rules, by=["month_start", "site"])
    return results.select(
        "month_start", "site", "rule_name", "observed", "check_status"
    )


@job
def check_key_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the share of customer string keys that downstream models can cast to numbers, per arrival month."""
    rules = [
        QualityRule(
            column,
            "conformity",
            checks.valid_type_rate(column, dtype),
            f"{column} IS NOT NULL",
            warn=below(1),
        )
        for column, dtype in NUMERIC_KEYS.items()
    ]
    customer_versions = RawTables(spark, data_dir).once(
        "raw_customers", *NUMERIC_KEYS, "loaded_at"
    )
    monthly_results = run_checks(
        customer_versions.withColumn(
            "month_start", period_start_date("loaded_at", "month")
        ),
        rules,
        ["month_start"],
    )
    return monthly_results.selectExpr(
        "month_start",
        "rule_name AS column_name",
        "checked AS checked_rows",
        "passed AS numeric_rows",
        "check_status",
    )


@job
def check_calibrated_range(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Check the weekly share of order amounts within the 1st to 99th percentile range of those before `cutoff`.

    The bounds are derived from the data rather than hard-coded. If no amounts precede `cutoff`, nothing is checked.
    """
    orders = materialize(
        RawTables(spark, data_dir).orders().select("order_date", "amount").dropna()
    )
    is_baseline = col("order_date") < timestamp_literal(cutoff)
    bounds = suggest_bounds(
        orders.filter(is_baseline), "amount", {"lower_bound": 0.01, "upper_bound": 0.99}
    )
    recent_orders = orders.filter(~is_baseline).withColumn(
        "bounds", bounds.select(struct("*")).scalar()
    )
    recent_orders = recent_orders.select(
        period_start_date("order_date", "week").alias("order_week"),
        "amount",
        "bounds.*",
    )

    in_range_rate = checks.condition_rate("amount BETWEEN lower_bound AND upper_bound")
    rule = QualityRule(
        "amount_usual",
        "validity",
        in_range_rate,
        "value_count > 0",
        warn=below(0.975),
        fail=below(0.95),
    )
    group_columns = ["order_week", "lower_bound", "upper_bound"]
    return run_checks(recent_orders, [rule], group_columns).selectExpr(
        *group_columns, "checked AS checked_rows", "observed AS share", "check_status"
    )


@job
def check_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the share of active customers who placed an order, per month and region.

    Only customers who signed up before the month started are counted.
    """
    raw = RawTables(spark, data_dir)
    monthly_coverage = check_coverage_by_period(
        raw.customers().filter("status = 'Active'"),
        raw.orders(),
        "customer_id",
        joined="signup_date",
        time="order_date",
        granularity="month",
        by=["region"],
        warn=below(0.6),
        fail=below(0.5),
    )
    return conform_to_schema(
        monthly_coverage.withColumnRenamed("period_start", "month_start"),
        "month_start date, region string, expected_keys bigint, covered_keys bigint, share double, "
        "check_status string",
    )


@job
def check_referential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign keys across the five declared relationships."""
    raw = RawTables(spark, data_dir)
    order_lines = raw.once("raw_order_lines", "product_id")
    relationships = {
        "order_customer": (raw.orders(), "customer_id", "raw_customers", "customer_id"),
        "line_order": (order_lines, "order_id", "raw_orders", "order_id"),
        "line_product": (order_lines, "product_id", "raw_products", "product_id"),
        "entry_order": (
            raw.table("ledger_entries"),
            "order_id",
            "raw_orders",
            "order_id",
        ),
        "customer_parent": (
            raw.customers(),
            "parent_id",
            "raw_customers",
            "customer_id",
        ),
    }
    return union_all(
        find_orphan_keys(
            child_df, raw.table(parent_table), {foreign_key: parent_key}
        ).select(
            lit(name).alias("relationship"),
            col(foreign_key).alias("missing_key"),
            "child_rows",
            lit("consistency").alias("dimension"),
        )
        for name, (
            child_df,
            foreign_key,
            parent_table,
            parent_key,
        ) in relationships.items()
    )
