"""Raw table profiling: column statistics, value distributions, grains, join keys and suggested bounds."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.frames import conform_to_schema, union_all
from tablewright.functions.time import period_start_date
from tablewright.jobs.raw import RawTables
from tablewright.jobs.registry import job
from tablewright.operators import profiling

INSTALL_GRAINS = (
    ("install_id",),
    ("device_id",),
    ("device_id", "release_version"),
    ("device_id", "release_version", "install_day"),
    ("device_id", "install_date"),
)

PROPOSED_JOINS = (
    ("raw_orders", "raw_customers", "customer_id"),
    ("raw_order_lines", "raw_orders", "order_id"),
    ("raw_order_lines", "raw_products", "product_id"),
    ("raw_order_lines", "price_quotes", "product_id"),
)


def _profile_tables(
    raw: RawTables, table_names: Iterable[str], exact: bool
) -> DataFrame:
    return union_all(
        profiling.profile_columns(raw.table(name), exact=exact).withColumn(
            "table_name", lit(name)
        )
        for name in table_names
    )


@job
def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null counts, distinct counts and latest timestamps per column of orders, customers and products."""
    return conform_to_schema(
        _profile_tables(
            RawTables(spark, data_dir),
            ["raw_orders", "raw_customers", "raw_products"],
            exact=True,
        ),
        "table_name string, column_name string, row_count bigint, null_count bigint, distinct_count bigint, "
        "null_share double, distinct_share double, latest_at timestamp_ntz",
    )


@job
def source_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the largest tables cheaply, with exact null counts and approximate distinct counts."""
    table_names = ["raw_order_lines", "raw_installs", "raw_subscriptions"]
    return _profile_tables(
        RawTables(spark, data_dir), table_names, exact=False
    ).selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        "distinct_count AS distinct_estimate",
    )


@job
def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of selected install report columns to reveal skew and spelling variants."""
    columns = ["device_id", "device_type", "region", "release_version", "succeeded"]
    top_values = profiling.get_top_values(
        RawTables(spark, data_dir).table("raw_installs"), columns, 10
    )
    return top_values.select(
        "column_name", "value_rank", "value_text", "row_count", "share"
    )


@job
def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of order amounts, unit prices and install durations with 20 equal-width bins."""
    raw = RawTables(spark, data_dir)
    table_by_column = {
        "amount": "raw_orders",
        "unit_price": "raw_order_lines",
        "duration_ms": "raw_installs",
    }
    return union_all(
        profiling.compute_histogram(raw.table(table), column, 20).select(
            lit(column).alias("column_name"),
            "bin_no",
            "lower_edge",
            "upper_edge",
            "row_count",
        )
        for column, table in table_by_column.items()
    )


@job
def profile_grain_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which candidate keys in `INSTALL_GRAINS` uniquely identify an install attempt."""
    attempts = RawTables(spark, data_dir).once(
        "raw_installs", "device_id", "release_version", "install_date"
    )
    return profiling.profile_candidate_keys(
        attempts.withColumn("install_day", period_start_date("install_date")),
        INSTALL_GRAINS,
    )


@job
def profile_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match rate, fan-out and output size of each join in `PROPOSED_JOINS` without executing it."""
    raw = RawTables(spark, data_dir)
    join_profiles = union_all(
        profiling.profile_join(raw.table(left), raw.table(right), key).withColumns(
            {"left_table": lit(left), "right_table": lit(right), "key_column": lit(key)}
        )
        for left, right, key in PROPOSED_JOINS
    )
    return conform_to_schema(
        join_profiles,
        "left_table string, right_table string, key_column string, left_rows bigint, matched_left_rows bigint, "
        "match_rate double, unmatched_right_rows bigint, joined_rows bigint, max_fan_out bigint",
    )


@job
def discovered_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer joins between business entities from column names, and report their match rate and cardinality."""
    raw = RawTables(spark, data_dir)
    entities = {
        "lines": raw.once("raw_order_lines"),
        "quotes": raw.table("price_quotes"),
        "ledger": raw.table("ledger_entries"),
        "subscriptions": raw.once("raw_subscriptions"),
        "orders": raw.orders(),
        "customers": raw.customers(),
        "products": raw.table("raw_products"),
        "installs": raw.once("raw_installs"),
        "weather": raw.once("weather_readings"),
    }
    return profiling.discover_joins(entities).select(
        "key_column",
        "left_table",
        "right_table",
        "match_rate",
        "max_fan_out",
        "cardinality",
    )


@job
def suggest_check_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest check thresholds for amounts, prices and durations from their observed quantiles."""
    raw = RawTables(spark, data_dir)
    quantiles = {"lower_bound": 0.01, "median_value": 0.5, "upper_bound": 0.99}
    source_by_column = {
        "amount": raw.orders(),
        "unit_price": raw.once("raw_order_lines", "unit_price"),
        "duration_ms": raw.once("raw_installs", "duration_ms"),
    }
    return union_all(
        profiling.suggest_bounds(df, column, quantiles).select(
            lit(column).alias("column_name"), "*"
        )
        for column, df in source_by_column.items()
    )
