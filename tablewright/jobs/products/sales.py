"""Sales data products: daily revenue, businesses by site, and an order line star schema."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, length, max_by

from tablewright.frames import conform_to_schema, create_local_df
from tablewright.functions.keys import hashed_key, padded_key, padded_key_error
from tablewright.functions.numbers import exact_ratio, total
from tablewright.functions.time import period_start_date, period_start
from tablewright.jobs.raw import SCHEMAS, RawTables
from tablewright.jobs.registry import job
from tablewright.jobs.shared import (
    LINE_VALUE_EXPR,
    REPORTABLE_CUSTOMER_FILTER,
    enrich_orders,
    order_totals,
    create_temp_store,
)
from tablewright.operators.joins import enrich, enrich_distinct
from tablewright.operators.staging import latest
from tablewright.operators.star import (
    build_dimension,
    count_foreign_keys,
    with_dimension_key,
)
from tablewright.plans.publish import full_refresh, publish
from tablewright.quality import audits
from tablewright.quality.checks import (
    QualityRule,
    above,
    freshness,
    below,
    condition_rate,
    record_results,
    run_checks,
)
from tablewright.session import run_concurrently, materialize
from tablewright.sources.catalog import register_view
from tablewright.sources.seeds import write_seed
from tablewright.sources.store import Store

DAILY_SALES_TABLE = "analytics.daily_sales"
DAILY_SALES_CHECKS_TABLE = "analytics.daily_sales_checks"
DAILY_SALES_GRAIN = ("order_day", "customer_tier", "region")

CUSTOMER_KEY_WIDTHS = {"site": 4, "customer_no": 7}

SEGMENT_ATTRIBUTES = ("customer_tier", "region", "channel")


@job
def build_daily_sales(
    spark: SparkSession, input_dir: str, output_dir: str, run_at: datetime
) -> DataFrame:
    """Load CSV files into raw tables, stage them, and publish audited daily revenue by tier and region.

    `input_dir` contains `raw_orders.csv`, `raw_customers.csv` and `raw_products.csv`, each a file or a
    directory of files; large files are split across tasks. If a file is rejected or an audit fails, the
    published table is left unchanged.
    """
    store = Store(spark, output_dir)
    load_seed = partial(write_seed, store)
    load_tasks = {
        f"raw.{name}": partial(
            load_seed,
            f"raw.{name}",
            f"{input_dir}/raw_{name}.csv",
            SCHEMAS[f"raw_{name}"],
        )
        for name in ("orders", "customers", "products")
    }
    store.commit(run_concurrently(spark, load_tasks))
    orders = latest(store.read("raw.orders"), ["order_id"], ["updated_at"])
    customers = latest(store.read("raw.customers"), ["customer_id"], ["updated_at"])
    register_view(
        "stg_sales_orders", enrich_orders(orders, customers, store.read("raw.products"))
    )

    reportable_orders = materialize(
        spark.table("stg_sales_orders")
        .filter("reported AND order_date IS NOT NULL")
        .withColumn("order_day", period_start("order_date", "day"))
        .select(*DAILY_SALES_GRAIN, "order_date", "amount")
    )
    daily_sales = order_totals(
        reportable_orders.fillna("unknown", ["customer_tier", "region"]),
        *DAILY_SALES_GRAIN,
    )
    daily_sales = conform_to_schema(
        daily_sales.withColumn(
            "avg_order_value", exact_ratio("total_revenue", "order_count")
        ),
        "order_day timestamp_ntz, customer_tier string, region string, total_revenue decimal(28,2), "
        "order_count bigint, avg_order_value decimal(28,4)",
    )
    control_totals = {
        "revenue": ("total_revenue", "amount"),
        "orders": ("order_count", "1"),
    }
    blocking_audits = [
        *audits.grain(*DAILY_SALES_GRAIN),
        audits.matches_source(reportable_orders, ["order_day"], control_totals),
    ]
    published_df = full_refresh(store, DAILY_SALES_TABLE, daily_sales, blocking_audits)

    rules = [
        QualityRule(
            "tier_known",
            "completeness",
            condition_rate("customer_tier != 'unknown'"),
            warn=below(0.9),
        ),
        QualityRule(
            "region_known",
            "completeness",
            condition_rate("region != 'unknown'"),
            warn=below(0.9),
        ),
        QualityRule(
            "revenue_not_negative",
            "validity",
            condition_rate("total_revenue >= 0"),
            warn=below(1),
            fail=below(0.99),
        ),
        QualityRule(
            "recent_day",
            "timeliness",
            freshness("order_day", run_at),
            fail=above(2 * 86_400),
            severity="high",
        ),
    ]
    record_results(
        store, DAILY_SALES_CHECKS_TABLE, run_checks(published_df, rules), run_at
    )
    return published_df


@job
def publish_site_customers(raw: RawTables, store: Store) -> DataFrame:
    """Publish one row per business, keyed by its zero-padded site and customer number.

    Padding merges records of the same business registered with and without leading zeros. Customers whose
    key cannot be built are written to `site_customers_quarantine` with the reason.
    """
    customers = (
        raw.customers()
        .filter(REPORTABLE_CUSTOMER_FILTER)
        .withColumn("customer_key", padded_key(CUSTOMER_KEY_WIDTHS))
    )
    quarantine_df = customers.filter("customer_key IS NULL").select(
        "customer_id",
        *CUSTOMER_KEY_WIDTHS,
        padded_key_error(CUSTOMER_KEY_WIDTHS).alias("reason"),
    )
    businesses = (
        customers.filter("customer_key IS NOT NULL")
        .join(order_totals(raw.orders(), "customer_id"), "customer_id", "left")
        .groupBy("customer_key")
        .agg(
            count("*").alias("customer_count"),
            max_by("customer_tier", "customer_id").alias("customer_tier"),
            total("order_count").alias("order_count"),
            total("total_revenue").cast("decimal(28,2)").alias("total_revenue"),
            F.max("last_order_at").alias("last_order_at"),
        )
    )
    key_length_audit = audits.forall(
        {"key_length": length("customer_key") == sum(CUSTOMER_KEY_WIDTHS.values())}
    )
    builds = store.write_all(
        {"site_customers": businesses, "site_customers_quarantine": quarantine_df}
    )
    publish(
        store,
        builds,
        {"site_customers": [*audits.grain("customer_key"), key_length_audit]},
    )
    return store.read("site_customers")


@job
def site_customer_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `publish_site_customers` in a temporary store and return the businesses with their order totals."""
    return publish_site_customers(
        RawTables(spark, data_dir), create_temp_store(spark, "site-customers")
    )


def _foreign_key_audit(
    key_counts: DataFrame, dimension: DataFrame, key: str
) -> audits.Audit:
    """Build an audit for foreign keys missing from the dimension, using key counts to avoid a fact table rescan."""
    return audits.Audit(
        f"{key}_has_parent",
        lambda fact, by: key_counts.join(dimension, key, "left_anti"),
    )


@job
def publish_sales_star(raw: RawTables, store: Store) -> None:
    """Publish `fact_sales`, one row per order line, together with `dim_day`, `dim_segment` and `dim_product`.

    Lines without a known customer map to the segment whose attributes are all null. A product that is sold
    but missing from the catalogue gets a dimension row with null attributes, so every foreign key resolves.
    """
    customers = raw.customers().select("customer_id", *SEGMENT_ATTRIBUTES)
    orders = enrich(
        raw.orders().select(
            "order_id", "customer_id", period_start_date("order_date").alias("day_key")
        ),
        with_dimension_key(customers, "segment_key", SEGMENT_ATTRIBUTES),
        "customer_id",
    )
    fact_sales = enrich_distinct(
        raw.table("raw_order_lines"), orders, "order_id"
    ).select(
        "order_id",
        "line_no",
        "day_key",
        coalesce(
            "segment_key", hashed_key(*["NULL" for _ in SEGMENT_ATTRIBUTES])
        ).alias("segment_key"),
        "product_id",
        "quantity",
        F.round(expr(LINE_VALUE_EXPR), 2).cast("decimal(38,2)").alias("net_amount"),
    )
    builds = {"fact_sales": store.write("fact_sales", fact_sales)}

    dimension_keys = {
        "dim_day": "day_key",
        "dim_segment": "segment_key",
        "dim_product": "product_id",
    }
    key_counts = count_foreign_keys(
        store.read(builds["fact_sales"]), list(dimension_keys.values())
    )
    day_keys = key_counts["day_key"].drop("child_rows")
    sold_product_ids = key_counts["product_id"].drop("child_rows")
    segments = customers.select(*SEGMENT_ATTRIBUTES)
    unknown_segment = create_local_df(
        store.spark, [[None for _ in SEGMENT_ATTRIBUTES]], segments.schema
    )
    builds |= store.write_all(
        {
            "dim_day": day_keys.withColumns(
                {
                    f"order_{granularity}": period_start("day_key", granularity)
                    for granularity in ("day", "week", "month", "quarter")
                }
            ),
            "dim_segment": build_dimension(
                segments.unionByName(unknown_segment), "segment_key", SEGMENT_ATTRIBUTES
            ),
            "dim_product": raw.table("raw_products")
            .drop("description")
            .join(sold_product_ids, "product_id", "full"),
        }
    )

    blocking_audits = {name: audits.grain(key) for name, key in dimension_keys.items()}
    blocking_audits["fact_sales"] = audits.grain("order_id", "line_no") + [
        _foreign_key_audit(key_counts[key], store.read(builds[name]), key)
        for name, key in dimension_keys.items()
    ]
    publish(store, builds, blocking_audits)


@job
def sales_star_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `publish_sales_star` in a temporary store and return every order line joined to its dimensions."""
    store = create_temp_store(spark, "sales-star")
    publish_sales_star(RawTables(spark, data_dir), store)
    order_lines = enrich(store.read("fact_sales"), store.read("dim_day"), "day_key")
    order_lines = enrich(order_lines, store.read("dim_segment"), "segment_key")
    return conform_to_schema(
        enrich(order_lines, store.read("dim_product"), "product_id"),
        "order_id bigint, line_no bigint, order_day timestamp_ntz, segment_key string, customer_tier string, "
        "region string, channel string, product_id bigint, product_type string, quantity int, "
        "net_amount decimal(38,2)",
    )
