"""Models with one row per customer."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, expr, lit, nullif, regexp_extract

from tablewright.frames import conform_to_schema
from tablewright.functions.expressions import classify, is_true
from tablewright.functions.text import ascii_lower
from tablewright.jobs.raw import RawTables
from tablewright.jobs.registry import job
from tablewright.jobs.shared import order_totals
from tablewright.operators.hierarchy import find_roots
from tablewright.operators.joins import enrich, with_match_flag
from tablewright.operators.services import Service, json_client
from tablewright.operators.staging import preview
from tablewright.operators.windows import with_ntiles
from tablewright.plans.answers import ResponseCacheTable
from tablewright.plans.publish import full_refresh
from tablewright.quality import audits
from tablewright.session import materialize
from tablewright.sources.store import Store

RFM_SCORE_COLUMNS = {
    "recency_score": "last_order_at",
    "frequency_score": "order_count",
    "revenue_score": "total_revenue",
}

# Response schema for a company directory lookup by domain.
COMPANY_PROFILE_SCHEMA = "sector string, employees int"

# Response schema for a business registry lookup by customer.
REGISTRY_ENTRY_SCHEMA = "listed boolean, industry string, employees int"


@job
def model_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the top ten rows by revenue of the customer totals model without materializing it."""
    totals = order_totals(
        RawTables(spark, data_dir).orders().dropna(subset="customer_id"), "customer_id"
    )
    top_customers = preview(totals, 10, [desc("total_revenue"), "customer_id"])
    return top_customers.select(
        "customer_id", "row_no", "order_count", "total_revenue", "last_order_at"
    )


@job
def customer_order_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each customer has orders and subscriptions, and validate the source's `order_flag`."""
    raw = RawTables(spark, data_dir)
    customers = with_match_flag(
        raw.customers(), raw.orders(), "customer_id", "has_ordered"
    )
    customers = with_match_flag(
        customers, raw.table("raw_subscriptions"), "customer_id", "has_subscription"
    )
    flag_agrees = is_true("order_flag = IF(has_ordered, 'Y', 'N')").alias("flag_agrees")
    return customers.select(
        "customer_id", "has_ordered", "has_subscription", "order_flag", flag_agrees
    )


@job
def customer_ntile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all buyers from 1 to 5 by exact quintiles of recency, frequency and revenue."""
    orders = (
        RawTables(spark, data_dir).orders().dropna(subset=["customer_id", "order_date"])
    )
    scored = with_ntiles(
        materialize(order_totals(orders, "customer_id")),
        "customer_id",
        RFM_SCORE_COLUMNS,
        tiles=5,
    )
    return scored.select("customer_id", *RFM_SCORE_COLUMNS.values(), *RFM_SCORE_COLUMNS)


@job
def account_family_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer's root account at any depth and add the total revenue of that account hierarchy."""
    raw = RawTables(spark, data_dir)
    own_revenue = order_totals(raw.orders(), "customer_id").selectExpr(
        "customer_id", "total_revenue AS own_revenue"
    )
    accounts = find_roots(raw.customers(), "customer_id", "parent_id").join(
        own_revenue, "customer_id", "left"
    )
    accounts = materialize(accounts.fillna(0, "own_revenue"))
    revenue_by_root = accounts.groupBy("root_id").agg(
        F.sum("own_revenue").alias("family_revenue")
    )
    return conform_to_schema(
        enrich(accounts, revenue_by_root, "root_id"),
        "customer_id bigint, root_id bigint, depth int, own_revenue decimal(28,2), family_revenue decimal(38,2)",
    )


def with_company_profile(
    customers: DataFrame, service: Service, store: Store, stages: int = 8
) -> DataFrame:
    """Enrich customers with a profile from an external company directory, looked up by email `domain`.

    Responses are cached in the store indefinitely, so a rerun or restart requests only uncached domains.
    `lookup` is `answered`, `no_domain`, or `pending` while requests keep failing.
    """
    domain = ascii_lower(regexp_extract("email", r"@([A-Za-z0-9.-]+)\s*\z", 1))
    customers = customers.withColumn("domain", nullif(domain, lit("")))
    cache = ResponseCacheTable(store, "company_profiles", service)
    cache.fetch(customers.select("domain").dropna(), stages=stages)
    enriched = enrich(
        customers, cache.answers().drop("attempts"), "domain", found="_answered"
    )
    status = expr(
        "CASE WHEN _answered THEN 'answered' WHEN domain IS NULL THEN 'no_domain' ELSE 'pending' END"
    )
    return enriched.withColumn("lookup", status).drop("_answered")


@job
def publish_company_profiles(
    raw: RawTables, store: Store, directory_url: str, connections: int = 8
) -> DataFrame:
    """Publish `customer_profiles`, fetching uncached domains from the company directory at `directory_url`."""
    service = Service(
        partial(json_client, directory_url),
        COMPANY_PROFILE_SCHEMA,
        connections=connections,
    )
    customers = with_company_profile(
        raw.customers().select("customer_id", "email"), service, store
    )
    return full_refresh(
        store, "customer_profiles", customers, audits.grain("customer_id")
    )


def registry_entries(
    customers: DataFrame, service: Service, store: Store, stages: int = 8
) -> DataFrame:
    """Look up each customer in a business registry, sending the row as the request. Responses are cached.

    `lookup` is `answered`, `unlisted` if the customer is not in the registry, `denied` if a request raised a
    `PermissionError`, or `pending` while requests keep failing. `calls` counts attempts across all runs on the store.
    """
    cache = ResponseCacheTable(store, "registry_entries", service)
    cache.fetch(customers, stages=stages)
    call_log = cache.answers().unionByName(cache.failures(), allowMissingColumns=True)
    outcomes = call_log.groupBy("customer_id").agg(
        expr(
            "max(IF(error IS NULL, struct(listed, industry, employees), NULL)) AS entry"
        ),
        F.sum("attempts").alias("calls"),
        bool_or(col("error").startswith(PermissionError.__name__)).alias("denied"),
    )
    cases = [
        ("answered", "entry.listed"),
        ("unlisted", "entry IS NOT NULL"),
        ("denied", "denied"),
    ]
    status = classify(cases, default="pending").alias("lookup")
    customer_outcomes = customers.select("customer_id").join(
        outcomes, "customer_id", "left"
    )
    return customer_outcomes.select(
        "customer_id", "entry.industry", "entry.employees", "calls", status
    )
