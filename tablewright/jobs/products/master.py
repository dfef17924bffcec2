"""Customer master: entity resolution that assigns one id per business across duplicate or variant registrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, nullif

from tablewright.frames import conform_to_schema
from tablewright.functions.numbers import total
from tablewright.functions.text import normalize_for_matching
from tablewright.jobs.raw import RawTables
from tablewright.jobs.registry import job
from tablewright.jobs.shared import create_temp_store
from tablewright.operators.entities import with_entity_id
from tablewright.operators.joins import enrich
from tablewright.plans.publish import full_refresh
from tablewright.quality import audits
from tablewright.session import materialize
from tablewright.sources.store import Store

MIN_SIMILARITY = 0.75

# Normalized form of the placeholder entered when a customer has no email. It identifies nobody, so it is not matched.
PLACEHOLDER_EMAIL = "noneunknownexample"

CUSTOMER_MASTER_SCHEMA = (
    "customer_id bigint, business_id bigint, member_count bigint, tier_conflict boolean, "
    "business_revenue decimal(38,2)"
)


def customer_master(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Map each customer to a business: a connected component of customers with similar names or similar emails."""
    match_columns = {
        "name": normalize_for_matching("customer_name"),
        "email": nullif(normalize_for_matching("email"), lit(PLACEHOLDER_EMAIL)),
    }
    customers = materialize(
        customers.withColumns(match_columns).select(
            "customer_id", "customer_tier", *match_columns
        )
    )
    resolved_customers = with_entity_id(
        customers,
        "customer_id",
        list(match_columns),
        MIN_SIMILARITY,
        name="business_id",
    )

    customer_revenue = orders.groupBy("customer_id").agg(
        F.sum("amount").alias("revenue")
    )
    businesses = resolved_customers.join(
        customer_revenue, "customer_id", "left"
    ).groupBy("business_id")
    businesses = businesses.agg(
        count("*").alias("member_count"),
        expr("NOT min(customer_tier) <=> max(customer_tier) AS tier_conflict"),
        total("revenue").alias("business_revenue"),
    )
    return conform_to_schema(
        enrich(resolved_customers, businesses, "business_id"), CUSTOMER_MASTER_SCHEMA
    )


@job
def publish_customer_master(raw: RawTables, store: Store) -> DataFrame:
    """Publish `customer_master` only if every customer maps to exactly one business."""
    blocking_audits = [
        *audits.grain("customer_id"),
        audits.not_null("business_id", name="has_business"),
        audits.custom_audit(
            "has_every_customer",
            "SELECT DISTINCT customer_id FROM {customers} ANTI JOIN {this_model} USING (customer_id)",
            customers=raw.table("raw_customers"),
        ),
    ]
    return full_refresh(
        store,
        "customer_master",
        customer_master(raw.customers(), raw.orders()),
        blocking_audits,
    )


@job
def customer_master_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's business, with its member count, revenue and a flag for conflicting tiers."""
    return publish_customer_master(
        RawTables(spark, data_dir), create_temp_store(spark, "customer-master")
    )
