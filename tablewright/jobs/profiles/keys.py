"""Key discovery for the raw tables, based on column values rather than predefined candidates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.frames import union_all
from tablewright.jobs.raw import RawTables
from tablewright.jobs.registry import job
from tablewright.operators.grains import minimal_grains
from tablewright.operators.inclusion import (
    find_inclusion_dependencies,
    infer_foreign_keys,
)
from tablewright.session import run_concurrently

FEEDS = (
    "raw_orders",
    "raw_order_lines",
    "raw_customers",
    "raw_subscriptions",
    "raw_installs",
)

RELATED_TABLES = (
    "raw_orders",
    "raw_order_lines",
    "raw_customers",
    "raw_products",
    "raw_subscriptions",
    "ledger_entries",
    "price_quotes",
)

# Entity tables referenced by other tables, mapped to their key columns.
ENTITY_KEYS = {
    "raw_orders": "order_id",
    "raw_customers": "customer_id",
    "raw_products": "product_id",
}

# Feeds arrive at different times, so some orphaned foreign keys are always expected.
MIN_MATCH_RATE = 0.9


def _find_inclusion_dependencies(raw: RawTables) -> DataFrame:
    return find_inclusion_dependencies(
        {name: raw.table(name) for name in RELATED_TABLES}, MIN_MATCH_RATE
    )


@job
def foreign_keys_from_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns whose values nearly all occur in another column, regardless of column names."""
    return _find_inclusion_dependencies(RawTables(spark, data_dir)).drop("parent_rows")


@job
def propose_relationships(raw: RawTables) -> DataFrame:
    """Suggest model joins by inferring the order, customer or product key each column most likely references."""
    return infer_foreign_keys(_find_inclusion_dependencies(raw), ENTITY_KEYS)


@job
def grain_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every minimal unique column combination in each feed, and count the rows where it contains a null."""
    raw = RawTables(spark, data_dir)
    grains_by_table = run_concurrently(
        spark, {name: partial(minimal_grains, raw.table(name)) for name in FEEDS}
    )
    return union_all(
        grains.withColumn("table_name", lit(name))
        for name, grains in grains_by_table.items()
    ).selectExpr(
        "table_name",
        "array_join(grain, ',') AS grain",
        "size(grain) AS column_count",
        "row_count",
        "null_key_rows",
    )
