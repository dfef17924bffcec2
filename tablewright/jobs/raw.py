"""Raw source tables: their declared schemas, and readers that deduplicate rows and select the latest versions."""

from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.errors import SchemaMismatchError
from tablewright.frames import as_schema
from tablewright.functions.expressions import Expression
from tablewright.functions.time import timestamp_literal
from tablewright.operators.staging import latest, get_latest_where

BUSINESS_START = datetime(2024, 1, 1)
REPORTING_TIME = datetime(2024, 7, 1, 6)
LOAD_CUTOFFS = (datetime(2024, 3, 1), datetime(2024, 5, 1))

SCHEMAS = {
    "raw_orders": (
        "order_id bigint, customer_id bigint, product_id bigint, site string, order_date timestamp_ntz, "
        "status string, amount decimal(18,2), note string, updated_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "raw_order_lines": (
        "order_id bigint, line_no bigint, product_id bigint, quantity int, unit_price decimal(18,2), "
        "discount_rate decimal(9,4)"
    ),
    "raw_customers": (
        "customer_id bigint, site string, customer_no string, customer_name string, email string, "
        "customer_tier string, region string, status string, order_flag string, channel string, parent_id bigint, "
        "credit_limit decimal(18,2), signup_date date, updated_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "raw_products": (
        "product_id bigint, product_name string, product_type string, list_price decimal(18,2), launched_on date, "
        "discontinued boolean, description string"
    ),
    "product_costs": "product_id bigint, unit_cost decimal(18,2)",
    "raw_subscriptions": (
        "account_id bigint, snapshot_date date, customer_id bigint, plan_type string, seats int, mrr decimal(18,2)"
    ),
    "raw_installs": (
        "install_id bigint, device_id bigint, device_type string, region string, release_version string, "
        "install_date timestamp_ntz, succeeded boolean, duration_ms bigint, error_text string, "
        "received_at timestamp_ntz"
    ),
    "ledger_entries": (
        "entry_id bigint, order_id bigint, entry_type string, amount decimal(18,2), posted_at timestamp_ntz"
    ),
    "price_quotes": (
        "quote_id bigint, customer_id bigint, product_id bigint, quoted_at timestamp_ntz, quantity int, "
        "list_price decimal(18,2), quoted_price decimal(18,2), accepted boolean"
    ),
    "landing_lines": "file_name string, line_no bigint, line_text string, delivered_at timestamp_ntz",
    "weather_readings": (
        "site string, observed_at timestamp_ntz, temperature_c double, conditions string, loaded_at timestamp_ntz"
    ),
    "score_bands": (
        "band_id bigint, score_name string, band string, lower_bound decimal(18,2), upper_bound decimal(18,2)"
    ),
}

# Deduplication keys for tables whose rows may be delivered twice. Rows with the same key are exact duplicates.
ROW_KEYS = {
    "raw_orders": ("order_id", "updated_at"),
    "raw_customers": ("customer_id", "updated_at"),
    "raw_order_lines": ("order_id", "line_no"),
    "raw_subscriptions": ("account_id", "snapshot_date"),
    "raw_installs": ("install_id",),
    "weather_readings": ("site", "observed_at"),
}

# The arrival time column of each table, which records when a row became visible to jobs.
ARRIVAL_COLUMNS = {
    "raw_orders": "loaded_at",
    "raw_customers": "loaded_at",
    "raw_subscriptions": "snapshot_date",
    "raw_installs": "received_at",
    "ledger_entries": "posted_at",
    "landing_lines": "delivered_at",
    "weather_readings": "loaded_at",
}


@dataclass(frozen=True)
class RawTables:
    """Reader for the tables at `<folder>/<name>.parquet`, filtered to arrival times in [`since`, `before`)."""

    spark: SparkSession
    folder: str
    since: datetime | None = None
    before: datetime | None = None

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, including all row versions and duplicates."""
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))
        if name in ARRIVAL_COLUMNS and self.since:
            df = df.filter(col(ARRIVAL_COLUMNS[name]) >= timestamp_literal(self.since))
        if name in ARRIVAL_COLUMNS and self.before:
            df = df.filter(col(ARRIVAL_COLUMNS[name]) < timestamp_literal(self.before))
        return df

    def location(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def once(self, name: str, *columns: str) -> DataFrame:
        """Return deduplicated rows with the key and the given columns, or with all columns if none are given."""
        df = self.table(name)
        return df.select(
            *dict.fromkeys([*ROW_KEYS[name], *(columns or df.columns)])
        ).distinct()

    def orders(self, condition: Expression | None = None) -> DataFrame:
        """Return the latest version of each order, optionally filtered by a selective condition on that version."""
        raw_orders = self.table("raw_orders")
        if condition is None:
            return latest(raw_orders, ["order_id"], ["updated_at"])
        return get_latest_where(raw_orders, ["order_id"], "updated_at", condition)

    def customers(self) -> DataFrame:
        """Return the latest version of each customer."""
        return latest(self.table("raw_customers"), ["customer_id"], ["updated_at"])

    def verify(self, *names: str) -> None:
        """Raise if a table's files are missing a declared column, which `table` would silently read as null."""
        for name in names:
            actual = {
                field.simpleString()
                for field in self.spark.read.parquet(self.location(name)).schema
            }
            if missing := sorted(
                {field.simpleString() for field in as_schema(SCHEMAS[name])} - actual
            ):
                raise SchemaMismatchError(
                    f"{self.location(name)} lacks the declared columns {missing}"
                )


def split_into_loads(
    spark: SparkSession, folder: str, cutoffs: tuple[datetime, ...] = LOAD_CUTOFFS
) -> list[RawTables]:
    """Split the raw tables into consecutive loads by arrival time. Each row belongs to exactly one load."""
    return [
        RawTables(spark, folder, since, before)
        for since, before in pairwise([None, *cutoffs, None])
    ]
