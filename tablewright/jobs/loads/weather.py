"""Orders enriched with the weather at their site. Late weather data defers orders instead of failing the run."""

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.frames import conform_to_schema, union_all
from tablewright.jobs.raw import RawTables
from tablewright.jobs.registry import job
from tablewright.jobs.shared import create_temp_store
from tablewright.operators.asof import join_as_of
from tablewright.plans.deferred import DeferredRowsTable
from tablewright.sources.store import Store

CACHE_TTL = timedelta(hours=1)


def orders_with_weather(store: Store) -> DeferredRowsTable:
    """Return the table of enriched orders, which tracks orders without a matching reading separately for retry."""
    return DeferredRowsTable(
        store, "orders_with_weather", ["order_id"], succeeded="observed_at IS NOT NULL"
    )


def with_weather(
    orders: DataFrame, raw: RawTables, run_no: int, like: DataFrame | None = None
) -> DataFrame:
    """As-of join each order to its site's latest reading within the preceding hour, if any, and add `run_no`."""
    return join_as_of(
        orders,
        raw.table("weather_readings").drop("loaded_at"),
        ["site"],
        fact_id="order_id",
        fact_time="order_date",
        side_time="observed_at",
        max_age=CACHE_TTL,
        like=like,
    ).withColumn("run_no", lit(run_no))


@job
def enrich_new_orders(
    raw: RawTables, store: Store, run_no: int, readings_before: datetime | None = None
) -> None:
    """Enrich new and previously deferred orders with recent weather readings."""
    weather_source = replace(raw, since=None, before=readings_before)
    enrich_fn = partial(
        with_weather, raw=weather_source, run_no=run_no, like=raw.table("raw_orders")
    )
    orders = raw.orders().select(
        "order_id", "customer_id", "site", "order_date", "amount"
    )
    orders_with_weather(store).run(enrich_fn, arrivals=orders)


@job
def recheck_deferred_orders(raw: RawTables, store: Store, run_no: int) -> None:
    """Retry only the deferred orders, for use after late readings have arrived."""
    orders_with_weather(store).run(partial(with_weather, raw=raw, run_no=run_no))


@job
def weather_enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's outcome after a run with the readings loaded before May and a retry with all readings."""
    raw = RawTables(spark, data_dir)
    store = create_temp_store(spark, "order-weather")
    enrich_new_orders(raw, store, run_no=1, readings_before=datetime(2024, 5, 1))
    recheck_deferred_orders(raw, store.reopened(), run_no=2)
    table = orders_with_weather(store.reopened())
    outcomes = {"enriched": table.finished(), "deferred": table.deferred()}
    return conform_to_schema(
        union_all(
            (
                df.withColumn("outcome", lit(outcome))
                for outcome, df in outcomes.items()
            ),
            fill_missing=True,
        ),
        "order_id bigint, outcome string, run_no int, observed_at timestamp_ntz, temperature_c double, "
        "conditions string",
    )
