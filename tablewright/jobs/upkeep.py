"""Jobs for inspecting and maintaining a store."""

from pyspark.sql import DataFrame

from tablewright.errors import TableNotFoundError
from tablewright.frames import quoted, create_local_df
from tablewright.jobs.registry import job
from tablewright.operators.clustering import measure_data_skipping
from tablewright.plans.keyed import UpsertTable
from tablewright.plans.serving import create_serving_view
from tablewright.sources.catalog import register_view
from tablewright.sources.store import Store


@job
def list_tables(store: Store) -> DataFrame:
    """List the published tables of a store with their schemas and folder counts."""
    tables = [
        (name, store[name].schema.toDDL(), len(store[name].folders))
        for name in store.names()
    ]
    return create_local_df(
        store.spark, tables, "table_name string, columns string, folders int"
    )


@job
def query_store(store: Store, sql: str) -> DataFrame:
    """Run a SELECT over the published tables of a store. Dots in table names are replaced with underscores."""
    tables = {name: store.read(name) for name in store.names()}
    tables |= {name: table.read() for name, table in UpsertTable.all_in(store).items()}
    for name, df in tables.items():
        register_view(quoted(name.replace(".", "_")), df)
    return store.spark.sql(sql)


@job
def compact_table(store: Store, table: str) -> None:
    """Compact the small files that repeated appends have left in a table."""
    store.compact(table)


@job
def fold_changes(store: Store, table: str) -> None:
    """Compact the changes that merges have appended to an upsert table into its base, making reads cheaper."""
    if table not in (upsert_tables := UpsertTable.all_in(store)):
        raise TableNotFoundError(
            f"{table} is not among the keyed tables {sorted(upsert_tables)}"
        )
    upsert_tables[table].compact()


@job
def rate_clustering(store: Store, table: str, keys: str) -> DataFrame:
    """Measure the fraction of a table that a lookup scans, for each of the comma-separated key columns."""
    return measure_data_skipping(store.read(table), keys.split(","))


@job
def serve_table(store: Store, table: str, name: str) -> None:
    """Expose the currently published version of a table to SQL as a catalog view."""
    create_serving_view(store, table, name)


@job
def list_unused_folders(store: Store) -> DataFrame:
    """List folders that no published table references. They can be deleted once no writer or older reader is active."""
    return create_local_df(
        store.spark, [[folder] for folder in store.unused_locations()], "folder string"
    )
