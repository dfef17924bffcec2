"""Expose published tables as catalog views with stable names, for SQL-only consumers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from tablewright.errors import DeclarationError
from tablewright.frames import quoted
from tablewright.plans.publish import full_refresh
from tablewright.quality.audits import Audit
from tablewright.sources.catalog import create_view
from tablewright.sources.store import Build, Store


def refresh_served_table(
    store: Store, table: str, df: DataFrame, audits: Sequence[Audit], view_name: str
) -> None:
    """Rebuild a table and update its catalog view. If an audit fails, neither is changed."""
    full_refresh(store, table, df, audits)
    create_serving_view(store, table, view_name)


def create_serving_view(store: Store, table: str, view_name: str) -> None:
    """Point the catalog view `view_name` at the files of the table's currently published build.

    Files are immutable and the view is replaced atomically, so a query sees one complete build. The call is idempotent,
    so it can be retried if a run fails after publishing. The view uses a single scan for any number of folders.
    """
    build = store[table]
    if build.format != "parquet":
        raise DeclarationError(
            f"only Parquet tables can be served, and {table} is {build.format}"
        )
    if build.folders:
        path_glob = f"{store.root.path}/data/{{{','.join(build.folders)}}}"
        sql = f"SELECT {', '.join(_column_sql(build, field) for field in build.schema)} FROM parquet.{quoted(path_glob)}"
    else:
        sql = f"SELECT {', '.join(_cast_to_field_sql('NULL', field) for field in build.schema)} WHERE false"
    create_view(
        store.spark,
        view_name,
        sql,
        f"The last build of {table} that passed its audits.",
    )


def _column_sql(build: Build, field: StructField) -> str:
    """Return a column's SQL. The partition column is parsed from the file path; filters on it still prune files."""
    if field.name == build.partition_by:
        return _cast_to_field_sql(
            "regexp_extract(_metadata.file_path, '=([^/]*)/[^/]*$')", field
        )
    return quoted(field.name)


def _cast_to_field_sql(value_sql: str, field: StructField) -> str:
    return f"TRY_CAST({value_sql} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
