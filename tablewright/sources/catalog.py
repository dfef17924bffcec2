"""Spark catalog helpers for views and for managed tables with documentation metadata."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tablewright.errors import DeclarationError
from tablewright.frames import quoted, require_schema
from tablewright.session import materialize


@dataclass(frozen=True)
class TableDocumentation:
    """Descriptive table metadata, stored in the catalog as comments and table properties."""

    description: str
    owner: str
    grain: tuple[str, ...]
    tags: tuple[str, ...] = ()
    columns: Mapping[str, str] = field(default_factory=dict)


def refresh_managed_table(
    name: str, df: DataFrame, documentation: TableDocumentation
) -> DataFrame:
    """Overwrite a managed table with `df`, creating the table if it does not exist.

    The table is never dropped, so its documentation and grants are preserved. Spark truncates a table before
    computing the new rows, so `df` is materialized first: a failing model leaves the existing data intact.
    """
    spark = df.sparkSession
    unknown_columns = sorted(
        {*documentation.grain, *documentation.columns} - set(df.columns)
    )
    if unknown_columns:
        raise DeclarationError(
            f"the documentation of {name} names columns that it lacks: {unknown_columns}"
        )
    if not spark.catalog.tableExists(name):
        spark.sql(_build_create_statement(name, df, documentation))
    schema = spark.table(name).schema
    require_schema(df.schema, schema, name)
    materialize(df).select(*map(quoted, schema.names)).write.insertInto(
        name, overwrite=True
    )
    return spark.table(name)


def _build_create_statement(
    name: str, df: DataFrame, documentation: TableDocumentation
) -> str:
    comments = {
        column: f" COMMENT {_to_sql_literal(text)}"
        for column, text in documentation.columns.items()
    }
    columns_sql = ", ".join(
        f"{quoted(column)} {dtype}{comments.get(column, '')}"
        for column, dtype in df.dtypes
    )
    properties = {
        "model.owner": documentation.owner,
        "model.grain": ",".join(documentation.grain),
        "model.tags": ",".join(documentation.tags),
    }
    props_sql = ", ".join(
        f"{_to_sql_literal(key)} = {_to_sql_literal(value)}"
        for key, value in properties.items()
    )
    return (
        f"CREATE TABLE {name} ({columns_sql}) USING parquet "
        f"COMMENT {_to_sql_literal(documentation.description)} TBLPROPERTIES ({props_sql})"
    )


def read_documentation(spark: SparkSession, name: str) -> TableDocumentation:
    """Read a managed table's documentation from the catalog."""
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    grain, tags = (
        tuple(filter(None, properties[key].split(",")))
        for key in ("model.grain", "model.tags")
    )
    columns = {
        column.name: column.description
        for column in spark.catalog.listColumns(name)
        if column.description
    }
    return TableDocumentation(
        spark.catalog.getTable(name).description,
        properties["model.owner"],
        grain,
        tags,
        columns,
    )


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist. Its managed tables are stored under `location`."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {_to_sql_literal(location)}"
    )


def create_view(spark: SparkSession, name: str, sql: str, description: str) -> None:
    """Create or update a permanent view over stored tables, visible to other sessions. No data is materialized.

    An existing view is altered in place, because replacing it would briefly leave the name unresolvable.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER VIEW {name} AS {sql}")
    else:
        spark.sql(f"CREATE VIEW {name} COMMENT {_to_sql_literal(description)} AS {sql}")


def register_view(name: str, df: DataFrame) -> None:
    """Register `df` as a temporary view for other models in the session. No data is materialized."""
    df.createOrReplaceTempView(name)


def read_view(spark: SparkSession, name: str) -> DataFrame:
    """Read a view, first refreshing cached file listings so that it reflects the current table contents."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
