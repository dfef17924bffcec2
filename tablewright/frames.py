"""DataFrame helpers for schema enforcement, unions and creating small local DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.errors import SchemaMismatchError

Schema = StructType | str


def as_schema(schema: Schema) -> StructType:
    """Return a `StructType`, parsing the schema if it is a DDL string such as `"id bigint, name string"`."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots, spaces and keywords are safe."""
    return "`" + name.replace("`", "``") + "`"


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns, in schema order, and cast them to their declared types."""
    return df.selectExpr(
        *[
            f"CAST({quoted(field.name)} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in as_schema(schema)
        ]
    )


def require_schema(actual: StructType, expected: StructType, table: str) -> None:
    """Raise `SchemaMismatchError` if column names or types differ, ignoring column order and nullability."""
    actual_fields, expected_fields = (
        {field.simpleString() for field in schema} for schema in (actual, expected)
    )
    if actual_fields != expected_fields:
        raise SchemaMismatchError(
            f"rows do not fit {table}: they lack {sorted(expected_fields - actual_fields)} and add {sorted(actual_fields - expected_fields)}"
        )


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. If `fill_missing` is set, fill missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and can scan it without a Python worker."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame in a form that lets Spark optimize away joins and unions with it."""
    return spark.range(0).limit(0).select().to(as_schema(schema))
