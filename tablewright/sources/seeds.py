"""Strict CSV loading: a single invalid header or value fails the whole load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from tablewright.errors import InvalidInputError
from tablewright.frames import Schema, as_schema, quoted
from tablewright.sources.csv_fields import refusing_faults, cast_field
from tablewright.sources.formats import FILE_OPTIONS
from tablewright.sources.large_csv import write_large_csv
from tablewright.sources.store import Build, Store

_UNSPLITTABLE_FILE_PATTERN = r"\.(gz|deflate|lz4|snappy|zst)$"


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a UTF-8 CSV file, or a directory of them, with a declared schema. Empty strings are read as null.

    The header is validated eagerly and must match the schema's column names exactly. Other errors surface on
    evaluation: a different header in another file, a record with the wrong field count, or a value that cannot
    be cast. Fields may span lines, so each file is read by one task; `write_seed` reads large files in parallel.
    """
    schema = as_schema(schema)
    header = spark.read.options(**FILE_OPTIONS["csv"]).csv(str(path)).columns
    if header != schema.names:
        raise InvalidInputError(
            f"the header of {path} is {header} and not {schema.names}"
        )
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = (
        spark.read.options(**FILE_OPTIONS["csv"]).schema(string_schema).csv(str(path))
    )
    return raw_df.select(
        *[cast_field(col(quoted(field.name)), field) for field in schema]
    )


def write_seed(store: Store, name: str, path: str, schema: Schema) -> Build:
    """Write CSV files of any size as a typed build, raising `InvalidInputError` if they do not match the schema.

    If every splittable file fits in `spark.sql.files.maxPartitionBytes`, `read_csv` reads the files in a single pass.
    Otherwise, `write_large_csv` reads them all in ranges of that size, which takes two passes. Well-formed files give
    the same rows either way; blank lines and quotes inside unquoted fields are rejected only when files are split.
    """
    spark, schema = store.spark, as_schema(schema)
    range_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    files_df = spark.read.format("binaryFile").load(str(path)).select("path", "length")
    if not files_df.filter(
        (col("length") > range_bytes) & ~col("path").rlike(_UNSPLITTABLE_FILE_PATTERN)
    ).isEmpty():
        return write_large_csv(
            store, name, path, schema, range_bytes=range_bytes
        ).select(*schema.names)
    with refusing_faults(path, name):
        return store.write(name, read_csv(spark, path, schema))


def load_seed(store: Store, name: str, path: str, schema: Schema) -> DataFrame:
    """Overwrite a table with the output of `write_seed`. Invalid input leaves the existing table unchanged."""
    store.commit({name: write_seed(store, name, path, schema)})
    return store.read(name)
