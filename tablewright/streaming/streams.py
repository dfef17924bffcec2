"""Helpers for reading file streams and running streaming queries over the available data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tablewright.frames import Schema
from tablewright.session import clone_session


def read_stream(
    spark: SparkSession, path: str, schema: Schema, **options: str
) -> DataFrame:
    """Read a directory of Parquet files as a stream with a declared schema."""
    return spark.readStream.schema(schema).options(**options).parquet(str(path))


def with_state_partitions(spark: SparkSession, partitions: int) -> SparkSession:
    """Clone the session, setting the number of state store partitions for its streaming queries.

    Adaptive query execution cannot coalesce state partitions, and the checkpoint fixes their number permanently.
    A stream should therefore not inherit the high shuffle partition count that suits batch jobs.
    """
    return clone_session(spark, {"spark.sql.shuffle.partitions": str(partitions)})


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the writer's last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
