from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tablewright.frames import create_local_df
from tablewright.streaming.streams import read_stream


@dataclass(frozen=True)
class Inbox:
    """A file stream source directory with a fixed schema, plus the checkpoint location of the job that reads it."""

    spark: SparkSession
    root: Path
    schema: str

    @property
    def checkpoint(self) -> str:
        return str(self.root / "checkpoint")

    def deliver(self, *records: tuple) -> None:
        single_partition_df = create_local_df(
            self.spark, records, self.schema
        ).coalesce(1)
        single_partition_df.write.mode("append").parquet(str(self.root / "inbox"))

    def stream(self, **options: str) -> DataFrame:
        return read_stream(self.spark, str(self.root / "inbox"), self.schema, **options)


@pytest.fixture
def inbox_of(spark, tmp_path):
    return lambda schema: Inbox(spark, tmp_path, schema)
