"""Read and write external database tables in parallel over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tablewright.errors import DeclarationError
from tablewright.sources.external import Declaration

SETTINGS_PREFIX = "spark.tablewright.gateway"


@dataclass(frozen=True)
class JdbcGateway:
    """JDBC connection settings for a database, kept separate from the models that read it.

    `options` are Spark JDBC options, such as `user` and `password`, and are excluded from `repr`.
    `quote` is the database's identifier quote character.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    quote: str = '"'

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> Self:
        """Build a gateway from the `spark.tablewright.gateway.<name>.<option>` settings. `url` is required."""
        prefix = f"{SETTINGS_PREFIX}.{name}."
        config = {
            key.removeprefix(prefix): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        if "url" not in config:
            raise DeclarationError(
                f"set {prefix}url to say how the gateway {name} is reached"
            )
        return cls(
            url=config.pop("url"), quote=config.pop("quote", cls.quote), options=config
        )

    def read(
        self,
        spark: SparkSession,
        table: Declaration,
        partition_column: str,
        num_partitions: int,
        bounds: tuple[object, object] | None = None,
    ) -> DataFrame:
        """Read the declared table over `num_partitions` connections, range-partitioned by `partition_column`.

        The first and last partitions are unbounded and the first includes nulls, so every row is read exactly
        once. `bounds` only affects partition balance, and defaults to the column's min and max in the database.
        """
        reader = self._reader(spark).option("dbtable", table.name)
        lower, upper = bounds or self._extremes(spark, table.name, partition_column)
        if lower is not None:
            reader = reader.options(
                partitionColumn=partition_column,
                lowerBound=lower,
                upperBound=upper,
                numPartitions=num_partitions,
            )
        return table.read(reader.load())

    def create_table(self, name: str, df: DataFrame, **options: str) -> None:
        """Write `df` to a new database table, using one connection per partition."""
        df.write.format("jdbc").options(
            url=self.url, dbtable=name, **{**self.options, **options}
        ).save()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        defaults = {"url": self.url, "fetchsize": "10000", "preferTimestampNTZ": "true"}
        return spark.read.format("jdbc").options(**{**defaults, **self.options})

    def _extremes(
        self, spark: SparkSession, table: str, column: str
    ) -> tuple[object, object]:
        quoted_column = f"{self.quote}{column}{self.quote}"
        query = f"SELECT MIN({quoted_column}) AS low_value, MAX({quoted_column}) AS high_value FROM {table}"
        return tuple(self._reader(spark).option("query", query).load().first())
