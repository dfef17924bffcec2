"""Schema evolution for published tables: declare new versions while older ones stay readable."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tablewright.errors import DeclarationError
from tablewright.frames import (
    Schema,
    as_schema,
    create_empty_df,
    require_schema,
    union_all,
)
from tablewright.sources.catalog import register_view
from tablewright.sources.store import Build, Store

LOADED_VERSION_COLUMN = "loaded_version"


class VersionedTable:
    """An append-only table that can be read in any declared schema version.

    Rows are stored in the schema they were loaded with and converted on read, so adding a version
    rewrites no data. Each version's schema and conversions are stored with the table.
    """

    def __init__(self, store: Store, name: str):
        self.store, self.name = store, name

    def version_name(self, version: int) -> str:
        """Return the table and view name for a version."""
        return f"{self.name}_v{version}"

    def versions(self) -> range:
        """Return the declared versions, numbered from 1."""
        count = 0
        while self.version_name(count + 1) in self.store:
            count += 1
        return range(1, count + 1)

    def declare(
        self,
        version: int,
        schema: Schema,
        upgrade: Mapping[str, str] | None = None,
        downgrade: Mapping[str, str] | None = None,
    ) -> None:
        """Declare the next schema version. Versions are immutable; repeating an identical declaration is a no-op.

        `upgrade` maps this version's columns to SQL over the previous version's, and `downgrade` does the reverse.
        Unmapped columns are matched by name, or set to null if the other version lacks them.
        """
        schema = as_schema(schema)
        conversions = {
            "upgrade": dict(upgrade or {}),
            "downgrade": dict(downgrade or {}),
        }
        if version in self.versions():
            existing_build = self._build(version)
            if (
                existing_build.schema != schema
                or existing_build != existing_build.noting(**conversions)
            ):
                raise DeclarationError(
                    f"{self.version_name(version)} is declared otherwise; add a new version"
                )
            return
        if version != len(self.versions()) + 1:
            raise DeclarationError(
                f"the next version of {self.name} is {len(self.versions()) + 1}"
            )
        if version > 1:
            previous_schema = self._build(version - 1).schema
            self._try_conversion(previous_schema, schema, conversions["upgrade"])
            self._try_conversion(schema, previous_schema, conversions["downgrade"])
        self.store.commit(
            {self.version_name(version): Build(schema).noting(**conversions)}
        )

    def load(self, batch_df: DataFrame, batch_id: str) -> None:
        """Append a batch unless `batch_id` is already loaded. The batch must match the latest declared schema."""
        if any(
            batch_id in self._build(version).notes.get("batches", [])
            for version in self.versions()
        ):
            return
        name = self.version_name(len(self.versions()))
        current_build = self.store[name]
        require_schema(batch_df.schema, current_build.schema, name)
        batch_ids = [*current_build.notes.get("batches", []), batch_id]
        self.store.commit(
            {
                name: current_build.plus(self.store.write(name, batch_df)).noting(
                    batches=batch_ids
                )
            }
        )

    def read(self, version: int) -> DataFrame:
        """Read all rows in the given version's schema, with each row's original version in `loaded_version`."""
        converted_dfs = []
        for loaded_version in self.versions():
            df = self.store.read(self.version_name(loaded_version)).withColumn(
                LOADED_VERSION_COLUMN, lit(loaded_version)
            )
            for step in range(loaded_version + 1, version + 1):
                df = _convert_to_schema(
                    df, self._build(step).schema, self._build(step).notes["upgrade"]
                )
            for step in range(loaded_version, version, -1):
                df = _convert_to_schema(
                    df,
                    self._build(step - 1).schema,
                    self._build(step).notes["downgrade"],
                )
            converted_dfs.append(df)
        return union_all(converted_dfs)

    def register_views(self) -> None:
        """Register a SQL view for each version in the session. Call again after a load to refresh the views."""
        for version in self.versions():
            register_view(self.version_name(version), self.read(version))

    def _build(self, version: int) -> Build:
        return self.store[self.version_name(version)]

    def _try_conversion(
        self,
        source_schema: StructType,
        target_schema: StructType,
        expressions: Mapping[str, str],
    ) -> None:
        """Validate a conversion with Spark's analyzer up front, so an invalid one cannot break readers later."""
        if unknown_columns := sorted(set(expressions) - set(target_schema.names)):
            raise DeclarationError(
                f"a conversion of {self.name} fills columns that do not exist: {unknown_columns}"
            )
        _convert_to_schema(
            create_empty_df(self.store.spark, source_schema).withColumn(
                LOADED_VERSION_COLUMN, lit(0)
            ),
            target_schema,
            expressions,
        )


def _convert_to_schema(
    df: DataFrame, schema: StructType, expressions: Mapping[str, str]
) -> DataFrame:
    source_columns = {name: col(name) for name in df.columns} | {
        name: expr(sql) for name, sql in expressions.items()
    }
    columns = [
        source_columns.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return df.select(*columns, LOADED_VERSION_COLUMN)
