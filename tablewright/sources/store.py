"""A table store with staged writes and atomic multi-table commits.

Plain Parquet cannot be replaced while it is being read, and an interrupted overwrite loses the
table. Spark therefore always writes to a new directory, and a versioned JSON commit file lists the
directories that make up each table:

    <root>/data/_build=daily_sales-<id>/[<partition column>=<value>/]part-*.parquet
    <root>/commits/000000000007.json

Creating the next commit file is the only step that changes what readers see. Nothing is overwritten,
so a DataFrame read from a store is a snapshot that later commits do not affect. Nothing is deleted either,
unless a long-running writer calls `discard_own` to clean up superseded directories.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, IntegralType, StructType

from tablewright.errors import CommitConflictError, DeclarationError, TableNotFoundError
from tablewright.frames import create_empty_df, quoted, require_schema
from tablewright.functions.expressions import Expression, is_true
from tablewright.session import run_concurrently
from tablewright.sources.files import Folder
from tablewright.sources.formats import FILE_OPTIONS

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SIDE = "_side"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Build:
    """A written dataset: its schema, its data directories and the metadata (`notes`) to commit with it."""

    schema: StructType
    folders: tuple[str, ...] = ()
    partition_by: str | None = None
    format: str = "parquet"
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def partitions(self) -> set[str]:
        """The values of the non-empty partitions, as they appear in directory names."""
        return set(map(_partition_value, self.folders))

    def plus(self, other: Self) -> Self:
        """Return the union of two builds, which must have the same schema, partitioning and format."""
        require_schema(other.schema, self.schema, "the stored table")
        if (other.partition_by, other.format) != (self.partition_by, self.format):
            raise DeclarationError(
                "the new rows are not laid out like the stored table"
            )
        return replace(
            self,
            folders=self.folders + other.folders,
            notes={**self.notes, **other.notes},
        )

    def only(self, partitions: Iterable) -> Self:
        """Return a build restricted to the given partition values."""
        included = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return replace(
            self,
            folders=tuple(
                name for name in self.folders if _partition_value(name) in included
            ),
        )

    def without(self, partitions: Iterable) -> Self:
        """Return a build that excludes the given partition values."""
        excluded = set(self.only(partitions).folders)
        return replace(
            self, folders=tuple(name for name in self.folders if name not in excluded)
        )

    def select(self, *columns: str) -> Self:
        """Return a build projected to the given columns."""
        return replace(self, schema=StructType([self.schema[name] for name in columns]))

    def noting(self, **notes: Any) -> Self:
        """Return a build with added JSON metadata, such as a job's progress, to be committed with the data."""
        return replace(self, notes={**self.notes, **notes})

    def to_json(self) -> dict:
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, data: Mapping) -> Self:
        return cls(
            **{
                **data,
                "schema": StructType.fromJson(data["schema"]),
                "folders": tuple(data["folders"]),
            }
        )


class Store:
    """A snapshot of one data product's tables, as of when this instance was opened or last committed.

    A store supports one writer at a time. A concurrent writer fails with `CommitConflictError`. This is
    guaranteed on file systems where a rename fails if the target exists, such as HDFS.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self.version = self._last_version()
        manifest = (
            json.loads(self.root.read_text(_commit_file_path(self.version)))
            if self.version
            else {}
        )
        self._tables = {
            name: Build.from_json(build) for name, build in manifest.items()
        }
        # Directories written by this instance, mapped to the last version that needed them.
        self._own: dict[str, int] = {}

    def _last_version(self) -> int:
        """Find the latest version. Versions are contiguous, so a binary search avoids listing a long history."""
        low, high = 0, 1
        while self.root.has(_commit_file_path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self.root.has(_commit_file_path(mid)) else (low, mid)
            )
        return low

    def reopened(self) -> "Store":
        """Return a new instance at the latest committed version, as a new process would see it."""
        return Store(self.spark, self.root.path)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> Build:
        if name not in self._tables:
            raise TableNotFoundError(
                f"{name} has not been published in {self.root.path}"
            )
        return self._tables[name]

    def names(self) -> list[str]:
        """Return the sorted names of the published tables."""
        return sorted(self._tables)

    def notes(self, name: str) -> Mapping[str, Any]:
        """Return the metadata committed with a table, which is empty before its first commit."""
        return self[name].notes if name in self else {}

    def locations(self, table: str | Build) -> list[str]:
        """Return a table's data directories, for consumers that read the files directly."""
        build = self[table] if isinstance(table, str) else table
        return [f"{self.root.path}/data/{folder}" for folder in build.folders]

    def read(self, table: str | Build) -> DataFrame:
        """Read a published table by name, or a build that may not be published yet."""
        build = self[table] if isinstance(table, str) else table
        if not build.folders:
            return create_empty_df(self.spark, build.schema)
        reader = (
            self.spark.read.format(build.format)
            .options(**FILE_OPTIONS[build.format])
            .schema(build.schema)
        )
        if build.partition_by is None:
            return reader.load(self.locations(build))
        df = reader.option("basePath", f"{self.root.path}/data").load(
            self.locations(build)
        )
        return df.select(*map(quoted, build.schema.names))

    def write(
        self,
        name: str,
        rows: DataFrame,
        *,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
        format: str = "parquet",
    ) -> Build:
        """Stage rows in a new directory that is not visible to readers until it is committed.

        `partition_by`, a date or integer column, enables partition pruning, and `cluster_by` enables data skipping.
        Clustering spreads a large partition over many tasks; end `cluster_by` with a unique column so that
        skewed values are spread too. Without clustering there is no shuffle: each task writes its own rows.
        """
        if format not in FILE_OPTIONS:
            raise DeclarationError(
                f"unknown format {format!r}; choose from {sorted(FILE_OPTIONS)}"
            )
        partition_cols = [partition_by] if partition_by else []
        if partition_cols and not isinstance(
            rows.schema[partition_by].dataType, DateType | IntegralType
        ):
            raise DeclarationError(
                f"partition column {partition_by} must be a date or an integer"
            )
        if cluster_by:
            rows = rows.repartitionByRange(
                *partition_cols, *cluster_by
            ).sortWithinPartitions(*partition_cols, *cluster_by)
        return Build(
            rows.schema.toNullable(),
            self._save(name, rows, partition_cols, format),
            partition_by,
            format,
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, Build]:
        """Write several independent tables concurrently."""
        return run_concurrently(
            self.spark,
            {name: partial(self.write, name, df) for name, df in tables.items()},
        )

    def write_split(
        self, name: str, rows: DataFrame, condition: Expression
    ) -> tuple[Build, Build]:
        """Split `rows` into two builds in a single pass: the rows that match the condition, and the rest."""
        folders = self._save(
            name, rows.withColumn(_SIDE, is_true(condition)), [_SIDE], "parquet"
        )
        matched = tuple(folder for folder in folders if folder.endswith("=true"))
        unmatched = tuple(folder for folder in folders if folder not in matched)
        return Build(rows.schema.toNullable(), matched), Build(
            rows.schema.toNullable(), unmatched
        )

    def _save(
        self, name: str, rows: DataFrame, partition_cols: Sequence[str], format: str
    ) -> tuple[str, ...]:
        folder = f"_build={re.sub(r'[^A-Za-z0-9_]', '_', name)}-{uuid.uuid4().hex}"
        writer = (
            rows.write.format(format)
            .options(**FILE_OPTIONS[format])
            .partitionBy(*partition_cols)
        )
        writer.save(f"{self.root.path}/data/{folder}")
        self._own[folder] = self.version
        if not partition_cols:
            return (folder,)
        return tuple(
            f"{folder}/{entry}"
            for entry in self.root.names(f"data/{folder}")
            if "=" in entry
        )

    def appended(self, name: str, build: Build) -> Build:
        """Return the table with `build` appended, without committing it."""
        return self[name].plus(build) if name in self else build

    def append(self, builds: Mapping[str, Build]) -> None:
        """Append each build to its table in a single atomic commit."""
        self.commit(
            {name: self.appended(name, build) for name, build in builds.items()}
        )

    def compact(self, name: str) -> None:
        """Compact the small files left by many small appends. The table's rows are unchanged."""
        table = self[name]
        df = self.read(table).hint("rebalance", *filter(None, [table.partition_by]))
        build = self.write(
            name, df, partition_by=table.partition_by, format=table.format
        )
        self.commit({name: build.noting(**table.notes)})

    def merge_appends(self, name: str, at_once: int = 32) -> None:
        """Run tiered compaction on an unpartitioned table, leaving its rows unchanged. Call after every append.

        Every `at_once` directories of one generation are merged into one of the next, so both the directory count
        and the write amplification grow logarithmically with the number of appends.
        """
        if at_once < 2 or self[name].partition_by:
            raise DeclarationError(
                "appends are merged two or more at once, and only in an unpartitioned table"
            )
        while len((table := self[name]).folders) >= at_once:
            generations = [
                table.notes.get("generations", {}).get(folder, 0)
                for folder in table.folders
            ]
            if generations[-at_once] != generations[-1]:
                return
            merge_start = generations.index(generations[-1])
            df = self.read(replace(table, folders=table.folders[merge_start:])).hint(
                "rebalance"
            )
            merged = replace(table, folders=table.folders[:merge_start]).plus(
                self.write(name, df, format=table.format)
            )
            generations = dict(
                zip(
                    merged.folders,
                    [*generations[:merge_start], generations[-1] + 1],
                    strict=True,
                )
            )
            self.commit({name: merged.noting(generations=generations)})

    def commit(self, tables: Mapping[str, Build]) -> None:
        """Atomically publish the builds under their table names. Other tables are unchanged."""
        changed_tables = [
            name for name, build in tables.items() if self._tables.get(name) != build
        ]
        if not changed_tables:
            return
        tables = {**self._tables, **tables}
        manifest_json = json.dumps(
            {name: build.to_json() for name, build in tables.items()}
        )
        try:
            self.root.create_text(_commit_file_path(self.version + 1), manifest_json)
        except FileExistsError as error:
            raise CommitConflictError(
                f"{self.root.path} has changed since version {self.version}"
            ) from error
        self._tables, self.version = tables, self.version + 1
        self._own |= dict.fromkeys(self._own.keys() & self._used(), self.version)
        log.info(
            "published %s as version %d of %s",
            ", ".join(changed_tables),
            self.version,
            self.root.path,
        )

    def unused_locations(self) -> list[str]:
        """Return the directories of superseded or rejected builds, for a retention policy to clean up."""
        referenced = self._used()
        return [
            f"{self.root.path}/data/{name}"
            for name in self.root.names("data")
            if name not in referenced
        ]

    def discard_own(self, keep_versions: int) -> None:
        """Delete directories written by this instance and unreferenced for more than `keep_versions` commits."""
        for folder in [
            folder
            for folder, last_used in self._own.items()
            if self.version - last_used > keep_versions
        ]:
            self.root.remove(f"data/{folder}")
            del self._own[folder]

    def _used(self) -> set[str]:
        return {
            folder.split("/")[0]
            for build in self._tables.values()
            for folder in build.folders
        }


def _commit_file_path(version: int) -> str:
    return f"commits/{version:012d}.json"


def _partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
