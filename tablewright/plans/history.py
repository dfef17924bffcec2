"""Persisted slowly changing dimension (SCD Type 2) history.

Open versions are stored in one table, which each load rewrites. Closed versions are stored in a separate
append-only table, so they are immutable and loads never read them.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, desc, isnull

from tablewright.errors import InvalidInputError
from tablewright.frames import require_schema
from tablewright.functions.expressions import any_of
from tablewright.functions.time import timestamp_literal
from tablewright.operators.asof import join_as_of
from tablewright.operators.history import build_scd2_by_column, build_scd2_by_time
from tablewright.sources.store import Store

SNAPSHOTS_PER_COMMIT = 50_000


class HistoryTable:
    """An SCD Type 2 table holding every version of each key, with `valid_from` and `valid_to`. Loads are idempotent."""

    def __init__(self, store: Store, name: str, keys: Sequence[str]):
        self.store = store
        self.name = name
        self.keys = list(keys)
        self._open = f"{name}_open"
        self._closed = f"{name}_closed"

    def read(self) -> DataFrame:
        """Return all versions, both open and closed."""
        return self.store.read(self.store[self._closed].plus(self.store[self._open]))

    def current(self) -> DataFrame:
        """Return only the open versions."""
        return self.store.read(self._open)

    def join_to(self, facts: DataFrame, *, fact_id: str, fact_time: str) -> DataFrame:
        """As-of join each fact to the version valid at its `fact_time`. Unmatched facts get null columns."""
        time_columns = {
            "fact_time": fact_time,
            "side_time": "valid_from",
            "side_end": "valid_to",
        }
        return join_as_of(
            facts, self.read(), self.keys, fact_id=fact_id, **time_columns
        )

    def load_changes(self, changes: DataFrame, updated_at: str) -> None:
        """Open a version for each row whose `updated_at`, stored as `valid_from`, is newer than its key's latest."""
        changes = changes.withColumnRenamed(updated_at, "valid_from")
        open_versions = self._open_versions(changes)
        self._refuse(changes.filter(self._is_unkeyed()).count())
        self._save(build_scd2_by_time(open_versions, changes, self.keys))

    def load_snapshots(
        self,
        snapshots: DataFrame,
        snapshot_time_col: str,
        tracked: Sequence[str],
        *,
        close_missing: bool = True,
    ) -> None:
        """Apply the full snapshots, one per value of `snapshot_time_col`, that are newer than the last one applied.

        Timestamps are collected to the driver, so each commit applies at most `SNAPSHOTS_PER_COMMIT`, oldest first.
        """
        snapshots = snapshots.withColumn(
            snapshot_time_col, col(snapshot_time_col).cast("timestamp_ntz")
        )
        snapshots = snapshots.withColumnRenamed(snapshot_time_col, "valid_from")
        open_versions = self._open_versions(snapshots)
        while timestamps := self._next_times(snapshots):
            batch_df = snapshots.filter(
                col("valid_from").between(
                    timestamp_literal(timestamps[0]), timestamp_literal(timestamps[-1])
                )
            )
            versions = build_scd2_by_column(
                open_versions,
                batch_df,
                timestamps,
                self.keys,
                tracked,
                close_missing=close_missing,
            )
            self._save(versions, last_snapshot=timestamps[-1].isoformat())
            if len(timestamps) < SNAPSHOTS_PER_COMMIT:
                return
            open_versions = self.current()
        if open_versions is None:
            self._save(snapshots.withColumn("valid_to", col("valid_from")))

    def _next_times(self, snapshots: DataFrame) -> list[datetime]:
        """Return the oldest pending timestamps. Invalid snapshots sort first, so any one of them fails the whole load."""
        if last_applied := self.store.notes(self._open).get("last_snapshot"):
            is_newer = col("valid_from") > timestamp_literal(
                datetime.fromisoformat(last_applied)
            )
            snapshots = snapshots.filter(is_newer | isnull("valid_from"))
        null_counts_df = snapshots.groupBy("valid_from").agg(
            count_if(self._is_unkeyed()).alias("unkeyed")
        )
        next_snapshots = null_counts_df.orderBy(desc("unkeyed"), "valid_from").take(
            SNAPSHOTS_PER_COMMIT
        )
        self._refuse(sum(snapshot.unkeyed for snapshot in next_snapshots))
        return [snapshot.valid_from for snapshot in next_snapshots]

    def _open_versions(self, batch: DataFrame) -> DataFrame | None:
        """Return the open versions, if the table exists, after validating the batch's schema against them."""
        open_versions = self.current() if self._open in self.store else None
        if open_versions is not None:
            require_schema(
                batch.schema, open_versions.drop("valid_to").schema, self.name
            )
        return open_versions

    def _is_unkeyed(self) -> Column:
        return any_of(map(isnull, [*self.keys, "valid_from"]))

    def _refuse(self, invalid_count: int) -> None:
        if invalid_count:
            raise InvalidInputError(
                f"{invalid_count} rows for {self.name} have a null key or time"
            )

    def _save(self, versions: DataFrame, **metadata: str) -> None:
        open_build, closed_build = self.store.write_split(
            self.name, versions, "valid_to IS NULL"
        )
        self.store.commit(
            {
                self._open: open_build.noting(**metadata),
                self._closed: self.store.appended(self._closed, closed_build),
            }
        )
