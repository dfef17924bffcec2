"""Tables that are loaded incrementally by time range."""

import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tablewright.errors import DeclarationError
from tablewright.frames import require_schema
from tablewright.functions.expressions import Expression, any_of, is_true
from tablewright.functions.time import (
    truncate_datetime,
    timestamp_literal,
    period_start_date,
    period_start,
)
from tablewright.operators.periods import check_period_readiness
from tablewright.plans.publish import enforce_audits
from tablewright.quality.audits import Audit
from tablewright.sources.store import Build, Store

TimeRange = tuple[datetime, datetime]
"""A half-open range: inclusive start, exclusive end."""

_INTERVALS = {"hour": timedelta(hours=1), "day": timedelta(days=1)}

log = logging.getLogger(__name__)


def in_time_ranges(time_column: str, ranges: Sequence[TimeRange]) -> Column:
    """Return a predicate that matches times in any of the ranges and can be pushed down to the scan."""
    timestamp = col(time_column)
    return any_of(
        (timestamp >= timestamp_literal(start)) & (timestamp < timestamp_literal(end))
        for start, end in ranges
    )


def replace_ranges(
    current_df: DataFrame,
    batch_df: DataFrame,
    time_column: str,
    ranges: Sequence[TimeRange],
) -> DataFrame:
    """Union the current rows outside the ranges, including null timestamps, with the batch rows inside them."""
    in_ranges = in_time_ranges(time_column, ranges)
    return current_df.filter(~is_true(in_ranges)).unionByName(
        batch_df.filter(in_ranges)
    )


class TimeRangeTable:
    """An incremental table where each load overwrites specific ranges of `time_column`.

    Only the affected partitions are rewritten. Partition large tables by `day`, and aggregates by
    `month` to avoid small files. Processed ranges are committed atomically with their rows, so an
    interrupted run is safe to retry.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        time_column: str,
        *,
        interval: str = "day",
        partition: str = "day",
        audits: Sequence[Audit] = (),
    ):
        if interval not in _INTERVALS or partition not in ("day", "month"):
            raise DeclarationError(
                "the interval is an hour or a day, and the partition a day or a month"
            )
        self.store = store
        self.name = name
        self.time_column = time_column
        self.interval = interval
        self.partition = partition
        self.audits = audits

    def read(self, ranges: Sequence[TimeRange] | None = None) -> DataFrame:
        """Read the whole table, or only the given ranges with partition pruning."""
        if ranges is None:
            return self._rows(self.store[self.name])
        pruned_build = self.store[self.name].only(self._partitions(ranges))
        return self._rows(pruned_build).filter(in_time_ranges(self.time_column, ranges))

    def processed(self) -> list[TimeRange]:
        """Return the ranges already loaded, including those that had no rows."""
        serialized_ranges = self.store.notes(self.name).get("processed", [])
        return [
            (datetime.fromisoformat(start), datetime.fromisoformat(end))
            for start, end in serialized_ranges
        ]

    def pending(self, start: datetime, as_of: datetime) -> list[TimeRange]:
        """Return the unprocessed intervals since `start` that are complete by `as_of`."""
        gaps = []
        cursor = truncate_datetime(start, self.interval)
        end = truncate_datetime(as_of, self.interval)
        for processed_start, processed_end in [*self.processed(), (end, end)]:
            if cursor < min(processed_start, end):
                gaps.append((cursor, min(processed_start, end)))
            cursor = max(cursor, processed_end)
        return gaps

    def backfill(self, model_df: DataFrame, as_of: datetime) -> None:
        """Overwrite the table with `model_df` and mark every interval before `as_of` as processed."""
        self._commit(
            self._write(model_df),
            [(datetime.min, truncate_datetime(as_of, self.interval))],
        )

    def fill(
        self,
        model: Callable[[Sequence[TimeRange]], DataFrame],
        start: datetime,
        as_of: datetime,
    ) -> list[TimeRange]:
        """Run one scheduled load: call the model with the pending ranges, load the result, and return the ranges."""
        pending_ranges = self.pending(start, as_of)
        return self.replace(model(pending_ranges), pending_ranges)

    def ready(
        self,
        source_df: DataFrame,
        ready_condition: Expression,
        start: datetime,
        as_of: datetime,
    ) -> list[TimeRange]:
        """Return the pending intervals whose rows in `source_df` satisfy the aggregate `ready_condition`."""
        pending_df = source_df.filter(
            in_time_ranges(self.time_column, self.pending(start, as_of))
        )
        periods_df = check_period_readiness(
            pending_df, self.time_column, self.interval, ready_condition, start, as_of
        )
        return self._as_ranges(periods_df.filter("ready"))

    def processed_at(self, df: DataFrame, time_column: str) -> list[TimeRange]:
        """Return the processed intervals containing rows of `df`, such as those to restate for late-arriving data."""
        late_df = df.filter(in_time_ranges(time_column, self.processed()))
        return self._as_ranges(
            late_df.select(
                period_start(time_column, self.interval).alias("period_start")
            ).distinct()
        )

    def replace(
        self, model_df: DataFrame, ranges: Sequence[TimeRange]
    ) -> list[TimeRange]:
        """Overwrite the given ranges with the rows of `model_df`, clearing any range for which it has no rows."""
        ranges = _merge_ranges(ranges)
        log.info(
            "loading %s for %s",
            self.name,
            [f"{start} to {end}" for start, end in ranges],
        )
        if self.name not in self.store:
            self._commit(
                self._write(model_df.filter(in_time_ranges(self.time_column, ranges))),
                ranges,
            )
            return ranges
        current_build = self.store[self.name]
        affected_partitions = self._partitions(ranges)
        affected_df = self._rows(current_build.only(affected_partitions))
        require_schema(model_df.schema, affected_df.schema, self.name)
        if ranges:
            rewritten_build = self._write(
                replace_ranges(affected_df, model_df, self.time_column, ranges)
            )
            self._commit(
                current_build.without(affected_partitions).plus(rewritten_build),
                [*self.processed(), *ranges],
            )
        return ranges

    def _as_ranges(self, periods_df: DataFrame) -> list[TimeRange]:
        """Collect periods into merged ranges. The driver receives one row per interval, regardless of table size."""
        duration = _INTERVALS[self.interval]
        return _merge_ranges(
            (row.period_start, row.period_start + duration)
            for row in periods_df.collect()
        )

    def _rows(self, build: Build) -> DataFrame:
        return self.store.read(build).drop(build.partition_by)

    def _write(self, df: DataFrame) -> Build:
        partition_column = f"_{self.partition}"
        df = df.withColumn(
            partition_column, period_start_date(self.time_column, self.partition)
        )
        build = self.store.write(
            self.name,
            df.hint("rebalance", partition_column),
            partition_by=partition_column,
        )
        enforce_audits(self.store, {self.name: build}, {self.name: self.audits})
        return build

    def _commit(self, build: Build, processed_ranges: Iterable[TimeRange]) -> None:
        serialized_ranges = [
            [start.isoformat(), end.isoformat()]
            for start, end in _merge_ranges(processed_ranges)
        ]
        self.store.commit({self.name: build.noting(processed=serialized_ranges)})

    def _partitions(self, ranges: Sequence[TimeRange]) -> set[date]:
        days = {
            date.fromordinal(day)
            for start, end in ranges
            for day in range(
                start.toordinal(), (end - timedelta.resolution).toordinal() + 1
            )
        }
        return days if self.partition == "day" else {day.replace(day=1) for day in days}


def _merge_ranges(ranges: Iterable[TimeRange]) -> list[TimeRange]:
    """Merge overlapping or adjacent ranges and return them sorted."""
    merged = []
    for start, end in sorted(ranges):
        if start >= end:
            raise DeclarationError(f"the range from {start} to {end} is empty")
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
