"""Streaming upserts from a change feed into stored tables. Late-arriving rows are never dropped.

Each micro-batch ends in a single commit and only newer row versions are applied, so replays are idempotent.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tablewright.functions.expressions import Expression, as_column
from tablewright.functions.numbers import total
from tablewright.plans.keyed import UpsertTable

KEEP_VERSIONS = 24

_PARTITION = "_partition"


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame], None], checkpoint: str
) -> DataStreamWriter:
    """Pass each micro-batch to `handler`, such as `UpsertTable.merge`, which must be idempotent."""
    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, _: handler(df)
    )


def for_each_named_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, str], None], checkpoint: str
) -> DataStreamWriter:
    """Pass each micro-batch to `handler` with a unique ID that repeats only when that batch is replayed."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id or checkpoint}/{batch_id}")

    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )


@dataclass(frozen=True)
class TotalsTable:
    """Incrementally maintained counts and sums over the current rows of an `UpsertTable`.

    `model` is a row-wise transformation that yields the rows to aggregate. The output has the `by` columns,
    a row count column named by `count`, and one column per entry in `sums`. `partition` is a date or integer
    expression derived from `by`, such as the month; a merge rewrites only the affected partitions.
    """

    source: UpsertTable
    name: str
    model: Callable[[DataFrame], DataFrame]
    by: Sequence[str]
    count: str
    sums: Mapping[str, Expression]
    partition: Expression = "0"

    def read(self) -> DataFrame:
        """Return the totals of all non-empty groups."""
        return self.source.store.read(self.name).drop(_PARTITION)

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch into the source table and apply the deltas to the totals, in a single commit.

        The replaced rows' contributions are retracted and those of the new rows are added, so a corrected
        row is also removed from its previous group. No other rows are re-aggregated.
        """
        store = self.source.store
        upsert = self.source.prepare(batch_df, recall=batch_df.columns)
        added_df = self._totals(upsert.added)
        retracted_df = self._totals(upsert.replaced)
        metric_cols = [self.count, *self.sums]
        deltas_df = added_df.unionByName(
            retracted_df.withColumns({name: -col(name) for name in metric_cols})
        )
        deltas_df, unchanged = (
            deltas_df.withColumn(_PARTITION, as_column(self.partition)),
            None,
        )
        if self.name in store:
            affected_partitions = [
                value for (value,) in deltas_df.select(_PARTITION).distinct().collect()
            ]
            deltas_df = deltas_df.unionByName(
                store.read(store[self.name].only(affected_partitions))
            )
            unchanged = store[self.name].without(affected_partitions)
        sums = [
            F.sum(name).cast(added_df.schema[name].dataType).alias(name)
            for name in metric_cols
        ]
        totals_df = (
            deltas_df.groupBy(*self.by, _PARTITION)
            .agg(*sums)
            .filter(col(self.count) > 0)
        )
        build = store.write(self.name, totals_df, partition_by=_PARTITION)
        store.commit(
            {**upsert.tables, self.name: unchanged.plus(build) if unchanged else build}
        )

    def _totals(self, df: DataFrame) -> DataFrame:
        sums = [total(expr).alias(name) for name, expr in self.sums.items()]
        return (
            self.model(df).groupBy(*self.by).agg(F.count("*").alias(self.count), *sums)
        )


def merge_stream_into_table(
    stream_df: DataFrame,
    table: UpsertTable | TotalsTable,
    checkpoint: str,
    keep_versions: int = KEEP_VERSIONS,
) -> DataStreamWriter:
    """Merge each micro-batch into the table and run maintenance between batches, so no separate job is needed.

    Superseded files written by this run are deleted after `keep_versions` more commits, roughly one per batch.
    Set it high enough for the slowest reader. Files left by earlier runs are listed by `Store.unused_locations`.
    """
    upsert_table = table.source if isinstance(table, TotalsTable) else table

    def process_batch(batch_df: DataFrame) -> None:
        table.merge(batch_df)
        upsert_table.tidy()
        upsert_table.store.discard_own(keep_versions)

    return for_each_batch(stream_df, process_batch, checkpoint)
