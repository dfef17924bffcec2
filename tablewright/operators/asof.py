"""As-of joins: match each fact to the side row that was current at the fact's event time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tablewright.frames import union_all
from tablewright.operators.slices import SLICE_COLUMN, SkewSlices
from tablewright.operators.staging import latest

# At equal timestamps, side rows sort before facts, and facts are salted with a hash of their id.
_TIMELINE_COLUMNS = ("_time", "_is_fact", "_spread")


def join_as_of(
    facts: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    *,
    fact_id: str,
    fact_time: str,
    side_time: str,
    side_end: str | None = None,
    max_age: timedelta | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join each fact to the latest side row with the same key at or before the fact's time.

    The side columns are null if there is no such row, if its age exceeds `max_age`, or if its `side_end`
    is at or before the fact's time. Every fact appears exactly once. Side rows with the same key and
    time should be exact duplicates.

    Both inputs are unioned into one timeline per key and the side row is forward-filled, so the join
    never fans out. The timeline of a hot key is split into slices, even within a single timestamp.
    `like` is a cheaper proxy for the facts, used to compute the slices; see `SkewSlices`.
    """
    side_columns = [name for name in side.columns if name not in keys]
    fact_order_columns = dict(
        zip(
            _TIMELINE_COLUMNS,
            [col(fact_time), lit(True), xxhash64(fact_id)],
            strict=True,
        )
    )
    change_order_columns = dict(
        zip(
            _TIMELINE_COLUMNS,
            [col(side_time), lit(False), lit(0).cast("bigint")],
            strict=True,
        )
    )
    changes = side.dropna(subset=[*keys, side_time]).withColumns(change_order_columns)
    changes = changes.select(
        *keys, *_TIMELINE_COLUMNS, struct(*side_columns).alias("_side")
    )

    proxy_facts = (facts if like is None else like).withColumns(fact_order_columns)
    slices = SkewSlices(
        union_all([proxy_facts, changes], fill_missing=True), keys, _TIMELINE_COLUMNS
    )
    events = [
        slices.number(facts.withColumns(fact_order_columns)),
        slices.number(latest(changes, [*keys, "_time"], ["_time"])),
        _forward_fill_slices(changes, slices),
    ]
    running_window = (
        Window.partitionBy(*slices.grain)
        .orderBy(*_TIMELINE_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = union_all(events, fill_missing=True).withColumn(
        "_side", last("_side", ignorenulls=True).over(running_window)
    )

    side_row, is_valid = col("_side"), lit(True)
    if max_age is not None:
        is_valid &= col(fact_time) - side_row[side_time] <= lit(max_age)
    if side_end is not None:
        is_valid &= side_row[side_end].isNull() | (col(fact_time) < side_row[side_end])
    matched_columns = [
        when(is_valid, side_row[name]).alias(name) for name in side_columns
    ]
    return timeline.filter("_is_fact").select(*facts.columns, *matched_columns)


def _forward_fill_slices(changes: DataFrame, slices: SkewSlices) -> DataFrame:
    """Replicate each slice's last side row into every later slice that starts while that row is current."""
    last_changes = latest(slices.cut_rows(changes), slices.grain, ["_time"])
    next_change_slice = lead(SLICE_COLUMN).over(
        Window.partitionBy(*slices.keys).orderBy(SLICE_COLUMN)
    )
    last_changes = last_changes.withColumn(
        "_until", coalesce(next_change_slice, slices.last_slice())
    )
    target_slices = when(
        col(SLICE_COLUMN) < col("_until"), sequence(col(SLICE_COLUMN) + 1, "_until")
    )
    return last_changes.withColumn(SLICE_COLUMN, explode(target_slices)).drop("_until")
