"""Shard rows by consistent hashing with bounded loads, using only DataFrame functions.

Each shard owns many points (virtual nodes) on a hash ring, and a key maps to the first point at or after its hash.
A shard accepts rows up to its capacity; the rest overflow clockwise to the next point with spare capacity. This
bounds the load per shard, and few existing rows are reassigned when a shard or more rows are added.

Overflow depends only on the row count of each arc (the hash range that maps to a point). It is computed once from
those counts, whose number is bounded by the ring size. Each row's shard then follows from its rank within its arc.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    expr,
    get,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)

from tablewright.errors import DeclarationError
from tablewright.functions.expressions import Expression, as_column, array_literal
from tablewright.llm.documents import row_hash, row_struct, with_place
from tablewright.operators.windows import over_ordered, row_number

MAX_RING_POINTS = 1 << 20


class SlotAllocation(NamedTuple):
    """Maps an arc's rows with `after < rank <= through` to consecutive slots of a shard, starting at `first_slot`."""

    arc: int
    after: int
    through: int
    shard: int
    first_slot: int


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    key: Expression = "doc_id",
    order: Expression | None = None,
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous zero-based `slot` within it, replacing any columns with those names.

    No shard exceeds `1 + slack` times the mean row count, rounded up; with zero slack, counts differ by at most one.
    More slack reassigns fewer rows when the ring changes. Null keys are hashed like any other key. Rows with the
    same key start at the same point and overflow individually, so the bound holds even for heavily skewed keys.
    Duplicate rows each get a slot, and ties are broken by row content, so results are deterministic. `docs` is
    scanned several times. Null, empty and very long texts get no special handling. Empty input returns no rows.

    Slots follow ring order unless `order` is given, such as a training position. This adds a second shuffle, and
    `order` replaces row content as the tie-breaker, so it should be unique among rows with the same key.
    """
    if (
        min(num_shards, virtual_nodes) < 1
        or num_shards * virtual_nodes > MAX_RING_POINTS
        or slack < 0
    ):
        raise DeclarationError(
            f"a ring needs 1 to {MAX_RING_POINTS:,} points in all, and a slack of 0 or more"
        )
    points = _build_ring(docs.sparkSession, num_shards, virtual_nodes)
    tie_breaker = row_hash(docs) if order is None else as_column(order)
    hashed_df = docs.select(
        row_struct(), xxhash64(as_column(key)).alias("angle"), tie_breaker.alias("tie")
    )
    hashed_df = hashed_df.withColumn(
        "arc", _find_arc_index(col("angle"), [point.angle for point in points])
    )

    arc_counts = dict(hashed_df.groupBy("arc").count().collect())
    allocations = allocate_slots_clockwise(
        points,
        arc_counts,
        _compute_shard_capacities(sum(arc_counts.values()), num_shards, slack),
    )
    schema = "array<struct<arc: int, after: long, through: long, shard: int, first_slot: long>>"
    allocations = docs.sparkSession.range(1).select(
        inline(array_literal([alloc._asdict() for alloc in allocations], schema))
    )

    ranked_df = over_ordered(
        hashed_df, ["arc"], ["angle", "tie"], {"rank": row_number()}
    )
    assigned_df = ranked_df.join(broadcast(allocations), "arc").filter(
        "rank > after AND rank <= through"
    )
    slot = expr("first_slot + rank - after - 1")
    if order is not None:
        hash_sharded_df = hashed_df.withColumn(
            "shard", pmod("angle", lit(num_shards)).cast("int")
        )
        assigned_df = over_ordered(
            assigned_df,
            ["shard"],
            ["tie", "angle"],
            {"turn": row_number()},
            like=hash_sharded_df,
        )
        slot = col("turn") - 1
    return assigned_df.select(*_get_payload_columns(docs), "shard", slot.alias("slot"))


def assign_shards_in_order(
    docs: DataFrame, num_shards: int, **ring_options: float
) -> DataFrame:
    """Assign shards like `assign_shards`, preserving the input row order within each shard; see `with_place`.

    Shards and slots are computed from IDs and row positions only, so the texts are shuffled just once.
    """
    docs, position = with_place(docs)
    slots_df = assign_shards(
        docs.select("doc_id", position), num_shards, order="place", **ring_options
    ).drop("doc_id")
    return (
        docs.select(row_struct(), position)
        .join(slots_df, "place")
        .select(*_get_payload_columns(docs), "shard", "slot")
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in part-number order yields its rows in slot order.
    """
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def allocate_slots_clockwise(
    points: Sequence[Row], arc_counts: Mapping[int, int], capacities: list[int]
) -> Iterator[SlotAllocation]:
    """Allocate each arc's rows to shards. Every arc tries its own point before any arc overflows to the next.

    Each allocation exhausts an arc or fills a shard, which bounds the number of allocations. A full shard rejects
    rows from its highest-numbered virtual nodes, so mostly the same rows overflow across runs.
    """
    loads = [0] * len(capacities)
    assigned_by_arc = dict.fromkeys(
        sorted(arc_counts, key=lambda arc: (points[arc].node, points[arc].shard)), 0
    )
    for hop in count():
        for arc, num_assigned in assigned_by_arc.items():
            shard = points[(arc + hop) % len(points)].shard
            if num_accepted := min(
                arc_counts[arc] - num_assigned, capacities[shard] - loads[shard]
            ):
                yield SlotAllocation(
                    arc, num_assigned, num_assigned + num_accepted, shard, loads[shard]
                )
                assigned_by_arc[arc] += num_accepted
                loads[shard] += num_accepted
        if not (
            assigned_by_arc := {
                arc: num_assigned
                for arc, num_assigned in assigned_by_arc.items()
                if num_assigned < arc_counts[arc]
            }
        ):
            return


def _get_payload_columns(docs: DataFrame) -> list[Column]:
    return [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]


def _build_ring(spark: SparkSession, num_shards: int, virtual_nodes: int) -> list[Row]:
    """Return the ring points sorted by hash (`angle`). A point's hash does not depend on the number of shards."""
    nodes_df = spark.range(num_shards).selectExpr(
        "id AS shard", f"explode(sequence(1, {virtual_nodes})) AS node"
    )
    return sorted(
        nodes_df.selectExpr("xxhash64(shard, node) AS angle", "shard", "node").collect()
    )


def _compute_shard_capacities(
    num_rows: int, num_shards: int, slack: float
) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _find_arc_index(key_hash: Column, point_hashes: Sequence[int]) -> Column:
    """Binary search for the index of the first point at or after `key_hash`, wrapping to 0 past the last point."""
    ring = array_literal(point_hashes, "array<long>")
    strides = lit([1 << bit for bit in reversed(range(len(point_hashes).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        return when(get(ring, index + stride - 1) < key_hash, index + stride).otherwise(
            index
        )

    return aggregate(strides, lit(0), advance) % len(point_hashes)
