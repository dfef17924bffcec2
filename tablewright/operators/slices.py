"""Mitigate skew by splitting the ordered rows of hot keys into slices that separate tasks can process."""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tablewright.sources.formats import MICROSECOND_TIMESTAMP_OPTIONS

SLICE_COLUMN = "_slice"

# With these values, a key is split once it exceeds one shuffle partition, into slices of an eighth of a partition.
_SAMPLES_PER_PARTITION = 16
_HOT_KEY_MIN_SAMPLES = 20
_SAMPLES_PER_SLICE = 2
_MAX_SAMPLES = 65_536


class SkewSlices:
    """Order-preserving salting: range boundaries that split keys with too many rows for one task.

    Boundaries are sampled in one narrow pass over `like`, which is either the data to split or a cheaper
    DataFrame with a similar distribution, such as a feed before deduplication. They only affect load balancing:
    every row is kept, and any boundaries give the same results. They are literals in the plan, so task retries
    are deterministic, and there are fewer than `_MAX_SAMPLES` slices regardless of table size.
    Slices are sized for `partitions`, which defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        like: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        partitions: int | None = None,
    ):
        self.keys = list(keys)
        self.order_by = list(order_by)
        self.grain = [*keys, SLICE_COLUMN]
        self._key_hash = xxhash64(lit(0), *keys)
        self._position = struct(self._key_hash.alias("_key_hash"), *order_by)

        positions = like.select(self._position.alias("position")).select("position.*")
        samples = _sample_positions(
            positions,
            partitions
            or int(like.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        samples_per_key = Counter(sample.key_hash for sample in samples)
        boundaries = [
            sample
            for sample in samples
            if samples_per_key[sample.key_hash] >= _HOT_KEY_MIN_SAMPLES
        ][::_SAMPLES_PER_SLICE]
        self._last_slices = {
            boundary.key_hash: slice_id
            for slice_id, boundary in enumerate(boundaries, start=1)
        }
        self.any_cut = bool(boundaries)
        self.count = len(boundaries) + 1
        self.is_cut = self._key_hash.isin(list(self._last_slices))
        self._bisection = _bisection(
            [boundary.position for boundary in boundaries], positions.schema
        )

        # Match the boundaries' fully nullable type exactly, or each search step would cast a new copy of the positions.
        self._position = coalesce(
            self._position, from_json(lit(None).cast("string"), positions.schema)
        )

    def number(self, df: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN`: the number of boundaries at or before the row for hot keys, and null otherwise."""
        df = df.withColumns(
            {SLICE_COLUMN: when(self.is_cut, 0), "_position": self._position}
        )
        for step in self._bisection:
            df = df.withColumn(SLICE_COLUMN, step)
        return df.drop("_position")

    def cut_rows(self, df: DataFrame) -> DataFrame:
        """Return only the rows of hot keys, with `SLICE_COLUMN` added."""
        return self.number(df.filter(self.is_cut))

    def last_slice(self) -> Column:
        """Return the maximum possible `SLICE_COLUMN` value for the current row's key."""
        return from_json(lit(json.dumps(self._last_slices)), "map<string,int>")[
            self._key_hash.cast("string")
        ]

    def attach(self, df: DataFrame, per_slice_df: DataFrame) -> DataFrame:
        """Left join a DataFrame that has one row per slice. Its size is bounded, so it is broadcast."""
        key_aliases = {name: f"_of{idx}" for idx, name in enumerate(self.grain)}
        join_condition = [
            col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
        ]
        return df.join(
            broadcast(per_slice_df.withColumnsRenamed(key_aliases)),
            join_condition,
            "left",
        ).drop(*key_aliases.values())


def _sample_positions(positions: DataFrame, partitions: int) -> list[Row]:
    """Sample one position from each of a fixed number of hash buckets, and return them as JSON in sort order."""
    num_buckets = min(partitions * _SAMPLES_PER_PARTITION, _MAX_SAMPLES)
    row_hash = xxhash64(*positions.columns)
    samples = positions.groupBy(pmod(row_hash, lit(num_buckets)))
    samples = samples.agg(
        *[min_by(name, row_hash).alias(name) for name in positions.columns]
    )
    position_json = to_json(
        struct(*positions.columns), MICROSECOND_TIMESTAMP_OPTIONS
    ).alias("position")
    return (
        samples.orderBy(*positions.columns)
        .select(col("_key_hash").alias("key_hash"), position_json)
        .take(num_buckets)
    )


def _bisection(boundaries: Sequence[str], position_schema: StructType) -> list[Column]:
    """Build binary search steps that count the boundaries at or before `_position`, each adding one bit to `SLICE_COLUMN`.

    A loop inside a single expression would be interpreted, while one projection per step stays in codegen.
    """
    steps = []
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = ",".join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        midpoint = get(
            from_json(
                lit(f"[{midpoints}]"),
                ArrayType(position_schema),
                MICROSECOND_TIMESTAMP_OPTIONS,
            ),
            SLICE_COLUMN,
        )
        steps.append(
            2 * col(SLICE_COLUMN) + when(midpoint <= col("_position"), 1).otherwise(0)
        )
    return steps
