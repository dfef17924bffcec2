"""Cluster a table so that a lookup on any one of several keys skips most of its files.

Sorting by two keys only helps lookups on the first. A Hilbert curve instead traverses a grid through adjacent
cells, so any segment covers a compact region, and a file storing one has a narrow min/max range for every key.
With two keys, a lookup reads about the square root of the number of files.

The grid's axes are ranks rather than values, so keys of any orderable type can be combined, outliers do not
distort the grid, and a hot value or null spans as many cells as its rows need.
"""

import operator
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, get, lit

from tablewright.errors import DeclarationError
from tablewright.frames import quoted, union_all
from tablewright.functions.expressions import array_literal
from tablewright.operators.slices import SLICE_COLUMN, SkewSlices
from tablewright.operators.windows import over_ordered, running_sum
from tablewright.session import run_concurrently, materialize

MAX_CLUSTERING_KEYS = 5

_CURVE_BITS = 60


def cluster_by_hilbert_curve(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    files: int,
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Range-partition by Hilbert index into `files` partitions of similar size, each written as one file.

    `row_id` breaks ties between rows with the same key. `like` is a cheaper proxy for `df`, used to compute the
    ranks; see `SkewSlices`. Rows are also sorted within each file, so row groups and pages can be skipped too.
    """
    if not (1 <= len(keys) <= MAX_CLUSTERING_KEYS and files >= 1):
        raise DeclarationError(
            f"a table is clustered on 1 to {MAX_CLUSTERING_KEYS} keys, into one file or more"
        )
    build_axis = partial(
        SkewSlices, df if like is None else like, [], partitions=max(files, 16)
    )
    axes = run_concurrently(
        df.sparkSession,
        {key: partial(build_axis, list(dict.fromkeys([key, row_id]))) for key in keys},
    )
    bits = min(
        max(axis.count for axis in axes.values()).bit_length(), _CURVE_BITS // len(keys)
    )

    rows = df
    coord_columns = [f"_cell{i}" for i in range(len(axes))]
    for coord_column, axis in zip(coord_columns, axes.values(), strict=True):
        rows = axis.number(rows).withColumn(
            coord_column,
            expr(f"coalesce({SLICE_COLUMN}, 0L) * {2**bits} DIV {axis.count}"),
        )
    rows = with_hilbert_index(rows, coord_columns, bits, "_along")
    clustered = rows.repartitionByRange(files, "_along", row_id).sortWithinPartitions(
        "_along", row_id
    )
    return clustered.select(*map(quoted, df.columns))


def with_hilbert_index(
    df: DataFrame, coord_columns: Sequence[str], bits: int, name: str
) -> DataFrame:
    """Add column `name` with the Hilbert index of the coordinates in `coord_columns`, each `bits` bits wide."""
    dimensions = len(coord_columns)
    transitions = array_literal(
        _build_hilbert_transitions(len(coord_columns)), "array<long>"
    )
    rows, state, digits = df, "0", []
    for bit in reversed(range(bits)):
        corner = " + ".join(
            f"bit_get({coord_column}, {bit}) * {2**axis}"
            for axis, coord_column in enumerate(coord_columns)
        )
        rows = rows.withColumn(
            transition_column := f"_move{bit}",
            get(transitions, expr(f"int({state} + {corner})")),
        )
        state = f"{transition_column} - {transition_column} % {2**dimensions}"
        digits.append(
            f"shiftleft({transition_column} % {2**dimensions}, {bit * dimensions})"
        )
    return rows.selectExpr(
        *map(quoted, df.columns), f"{' + '.join(digits)} AS {quoted(name)}"
    )


def measure_data_skipping(table_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Measure data skipping for the files that `table_df` scans, to help decide when to recluster the table.

    A point lookup reads every file whose min/max range contains its value. `read_share` is the fraction of all rows
    read per lookup, computed as an exact average over the distinct non-null values of `key_column`.
    """
    rows = table_df.select(*keys, col("_metadata.file_path").alias("_file"))
    key_metrics = []
    min_max_ranges = [array(F.min(key), F.max(key)).alias(key) for key in keys]
    file_stats = materialize(
        rows.groupBy("_file").agg(count("*").alias("_rows"), *min_max_ranges)
    )
    for key in keys:
        # Sweep line: add a file's rows before the lookup of its min value and subtract them after that of its max.
        boundaries = file_stats.selectExpr(
            f"stack(2, {key}[0], -1, _rows, {key}[1], 1, -_rows) AS (value, turn, rows)"
        )
        lookups = rows.selectExpr(
            f"{key} AS value", "0 AS turn", "0L AS rows"
        ).distinct()
        events = materialize(boundaries.unionByName(lookups).dropna(subset="value"))
        rows_read = over_ordered(
            events, [], ["value", "turn"], {"read": running_sum("rows")}
        ).filter("turn = 0")
        read_share = avg("read") / file_stats.agg(F.sum("_rows")).scalar()
        key_metrics.append(
            rows_read.agg(lit(key).alias("key_column"), read_share.alias("read_share"))
        )
    return union_all(key_metrics)


def _build_hilbert_transitions(dimensions: int) -> list[int]:
    """Build the Hilbert curve's state transition table, following Hamilton's "Compact Hilbert Indices".

    Each transition consumes one bit per axis. A state is the corner where the curve enters a cube and the axis along
    which it crosses it. The table maps a state and a cell's corner to the next state and that corner's visit order.
    """
    num_corners, transitions = 2**dimensions, []

    def rotate_left(corner: int, distance: int) -> int:
        return (corner * (num_corners + 1)) >> (
            -distance % dimensions
        ) & num_corners - 1

    for state in range(dimensions * num_corners):
        axis, entry = divmod(state, num_corners)
        for corner in range(num_corners):
            gray_code = rotate_left(corner ^ entry, -axis - 1)
            rank = reduce(
                operator.xor, (gray_code >> shift for shift in range(dimensions))
            )
            even_rank = max(rank - 1, 0) & ~1
            direction = (
                ((even_rank + 2) & -(even_rank + 2)).bit_length() - 1 if rank else 0
            )
            next_state = (axis + direction + 1) % dimensions * num_corners + (
                entry ^ rotate_left(even_rank ^ even_rank >> 1, axis + 1)
            )
            transitions.append(next_state * num_corners + rank)
    return transitions
