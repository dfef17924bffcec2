"""Select the rows at given global ranks without a full sort.

Sampled boundaries split the sort order into slices. Per-slice row counts show which slice contains each requested
rank, and only those slices are shuffled and sorted, each within a single task. The driver collects one count per
slice, and the number of slices is bounded regardless of table size.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, get

from tablewright.frames import quoted
from tablewright.functions.expressions import array_literal
from tablewright.operators.slices import SLICE_COLUMN, SkewSlices


def get_rows_at_ranks(
    df: DataFrame, order_by: Sequence[str], get_ranks: Callable[[int], Iterable[int]]
) -> DataFrame:
    """Return the rows at the requested ranks in ascending `order_by`, which should be unique. Nulls sort first.

    `get_ranks` takes the row count and returns 1-based ranks. Out-of-range ranks are ignored and repeated ranks
    are deduplicated. `df` is read three times, so materialize it first if it is expensive to compute.
    """
    slices = SkewSlices(df, [], order_by)
    sliced_df = slices.number(df)
    slice_id_sql = f"coalesce({SLICE_COLUMN}, 0)"
    slice_sizes = [0] * slices.count
    for slice_id, size in sliced_df.groupBy(expr(slice_id_sql)).count().collect():
        slice_sizes[slice_id] = size
    offsets = [0, *accumulate(slice_sizes)]
    ranks = sorted(
        {rank for rank in get_ranks(offsets[-1]) if 1 <= rank <= offsets[-1]}
    )
    if not ranks:
        return df.limit(0)

    # Drop the other slices with explode. A filter would be pushed below the slice assignment and repeat it many times.
    target_slices = {bisect_left(offsets, rank) - 1 for rank in ranks}
    offset_lookup = array_literal(
        [[offsets[idx]] if idx in target_slices else [] for idx in range(slices.count)],
        "array<array<long>>",
    )
    selected_df = sliced_df.withColumn(
        "_passed", explode(get(offset_lookup, expr(slice_id_sql)))
    )
    row_number_sql = f"row_number() OVER (PARTITION BY _passed ORDER BY {', '.join(map(quoted, order_by))})"
    ranked_df = selected_df.withColumn("_rank", expr(f"_passed + {row_number_sql}"))
    return ranked_df.filter(f"_rank IN ({', '.join(map(str, ranks))})").drop(
        SLICE_COLUMN, "_passed", "_rank"
    )
