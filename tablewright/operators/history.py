"""SCD Type 2 history, with an inclusive `valid_from` and an exclusive `valid_to` that is null for open versions.

Both functions take the currently open versions and return them, closed where needed, along with all new
versions. Previously closed versions are not read, so the cost does not grow with the length of the history.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, last, lead, lit, struct

from tablewright.frames import create_local_df
from tablewright.functions.time import timestamp_literal
from tablewright.operators.joins import enrich
from tablewright.operators.windows import lead_value, over_ordered


def build_scd2_by_time(
    open_versions: DataFrame | None, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Create a version for each change whose `valid_from` is later than that of its key's open version.

    Late-arriving changes are ignored. Changes with the same key and timestamp should be exact duplicates.
    """
    versions, like_df = changes.dropDuplicates([*keys, "valid_from"]), changes
    if open_versions is not None:
        open_start_times = open_versions.select(
            *keys, col("valid_from").alias("_opened")
        )
        versions = (
            enrich(versions, open_start_times, keys)
            .filter("_opened IS NULL OR valid_from > _opened")
            .drop("_opened")
        )
        versions, like_df = (
            df.unionByName(open_versions.drop("valid_to")) for df in (versions, changes)
        )
    return over_ordered(
        versions,
        keys,
        ["valid_from"],
        {"valid_to": lead_value("valid_from")},
        like=like_df,
    )


def build_scd2_by_column(
    open_versions: DataFrame | None,
    snapshots: DataFrame,
    snapshot_times: Sequence[datetime],
    keys: Sequence[str],
    tracked_columns: Sequence[str],
    *,
    close_missing: bool = True,
) -> DataFrame:
    """Apply a batch of full snapshots, creating a version whenever a tracked column changes.

    Each row's `valid_from` is its snapshot time. `snapshot_times` lists these in ascending order, and all must be
    later than the open versions. With `close_missing`, a key is closed at the first snapshot it is missing from and
    gets a new version if it reappears. Untracked columns keep their values from the version's first snapshot.

    Each window partition has at most one row per snapshot, regardless of snapshot size.
    """
    intervals = pairwise([*snapshot_times, None])
    intervals_df = create_local_df(
        snapshots.sparkSession,
        intervals,
        "valid_from timestamp_ntz, _next timestamp_ntz",
    )
    rows = enrich(
        snapshots.dropDuplicates([*keys, "valid_from"]),
        intervals_df,
        "valid_from",
        how="inner",
    )
    if open_versions is not None:
        first_snapshot_time = (
            timestamp_literal(snapshot_times[0]) if snapshot_times else lit(None)
        )
        rows = rows.unionByName(
            open_versions.drop("valid_to").withColumn("_next", first_snapshot_time)
        )

    key_window = Window.partitionBy(*keys).orderBy("valid_from")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_values = struct(*tracked_columns)
    rows = rows.withColumns(
        {
            "_changed": ~tracked_values.eqNullSafe(
                lag(tracked_values).over(key_window)
            ),
            "_due": lag("_next").over(key_window),
            "_gone": last("_next").over(unbounded_window),
        }
    )
    if close_missing:
        versions = rows.filter("_changed OR _due != valid_from")
        valid_to = coalesce(lead("_due").over(key_window), col("_gone"))
    else:
        versions = rows.filter("_changed")
        valid_to = lead("valid_from").over(key_window)
    return versions.select(*snapshots.columns, valid_to.alias("valid_to"))
