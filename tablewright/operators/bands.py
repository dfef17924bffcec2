"""Assign values to bands defined in a threshold table.

The range join is implemented as binned equi-joins. Each band uses a grid whose cells are somewhat narrower than the
band, so it overlaps few cells and each value is compared only with nearby bands. Bands of similar width share a grid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    least,
    lit,
    log,
    sequence,
    struct,
    zeroifnull,
)

from tablewright.operators.joins import enrich

# Ratio between the cell widths of consecutive grid levels.
_GRID_RATIO = 64.0

# Grid level for bands with no upper bound. Its cells are wider than any decimal value.
_UNBOUNDED_GRID = 170


def with_band(
    df: DataFrame, value: str, bands: DataFrame, *, label: str, priority: str
) -> DataFrame:
    """Add the `label` of the band containing each row's `value`, or null. Rows are never dropped or duplicated.

    A band spans `lower_bound` (inclusive) to `upper_bound` (exclusive, or null if unbounded). When bands
    overlap, the lowest `priority` value wins. `df` is read once, and is not shuffled as long as the bands
    table is small enough for Spark to broadcast.
    """
    lower = col("lower_bound")
    upper = col("upper_bound")
    grid = col("_grid")
    bands = bands.filter(upper.isNull() | (upper > lower))
    bands = bands.withColumn(
        "_grid", coalesce(floor(log(_GRID_RATIO, upper - lower)), lit(_UNBOUNDED_GRID))
    )
    overlapping_cells = sequence(_cell(lower, grid), zeroifnull(_cell(upper, grid)))
    bands_by_cell = bands.withColumn("_cell", explode(overlapping_cells)).groupBy(
        "_grid", "_cell"
    )
    bands_by_cell = bands_by_cell.agg(
        collect_set(struct(priority, label, lower, upper)).alias("_near")
    )

    rows = df.withColumn(
        "_holder", lit(None).cast(bands_by_cell.schema["_near"].dataType.elementType)
    )
    for grid_level in bands.agg(collect_set(grid)).first()[0]:
        join_keys = {
            "_grid": lit(grid_level),
            "_cell": _cell(col(value), lit(grid_level)),
        }
        rows = enrich(rows.withColumns(join_keys), bands_by_cell, list(join_keys))
        matching_bands = F.filter("_near", lambda band: _is_in_band(col(value), band))
        rows = rows.withColumn(
            "_holder", least("_holder", array_min(matching_bands))
        ).drop("_near", *join_keys)
    return rows.withColumn(label, col("_holder")[label]).drop("_holder")


def _cell(value: Column, grid: Column) -> Column:
    return floor(value.cast("double") / F.pow(lit(_GRID_RATIO), grid))


def _is_in_band(value: Column, band: Column) -> Column:
    return (value >= band.lower_bound) & (
        band.upper_bound.isNull() | (value < band.upper_bound)
    )
