"""Two-phase aggregation: compute partial aggregates at a fine grain, then merge them into the final measure.

Partial aggregates are counts, sums, minimums, maximums and sketches, all of which merge losslessly.
Averages are recomputed from their sum and count to avoid taking an average of averages.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_sketch_estimate, hll_union_agg

from tablewright.functions.numbers import distinct_sketch, safe_divide
from tablewright.semantic.model import Measure

_PARTIAL_AGGREGATE_TYPES = {
    "count": ["count"],
    "sum": ["sum"],
    "avg": ["sum", "count"],
    "min": ["min"],
    "max": ["max"],
}
_MERGE_FUNCTIONS = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}


def get_partial_measures(measure: Measure) -> list[Measure]:
    """Return the measure's partial aggregates with its filters, or an empty list if it is not mergeable."""
    if measure.approximate:
        return [
            Measure(
                f"{measure.name}_sketch",
                "number",
                distinct_sketch(measure.expression),
                measure.filters,
            )
        ]
    agg_types = _PARTIAL_AGGREGATE_TYPES.get(measure.type, [])
    return [
        Measure(f"{measure.name}_{agg}", agg, measure.expression, measure.filters)
        for agg in agg_types
    ]


def merge_partial_measures(measure: Measure, df: DataFrame) -> Measure:
    """Rewrite the measure to merge the partial aggregates in `df`, preserving its value and data type."""
    columns = [partial.name for partial in get_partial_measures(measure)]
    if measure.approximate:
        value = hll_sketch_estimate(hll_union_agg(*columns))
    elif measure.type == "avg":
        value = safe_divide(df, *map(F.sum, columns))
    else:
        value = _MERGE_FUNCTIONS[measure.type](*columns).cast(
            df.schema[columns[0]].dataType
        )
    return replace(
        measure,
        type="number",
        expression=value,
        filters=(),
        approximate=False,
        default=measure.when_null,
    )
