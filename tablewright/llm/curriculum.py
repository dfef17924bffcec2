"""Mix sources to target weights that change over the course of training, using only DataFrame functions.

A schedule gives a source's weight at evenly spaced points from the start of training (0) to its end (1), with linear
interpolation in between. Its integral is the source's overall weight, and its integral up to a point is the cumulative
demand. A document's position is the point at which cumulative demand reaches the document's midpoint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    element_at,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    raise_error,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tablewright.errors import DeclarationError
from tablewright.functions.expressions import Expression, as_column
from tablewright.llm.documents import row_hash, row_struct, with_place, word_count
from tablewright.operators.joins import enrich
from tablewright.operators.windows import over_ordered, row_number, running_sum
from tablewright.session import materialize


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    size: Expression | None = None,
    content: Expression | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each input `row` with its `size`, `source_size`, `target`, training `positions` and total size `taken`.

    `schedules` has one `schedule`, an array of two or more weights, per `source`; a source without one is not sampled.
    The budget, `budget_share` of the total size, is split across sources by weight, and each source is capped at
    `max_epochs` times its own size. Whole documents are sampled in a seeded order that repeats every epoch, so a source
    ends within half a document of its target. `size` defaults to the word count, and `content` to a hash of all columns.

    A null source is treated like any other. A null or empty text has size 0 and no position, and a very long text is
    never split. Duplicate rows count as separate documents, ties are broken by `content`, and the result is
    deterministic. Empty input returns no rows, and extra columns are preserved inside `row`.
    """
    if budget_share < 0 or max_epochs < 1:
        raise DeclarationError(
            "a mix needs a budget of 0 or more and at least one epoch"
        )
    size = (
        word_count("text") if size is None else zeroifnull(as_column(size)).cast("long")
    )
    tie_breaker = row_hash(docs) if content is None else as_column(content)
    sort_keys = [xxhash64("doc_id", lit(seed)).alias("lot"), tie_breaker.alias("tie")]
    rows = docs.select(row_struct(), "source", size.alias("size"), *sort_keys)
    source_targets = _compute_source_targets(rows, schedules, budget_share, max_epochs)

    without_texts = rows.withColumn("tie", col("lot"))
    rows = over_ordered(
        rows,
        ["source"],
        ["lot", "tie"],
        {"through": running_sum("size")},
        like=without_texts,
    )
    rows = enrich(rows.withColumn("source", struct("source")), source_targets, "source")

    midpoint = col("through") - col("size") / 2
    epoch_midpoints = array(
        *[midpoint + epoch * col("source_size") for epoch in range(max_epochs)]
    )
    sampled = F.filter(
        epoch_midpoints, lambda demand: (demand < col("target")) & (col("size") > 0)
    )
    rows = rows.withColumn(
        "positions",
        transform(sampled, lambda demand: _inverse_demand_cdf(demand / col("target"))),
    )
    sampled_size = F.size("positions") * col("size")
    return rows.select(
        "row", "size", "source_size", "target", sampled_size.alias("taken"), "positions"
    )


def sort_for_training(plan: DataFrame) -> DataFrame:
    """Explode a plan to one `row` per `position`, range-sorted so that partitions and files are in training order."""
    return plan.select("row", explode("positions").alias("position")).orderBy(
        "position", "row.doc_id"
    )


def mix_documents(
    docs: DataFrame, schedules: Sequence[Sequence[float]], **options: float
) -> DataFrame:
    """Return each row, unchanged, as many times as `plan_mix` samples it, in the order of `sort_for_training`.

    Schedules are assigned by `assign_schedules_round_robin`. Words are counted once and the plan is built from the
    materialized sizes. The texts are only joined back at the end.
    """
    docs, row_position = with_place(docs)
    size_and_hash = word_count("text").alias("size"), row_hash(docs).alias("content")
    doc_sizes = materialize(
        docs.select("doc_id", "source", row_position, *size_and_hash)
    )
    plan = plan_mix(
        doc_sizes,
        assign_schedules_round_robin(doc_sizes, schedules),
        size="size",
        content="content",
        **options,
    )
    sampled = materialize(plan.filter("taken > 0").select("row.place", "positions"))
    return sort_for_training(
        docs.select(row_struct(), row_position).join(sampled, "place")
    ).select("row.*")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last, without collecting them."""
    sources = materialize(
        docs.select("source", isnull("source").alias("unnamed")).distinct()
    )
    sources = over_ordered(sources, [], ["unnamed", "source"], {"place": row_number()})
    schedule_array = array(
        *[lit([float(weight) for weight in schedule]) for schedule in schedules]
    )
    schedule_index = ((col("place") - 1) % len(schedules)).cast("int")
    return sources.select(
        "source", get(schedule_array, schedule_index).alias("schedule")
    )


def _compute_source_targets(
    rows: DataFrame, schedules: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Return each source's size, schedule, `areas` and target. `source` is wrapped in a struct for null-safe joins."""
    sizes = (
        rows.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", struct("source"))
    )
    sources = sizes.join(_integrate_schedules(schedules), "source", "left").fillna(
        0.0, "weight"
    )
    sources = materialize(sources.withColumn("most", max_epochs * col("source_size")))

    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = col("most") <= scale * col("weight")
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("most")).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(28,12)"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(scale * col("weight"), "most")
            ).drop("weight", "most")
        scale = (budget_share * total_size - capped_size) / float(uncapped_weight)
        prev_num_capped = num_capped


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add `areas`, the cumulative trapezoidal integral at each schedule point (unit spacing), and the mean `weight`."""
    schedule = col("schedule").cast("array<double>")
    schedules = schedules.groupBy("source").agg(
        F.min(schedule).alias("schedule"), F.max(schedule).alias("rival")
    )
    is_valid = expr(
        "schedule = rival AND size(schedule) > 1 AND forall(schedule, weight -> weight BETWEEN 0 AND 1e12)"
    )
    error = raise_error(
        "each source needs one schedule of two or more weights, none of them negative"
    )
    schedules = schedules.select(
        "source", when(is_valid, col("schedule")).otherwise(error).alias("schedule")
    )

    def cumulative_area(weight: Column, step: Column) -> Column:
        total = aggregate(
            F.slice("schedule", 1, step + 1), lit(0.0), lambda acc, x: acc + x
        )
        return total - (get("schedule", 0) + weight) / 2

    schedules = schedules.withColumns(
        {"source": struct("source"), "areas": transform("schedule", cumulative_area)}
    )
    return schedules.withColumn(
        "weight", element_at("areas", -1) / (F.size("areas") - 1)
    )


def _inverse_demand_cdf(fraction: Column) -> Column:
    """Return the time at which demand reaches `fraction` of its total. Within a step, demand is quadratic in time."""
    target_area = fraction * element_at("areas", -1)
    num_steps = F.size("areas") - 1
    step = (
        least(F.size(F.filter("areas", lambda area: area <= target_area)), num_steps)
        - 1
    )
    remainder = target_area - get("areas", step)
    start_weight = get("schedule", step)
    end_weight = get("schedule", step + 1)
    weight_at_target = sqrt(
        greatest(
            start_weight * start_weight + 2 * (end_weight - start_weight) * remainder,
            lit(0.0),
        )
    )
    return (
        step + zeroifnull(try_divide(2 * remainder, start_weight + weight_at_target))
    ) / num_steps
