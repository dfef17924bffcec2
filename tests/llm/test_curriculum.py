import math
import re
from collections import defaultdict

import pytest

from tablewright.frames import create_local_df
from tablewright.llm.curriculum import (
    plan_mix,
    assign_schedules_round_robin,
    sort_for_training,
)
from tablewright.llm.queries import SCHEDULES
from tests.llm.corpus import documents, edge_case_records, split_words
from tests.support import largest_task_share, physical_plan, rows


def make_schedules_df(spark, **schedules_by_source):
    return create_local_df(
        spark, schedules_by_source.items(), "source string, schedule array<double>"
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    """Weights in code point order are 5, 2, 1, 5, 2. `B` is capped immediately, `é` only after redistribution."""
    sizes = {"B": 10, "a": 400, "c": 350, "é": 140, None: 100}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    docs = documents(
        spark, [(i, "word " * 10, source) for i, source in enumerate(sources)]
    )
    plan = plan_mix(docs, assign_schedules_round_robin(docs, SCHEDULES))
    targets, sampled_sizes = {}, defaultdict(int)
    for row in plan.collect():
        targets[row.row.source] = row.target
        sampled_sizes[row.row.source] += row.taken
        assert row.source_size == sizes[row.row.source] and row.taken <= 3 * row.size
    assert targets == pytest.approx({"B": 30, "a": 220, "c": 110, "é": 420, None: 220})
    assert sampled_sizes == pytest.approx(targets, abs=5)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(plan)
    )


def test_positions_follow_schedule_inverse_cdf_and_determine_sort_order(spark):
    docs = documents(
        spark,
        [
            (i, "word", ("flat", "rising", "late", "unlisted")[i % 4])
            for i in range(200)
        ],
    )
    plan = plan_mix(
        docs,
        make_schedules_df(spark, flat=[1, 1], rising=[0, 2], late=[0, 0, 4]),
        budget_share=0.75,
    )
    sorted_rows = sort_for_training(plan).select("position", "row.source").collect()
    assert [row.position for row in sorted_rows] == sorted(
        row.position for row in sorted_rows
    )
    inverse_cdfs = {
        "flat": lambda q: q,
        "rising": math.sqrt,
        "late": lambda q: (1 + math.sqrt(q)) / 2,
    }
    assert len(sorted_rows) == 150
    for source, inverse_cdf in inverse_cdfs.items():
        expected = [inverse_cdf((i + 0.5) / 50) for i in range(50)]
        assert [
            row.position for row in sorted_rows if row.source == source
        ] == pytest.approx(expected)


def test_plan_for_edge_case_rows_is_independent_of_partitioning(spark):
    docs = documents(spark, edge_case_records())
    schedules_df = assign_schedules_round_robin(docs, SCHEDULES)
    baseline, repartitioned = (
        rows(plan_mix(df, schedules_df), "row.text", "size", "taken")
        for df in (docs, docs.repartition(5))
    )
    assert baseline == repartitioned and baseline.total() == len(edge_case_records())
    assert all(
        size == len(split_words(text)) and taken in (0, size, 2 * size, 3 * size)
        for text, size, taken in baseline
    )


def test_skewed_source_is_distributed_across_tasks(spark, large_cluster):
    docs = documents(
        spark, [(i, "a b", "hot" if i % 4 else f"s{i % 9}") for i in range(8000)]
    )
    assert (
        largest_task_share(
            plan_mix(docs, assign_schedules_round_robin(docs, SCHEDULES))
        )
        < 0.2
    )


@pytest.mark.parametrize("schedule", [[1], [1, -1], [1, None], [1, math.nan]])
def test_rejects_invalid_schedule(spark, schedule):
    with pytest.raises(Exception, match="two or more weights"):
        plan_mix(
            documents(spark, [(1, "word")]), make_schedules_df(spark, web=schedule)
        )
