"""Tests that selecting rows by rank matches the result of a global sort."""

import pytest

from tablewright.operators.ranks import get_rows_at_ranks
from tests.support import bag, executed_plan, rows


def values(spark, size):
    """Return a skewed DataFrame in which a third of the rows share one value and some values are null."""
    return spark.range(size).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 11 > 0 THEN id * 7919 % 101 END v"
    )


@pytest.mark.parametrize("partitions", [2, 64])
@pytest.mark.parametrize("size", [0, 1, 19, 3000])
def test_rows_at_ranks_match_global_sort(spark, configure, partitions, size):
    configure({"spark.sql.shuffle.partitions": partitions})
    df = values(spark, size)

    def get_target_ranks(count):
        return [-1, 0, 1, 1, count // 2, *range(40, 140), count, count + 1]

    sorted_rows = sorted(
        df.collect(), key=lambda row: (row.v is not None, row.v, row.id)
    )
    expected = [
        tuple(row)
        for rank, row in enumerate(sorted_rows, start=1)
        if rank in get_target_ranks(size)
    ]
    assert rows(get_rows_at_ranks(df, ["v", "id"], get_target_ranks)) == bag(*expected)


def test_range_buckets_are_pruned_before_single_shuffle_and_assigned_once(
    spark, large_cluster
):
    plan = executed_plan(
        get_rows_at_ranks(
            values(spark, 20_000), ["v", "id"], lambda count: [count // 2]
        )
    )
    plan = plan.partition("== Initial Plan ==")[0]
    _, pre_shuffle_plan = plan.split("Exchange ")
    _, bucketing_plan = pre_shuffle_plan.split("Generate ")
    assert "Filter" not in bucketing_plan
