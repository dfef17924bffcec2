import random
from datetime import timedelta

import pytest

from tablewright.frames import create_local_df
from tablewright.operators.asof import join_as_of
from tests.support import bag, day, largest_task_share, rows

COLUMN_ARGS = {"fact_id": "id", "fact_time": "at", "side_time": "since"}


def brute_force(fact, side_rows, max_age, use_end_time):
    _, key, fact_time = fact
    candidates = [
        row
        for row in side_rows
        if None not in (key, fact_time, row[1])
        and row[0] == key
        and row[1] <= fact_time
    ]
    _, valid_from, valid_to, value = max(
        candidates, key=lambda row: row[1], default=(None,) * 4
    )
    expired = valid_from and (
        (max_age and fact_time - valid_from > max_age)
        or (use_end_time and valid_to and fact_time >= valid_to)
    )
    return (
        (*fact, None, None, None) if expired else (*fact, valid_from, valid_to, value)
    )


@pytest.mark.parametrize(
    ("max_age", "ends"), [(None, False), (timedelta(hours=2), False), (None, True)]
)
@pytest.mark.parametrize(("side_count", "partitions"), [(12, 50), (300, 4)])
def test_joins_each_fact_to_row_valid_at_fact_time(
    spark, configure, max_age, ends, side_count, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    rng = random.Random(side_count)
    keys = ["hot", "hot", "warm", None, *"abcd"]
    timestamps = [None, *(day(1) + timedelta(hours=hours) for hours in range(60))]
    facts = [
        (fact_id, rng.choice([*keys, "unmatched"]), rng.choice(timestamps))
        for fact_id in range(600)
    ]
    versions = {
        (rng.choice(keys), rng.choice(timestamps)): rng.choice(timestamps)
        for _ in range(side_count)
    }
    side_rows = [
        (key, valid_from, valid_to, rng.choice([None, 1, 2]))
        for (key, valid_from), valid_to in versions.items()
    ]

    joined_df = join_as_of(
        create_local_df(spark, facts, "id int, key string, at timestamp_ntz"),
        create_local_df(
            spark,
            side_rows * 2,
            "key string, since timestamp_ntz, until timestamp_ntz, value int",
        ),
        ["key"],
        side_end="until" if ends else None,
        max_age=max_age,
        **COLUMN_ARGS,
    )
    assert rows(joined_df) == bag(
        *(brute_force(fact, side_rows, max_age, ends) for fact in facts)
    )


def test_hot_key_on_both_sides_avoids_join_explosion_and_task_skew(
    spark, large_cluster
):
    def create_skewed_df(time_col):
        timestamp_expr = (
            f"TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id) AS {time_col}"
        )
        return spark.range(60_000).selectExpr(
            "id", "IF(id % 3 = 0, 0, id % 997) AS key", timestamp_expr
        )

    joined_df = join_as_of(
        create_skewed_df("at"),
        create_skewed_df("since").drop("id"),
        ["key"],
        **COLUMN_ARGS,
    )
    assert joined_df.filter("at = since").count() == 60_000
    assert largest_task_share(joined_df) < 0.12
