"""Tests that sliced window functions match Spark's native ones without sending a hot key to a single task."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    first,
    lag,
    last,
    lead,
    ntile,
    row_number,
    zeroifnull,
)

from tablewright.errors import DeclarationError
from tablewright.frames import create_local_df
from tablewright.functions.numbers import exact_ratio
from tablewright.operators import windows
from tablewright.operators.slices import SLICE_COLUMN, SkewSlices
from tablewright.session import materialize
from tests.support import bag, day, largest_task_share, physical_plan, rows

ORDER = ["at", "id"]


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events with two hot keys (one of them null), tied and null timestamps, and null values."""
    rng = random.Random(5)
    timestamps = [
        None,
        *(day(1) + timedelta(microseconds=offset) for offset in range(40)),
    ]
    records = [
        (
            row_id,
            rng.choice(["hot", None, str(rng.randrange(60))]),
            rng.choice(timestamps),
            rng.choice([None, -3, 1, 8]),
        )
        for row_id in range(700)
    ]
    return materialize(
        create_local_df(
            spark, records, "id bigint, key string, at timestamp_ntz, value int"
        )
    )


@pytest.mark.parametrize("partitions", [2, 100])
@pytest.mark.parametrize("stand_in", ["true", "id % 2 = 0 AND value > 0", "false"])
def test_matches_native_window_for_any_slice_boundaries(
    events, configure, partitions, stand_in
):
    configure({"spark.sql.shuffle.partitions": partitions})
    window = Window.partitionBy("key").orderBy(*ORDER)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last_5 = window.rowsBetween(-4, 0)
    trailing = Window.partitionBy("key").orderBy(expr("id DIV 20")).rangeBetween(-2, 0)
    pairs = {
        "recent": (
            windows.trailing_total("value", "id DIV 20", 3),
            F.sum(zeroifnull("value")).over(trailing),
        ),
        "place": (windows.row_number(), row_number().over(window)),
        "size": (windows.row_count(), count("*").over(unbounded)),
        "running": (windows.running_sum("value"), F.sum("value").over(window)),
        "before": (windows.lag_value("value"), lag("value").over(window)),
        "after": (windows.lead_value("value"), lead("value").over(window)),
        "first": (windows.first("value"), first("value").over(unbounded)),
        "last": (windows.last("value"), last("value").over(unbounded)),
        "mean": (
            windows.moving_mean("value", 5),
            exact_ratio(F.sum("value").over(last_5), count("value").over(last_5)),
        ),
    }
    sliced_exprs, native_exprs = (
        {name: pair[i] for name, pair in pairs.items()} for i in (0, 1)
    )
    result_df = windows.over_ordered(
        events, ["key"], ORDER, sliced_exprs, like=events.filter(stand_in)
    )
    assert rows(result_df) == rows(events.withColumns(native_exprs))


def test_slices_only_hot_keys_and_numbers_slices_in_sort_order(events):
    sliced_df = SkewSlices(events, ["key"], ORDER).number(events)
    assert set(rows(sliced_df.dropna(subset=SLICE_COLUMN), "key")) == {
        ("hot",),
        (None,),
    }
    slice_ids = [
        row[SLICE_COLUMN]
        for row in sliced_df.filter("key = 'hot'").orderBy(*ORDER).collect()
    ]
    assert slice_ids == sorted(slice_ids) and len(set(slice_ids)) > 8


def test_position_column_is_not_recast_for_each_comparison(spark):
    df = spark.range(500).selectExpr("id", "struct(id % 7 AS part) AS at")
    plan = physical_plan(SkewSlices(df, [], ORDER).number(df))
    assert "<= _position" in plan and "cast(_position" not in plan


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_ntiles_match_native_ntile(events, keys):
    scores = {"by_time": "at", "by_value": "value"}
    native = {
        name: ntile(5).over(Window.partitionBy(*keys).orderBy(column, "id"))
        for name, column in scores.items()
    }
    assert rows(windows.with_ntiles(events, "id", scores, 5, keys)) == rows(
        events.withColumns(native)
    )


def test_ntiles_use_codegen_with_special_values_and_column_names(spark):
    df = spark.range(300).selectExpr(
        "id",
        "element_at(array(double('nan'), double('-inf'), NULL, 0.1D, 1e308D), int(id % 5 + 1)) AS `a.b`",
        "concat(char(39), char(92), 'é', id % 7) AS `c d`",
    )
    scores = {"one": "a.b", "same column": "a.b", "other": "c d"}
    native = {
        name: ntile(7).over(Window.orderBy(f"`{column}`", "id"))
        for name, column in scores.items()
    }
    scored_df = windows.with_ntiles(df, "id", scores, 7)
    assert "lambdafunction" not in physical_plan(scored_df)
    assert rows(scored_df, "id", *scores) == rows(df.withColumns(native), "id", *scores)


def test_ntiles_reject_zero_buckets(spark):
    with pytest.raises(DeclarationError):
        windows.with_ntiles(spark.range(3), "id", {"tile": "id"}, 0)


def test_larger_buckets_come_first(spark):
    scored_df = windows.with_ntiles(
        spark.range(7).selectExpr("id", "0 AS value"), "id", {"tile": "value"}, 3
    )
    assert rows(scored_df, "id", "tile") == bag(*enumerate([1, 1, 1, 2, 2, 3, 3]))


@pytest.mark.parametrize(("size", "tiles"), [(0, 5), (3, 5), (4, 1), (5000, 100)])
def test_ntiles_handle_few_rows_and_many_buckets(spark, size, tiles):
    df = spark.range(size).selectExpr(
        "id", "IF(id % 11 = 0, NULL, id * 7919 % 13) AS value"
    )
    expected_df = df.withColumn(
        "tile", ntile(tiles).over(Window.orderBy("value", "id"))
    )
    assert rows(windows.with_ntiles(df, "id", {"tile": "value"}, tiles)) == rows(
        expected_df
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_hot_key_is_split_across_tasks_even_with_tied_timestamps(
    spark, large_cluster, keys
):
    df = spark.range(60_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 997) AS key", "IF(id % 3 = 0, 0, id) AS at"
    )
    assert (
        largest_task_share(
            windows.over_ordered(
                df, keys, ORDER, {"running": windows.running_sum("id")}
            )
        )
        < 0.12
    )
