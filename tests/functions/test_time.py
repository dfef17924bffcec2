from datetime import datetime, timedelta

import pytest

from tablewright.errors import DeclarationError
from tablewright.frames import create_local_df
from tablewright.functions.time import (
    delay_class,
    truncate_datetime,
    timestamp_literal,
    nests_in,
    period_start,
    seconds_between,
)
from tests.support import bag, day, rows

TICK = timedelta(microseconds=1)


def test_period_start_handles_timestamp_in_dst_gap(spark):
    gap_time = datetime(2024, 3, 10, 2, 30)
    expected = {
        "hour": datetime(2024, 3, 10, 2),
        "day": datetime(2024, 3, 10),
        "week": datetime(2024, 3, 4),
        "month": datetime(2024, 3, 1),
        "quarter": datetime(2024, 1, 1),
        "year": datetime(2024, 1, 1),
    }
    starts_df = spark.range(1).select(
        *[
            period_start(timestamp_literal(gap_time), name).alias(name)
            for name in expected
        ]
    )
    assert (
        starts_df.first().asDict()
        == expected
        == {name: truncate_datetime(gap_time, name) for name in expected}
    )


def test_period_start_rejects_unknown_granularity(spark):
    with pytest.raises(DeclarationError):
        period_start("at", "fortnight")


def test_weeks_do_not_nest_in_months():
    assert nests_in("day", "week") and nests_in("month", "year")
    assert not nests_in("week", "month") and not nests_in("day", "hour")


def test_seconds_between_rounds_down(spark):
    end_times = [
        timestamp_literal(day(1) + offset)
        for offset in (timedelta(seconds=2) - TICK, -TICK)
    ]
    assert rows(
        spark.range(1).select(
            *[seconds_between(timestamp_literal(day(1)), end) for end in end_times]
        )
    ) == bag((1, -1))


def test_delay_class_has_microsecond_precision(spark):
    expected = {
        None: "unknown",
        day(1) - TICK: "early",
        day(1, 1): "on_time",
        day(1, 1) + TICK: "late",
        day(2): "late",
        day(2) + TICK: "very_late",
    }
    arrivals_df = create_local_df(
        spark, [[timestamp] for timestamp in expected], "arrived timestamp_ntz"
    )
    class_col = delay_class(
        timestamp_literal(day(1)), "arrived", timedelta(hours=1), timedelta(days=1)
    )
    assert dict(arrivals_df.select("arrived", class_col).collect()) == expected
