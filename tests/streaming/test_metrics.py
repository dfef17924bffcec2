from datetime import datetime, timedelta

import pytest

from tablewright.errors import DeclarationError
from tablewright.semantic import Measure, Stock
from tablewright.streaming.metrics import append_to_folder, closed_periods
from tablewright.streaming.streams import run_available_now
from tests.support import bag, day, rows

LATENESS = timedelta(hours=2)
MEASURES = [
    Measure("events", "count"),
    Measure("large_total", "sum", "value", filters=["value > 1"]),
]


@pytest.fixture
def closed_after(spark, inbox_of, tmp_path):
    """Return a function that writes events, resumes the job from its checkpoint and reads all closed periods."""
    inbox = inbox_of("id int, at timestamp_ntz, value int")
    output_path = str(tmp_path / "periods")

    def run(granularity, *events):
        inbox.deliver(*events)
        periods_df = closed_periods(
            inbox.stream(),
            MEASURES,
            "at",
            granularity,
            lateness=LATENESS,
            distinct=True,
        )
        run_available_now(append_to_folder(periods_df, output_path, inbox.checkpoint))
        return rows(spark.read.schema(periods_df.schema).parquet(output_path))

    return run


def test_period_is_written_once_on_close_and_events_are_deduplicated(closed_after):
    assert closed_after("hour", (1, day(1), 1), (2, day(1, 2), 1)) == bag()
    first_hour = bag((day(1), 2, 5))
    assert (
        closed_after("hour", (1, day(1), 1), (3, day(1), 5), (4, day(1, 3), 1))
        == first_hour
    )
    assert closed_after("hour", (5, day(1), 9), (6, day(1, 5), 1)) == first_hour + bag(
        (day(1, 2), 1, None)
    )


def test_events_before_1970_are_not_dropped_as_late(closed_after):
    pre_epoch_time = datetime(1969, 12, 30)
    assert closed_after("day", (1, pre_epoch_time, 2), (2, day(1), 2)) == bag(
        (pre_epoch_time, 1, 2)
    )


def test_weeks_start_on_monday(closed_after):
    weeks = closed_after("week", (1, day(7, 23), 2), (2, day(8), 3), (3, day(20), 1))
    assert weeks == bag((day(1), 1, 2), (day(8), 1, 3))


@pytest.mark.parametrize(
    ("measure", "granularity"),
    [
        (Measure("users", "count_distinct", "id"), "day"),
        (Measure("level", "sum", "id", behavior=Stock("at", "last", "day")), "day"),
        (Measure("events", "count"), "month"),
    ],
)
def test_rejects_measures_and_granularities_unsupported_in_streaming(
    spark, measure, granularity
):
    with pytest.raises(DeclarationError):
        closed_periods(
            spark.range(1), [measure], "at", granularity, lateness=timedelta(0)
        )
