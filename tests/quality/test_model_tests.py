import pytest

from tablewright.errors import DeclarationError
from tablewright.frames import create_local_df
from tablewright.quality.model_tests import (
    ExpectedRows,
    ModelTest,
    SteppedModel,
    run_model_tests,
)
from tests.support import bag, day, rows


def steps(events, in_interval):
    today_df = events.filter(in_interval("at"))
    return {"today": today_df, "output": today_df.groupBy().count()}


DAILY_COUNT = SteppedModel("daily_count", steps, granularity="day")


@pytest.fixture
def mocks(spark):
    return {
        "events": create_local_df(
            spark,
            [(1, day(1)), (1, day(1, 23)), (2, day(2))],
            "id long, at timestamp_ntz",
        )
    }


def test_compares_intermediate_step_and_output_for_execution_interval(spark, mocks):
    expected = {
        "ids": ExpectedRows(spark.range(1, 3), "today", ["id"]),
        "total": ExpectedRows(spark.range(2, 3).toDF("count")),
    }
    report_df = run_model_tests(
        [
            ModelTest(
                "first day", DAILY_COUNT, mocks, expected, execution_time=day(1, 12)
            )
        ]
    )
    outcomes = rows(report_df.drop("test_name", "execution_time"))
    assert outcomes == bag(("ids", 2, 2, 1, 1, False), ("total", 1, 1, 0, 0, True))


@pytest.mark.parametrize(("step", "moment"), [("output", None), ("unknown", day(1))])
def test_rejects_missing_execution_time_or_unknown_step(spark, mocks, step, moment):
    with pytest.raises(DeclarationError):
        run_model_tests(
            [
                ModelTest(
                    "unfit",
                    DAILY_COUNT,
                    mocks,
                    {"target": ExpectedRows(spark.range(1), step)},
                    moment,
                )
            ]
        )
