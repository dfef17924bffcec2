"""Unit test a model on mock inputs by comparing its output or any intermediate step with expected rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tablewright.errors import DeclarationError
from tablewright.frames import union_all
from tablewright.functions.expressions import named
from tablewright.functions.time import timestamp_literal, period_start
from tablewright.operators.compare import summarize_comparison


@dataclass(frozen=True)
class SteppedModel:
    """A model whose `build` takes named inputs and returns a DataFrame per named step, ending with `output`.

    An incremental model has a `granularity` and processes the period containing its execution time. Its
    `build` also receives `in_interval`, which takes a time column and returns a predicate for that period.
    """

    name: str
    build: Callable[..., Mapping[str, DataFrame]]
    granularity: str | None = None

    def steps(
        self, inputs: Mapping[str, DataFrame], execution_time: datetime | None
    ) -> Mapping[str, DataFrame]:
        """Run the model and return each step's DataFrame by name."""
        if self.granularity is None:
            return self.build(**inputs)
        if execution_time is None:
            raise DeclarationError(
                f"{self.name} is incremental, so it needs an execution time"
            )
        interval_start = period_start(
            timestamp_literal(execution_time), self.granularity
        )
        return self.build(
            **inputs,
            in_interval=lambda time_column: period_start(time_column, self.granularity)
            == interval_start,
        )


@dataclass(frozen=True)
class ExpectedRows:
    """The expected rows for a step, compared on `columns` (all columns by default)."""

    rows: DataFrame
    step: str = "output"
    columns: Sequence[str] | None = None


@dataclass(frozen=True)
class ModelTest:
    """A test case: a model, mocks of its direct `inputs`, and the `expected` rows keyed by target name."""

    name: str
    model: SteppedModel
    inputs: Mapping[str, DataFrame]
    expected: Mapping[str, ExpectedRows]
    execution_time: datetime | None = None


def run_model_tests(tests: Sequence[ModelTest]) -> DataFrame:
    """Return one `summarize_comparison` row per test and `target`. Mismatches are reported, not raised."""
    report_dfs = []
    for test in tests:
        step_dfs = test.model.steps(test.inputs, test.execution_time)
        execution_time = (
            timestamp_literal(test.execution_time)
            if test.execution_time
            else lit(None).cast("timestamp_ntz")
        )
        for target, expected in test.expected.items():
            if expected.step not in step_dfs:
                raise DeclarationError(
                    f"test {test.name}: {test.model.name} has no step {expected.step}"
                )
            labels = {
                "test_name": lit(test.name),
                "execution_time": execution_time,
                "target": lit(target),
            }
            summary_df = summarize_comparison(
                step_dfs[expected.step], expected.rows, expected.columns
            )
            report_dfs.append(summary_df.select(*named(labels), "*"))
    return union_all(report_dfs)
