"""Multi-table builds that can resume after an interrupted run."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablewright.plans.publish import publish
from tablewright.quality.audits import Audit
from tablewright.sources.store import Store


@dataclass(frozen=True)
class BuildStep:
    """One table in a multi-table build. Its model is called lazily, so it can read earlier steps' tables."""

    name: str
    model: Callable[[], DataFrame]
    audits: Sequence[Audit] = ()


def build_missing_tables(
    store: Store, steps: Sequence[BuildStep], run_id: str
) -> list[str]:
    """Build the tables not yet completed for `run_id`, in the given order, and return their names.

    Completion is recorded in the same commit that publishes the table, so the two are always consistent.
    """
    pending_steps = [
        step for step in steps if store.notes(step.name).get("run_id") != run_id
    ]
    for step in pending_steps:
        build = store.write(step.name, step.model()).noting(run_id=run_id)
        publish(store, {step.name: build}, {step.name: step.audits})
    return [step.name for step in pending_steps]
