import pytest

from tablewright.errors import DeclarationError
from tablewright.plans.project import (
    RUNS_TABLE,
    ProjectModel,
    built_at,
    refresh_project,
)
from tablewright.quality import audits
from tests.support import bag, day, rows


def test_failed_audit_blocks_only_model_and_dependents_and_keeps_their_tables(
    spark, store
):
    def make_models(size):
        return [
            ProjectModel(
                "both", lambda left, right: left.union(right), ["small", "any"]
            ),
            ProjectModel(
                "small",
                lambda: spark.range(size),
                audits=[audits.forall({"small": "id < 2"})],
            ),
            ProjectModel("any", lambda: spark.range(size)),
        ]

    refresh_project(store, make_models(2), day(1))
    outcomes_df = refresh_project(store, make_models(3), day(2))
    assert rows(outcomes_df.drop("run_at")) == bag(
        ("any", "published"), ("small", "blocked"), ("both", "waiting")
    )
    actual = {
        name: (store.read(name).count(), built_at(store, name))
        for name in ("any", "small", "both")
    }
    assert actual == {"any": (3, day(2)), "small": (2, day(1)), "both": (4, day(1))}
    assert store.read(RUNS_TABLE).count() == 6

    refresh_project(store, make_models(2), day(2))
    assert rows(store.read(RUNS_TABLE), "run_at", "outcome") == bag(
        *[(day(1), "published"), (day(2), "published")] * 3
    )


@pytest.mark.parametrize(
    "inputs",
    [[("a", ["b"]), ("b", ["a"])], [("a", ["missing"])], [("a", []), ("a", [])]],
)
def test_rejects_cycles_unknown_inputs_and_duplicate_names(store, inputs):
    with pytest.raises(DeclarationError):
        refresh_project(
            store,
            [ProjectModel(name, lambda df: df, upstream) for name, upstream in inputs],
            day(1),
        )
