import logging
from dataclasses import replace

import pytest

from tablewright.errors import AuditFailedError, DeclarationError
from tablewright.jobs.loads.changes import preview_model_changes, ship_model_changes
from tablewright.jobs.raw import RawTables
from tablewright.plans.changes import apply_changes, plan_changes
from tablewright.plans.project import ProjectModel, refresh_project
from tablewright.quality import audits
from tests.support import bag, crash_at_commit, day, rows

SQL = {
    "both": "SELECT * FROM {doubled} UNION ALL SELECT * FROM {right}",
    "doubled": "SELECT 2 * id AS id FROM {left}",
    "left": "SELECT id FROM {numbers} WHERE 'a  b' != ''",
    "right": "SELECT id + 10 AS id FROM {numbers}",
}
FILTERED_SQL = {"left": "SELECT id FROM {numbers} WHERE id > 0"}


@pytest.fixture
def project(spark):
    def make_models(**sql_overrides):
        sources = {"numbers": spark.range(2)}
        model_audits = {"both": [audits.unique_values("id")]}
        queries = (SQL | sql_overrides).items()
        return [
            ProjectModel.from_sql(spark, name, sql, sources, model_audits.get(name, ()))
            for name, sql in queries
        ]

    return make_models


def get_pending_impacts(store, models):
    return [impact for impact in plan_changes(store, models) if impact.action != "kept"]


def test_logs_plan_first_and_rebuilds_only_affected_models_once(store, project, caplog):
    apply_changes(store, project())
    original_right, build_calls = store["right"], []

    def spy_on_build(model):
        def build(*inputs):
            build_calls.append((model.name, caplog.text.count("plan 2, step")))
            return model.build(*inputs)

        return replace(model, build=build)

    with caplog.at_level(logging.INFO, "tablewright"):
        plan_df = apply_changes(
            store := store.reopened(), list(map(spy_on_build, project(**FILTERED_SQL)))
        )
    affected = [
        (2, "left", "changed", 1),
        (2, "doubled", "downstream", 2),
        (2, "both", "downstream", 3),
    ]
    assert rows(plan_df) == bag(*affected, (2, "right", "kept", None))
    assert (
        build_calls == [("left", 3), ("doubled", 3), ("both", 3)]
        and store["right"] == original_right
    )
    assert rows(store.read("both")) == bag((2,), (10,), (11,))


def test_change_detection_ignores_whitespace_and_comments_but_not_literals_or_audits(
    store, project
):
    apply_changes(store, project())
    assert (
        get_pending_impacts(
            store,
            project(
                left="SELECT id -- it's all\n  FROM {numbers}\nWHERE 'a  b' != ''\n"
            ),
        )
        == []
    )
    assert get_pending_impacts(store, project(left=SQL["left"].replace("a  b", "a b")))[
        0
    ] == ("left", "changed", 1)
    assert get_pending_impacts(
        store, [replace(model, audits=()) for model in project()]
    ) == [("both", "changed", 1)]
    assert get_pending_impacts(store, project(more="SELECT * FROM {both}")) == [
        ("more", "added", 1)
    ]


def test_failed_audit_or_crash_publishes_nothing(store, project):
    apply_changes(store, project())
    before = {name: store[name] for name in SQL}
    with pytest.raises(AuditFailedError):
        apply_changes(store, project(left="SELECT 5L AS id"))
    with crash_at_commit():
        apply_changes(store, project(**FILTERED_SQL))
    assert {name: store.reopened()[name] for name in SQL} == before
    assert rows(
        apply_changes(store.reopened(), project(**FILTERED_SQL)).dropna(), "plan_no"
    ) == bag((2,), (2,), (2,))


def test_full_refresh_leaves_no_pending_changes_and_partial_refresh_marks_downstream_stale(
    store, project
):
    apply_changes(store, project())
    refresh_project(store, project(), day(1))
    assert get_pending_impacts(store, project()) == []
    refresh_project(store, project()[-1:], day(2))
    assert get_pending_impacts(store, project()) == [("both", "downstream", 1)]


def test_rejects_model_without_definition(spark, store):
    with pytest.raises(DeclarationError):
        apply_changes(store, [ProjectModel("numbers", lambda: spark.range(1))])


def test_previews_and_deploys_directory_of_sql_files(
    spark, store, awkward_tables, tmp_path
):
    raw = RawTables(spark, awkward_tables)
    (tmp_path / "types.sql").write_text(
        "SELECT DISTINCT product_type FROM {raw_products}"
    )
    (tmp_path / "size.sql").write_text("SELECT count(*) AS types FROM {types}")
    assert rows(preview_model_changes(raw, store, str(tmp_path))) == bag(
        ("types", "added", 1), ("size", "added", 2)
    )
    assert store.names() == []
    ship_model_changes(raw, store, str(tmp_path))
    assert set(rows(preview_model_changes(raw, store, str(tmp_path)), "action")) == {
        ("kept",)
    }
