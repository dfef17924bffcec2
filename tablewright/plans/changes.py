"""Deploy changed model definitions to an existing project, rebuilding only the affected models.

Each table's metadata records the definition and input builds that produced it. Stale tables are detected by comparing
that metadata with the current definitions, so changes do not have to be listed manually.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablewright.errors import DeclarationError
from tablewright.frames import create_local_df
from tablewright.plans.project import ProjectModel, group_by_dependency_level
from tablewright.plans.publish import enforce_audits
from tablewright.sources.store import Store

PLANS_TABLE = "project_plans"
IMPACT_SCHEMA = "model_name string, action string, step int"

log = logging.getLogger(__name__)


class ModelImpact(NamedTuple):
    """The effect of a deployment on one model. Models in the same `step` are built together, after earlier steps."""

    model_name: str
    action: str
    step: int | None


def plan_changes(store: Store, models: Sequence[ProjectModel]) -> list[ModelImpact]:
    """Return the actions `apply_changes` would take, in execution order, without reading or writing any table.

    A model is `added` if it has no table, `changed` if it was redefined, `downstream` if an input will be rebuilt or
    has been rebuilt since the model's last build, and otherwise `kept`.
    """
    if undefined_models := [model.name for model in models if model.definition is None]:
        raise DeclarationError(
            f"changes to {undefined_models} cannot be told without a definition"
        )
    impacts, step_by_model = [], {}
    for model in (
        model for level in group_by_dependency_level(models) for model in level
    ):
        metadata = store.notes(model.name)
        upstream_step = max(
            (step_by_model.get(name, 0) for name in model.inputs), default=0
        )
        if model.name not in store:
            action = "added"
        elif metadata.get("fingerprint") != model.fingerprint:
            action = "changed"
        else:
            action = (
                "downstream"
                if upstream_step
                or metadata["made_from"] != model.origin(store)["made_from"]
                else "kept"
            )
        if action != "kept":
            step_by_model[model.name] = upstream_step + 1
        impacts.append(ModelImpact(model.name, action, step_by_model.get(model.name)))
    return sorted(impacts, key=lambda impact: (impact.step is None, impact.step))


def apply_changes(store: Store, models: Sequence[ProjectModel]) -> DataFrame:
    """Deploy the project's full list of `models` and return the impacts logged under a new `plan_no`.

    Affected models are logged, then each is built once and staged. All are published in one atomic commit with the
    plan recorded as `built_by`, so readers never see a partial change. A failed audit or an interruption leaves the
    project unchanged. Tables of `kept` models and of models no longer listed are neither recomputed nor rewritten.
    """
    impacts = plan_changes(store, models)
    plan_no = store.notes(PLANS_TABLE).get("plans", 0) + 1
    models_by_name = {model.name: model for model in models}
    models_by_step = {}
    for impact in impacts:
        if impact.step:
            log.info(
                "plan %d, step %d: %s is %s",
                plan_no,
                impact.step,
                impact.model_name,
                impact.action,
            )
            models_by_step.setdefault(impact.step, []).append(
                models_by_name[impact.model_name]
            )

    tables = {name: store[name] for name in models_by_name if name in store}
    for step_models in models_by_step.values():
        model_dfs = {
            model.name: model.build(
                *[store.read(tables[name]) for name in model.inputs]
            )
            for model in step_models
        }
        builds = store.write_all(model_dfs)
        enforce_audits(
            store, builds, {model.name: model.audits for model in step_models}
        )
        tables |= {
            model.name: builds[model.name].noting(
                built_by=plan_no, **model.origin(tables)
            )
            for model in step_models
        }

    impacts_df = create_local_df(
        store.spark,
        [(plan_no, *impact) for impact in impacts],
        f"plan_no int, {IMPACT_SCHEMA}",
    )
    log_build = store.write(PLANS_TABLE, impacts_df.coalesce(1)).noting(plans=plan_no)
    store.commit({**tables, PLANS_TABLE: store.appended(PLANS_TABLE, log_build)})
    return store.read(log_build)
