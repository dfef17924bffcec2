"""Refresh a project's models in dependency order. A failed audit blocks only that model and its downstream models."""

import hashlib
import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from graphlib import CycleError, TopologicalSorter
from string import Formatter
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.errors import AuditFailedError, DeclarationError
from tablewright.frames import create_local_df
from tablewright.functions.time import timestamp_literal
from tablewright.operators.staging import run_sql_model
from tablewright.plans.publish import publish
from tablewright.quality.audits import Audit
from tablewright.sources.store import Build, Store

RUNS_TABLE = "project_runs"

_QUOTED_OR_WHITESPACE_PATTERN = re.compile(
    r"""((['"`])(?:\\.|(?!\2).)*\2)|(?:\s|--[^\n]*)+""", re.DOTALL
)


@dataclass(frozen=True)
class ProjectModel:
    """A table produced by calling `build` with the published tables of its `inputs`, in order.

    `definition` is any string, such as a version, that changes whenever `build` would produce different output from
    the same data. It is required only by `plans.changes`.
    """

    name: str
    build: Callable[..., DataFrame]
    inputs: Sequence[str] = ()
    audits: Sequence[Audit] = ()
    definition: str | None = None

    @classmethod
    def from_sql(
        cls,
        spark: SparkSession,
        name: str,
        sql: str,
        sources: Mapping[str, DataFrame],
        audits: Sequence[Audit] = (),
    ) -> Self:
        """Create a model from a `run_sql_model` query. Each `{table}` placeholder not in `sources` is an input.

        The definition is the SQL with whitespace normalized and line comments removed.
        """
        definition = _QUOTED_OR_WHITESPACE_PATTERN.sub(
            lambda match: match[1] or " ", sql
        ).strip()
        referenced_tables = dict.fromkeys(
            table for _, table, _, _ in Formatter().parse(sql) if table
        )
        inputs = [table for table in referenced_tables if table not in sources]

        def build(*input_dfs: DataFrame) -> DataFrame:
            return run_sql_model(
                spark, sql, **sources, **dict(zip(inputs, input_dfs, strict=True))
            )

        return cls(name, build, inputs, audits, definition)

    @property
    def fingerprint(self) -> str:
        """A hash of the model's definition, inputs and audit names, used for change detection."""
        payload = [
            self.definition,
            list(self.inputs),
            sorted(audit.name for audit in self.audits),
        ]
        return hashlib.sha256(json.dumps(payload).encode()).hexdigest()

    def origin(self, tables: Store | Mapping[str, Build]) -> dict:
        """Return lineage metadata: the model's fingerprint and the builds of its inputs."""
        return {
            "fingerprint": self.fingerprint,
            "made_from": [list(tables[name].folders) for name in self.inputs],
        }


def refresh_project(
    store: Store, models: Sequence[ProjectModel], run_at: datetime
) -> DataFrame:
    """Rebuild all models in dependency order, log each model's `outcome` to `RUNS_TABLE` and return those rows.

    A model is `published`, `blocked` by a failed audit, or `waiting` because an input was not published in
    this run. Blocked and waiting models keep their previous table. Independent models are built concurrently.
    Rerunning with the same `run_at` replaces that run's log rows.
    """
    outcomes = {}
    for level in group_by_dependency_level(models):
        runnable_models = [
            model
            for model in level
            if all(outcomes[name] == "published" for name in model.inputs)
        ]
        builds = store.write_all(
            {
                model.name: model.build(*map(store.read, model.inputs))
                for model in runnable_models
            }
        )
        outcomes |= {model.name: "waiting" for model in level}
        for model in runnable_models:
            build = builds[model.name].noting(
                built_at=run_at.isoformat(), **model.origin(store)
            )
            try:
                publish(store, {model.name: build}, {model.name: model.audits})
                outcomes[model.name] = "published"
            except AuditFailedError:
                outcomes[model.name] = "blocked"

    records = [(run_at, *outcome) for outcome in outcomes.items()]
    is_current_run = col("run_at") == timestamp_literal(run_at)
    run_log_df = create_local_df(
        store.spark, records, "run_at timestamp_ntz, model_name string, outcome string"
    )
    if RUNS_TABLE in store:
        run_log_df = (
            store.read(RUNS_TABLE).filter(~is_current_run).unionByName(run_log_df)
        )
    store.commit({RUNS_TABLE: store.write(RUNS_TABLE, run_log_df.coalesce(1))})
    return store.read(RUNS_TABLE).filter(is_current_run)


def built_at(store: Store, name: str) -> datetime | None:
    """Return the timestamp of the run that built the model's published table, or None if no run built it."""
    return (
        datetime.fromisoformat(timestamp)
        if (timestamp := store.notes(name).get("built_at"))
        else None
    )


def group_by_dependency_level(
    models: Sequence[ProjectModel],
) -> Iterator[list[ProjectModel]]:
    """Yield the models in topological order, in groups that depend only on earlier groups."""
    models_by_name = {model.name: model for model in models}
    if len(models_by_name) < len(models):
        raise DeclarationError("the models of a project need different names")
    if (
        unknown_inputs := {name for model in models for name in model.inputs}
        - models_by_name.keys()
    ):
        raise DeclarationError(
            f"the project has no models named {sorted(unknown_inputs)}"
        )
    sorter = TopologicalSorter({model.name: model.inputs for model in models})
    try:
        sorter.prepare()
    except CycleError as error:
        raise DeclarationError(
            f"the models {error.args[1]} depend on each other"
        ) from error
    while ready_names := sorter.get_ready():
        yield [models_by_name[name] for name in ready_names]
        sorter.done(*ready_names)
